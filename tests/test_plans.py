"""Physical-plan properties the operators rely on at scale."""

import re

from conftest import data_dir

from graphweave.plans import analysis_jobs, graph_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_one_seed_filters_reach_the_edge_scans(spark):
    text = plan(graph_jobs.neighbor_count_summary(spark, data_dir("sf0.01"), seed=10000000001))
    edge_scans = [s for s in scans(text) if "graph_edges" in s]
    assert len(edge_scans) == 2
    assert any("EqualTo(source_id,10000000001)" in s for s in edge_scans)
    assert any("EqualTo(target_id,10000000001)" in s for s in edge_scans)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_lookup_filter_reaches_the_node_scan(spark):
    text = plan(graph_jobs.node_lookup(spark, data_dir("sf0.01"), "20000000001"))
    assert any("EqualTo(id,20000000001)" in s for s in scans(text))


def test_counts_over_all_nodes_read_only_the_edge_ends(spark):
    text = plan(graph_jobs.typed_degree_all(spark, data_dir("sf0.01")))
    for s in scans(text):
        if "graph_edges" in s:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
            assert set(schema.split(",")) <= {"source_id:bigint", "target_id:bigint"}, s
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_top_degree_numbers_only_the_top_rows(spark):
    text = plan(analysis_jobs.top_degree_nodes(spark, data_dir("sf0.01")))
    lines = text.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("TakeOrderedAndProject" in line or "GlobalLimit" in line for line in lines[window:])


def test_picking_neighbours_leaves_the_node_table_in_place(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for job in (graph_jobs.node_neighbors, graph_jobs.neighbor_nodes, analysis_jobs.k_hop_neighborhood):
            text = plan(job(spark, data_dir("sf0.01")))
            joins = [line for line in text.splitlines() if "LeftSemi" in line and "Join [id#" in line]
            assert joins and all("BroadcastHashJoin" in line for line in joins), joins
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
