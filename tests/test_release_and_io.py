"""Release ingest, graph files, JSON output, batch search and streaming restarts."""

import json
import os
import shutil
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators import ingest
from graphweave.operators.adjacency import node_neighborhood
from graphweave.plans import graph_jobs
from graphweave.plans.tables import load_graph, table_path
from graphweave.sources import graph_io, read_records
from graphweave.sources.records import ENTITY_SCHEMA, OFFICER_SCHEMA, RELATIONSHIP_SCHEMA
from graphweave.streaming import ingest as stream_ingest


def fresh_dir():
    return tempfile.mkdtemp(prefix="graphweave-test-")


def test_dense_ids_are_one_to_n_whatever_the_partitioning(spark):
    rel = read_records(spark, table_path(data_dir("sf0.01"), "relationship_rows"), RELATIONSHIP_SCHEMA)
    a = ingest.assign_edge_ids(rel.repartition(7))
    b = ingest.assign_edge_ids(rel.repartition(3, "rel_type"))
    rows_a = sorted((r["id"], r["node_id_start"], r["node_id_end"], r["rel_type"]) for r in a.collect())
    rows_b = sorted((r["id"], r["node_id_start"], r["node_id_end"], r["rel_type"]) for r in b.collect())
    n = rel.count()
    assert [r[0] for r in rows_a] == list(range(1, n + 1))
    assert rows_a == rows_b


def test_missing_source_is_empty(spark):
    df = read_records(spark, "/nonexistent/entity_rows.parquet", ENTITY_SCHEMA)
    assert df.count() == 0 and df.columns == [f.name for f in ENTITY_SCHEMA.fields]


def test_csv_ragged_rows_are_kept(spark):
    # Made-up records for the test; the second data row has one field too many.
    folder = fresh_dir()
    path = os.path.join(folder, "entities.csv")
    header = ",".join(f.name for f in ENTITY_SCHEMA.fields)
    with open(path, "w") as f:
        f.write(header + "\n")
        f.write("11000001,Entity X" + ",a" * 15 + ",2026-01-05 00:00:00\n")
        f.write("11000002,Entity Y" + ",b" * 16 + ",2026-01-05 00:00:00\n")
    df = read_records(spark, path, ENTITY_SCHEMA, fmt="csv")
    assert sorted(r["node_id"] for r in df.collect()) == [11000001, 11000002]


def test_open_graph_checks(spark, tmp_path):
    d = data_dir("sf0.001")
    with pytest.raises(graph_io.TableNotFoundError, match="nodes"):
        graph_io.open_graph(spark, str(tmp_path / "none.parquet"), str(tmp_path / "none2.parquet"))
    with pytest.raises(graph_io.TableNotFoundError, match="edges"):
        graph_io.open_graph(spark, table_path(d, "graph_nodes"), str(tmp_path / "none.parquet"))
    bad = str(tmp_path / "bad_nodes")
    spark.read.parquet(table_path(d, "graph_nodes")).drop("node_type").write.parquet(bad)
    with pytest.raises(ValueError, match="node_type"):
        graph_io.open_graph(spark, bad, table_path(d, "graph_edges"))
    counts = {r["table_name"]: r["row_count"] for r in graph_jobs.open_graph(spark, d).collect()}
    assert counts == {"nodes": 1047, "edges": 3900}
    assert spark.table("nodes").count() == 1047


def test_write_graph_round_trip(spark):
    d = data_dir("sf0.001")
    g = load_graph(spark, d)
    out = fresh_dir() + "/copy"
    counts = {r["table_name"]: r["row_count"] for r in graph_io.write_graph(spark, g, out).collect()}
    assert counts == {"nodes": g.nodes.count(), "edges": g.edges.count()}
    back = graph_io.read_written_graph(spark, out).nodes
    assert back.exceptAll(g.nodes).count() == 0 and g.nodes.exceptAll(back).count() == 0
    assert back.where(F.isnan("risk_score")).count() == g.nodes.where(F.isnan("risk_score")).count()

    # A second write replaces the first, which those who have it open can still read.
    few = Graph(g.nodes.limit(7), g.edges.limit(3))
    counts = {r["table_name"]: r["row_count"] for r in graph_io.write_graph(spark, few, out).collect()}
    assert counts == {"nodes": 7, "edges": 3} and graph_io.read_written_graph(spark, out).edges.count() == 3
    assert back.count() == g.nodes.count()


def drop_files(df, folder, prefix):
    """Deliver a DataFrame's rows as new Parquet files directly inside `folder`."""
    staging = fresh_dir() + "/staging"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(staging, f), os.path.join(folder, f"{prefix}-{f}"))


def test_relationship_stream_survives_restart(spark):
    d = data_dir("sf0.001")
    rel = spark.read.parquet(table_path(d, "relationship_rows"))
    src = fresh_dir() + "/incoming"
    out = fresh_dir()
    drop_files(rel.where("loaded_at < '2026-02-01'"), src, "first")
    first = stream_ingest.ingest_relationships(spark, src, out + "/edges", out + "/ckpt", file_glob="*.parquet")
    n1 = first.count()
    # More files arrive; the stream restarts from its checkpoint and takes only those.
    drop_files(rel.where("loaded_at >= '2026-02-01'"), src, "second")
    final = stream_ingest.ingest_relationships(spark, src, out + "/edges", out + "/ckpt", file_glob="*.parquet")
    got = final.select("source_id", "target_id", "edge_type", "loaded_at")
    want = rel.select(F.col("node_id_start").alias("source_id"), F.col("node_id_end").alias("target_id"),
                      F.col("rel_type").alias("edge_type"), "loaded_at")
    assert 0 < n1 < rel.count()
    assert final.count() == rel.count()
    assert final.select("id").distinct().count() == rel.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_large_csv_files_are_split(spark):
    path = os.path.join(fresh_dir(), "officers.csv")
    with open(path, "w") as f:  # made-up names
        f.write("node_id,name,country_codes,countries,source_label,valid_until,note,loaded_at\n")
        f.writelines(f'{i}," Ann ""{i}"", Ltd ",,,s,,,2026-01-05 00:00:00\n' for i in range(3000))
    whole = read_records(spark, path, OFFICER_SCHEMA, fmt="csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        split = read_records(spark, path, OFFICER_SCHEMA, fmt="csv", line_breaks_in_text=False)
        assert split.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_typed_degree_stream_survives_restart(spark):
    from graphweave.operators.adjacency import typed_degree_all
    from graphweave.streaming.degree import stream_typed_degree
    d = data_dir("sf0.001")
    graph = load_graph(spark, d)
    src, out = fresh_dir() + "/edges", fresh_dir()
    drop_files(graph.edges.where("id % 2 = 0"), src, "first")
    first = stream_typed_degree(spark, src, graph.edges.schema, graph.nodes, out + "/counts", out + "/ckpt",
                                file_glob="*.parquet")
    assert first.count() > 0
    # More edges arrive; the running counts continue from the stored state.
    drop_files(graph.edges.where("id % 2 = 1"), src, "second")
    final = stream_typed_degree(spark, src, graph.edges.schema, graph.nodes, out + "/counts", out + "/ckpt",
                                file_glob="*.parquet")
    got = {r["node_id"]: (r["count"], dict(r["details"])) for r in final.collect()}
    want = {r["node_id"]: (r["count"], dict(r["details"])) for r in typed_degree_all(graph, False).collect()
            if r["count"] > 0}
    assert got == want
