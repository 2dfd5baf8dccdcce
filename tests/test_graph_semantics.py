"""Neighbourhood, count, lookup and search semantics on a small hand-made graph
with parallel edges, a reciprocal pair, a self-loop, dangling ends, a NULL type,
NaN and null scores, and names with wildcard characters."""

import math

import pytest
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators import adjacency as adj
from graphweave.operators import nodes as nd
from graphweave.operators import quality
from graphweave.operators import skew

NODES = [
    (1, "Alpha_1", "person", 1.5),
    (2, "AlphaX1", "company", float("nan")),
    (3, "ÉCOLE 100%", "company", None),
    (4, None, "address", 0.0),
    (5, "back\\slash", None, 2.0),
    (6, "Isolated", "person", 3.0),
]
EDGES = [
    (1, 1, 2, "owns"), (2, 1, 2, "directs"), (3, 2, 1, "pays"), (4, 1, 1, "alias"), (5, 1, 99, "owns"),
    (6, 3, 1, "pays"), (7, 1, 5, "knows"), (8, 2, 4, "at"), (9, 99, 4, "at"),
]


@pytest.fixture(scope="module")
def graph(spark):
    nodes = spark.createDataFrame(NODES, "id bigint, display_name string, node_type string, score double")
    edges = spark.createDataFrame(EDGES, "id bigint, source_id bigint, target_id bigint, edge_type string")
    return Graph(nodes, edges)


def counts(df):
    return {r["node_type"]: r["cnt"] for r in df.collect()}


@pytest.mark.parametrize("seed,direction,node_ids,edge_ids,total,details", [
    (1, "out", [1, 2, 5], [1, 2, 4, 7], 3, {"company": 2, "person": 1}),
    (1, "in", [1, 2, 3], [3, 4, 6], 3, {"company": 2, "person": 1}),
    (1, "both", [1, 2, 3, 5], [1, 2, 3, 4, 4, 6, 7], 6, {"company": 4, "person": 2}),
    (4, "in", [2], [8], 1, {"company": 1}),
    (99, "both", [1, 4], [5, 9], 2, {"address": 1, "person": 1}),
    (6, "both", [], [], 0, {}),
])
def test_neighbourhood_and_counts(graph, seed, direction, node_ids, edge_ids, total, details):
    hood = adj.node_neighborhood(graph, seed, direction).collect()
    assert sorted(r["id"] for r in hood if r["kind"] == "node") == node_ids
    assert sorted(r["id"] for r in hood if r["kind"] == "edge") == edge_ids
    summary = adj.link_count_summary(graph, seed, direction).collect()
    assert len(summary) == 1
    assert summary[0]["count"] == total
    assert dict(summary[0]["details"]) == details


def test_both_is_out_plus_in_as_bags(graph):
    def rows(d):
        return sorted(tuple(r) for r in adj.neighbors(graph, d, seed=1).drop("direction").collect())
    assert rows("both") == sorted(rows("out") + rows("in"))


def test_unknown_direction(graph):
    assert adj.neighbors(graph, "OUT", seed=1).count() == 0
    assert adj.node_neighborhood(graph, 1, "sideways").count() == 0
    with pytest.raises(ValueError):
        adj.link_count_summary(graph, 1, "Both")


def test_typed_degree_all_keeps_zeros_and_splits_hubs(graph, monkeypatch):
    plain = {r["node_id"]: (r["count"], dict(r["details"])) for r in adj.typed_degree_all(graph, False).collect()}
    # Treat every id with two or more edge ends as a hub so the salted path runs.
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 2)
    monkeypatch.setattr(adj, "hot_keys", lambda keys: skew.hot_keys(keys, min_rows=2))
    salted = {r["node_id"]: (r["count"], dict(r["details"])) for r in adj.typed_degree_all(graph, True).collect()}
    assert plain == salted
    assert plain[6] == (0, {})
    assert plain[1] == (6, {"company": 4, "person": 2})


def test_first_match_and_lookup(spark, graph):
    dup = graph.nodes.unionByName(spark.createDataFrame([(2, "AlphaX1", "company", 0.5)], graph.nodes.schema))
    g2 = Graph(dup, graph.edges)
    chosen = {r["id"]: r for r in nd.first_match(g2.nodes).collect()}
    assert len(chosen) == 6
    assert chosen[2]["score"] == 0.5  # 0.5 sorts before NaN
    row = nd.node_lookup(graph, "002").collect()
    assert len(row) == 1 and row[0]["score"] is None  # NaN shown as null
    for bad in ["-1", "+1", " 1", "1\n", "1.0", "", "x", None, "99999999999999999999"]:
        assert nd.node_lookup(graph, bad).count() == 0
    assert nd.node_lookup(graph, "7").count() == 0


def test_quality_report(graph):
    report = {r["check"]: r["value"] for r in quality.quality_report(graph).collect()}
    assert report == {"duplicate_node_ids": 0, "repeated_node_rows": 0, "null_node_type": 1, "null_display_name": 1,
                      "dangling_source": 1, "dangling_target": 1, "self_loops": 1, "parallel_edges": 2,
                      "reciprocal_edges": 3}


def brute_force_reach(edges, node_ids, seed, depth, direction):
    steps = set()
    for _, s, t, _ in edges:
        if direction in ("out", "both") and t in node_ids:
            steps.add((s, t))
        if direction in ("in", "both") and s in node_ids:
            steps.add((t, s))
    dist, frontier = {seed: 0}, {seed}
    for hop in range(1, depth + 1):
        nxt = {y for (x, y) in steps if x in frontier} - set(dist)
        for y in nxt:
            dist[y] = hop
        frontier = nxt
    return {k: v for k, v in dist.items() if k != seed}


def test_top_k_per_group_matches_full_ranking(spark):
    rows = [(g, v) for g in range(3) for v in list(range(50)) + [7, 7]]
    df = spark.createDataFrame(rows, "g int, v int")
    got = df.transform(lambda d: skew.top_k_per_group(d, ["g"], [F.col("v").asc()], F.lit(10), buckets=4))
    got = sorted((r["g"], r["position"], r["v"]) for r in got.collect())
    want = []
    for g in range(3):
        vals = sorted(v for gg, v in rows if gg == g)[:10]
        want += [(g, i + 1, v) for i, v in enumerate(vals)]
    assert got == want


def test_nan_and_property_text(spark):
    df = spark.createDataFrame(
        [(1, "a", "t", 3.0, "2020-01-02 03:04:05.000007", ["A", "A", 'q"\n'], ("X", None)),
         (2, "b", "t", float("nan"), None, [], None),
         (3, "c", "t", 1e-7, "2020-01-02 03:04:05", None, ("Y", "1"))],
        "id long, display_name string, node_type string, risk_score double, first_seen string, "
        "aliases array<string>, registry struct<authority:string,number:string>",
    ).withColumn("first_seen", F.to_timestamp("first_seen"))
    props = {r["id"]: r["properties"] for r in nd.node_properties(df).collect()}
    assert props[1] == {"risk_score": "3.0", "first_seen": "2020-01-02 03:04:05.000007",
                        "aliases": '["A","A","q\\"\\u000a"]', "registry": '{"authority":"X","number":null}'}
    assert props[2] == {"risk_score": None, "first_seen": None, "aliases": "[]", "registry": None}
    assert props[3]["risk_score"] == "0.0000001"
    assert props[3]["first_seen"] == "2020-01-02 03:04:05"
    assert math.isnan(df.where("id = 2").first()["risk_score"])


def test_assert_servable(graph):
    report = quality.quality_report(graph)
    quality.assert_servable(report, {"duplicate_node_ids": 0})
    with pytest.raises(ValueError, match="dangling_source"):
        quality.assert_servable(report, {"dangling_source": 0, "self_loops": 5})
