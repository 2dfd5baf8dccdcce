"""Multi-hop neighbourhoods, shortest connections and likeness groups against plain searches over small graphs."""

import random

import pytest

from graphweave.graph import Graph
from graphweave.operators import ingest

# A random graph whose node 1 is a hub; ids 31 to 33 have no node row, node 2 has two.
random.seed(5)
ENDS = [(random.randint(1, 33), random.choice([1, random.randint(1, 33)])) for _ in range(45)] + [(7, 7), (40, 41), (41, 40)]
EDGES = [(i, a, b, random.choice(["similar", "officer_of"])) for i, (a, b) in enumerate(ENDS)]
IDS = {*range(1, 31), 40, 41}


@pytest.fixture(scope="module")
def graph(spark):
    nodes = spark.createDataFrame([(i, f"n{i}", "entity") for i in [*sorted(IDS), 2]], "id bigint, display_name string, node_type string")
    return Graph(nodes, spark.createDataFrame(EDGES, "id bigint, source_id bigint, target_id bigint, edge_type string"))


def moves(direction):
    """(from, to, edge id) of all steps that a search may take."""
    out = [(a, b, i) for i, a, b, _ in EDGES if direction != "in"] + [(b, a, i) for i, a, b, _ in EDGES if direction != "out"]
    return [m for m in out if m[1] in IDS]


def hops(seed, direction, depth=99):
    found = {seed: 0}
    for hop in range(1, depth + 1):
        found |= {b: hop for a, b, _ in moves(direction) if found.get(a) == hop - 1 and b not in found}
    return found


def test_published_release_sets_rejects_aside(spark, tmp_path):
    records = "node_id bigint, name string, loaded_at timestamp_ntz"
    sources = {"entity": spark.createDataFrame([(1, "old", None), (None, "lost", None), (2, "b", None)], records),
               "officer": spark.createDataFrame([(3, "c", None), (1, "same id", None)], records)}
    sources = {k: s.selectExpr("node_id", "name", "if(name = 'same id', timestamp'2026-01-02', timestamp'2026-01-01') loaded_at")
               for k, s in sources.items()}
    links = spark.createDataFrame(
        [(1, 2, "x", "l", 1), (1, 2, "x", "l", 2), (1, 2, "x", "other", 1), (3, 3, "x", None, 1), (1, 9, "x", None, 1),
         (9, 1, "x", None, 1), (1, 2, None, None, 1)],
        "node_id_start bigint, node_id_end bigint, rel_type string, link string, day int").selectExpr(
        "node_id_start", "node_id_end", "rel_type", "link",
        *[f"cast(null as string) {c}" for c in ingest.RELATIONSHIP_ORDER[4:-1]], "timestamp_seconds(day) loaded_at")
    out = str(tmp_path / "published")
    got = ingest.publish_release(sources, links, out).select("id", "node_type", "display_name", "edges_out", "edges_in")
    assert sorted(map(tuple, got.collect())) == [
        (1, "officer", "same id", 2, 0), (2, "entity", "b", 0, 2), (3, "officer", "c", 1, 1)]
    edges = spark.read.parquet(f"{out}/edges").collect()
    assert len(edges) == len({e["id"] for e in edges}) == 3
    assert [r["name"] for r in spark.read.parquet(f"{out}/rejected_records").collect()] == ["lost"]
    reasons = spark.read.parquet(f"{out}/rejected_relationships").collect()
    assert sorted(r["reason"] for r in reasons) == ["no type", "unknown end", "unknown start"]
