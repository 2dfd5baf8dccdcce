"""Importance, density, loops, overlaps and misspelt names against plain searches over small graphs made up for the tests."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators import  loops, misspellings, overlaps, skew

NODE = "id bigint, display_name string, node_type string"
EDGE = "id bigint, source_id bigint, target_id bigint, edge_type string, start_date string, end_date string"


def make_graph(spark, nodes, edges):
    """A graph of (id, name, type) nodes and (source, target, start, end) officer links, in several partitions."""
    rows = [(i, a, b, "officer_of", *(dates or [None, None])) for i, (a, b, *dates) in enumerate(edges)]
    return Graph(spark.createDataFrame(nodes, NODE).repartition(3), spark.createDataFrame(rows, EDGE).repartition(3))


@pytest.fixture(scope="module")
def ends():
    """Random links with a hub (1), parallel edges, self-loops, a ring of ids 30 to 36 and ids without a node row (41 on)."""
    rng = random.Random(11)
    ends = [(rng.randint(1, 25), rng.choice([1, rng.randint(1, 43)])) for _ in range(70)]
    return ends + ends[:5] + [(7, 7), (38, 38), (39, 40)] + [(i, 30 + (i - 29) % 7) for i in range(30, 37)]


@pytest.fixture(scope="module")
def graph(spark, ends):
    return make_graph(spark, [(i, f"n{i}", "entity") for i in [*range(1, 41), 2, 2]], ends)


@pytest.fixture(scope="module")
def nothing(spark):
    return make_graph(spark, [], [])


def linked(ends):
    near = {i: set() for i in range(1, 41)}
    for a, b in ends:
        if a != b and a in near and b in near:
            near[a].add(b)
            near[b].add(a)
    return near


def as_dict(rows):
    return {r[0]: r[1] if len(r) == 2 else tuple(r[1:]) for r in rows.collect()}


def test_repeated_joins_move_only_the_other_side(spark):
    links = skew.placed(spark.range(1000).select((F.col("id") % 50).alias("a"), F.col("id").alias("b")), "a")
    few = spark.range(10).withColumnRenamed("id", "a").hint("merge")
    joined = links.join(few, "a")
    assert joined.count() == 200
    moved, kept, _ = joined._jdf.queryExecution().executedPlan().toString().partition("InMemoryTableScan")
    assert kept and "SortMergeJoin" in moved and "Exchange" not in moved
    links.unpersist()


@pytest.mark.parametrize("turned", [False, True])
def test_closed_loops(graph, ends, turned):
    reach = {i: {i} for i in range(1, 41)}
    for _ in range(40):
        for a, b in ends:
            if a <= 40 and b <= 40:
                reach[a] |= reach[b]
    groups = {i: [j for j in reach[i] if i in reach[j]] for i in reach}
    if turned:
        edges = graph.edges.selectExpr("id", "target_id AS source_id", "source_id AS target_id", "edge_type")
        graph = Graph(graph.nodes, edges)
    assert as_dict(loops.closed_loops(graph)) == {i: (min(g), len(g)) for i, g in groups.items()}


def within(near, start, depth):
    """Number of other ids at most `depth` steps from `start`."""
    seen = front = {start}
    for _ in range(depth):
        front = set().union(*(near[i] for i in front)) - seen
        seen = seen | front
    return len(seen) - 1


@pytest.mark.parametrize("busy,k", [(0, 10), (3, 10), (3, 60), (8, 1000), (200, 10)])
def test_shared_officer_pairs(spark, monkeypatch, busy, k):
    """However many officers count as busy, the best pairs are those of comparing all entities."""
    monkeypatch.setattr(overlaps, "BUSY_OFFICER", busy)
    rng = random.Random(busy + k)
    serves = {(100 + rng.randint(1, 12), rng.randint(1, 30)) for _ in range(90)} | {(100 + o, e) for o in (1, 2) for e in range(3, 24)}
    nodes = [(i, None, "entity") for i in range(1, 31)] + [(i, None, "officer") for i in range(100, 113)]
    officers = {e: {o for o, x in serves if x == e} for e in range(1, 31)}
    shared = [(-len(officers[a] & officers[b]), a, b) for a, b in itertools.combinations(officers, 2) if officers[a] & officers[b]]
    want = [(i, a, b, -n) for i, (n, a, b) in enumerate(sorted(shared)[:k], 1)]
    got = overlaps.shared_officer_pairs(make_graph(spark, nodes, [*serves, *list(serves)[:9]]), k)
    assert sorted(map(tuple, got.collect())) == want


def test_fellow_officers(spark):
    rng = random.Random(6)
    months = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
    odd = [None, "", "unknown", "2001/02/03", "31-FEB-2001", "00-JAN-1900", "1-JAN-2001", "05-xyz-2001"]
    terms, edges = {}, []
    for _ in range(260):
        officer, entity = rng.randint(100, 125), rng.randint(1, 4)
        first, last = (date(2001, rng.randint(1, 12), rng.randint(1, 28)) for _ in range(2))
        texts = [f" {d.day:02}-{months[d.month - 1]}-{d.year}" for d in (first, last)]
        if rng.random() < 0.3:
            texts[1], last = rng.choice(odd), date.max
        if rng.random() < 0.1:
            texts[0] = rng.choice(odd)
        elif first <= last:
            terms.setdefault((entity, officer), []).append((first, last))
        edges.append((officer, entity, texts[0], texts[1] and texts[1].lower()))
    nodes = [(i, None, "entity") for i in range(1, 5)] + [(i, None, "officer") for i in [*range(100, 126), 100]]
    want = {(e, o): sum(any(a <= d and c <= b for a, b in spans for c, d in others) for (f, p), others in terms.items() if f == e and p != o)
            for (e, o), spans in terms.items()}
    got = overlaps.fellow_officers(make_graph(spark, nodes, edges)).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_misspelt_names(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    names = ["".join(rng.choices("abé ", k=rng.randint(1, 9))) for _ in range(150)] + [
        "ΟΔΟΣ", "οδος", "οδοσ", "Calder  Holdings", "CALDER\tHOLDINGS ", "Caldr Holdigs", "Claeds Holding", "50%_\\", None, "", " \n"]
    nodes = [(i % 140, name, "entity") for i, name in enumerate(names)] + [(999, "οδος", None)]
    watched = [(i, 1, x) for i, x in enumerate(names[::9] + ["calder holdings", "ΟΔΟΣ", "50%_", "a", " ", None])]

    def plain(name):
        return " ".join((name or "").split()).lower().replace("ς", "σ")

    holders = {name: {i for i, x, _ in nodes if x == name} for name in names if plain(name)}
    want = {(i, n, name, edits(plain(x), plain(name)), len(ids), min(ids)) for i, n, x in watched if plain(x)
            for name, ids in holders.items() if edits(plain(x), plain(name)) <= 2}
    got = misspellings.misspelt_name_hits(
        make_graph(spark, nodes, []), spark.createDataFrame(watched, "request_id long, criterion_no int, value string")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
