"""One-hop neighbourhoods and typed link counts.

Everything goes through one oriented view of the edges, `adjacency`: an edge
leaving the seed gives an 'out' row whose neighbour is its target, an edge
entering the seed gives an 'in' row whose neighbour is its source, and 'both'
is the bag union of the two. A self-loop therefore gives two rows under 'both',
and each edge keeps its stored source and target.

Adjacency rows are paired with node rows of the neighbour id: a neighbour
without node rows drops the row, and a neighbour id on k node rows gives k
pairs. The seed itself need not be a node. Counts count pairs (links), not
distinct neighbours, and leave out neighbours whose node_type is null.

A single seed is a literal filter that reaches the Parquet scan of both edge
orientations; many seeds are a semi-join, and all nodes need no filter. Joins
of adjacency rows to node rows split hub neighbours (see `skew.salted_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.values import nan_to_null
from graphweave.graph import DIRECTIONS, Graph
from graphweave.operators.nodes import first_match, node_properties, rows_with_ids
from graphweave.operators.skew import hot_keys, salted_join
from graphweave.session import stored

def check_direction(direction: str) -> None:
    """Raise ValueError unless the direction is exactly 'out', 'in' or 'both'."""
    if direction not in DIRECTIONS:
        raise ValueError(f"Invalid direction: {direction!r}; expected one of {', '.join(DIRECTIONS)}")


def adjacency(edges: DataFrame, direction: str, seed: int | None = None,
              seeds: DataFrame | None = None) -> DataFrame:
    """Oriented edge rows (seed_id, dir, edge_id, edge_type, source_id, target_id, neighbor_id).

    `direction` is 'out', 'in' or 'both' (case-sensitive). Restrict to one
    `seed` id, or to the ids in column `seed_id` of `seeds`, or neither.
    """
    check_direction(direction)
    parts = []
    if direction in ("out", "both"):
        e = edges if seed is None else edges.where(F.col("source_id") == F.lit(seed))
        parts.append(e.select(F.col("source_id").alias("seed_id"), F.lit("out").alias("dir"),
                              F.col("id").alias("edge_id"), "edge_type", "source_id", "target_id",
                              F.col("target_id").alias("neighbor_id")))
    if direction in ("in", "both"):
        e = edges if seed is None else edges.where(F.col("target_id") == F.lit(seed))
        parts.append(e.select(F.col("target_id").alias("seed_id"), F.lit("in").alias("dir"),
                              F.col("id").alias("edge_id"), "edge_type", "source_id", "target_id",
                              F.col("source_id").alias("neighbor_id")))
    adj = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if seeds is not None:
        adj = adj.join(seeds.select("seed_id").distinct(), "seed_id", "left_semi")
    return adj


def oriented_pairs(edges: DataFrame, with_dir: bool = False) -> DataFrame:
    """(seed_id, neighbor_id[, dir]) for both orientations of every edge, from a
    single scan of the two end columns (each edge yields an 'out' and an 'in' row)."""
    def side(seed: str, nb: str, d: str) -> F.Column:
        fields = [F.col(seed).alias("seed_id"), F.col(nb).alias("neighbor_id")]
        return F.struct(*fields, F.lit(d).alias("dir")) if with_dir else F.struct(*fields)
    both = F.explode(F.array(side("source_id", "target_id", "out"), side("target_id", "source_id", "in")))
    return edges.select(both.alias("_o")).select("_o.*")


def edge_ends(edges: DataFrame, name: str = "k") -> DataFrame:
    """Both end ids of every edge as one column, from a single scan."""
    return edges.select(F.explode(F.array("source_id", "target_id")).alias(name))


def degree_hot_keys(edges: DataFrame) -> DataFrame:
    """Node ids that are an end of so many edges that joins on them must be split."""
    return hot_keys(edge_ends(edges))


def neighbors(graph: Graph, direction: str, seed: int | None = None, seeds: DataFrame | None = None,
              split_hubs: bool = False) -> DataFrame:
    """Flat neighbour rows: one per (adjacency row, node row of the neighbour).

    Columns: seed_id, direction, edge_id, edge_type, source_id, target_id
    (stored, never swapped), neighbor_id, neighbor_type, neighbor_name. An
    unknown direction gives no rows.
    """
    if direction not in DIRECTIONS:
        return _empty_neighbors(graph)
    adj = adjacency(graph.edges, direction, seed, seeds).withColumnRenamed("dir", "direction")
    nb = graph.nodes.select(F.col("id").alias("neighbor_id"), F.col("node_type").alias("neighbor_type"),
                            F.col("display_name").alias("neighbor_name"))
    hot = degree_hot_keys(graph.edges) if split_hubs else None
    out = salted_join(adj, nb, "neighbor_id", hot, spread=["edge_id", "direction"])
    return out.select("seed_id", "direction", "edge_id", "edge_type", "source_id", "target_id",
                      "neighbor_id", "neighbor_type", "neighbor_name")


def _empty_neighbors(graph: Graph) -> DataFrame:
    e = graph.edges.limit(0)
    return e.select(F.col("source_id").alias("seed_id"), F.lit("out").alias("direction"),
                    F.col("id").alias("edge_id"), "edge_type", "source_id", "target_id",
                    F.col("target_id").alias("neighbor_id"), F.lit(None).cast("string").alias("neighbor_type"),
                    F.lit(None).cast("string").alias("neighbor_name"))


def neighbor_edges(graph: Graph, seed: int, direction: str = "both") -> DataFrame:
    """The linking edges in stored direction, one per adjacency row and node row
    of the neighbour: (seed_id, dir, id, type, source, target)."""
    adj = adjacency(graph.edges, direction, seed)
    paired = adj.join(graph.nodes.select(F.col("id").alias("neighbor_id")), "neighbor_id")
    return paired.select("seed_id", "dir", F.col("edge_id").alias("id"), F.col("edge_type").alias("type"),
                         F.col("source_id").alias("source"), F.col("target_id").alias("target"))


def neighbor_nodes(graph: Graph, seed: int, direction: str = "both") -> DataFrame:
    """Distinct neighbour nodes (the seed too when it has a self-loop): seed_id
    plus the chosen node row of each neighbour id, NaN as null."""
    nb_ids = stored(adjacency(graph.edges, direction, seed).select("seed_id", F.col("neighbor_id").alias("id")).distinct(), "neighbor-ids")
    chosen = nan_to_null(first_match(rows_with_ids(graph.nodes, nb_ids)))
    return nb_ids.join(chosen, "id").select("seed_id", *graph.nodes.columns)


def node_neighborhood(graph: Graph, seed: int | None, direction: str) -> DataFrame:
    """The one-hop subgraph as rows of two kinds.

    kind 'node': once per distinct neighbour id, with the chosen row's id,
    node_type, display_name and properties map. kind 'edge': once per paired
    adjacency row, with the edge's id, type, source and target. Links among the
    neighbours are not included. A missing seed or an unknown direction gives
    no rows.
    """
    if seed is None or direction not in DIRECTIONS:
        return _empty_neighborhood(graph)
    nb_ids = stored(adjacency(graph.edges, direction, seed).select(F.col("neighbor_id").alias("id")).distinct(), "neighbor-ids")
    near = rows_with_ids(graph.nodes, nb_ids)
    node_rows = node_properties(first_match(near)).select(
        F.lit(seed).cast("bigint").alias("seed_id"), F.lit("node").alias("kind"), "id", "node_type", "display_name",
        "properties", F.lit(None).cast("string").alias("type"), F.lit(None).cast("bigint").alias("source"),
        F.lit(None).cast("bigint").alias("target"))
    edges = neighbor_edges(Graph(near, graph.edges), seed, direction)
    edge_rows = edges.select(
        "seed_id", F.lit("edge").alias("kind"), "id", F.lit(None).cast("string").alias("node_type"),
        F.lit(None).cast("string").alias("display_name"),
        F.lit(None).cast("map<string,string>").alias("properties"), "type", "source", "target")
    return node_rows.unionByName(edge_rows)


def _empty_neighborhood(graph: Graph) -> DataFrame:
    base = graph.edges.limit(0)
    return base.select(F.col("source_id").alias("seed_id"), F.lit("node").alias("kind"), "id",
                       F.lit(None).cast("string").alias("node_type"), F.lit(None).cast("string").alias("display_name"),
                       F.lit(None).cast("map<string,string>").alias("properties"),
                       F.col("edge_type").alias("type"), F.col("source_id").alias("source"),
                       F.col("target_id").alias("target"))


def type_multiplicity(nodes: DataFrame) -> DataFrame:
    """(neighbor_id, node_type, k): how many node rows of each non-null type an id has."""
    return (nodes.where(F.col("node_type").isNotNull())
            .groupBy(F.col("id").alias("neighbor_id"), "node_type").agg(F.count(F.lit(1)).alias("k")))


def typed_counts(graph: Graph, direction: str, seed: int | None = None, seeds: DataFrame | None = None,
                 by_dir: bool = False, split_hubs: bool = False) -> DataFrame:
    """Links per (seed_id, node_type) as `cnt` (plus `dir` when by_dir).

    Each adjacency row counts once per node row of its neighbour with a
    non-null type; neighbours without node rows count nothing. The final
    aggregation is partial-then-final, so a hub seed is pre-aggregated in
    every task before the shuffle.
    """
    keys = ["seed_id", "dir"] if by_dir else ["seed_id"]
    if seed is None and direction == "both":
        # Every edge in both orientations: one scan of the two end columns.
        adj = oriented_pairs(graph.edges, with_dir=by_dir)
        if seeds is not None:
            adj = adj.join(seeds.select("seed_id").distinct(), "seed_id", "left_semi")
    else:
        adj = adjacency(graph.edges, direction, seed, seeds)
    hot = degree_hot_keys(graph.edges) if split_hubs else None
    # A hub neighbour's rows come from many seeds, so the seed id spreads them;
    # only the two end columns of the edges are read.
    paired = salted_join(adj.select(*keys, "neighbor_id"), type_multiplicity(graph.nodes),
                         "neighbor_id", hot, spread=["seed_id"])
    return paired.groupBy(*keys, "node_type").agg(F.sum("k").alias("cnt"))


def count_summary(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Fold (keys..., node_type, cnt) into (keys..., count, details map).

    Each group holds at most one entry per node type, so collecting the map
    entries is bounded by the number of types, not by the number of links.
    """
    agg = [F.sum("cnt").cast("bigint").alias("count"),
           F.map_from_entries(F.collect_list(F.struct("node_type", F.col("cnt").cast("bigint")))).alias("details")]
    return counts.groupBy(*keys).agg(*agg) if keys else counts.agg(*agg)


def empty_details() -> F.Column:
    """An empty type-to-count map, typed map<string,bigint>."""
    return F.create_map().cast("map<string,bigint>")


def link_count_summary(graph: Graph, seed: int | None, direction: str) -> DataFrame:
    """Exactly one row (count, details) for one seed; no links give 0 and an empty map.

    A missing seed (None) gives the zero row; an unknown direction raises ValueError.
    """
    check_direction(direction)
    if seed is None:
        counts = type_multiplicity(graph.nodes).limit(0).select("node_type", F.col("k").alias("cnt"))
    else:
        counts = typed_counts(graph, direction, seed=seed)
    s = count_summary(counts, [])
    return s.select(F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                    F.coalesce(F.when(F.size("details") > 0, F.col("details")), empty_details()).alias("details"))


def typed_degree_all(graph: Graph, split_hubs: bool = True) -> DataFrame:
    """(node_id, count, details) for every distinct node id, direction 'both';
    nodes without counted links get 0 and an empty map."""
    summary = count_summary(typed_counts(graph, "both", split_hubs=split_hubs), ["seed_id"])
    ids = graph.node_ids().select(F.col("id").alias("seed_id"))
    out = ids.join(summary, "seed_id", "left")
    return out.select(F.col("seed_id").alias("node_id"), F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                      F.coalesce("details", empty_details()).alias("details"))


def dir_expansion(direction_col: str = "direction") -> F.Column:
    """Adjacency orientations a request direction covers: both -> [out, in]."""
    d = F.col(direction_col)
    return F.when(d == "both", F.array(F.lit("out"), F.lit("in"))).otherwise(F.array(d))


def batch_link_counts(graph: Graph, requests: DataFrame, split_hubs: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed link counts for every request (request_id, seed_id, direction).

    Returns (counts, rejected). Requests whose direction is not exactly 'out',
    'in' or 'both' go to `rejected` unchanged. The others get one row
    (request_id, seed_id, direction, count, details); a null seed gives 0 and an
    empty map. Counts are computed once per distinct seed and orientation, then
    joined to the requests, so a hub asked about by many requests is counted once.
    """
    valid = F.col("direction").isin(*DIRECTIONS) & F.col("direction").isNotNull()
    ok = requests.where(valid)
    rejected = requests.where(~valid | F.col("direction").isNull())
    seeds = ok.where(F.col("seed_id").isNotNull()).select("seed_id").distinct()
    per_dir = typed_counts(graph, "both", seeds=seeds, by_dir=True, split_hubs=split_hubs)
    wanted = ok.select("request_id", "seed_id", F.explode(dir_expansion()).alias("dir"))
    matched = wanted.join(per_dir, ["seed_id", "dir"])
    summary = count_summary(matched.groupBy("request_id", "node_type").agg(F.sum("cnt").alias("cnt")), ["request_id"])
    out = ok.join(summary, "request_id", "left")
    return (out.select("request_id", "seed_id", "direction",
                       F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                       F.coalesce("details", empty_details()).alias("details")),
            rejected)


def incident_edges(edges: DataFrame, seed: int, direction: str = "both") -> DataFrame:
    """Edges leaving ('out'), entering ('in') or touching ('both') a node, each
    once, whether or not their ends are nodes. Other directions give no rows."""
    if direction == "out":
        return edges.where(F.col("source_id") == F.lit(seed))
    if direction == "in":
        return edges.where(F.col("target_id") == F.lit(seed))
    if direction == "both":
        return edges.where((F.col("source_id") == F.lit(seed)) | (F.col("target_id") == F.lit(seed)))
    return edges.limit(0)


def triplets(graph: Graph, split_hubs: bool = True) -> DataFrame:
    """Each edge with a node row at both ends: one row per (edge, source row, target row)."""
    hot = degree_hot_keys(graph.edges) if split_hubs else None
    src = graph.nodes.select(F.col("id").alias("source_id"), F.col("node_type").alias("source_type"),
                             F.col("display_name").alias("source_name"))
    tgt = graph.nodes.select(F.col("id").alias("target_id"), F.col("node_type").alias("target_type"),
                             F.col("display_name").alias("target_name"))
    e = graph.edges.select(F.col("id").alias("edge_id"), "edge_type", "source_id", "target_id")
    hot_s = hot.select(F.col("key")) if hot is not None else None
    with_src = salted_join(e, src, "source_id", hot_s, spread=["edge_id"])
    both = salted_join(with_src, tgt, "target_id", hot_s, spread=["edge_id", "source_type", "source_name"])
    return both.select("edge_id", "edge_type", "source_id", "source_type", "source_name",
                       "target_id", "target_type", "target_name")
