"""Structural checks and profiles of a graph.

Counts over edges are pre-aggregated by node id or by (source, target) pair
before any join, so a hub becomes one row per task before it meets the node
table and no join key carries a hub's full edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators.nodes import first_match
from graphweave.operators.skew import salted_join
from graphweave.operators.adjacency import degree_hot_keys, edge_ends, oriented_pairs


def _ends_missing(edges: DataFrame, ids: DataFrame, end: str) -> DataFrame:
    """Distinct `end` ids of edges with no node row, with their edge counts (`n`)."""
    per_id = edges.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return per_id.join(ids, "id", "left_anti")


def quality_report(graph: Graph) -> DataFrame:
    """(check, value) for nine structural checks, zeros included:
    duplicate_node_ids, repeated_node_rows, null_node_type, null_display_name,
    dangling_source, dangling_target, self_loops, parallel_edges, reciprocal_edges.

    Each check is one global aggregate producing one row; the rows are unioned.
    """
    nodes, edges = graph.nodes, graph.edges
    ids = graph.node_ids()

    def one(df: DataFrame, check: str, value: F.Column) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")).select(
            F.lit(check).alias("check"), "value")

    per_id = nodes.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    copies = nodes.groupBy(*[F.col(f"`{c}`") for c in nodes.columns]).agg(F.count(F.lit(1)).alias("n"))
    pairs = edges.groupBy("source_id", "target_id").agg(F.count(F.lit(1)).alias("n"))
    rev = pairs.select(F.col("target_id").alias("source_id"), F.col("source_id").alias("target_id"))
    recip = pairs.where(F.col("source_id") != F.col("target_id")).join(rev, ["source_id", "target_id"], "left_semi")
    parts = [
        one(per_id, "duplicate_node_ids", F.count(F.when(F.col("n") > 1, 1))),
        one(copies, "repeated_node_rows", F.sum(F.col("n") - 1)),
        one(nodes, "null_node_type", F.count(F.when(F.col("node_type").isNull(), 1))),
        one(nodes, "null_display_name", F.count(F.when(F.col("display_name").isNull(), 1))),
        one(_ends_missing(edges, ids, "source_id"), "dangling_source", F.sum("n")),
        one(_ends_missing(edges, ids, "target_id"), "dangling_target", F.sum("n")),
        one(edges, "self_loops", F.count(F.when(F.col("source_id") == F.col("target_id"), 1))),
        one(pairs, "parallel_edges", F.sum(F.when(F.col("n") > 1, F.col("n")))),
        one(recip, "reciprocal_edges", F.sum("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_servable(report: DataFrame, limits: dict[str, int]) -> None:
    """Raise ValueError when a check exceeds its limit, e.g. {'dangling_source': 0}."""
    values = {r["check"]: r["value"] for r in report.collect()}
    bad = {k: v for k, v in values.items() if k in limits and v > limits[k]}
    if bad:
        raise ValueError(f"graph fails checks: {bad}")


def duplicate_node_ids(nodes: DataFrame) -> DataFrame:
    """(id, rows, versions) for ids on two or more node rows; versions counts distinct rows."""
    per_id = nodes.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    versions = (nodes.join(per_id.select("id"), "id", "left_semi").distinct()
                .groupBy("id").agg(F.count(F.lit(1)).alias("versions")))
    return per_id.join(versions, "id").select("id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))


def dangling_edges(graph: Graph) -> DataFrame:
    """Edges with an end that names no node: (id, source_id, target_id, edge_type, missing_end)."""
    ids = graph.node_ids()
    miss_s = _ends_missing(graph.edges, ids, "source_id").select(F.col("id").alias("source_id"),
                                                                 F.lit(True).alias("_ms"))
    miss_t = _ends_missing(graph.edges, ids, "target_id").select(F.col("id").alias("target_id"),
                                                                 F.lit(True).alias("_mt"))
    e = (graph.edges.select("id", "source_id", "target_id", "edge_type")
         .join(miss_s, "source_id", "left").join(miss_t, "target_id", "left")
         .where(F.col("_ms") | F.col("_mt")))
    end = (F.when(F.col("_ms") & F.col("_mt"), "both").when(F.col("_ms"), "source").otherwise("target"))
    return e.select("id", "source_id", "target_id", "edge_type", end.alias("missing_end"))


def node_type_counts(nodes: DataFrame) -> DataFrame:
    """(node_type, node_rows, ids) with null types as their own group."""
    return nodes.groupBy("node_type").agg(F.count(F.lit(1)).cast("bigint").alias("node_rows"),
                                          F.countDistinct("id").cast("bigint").alias("ids"))


def edge_type_matrix(graph: Graph, split_hubs: bool = True) -> DataFrame:
    """(source_type, edge_type, target_type, edges): edges paired with every node row
    of both ends (dangling edges dropped), null types grouped together.

    The source side is joined first with hub splitting, then pre-aggregated by
    (source_type, edge_type, target_id), so the target join sees each target id
    at most a handful of times per task.
    """
    types = graph.nodes.select("id", "node_type")
    hot = degree_hot_keys(graph.edges) if split_hubs else None
    e = graph.edges.select("id", "source_id", "target_id", "edge_type")
    src = types.select(F.col("id").alias("source_id"), F.col("node_type").alias("source_type"))
    with_src = salted_join(e, src, "source_id", hot, spread=["id"])
    partial = with_src.groupBy("source_type", "edge_type", "target_id").agg(F.count(F.lit(1)).alias("n"))
    tgt = types.select(F.col("id").alias("target_id"), F.col("node_type").alias("target_type"))
    return (partial.join(tgt, "target_id").groupBy("source_type", "edge_type", "target_type")
            .agg(F.sum("n").cast("bigint").alias("edges")))


def top_degree_nodes(graph: Graph, k: int = 100) -> DataFrame:
    """The k node ids with the most incident edges (a self-loop counts 2), ranked
    by degree descending then id; name and type from the chosen row.

    Degrees are a partial-then-final count per id; the top k are taken with a
    bounded take-ordered step, and only those k rows are numbered.
    """
    degree = edge_ends(graph.edges, "id").groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    chosen = first_match(graph.nodes, ["node_type", "display_name"])
    ranked = degree.join(chosen, "id").orderBy(F.desc("degree"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "id", "node_type", "display_name",
                         F.col("degree").cast("bigint").alias("degree"))


def neighbor_node_counts(graph: Graph, split_hubs: bool = True) -> DataFrame:
    """(node_id, approx_neighbors) for every distinct node id: distinct neighbour
    ids in either direction among ids with node rows (a self-loop counts the
    node itself), 0 when none.

    The count is exact, so it meets any error bound. It is planned to be as
    cheap as a sketch: (node, neighbour) pairs are de-duplicated with a shuffle
    keyed by the pair, which spreads a hub's neighbours over all tasks, and the
    final count per node is a partial-then-final aggregate. Hub neighbours are
    split in the join that checks for node rows.
    """
    e = graph.edges
    pairs = oriented_pairs(e).select(F.col("seed_id").alias("node_id"), "neighbor_id").distinct()
    hot = degree_hot_keys(e) if split_hubs else None
    ids = graph.node_ids()
    known = salted_join(pairs, ids.select(F.col("id").alias("neighbor_id")), "neighbor_id", hot,
                        spread=["node_id"])
    counts = known.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"))
    out = ids.select(F.col("id").alias("node_id")).join(counts, "node_id", "left")
    return out.select("node_id", F.coalesce("n", F.lit(0)).cast("double").alias("approx_neighbors"))
