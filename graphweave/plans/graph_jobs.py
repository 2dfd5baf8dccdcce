"""Jobs over the published graph: lookups, neighbourhoods and link counts.

Each job takes the session, the data folder and its parameters, and returns a
lazy DataFrame (jobs that write say so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.functions import ids as idf
from graphweave.functions import values as vals
from graphweave.graph import DIRECTIONS
from graphweave.operators import adjacency as adj
from graphweave.operators import nodes as nd
from graphweave.operators.skew import salted_join
from graphweave.plans.tables import load_graph, load_table
from graphweave.sources import graph_io


def open_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and check the graph, register `nodes` and `edges`, report row counts."""
    return graph_io.table_counts(load_graph(spark, data_dir, register=True))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the node and edge tables, repeats included."""
    return graph_io.table_counts(load_graph(spark, data_dir))


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, SQL-style type and nullability of every column of both tables."""
    return graph_io.describe_schema(spark, load_graph(spark, data_dir))


def node_lookup(spark: SparkSession, data_dir: str, node_ref: str | None = "20000000001") -> DataFrame:
    """The chosen node row for a typed id; no row for a malformed or unknown id."""
    return nd.node_lookup(load_graph(spark, data_dir), node_ref)


def node_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node id: the chosen row where ids repeat."""
    return nd.first_match(load_graph(spark, data_dir).nodes)


def node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows as id, type, name and a map of every other column as text."""
    return nd.node_properties(load_graph(spark, data_dir).nodes)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node row unchanged except NaN scores shown as null."""
    return vals.nan_to_null(load_graph(spark, data_dir).nodes)


def parse_node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node id each lookup request's typed reference stands for, or null."""
    req = load_table(spark, data_dir, "lookup_requests")
    return req.select("request_id", "node_ref", idf.parse_node_id("node_ref").alias("node_id"))


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen node row of every lookup request, misses kept with found = 0."""
    return nd.batch_lookup(load_graph(spark, data_dir), load_table(spark, data_dir, "lookup_requests"))


def incident_edges(spark: SparkSession, data_dir: str, seed: int = 30000000001, direction: str = "both") -> DataFrame:
    """Edges leaving, entering or touching one node, each once."""
    return adj.incident_edges(load_graph(spark, data_dir).edges, seed, direction)


def neighbors_out(spark: SparkSession, data_dir: str, seed: int = 30000000001) -> DataFrame:
    """One row per outgoing edge of a node and node row of its target."""
    return adj.neighbors(load_graph(spark, data_dir), "out", seed=seed)


def neighbors_in(spark: SparkSession, data_dir: str, seed: int = 40000000001) -> DataFrame:
    """One row per incoming edge of a node and node row of its source."""
    return adj.neighbors(load_graph(spark, data_dir), "in", seed=seed)


def neighbors_both(spark: SparkSession, data_dir: str, seed: int = 10000000001) -> DataFrame:
    """The outgoing and incoming neighbour rows of a node together (a self-loop twice)."""
    return adj.neighbors(load_graph(spark, data_dir), "both", seed=seed)


def neighbor_nodes(spark: SparkSession, data_dir: str, seed: int = 10000000001, direction: str = "both") -> DataFrame:
    """The distinct neighbour nodes of a node, as chosen rows."""
    return adj.neighbor_nodes(load_graph(spark, data_dir), seed, direction)


def neighbor_edges(spark: SparkSession, data_dir: str, seed: int = 10000000001, direction: str = "both") -> DataFrame:
    """The edges linking a node to its neighbours, in stored direction."""
    return adj.neighbor_edges(load_graph(spark, data_dir), seed, direction)


def node_neighbors(spark: SparkSession, data_dir: str, node_ref: str | None = "10000000001",
                   direction: str = "both") -> DataFrame:
    """A node's one-hop neighbourhood as 'node' and 'edge' rows."""
    return adj.node_neighborhood(load_graph(spark, data_dir), idf.parse_node_ref(node_ref), direction)


def _typed(spark: SparkSession, data_dir: str, seed: int, direction: str) -> DataFrame:
    counts = adj.typed_counts(load_graph(spark, data_dir), direction, seed=seed)
    return counts.select("node_type", F.col("cnt").cast("bigint").alias("cnt"))


def neighbor_count_out(spark: SparkSession, data_dir: str, seed: int = 30000000001) -> DataFrame:
    """Outgoing links of a node by the target's node type."""
    return _typed(spark, data_dir, seed, "out")


def neighbor_count_in(spark: SparkSession, data_dir: str, seed: int = 40000000001) -> DataFrame:
    """Incoming links of a node by the source's node type."""
    return _typed(spark, data_dir, seed, "in")


def neighbor_count_both(spark: SparkSession, data_dir: str, seed: int = 10000000001) -> DataFrame:
    """Links of a node in both directions by neighbour type (out plus in)."""
    return _typed(spark, data_dir, seed, "both")


def neighbor_count_summary(spark: SparkSession, data_dir: str, seed: int = 10000000001,
                           direction: str = "both") -> DataFrame:
    """One row: a node's total links and its type-to-count map, zero when none."""
    return adj.link_count_summary(load_graph(spark, data_dir), seed, direction)


def node_neighbor_count(spark: SparkSession, data_dir: str, node_ref: str | None = "40000000001",
                        direction: str = "both") -> DataFrame:
    """The link-count route: an unknown direction raises ValueError, a malformed
    id gives count 0 and an empty map."""
    adj.check_direction(direction)
    return adj.link_count_summary(load_graph(spark, data_dir), idf.parse_node_ref(node_ref), direction)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    req = load_table(spark, data_dir, "lookup_requests")
    return req.select("request_id", "node_ref", idf.parse_node_id("node_ref").alias("seed_id"), "direction")


def batch_neighbor_counts(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Typed counts for every lookup request; requests with an unknown direction
    are written to `rejected_dir` (a fresh run folder when not given)."""
    from graphweave.session import new_run_dir
    counts, rejected = adj.batch_link_counts(load_graph(spark, data_dir), _requests(spark, data_dir))
    rejected.select("request_id", "node_ref", "direction").write.parquet(
        rejected_dir or new_run_dir(spark, "rejected-lookup-requests"))
    return counts


def batch_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hop neighbour rows for every lookup request with a valid id and direction.

    Neighbour rows are built once per distinct (seed, orientation) and then
    fanned out to the requests that asked for them.
    """
    graph = load_graph(spark, data_dir)
    req = _requests(spark, data_dir).where(F.col("seed_id").isNotNull() & F.col("direction").isin(*DIRECTIONS))
    seeds = req.select("seed_id").distinct()
    rows = adj.neighbors(graph, "both", seeds=seeds, split_hubs=True).withColumnRenamed("direction", "dir")
    wanted = req.select("request_id", "seed_id", F.explode(adj.dir_expansion()).alias("asked"))
    out = salted_join(rows, wanted, "seed_id", adj.degree_hot_keys(graph.edges), spread=["edge_id"]).where("dir = asked")
    return out.select("request_id", "seed_id", F.col("dir").alias("direction"), "edge_id", "edge_type", "source_id",
                      "target_id", "neighbor_id", "neighbor_type", "neighbor_name")


def typed_degree_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links by neighbour type for every node id, zeros included."""
    return adj.typed_degree_all(load_graph(spark, data_dir))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with the node rows at both of its ends."""
    return adj.triplets(load_graph(spark, data_dir))


def request_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup request: the node found (chosen row) and its typed link counts
    in direction 'both', whatever direction the request names."""
    graph = load_graph(spark, data_dir)
    req = _requests(spark, data_dir).withColumn("direction", F.lit("both"))
    counts, _ = adj.batch_link_counts(graph, req)
    chosen = nd.first_match(graph.nodes, ["node_type", "display_name"]).select(F.col("id").alias("seed_id"), "node_type", "display_name",
                                                F.lit(True).alias("_hit"))
    out = counts.join(chosen, "seed_id", "left")
    found = F.when(F.col("_hit"), 1).otherwise(0)
    return out.select("request_id", F.col("seed_id").alias("node_id"), found.cast("int").alias("found"),
                      "node_type", "display_name", "count", "details")
