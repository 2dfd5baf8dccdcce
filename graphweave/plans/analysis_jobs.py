"""Graph profiling, investigative and multi-hop jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.functions.ids import parse_node_id, parse_node_ref
from graphweave.graph import DIRECTIONS
from graphweave.operators import analytics, density, importance, loops, misspellings, overlaps, quality, reach, traversal
from graphweave.plans.tables import load_graph, load_table


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine structural defect counts of the graph, to check it before serving."""
    return quality.quality_report(load_graph(spark, data_dir))


def duplicate_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one node row, with row and distinct-version counts."""
    return quality.duplicate_node_ids(load_graph(spark, data_dir).nodes)


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with an end that names no node, and which end is missing."""
    return quality.dangling_edges(load_graph(spark, data_dir))


def node_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows and distinct ids per node type (null types grouped)."""
    return quality.node_type_counts(load_graph(spark, data_dir).nodes)


def edge_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge counts per (source node type, edge type, target node type)."""
    return quality.edge_type_matrix(load_graph(spark, data_dir))


def top_degree_nodes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k node ids with the most incident edges, ranked, with name and type."""
    return quality.top_degree_nodes(load_graph(spark, data_dir), k)


def approx_neighbor_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbour ids (with node rows) of every node, either direction."""
    return quality.neighbor_node_counts(load_graph(spark, data_dir))


def officer_directorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per officer: entities served, their distinct jurisdictions and link count."""
    return analytics.officer_directorships(load_graph(spark, data_dir))


def shared_address_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses registered to two or more distinct entities."""
    return analytics.shared_address_entities(load_graph(spark, data_dir))


def co_directed_entities(spark: SparkSession, data_dir: str, entity_id: int = 10000000001) -> DataFrame:
    """Entities sharing at least one officer with the given entity, with the number shared."""
    return analytics.co_directed_entities(load_graph(spark, data_dir), entity_id)


def intermediary_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client entities per intermediary, by the entity's jurisdiction."""
    return analytics.intermediary_client_counts(load_graph(spark, data_dir))


def watchlist_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every display_name criterion of the stored searches as a watch list."""
    crit = load_table(spark, data_dir, "search_criteria").where(F.col("column_name") == "display_name")
    return analytics.screen_names(load_graph(spark, data_dir), crit)


def neighbors_k_hop(spark: SparkSession, data_dir: str, seed: int = 20000000001, depth: int = 3,
                    direction: str = "both") -> DataFrame:
    """Node ids within `depth` steps of a seed, each with its least number of steps."""
    return traversal.k_hop(load_graph(spark, data_dir), seed, depth, direction)


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, seed_id, direction) of the lookup requests with a usable node id and direction."""
    return (load_table(spark, data_dir, "lookup_requests")
            .select("request_id", parse_node_id("node_ref").alias("seed_id"), "direction")
            .where(F.col("seed_id").isNotNull() & F.col("direction").isin(*DIRECTIONS)))


def batch_k_hop(spark: SparkSession, data_dir: str, depth: int = 2) -> DataFrame:
    """For every valid lookup request, the node ids within `depth` steps, each with its least number of steps."""
    requests = _valid_requests(spark, data_dir)
    reached = traversal.batch_k_hop(load_graph(spark, data_dir), requests, depth)
    return requests.join(reached, ["seed_id", "direction"]).select("request_id", "id", "hop")


def k_hop_neighborhood(spark: SparkSession, data_dir: str, node_ref: str = "20000000001", depth: int = 2,
                       direction: str = "both") -> DataFrame:
    """All nodes within `depth` steps of one node and the edges that lead to them; nothing for an unusable request."""
    seed, graph = parse_node_ref(node_ref), load_graph(spark, data_dir)
    if seed is None or direction not in DIRECTIONS:
        return traversal.k_hop_neighborhood(graph, 0, depth).limit(0)
    return traversal.k_hop_neighborhood(graph, seed, depth, direction)


def shortest_connections(spark: SparkSession, data_dir: str, from_id: int = 20000000011,
                         to_id: int = 20000000012) -> DataFrame:
    """Every edge on any shortest path between two nodes, to show how they are connected."""
    return traversal.shortest_connections(load_graph(spark, data_dir), from_id, to_id)


def same_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes grouped by the likeness edges that connect them, so that one party's records can be treated as one."""
    return analytics.same_party_groups(load_graph(spark, data_dir))


def officers_at_entity_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers registered at the same address as an entity they serve."""
    return analytics.officers_at_entity_address(load_graph(spark, data_dir))


def country_jurisdiction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries' officers use which jurisdictions, with the numbers of officers and entities."""
    return analytics.country_jurisdiction_links(load_graph(spark, data_dir))


def node_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node scored by how much of the graph's links lead to it, for ranking search hits and leads."""
    return importance.node_importance(load_graph(spark, data_dir))


def shared_officer_pairs_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k pairs of entities that have the most officers in common."""
    return overlaps.shared_officer_pairs(load_graph(spark, data_dir), k)


def fellow_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each officer of an entity, how many others served there at the same time."""
    return overlaps.fellow_officers(load_graph(spark, data_dir))


def misspelt_name_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every display_name criterion of the stored searches, also for names spelt slightly differently."""
    criteria = load_table(spark, data_dir, "search_criteria").where(F.col("column_name") == "display_name")
    return misspellings.misspelt_name_hits(load_graph(spark, data_dir), criteria)


def closed_link_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes grouped by closed loops of directed links, such as companies that lead back to themselves."""
    return loops.closed_loops(load_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every node lies in a densely linked circle."""
    return density.core_numbers(load_graph(spark, data_dir))


def node_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many triangles of links every node is part of, to see whose contacts know each other."""
    return density.node_triangles(load_graph(spark, data_dir))


def node_reach(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """About how many others lie within a few hops of every node."""
    return reach.node_reach(load_graph(spark, data_dir), depth)


def k_hop_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node ids of each type within two hops, per valid lookup request."""
    graph = load_graph(spark, data_dir)
    req = _valid_requests(spark, data_dir)
    counts = traversal.two_hop_counts_by_direction(graph, req.select("seed_id", "direction"))
    return req.join(counts, ["seed_id", "direction"]).select("request_id", "node_type", "nodes")


# Pattern of the default path query: officers of entities, and the entities' registered addresses.
OFFICER_ADDRESS_PATTERN = [("officer_of", "out", "entity"), ("registered_address", "out", "address")]


def graph_path_query(spark: SparkSession, data_dir: str, start_type: str = "officer",
                     pattern: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Number of pattern paths from each start node, by default
    officer -officer_of-> entity -registered_address-> address."""
    return traversal.path_counts(load_graph(spark, data_dir), pattern or OFFICER_ADDRESS_PATTERN, start_type)
