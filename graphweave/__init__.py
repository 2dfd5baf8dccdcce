"""graphweave: a Spark-native engine for querying property graphs stored as node and edge tables."""

from graphweave.graph import DIRECTIONS, EDGE_CORE, NODE_CORE, Graph

__all__ = ["DIRECTIONS", "EDGE_CORE", "NODE_CORE", "Graph"]
