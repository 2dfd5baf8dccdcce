"""The property-graph data model: one node table and one edge table.

The graph is a directed multigraph with no constraints. Node ids are meant to
be unique but may repeat; edges may be parallel, reciprocal, self-loops or
dangling (naming an id that no node row carries). Every operator keeps these
cases visible instead of cleaning them away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_CORE = ("id", "display_name", "node_type")
EDGE_CORE = ("id", "source_id", "target_id", "edge_type")
DIRECTIONS = ("out", "in", "both")


@dataclass(frozen=True)
class Graph:
    """Two DataFrames: `nodes` (id, display_name, node_type, properties...) and
    `edges` (id, source_id, target_id, edge_type, properties...)."""

    nodes: DataFrame
    edges: DataFrame

    @property
    def node_properties(self) -> list[str]:
        return [c for c in self.nodes.columns if c not in NODE_CORE]

    @property
    def edge_properties(self) -> list[str]:
        return [c for c in self.edges.columns if c not in EDGE_CORE]

    def node_ids(self) -> DataFrame:
        """Distinct ids that have at least one node row."""
        return self.nodes.select("id").where(F.col("id").isNotNull()).distinct()


def check_core_columns(nodes: DataFrame, edges: DataFrame) -> None:
    """Fail unless both tables carry their core columns."""
    for name, df, core in (("nodes", nodes, NODE_CORE), ("edges", edges, EDGE_CORE)):
        missing = [c for c in core if c not in df.columns]
        if missing:
            raise ValueError(f"{name} table lacks core columns: {', '.join(missing)}")


def with_long_ids(nodes: DataFrame, edges: DataFrame) -> Graph:
    """Cast id columns to BIGINT, keeping every other column as stored.

    The cast is ANSI-checked, so an id that cannot be read as a 64-bit integer
    fails the query instead of turning into null.
    """
    def cast_ids(df: DataFrame, ids: tuple[str, ...]) -> DataFrame:
        if all(dict(df.dtypes)[c] == "bigint" for c in ids):
            return df
        return df.select(*[F.col(c).cast("bigint").alias(c) if c in ids else F.col(f"`{c}`") for c in df.columns])

    return Graph(cast_ids(nodes, ("id",)), cast_ids(edges, ("id", "source_id", "target_id")))
