"""Node rows: choosing one row per id, lookup by id, and output shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.ids import parse_node_id, parse_node_ref
from graphweave.functions.values import nan_to_null, value_text
from graphweave.graph import NODE_CORE, Graph

# Up to this many ids are broadcast to the node rows that they choose.
ID_BROADCAST_ROWS = 2_000_000


def choice_order(nodes: DataFrame) -> list[str]:
    """Columns deciding which row represents a repeated id: node_type,
    display_name, then the remaining columns in table order (ascending, nulls
    first, text by code point, lists and structs element by element)."""
    rest = [c for c in nodes.columns if c not in ("id", "node_type", "display_name")]
    return ["node_type", "display_name", *rest]


def first_match(nodes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct id: the smallest row by `choice_order`.

    With `columns`, only the id and those columns are returned. The ordering columns after the last of them cannot
    change their values, so they are not read at all.

    Runs as a partial-then-final `min` over a struct of the ordering columns, so
    an id held once costs one shuffle of its row and ids never need a global
    sort. NaN values are kept.
    """
    order = choice_order(nodes)
    if columns is not None:
        order = order[:max(order.index(c) for c in columns) + 1]
    best = nodes.groupBy("id").agg(F.min(F.struct(*[F.col(f"`{c}`") for c in order])).alias("_r"))
    chosen = best.select("id", *[F.col("_r").getField(c).alias(c) for c in order])
    return chosen.select(*nodes.columns) if columns is None else chosen.select("id", *columns)


def rows_with_ids(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `nodes` whose id is in column `id` of `ids`, a stored table that is counted first.

    Unless there are very many ids, they go to the node rows. Those have many columns, so that moving and sorting the whole
    node table to pick a hub's neighbours from it would take far more room than the neighbours themselves.
    """
    few = ids.count() <= ID_BROADCAST_ROWS
    return nodes.join(F.broadcast(ids.select("id")) if few else ids, "id", "left_semi")


def node_properties(nodes: DataFrame) -> DataFrame:
    """(id, node_type, display_name, properties): every non-core column packed
    into a map from column name to the value as text, with all keys present.

    Null and NaN give null values; text is kept exactly; doubles are shortest
    round-trip decimals; timestamps are 'YYYY-MM-DD HH:MM:SS[.ffffff]'; lists
    and structs are compact JSON.
    """
    props = [f for f in nodes.schema.fields if f.name not in NODE_CORE]
    entries = []
    for f in props:
        entries += [F.lit(f.name), value_text(F.col(f"`{f.name}`"), f.dataType)]
    pmap = F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")
    return nodes.select("id", "node_type", "display_name", pmap.alias("properties"))


def node_lookup(graph: Graph, node_ref: str | None) -> DataFrame:
    """The node with a typed id: zero rows for a malformed id or an id without
    node rows, else one row (the chosen row), NaN shown as null.

    The id filter is applied before choosing, so it reaches the Parquet scan.
    """
    node_id = parse_node_ref(node_ref)
    if node_id is None:
        return nan_to_null(graph.nodes.limit(0))
    return nan_to_null(first_match(graph.nodes.where(F.col("id") == F.lit(node_id))))


def batch_lookup(graph: Graph, requests: DataFrame) -> DataFrame:
    """Look up the node of every request, keeping misses.

    Output: request_id, node_ref, node_id (parsed or null), found (1/0), then the
    chosen node row's columns (NaN as null), all null for misses.
    """
    reqs = requests.select("request_id", "node_ref", parse_node_id("node_ref").alias("node_id"))
    asked = reqs.select(F.col("node_id").alias("id")).distinct()
    chosen = nan_to_null(first_match(graph.nodes.join(asked, "id", "left_semi")))
    joined = reqs.join(chosen.withColumnRenamed("id", "_nid").withColumn("id", F.col("_nid")),
                       reqs.node_id == F.col("_nid"), "left")
    found = F.when(F.col("_nid").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return joined.select("request_id", "node_ref", "node_id", found.alias("found"),
                         *[F.col(f"`{c}`") for c in graph.nodes.columns])
