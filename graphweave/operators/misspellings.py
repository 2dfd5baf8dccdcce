"""Screening listed names against node names that may differ by a few typing errors.

A name cut into three parts keeps one of them whole when two letters change. So every node name is looked up by each of its
thirds, and a listed name by all pieces of it that could be such a third; only names that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators.ingest import party_name
from graphweave.operators.skew import hot_keys, sized_join
from graphweave.session import stored

# Most single-letter edits between a listed name and a hit.
MAX_EDITS = 2


def misspelt_name_hits(graph: Graph, watch: DataFrame) -> DataFrame:
    """(request_id, criterion_no, display_name, edits, nodes, first_id) for each watched name and name like it.

    `watch` has (request_id, criterion_no, value). A display_name is a hit if at most MAX_EDITS code points inserted,
    deleted or replaced turn the value into it; case never counts, nor does white space at the ends or its amount inside.
    nodes and first_id are the number of distinct ids with exactly this display_name and the smallest of them. Null and
    blank values and names have no hits.
    """
    watched = stored(watch.select("request_id", "criterion_no", party_name("value").alias("value")).where("value IS NOT NULL"), "watched")
    start, end = (F.floor((F.col("part") + i) * F.col("length") / (MAX_EDITS + 1)).cast("int") for i in (0, 1))
    key = F.concat_ws(" ", "length", "part", F.col("piece"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("part")

    size = F.length("value")
    pieces = (
        watched.select("value").distinct()
        .select("value", F.explode(F.sequence(F.greatest(size - MAX_EDITS, F.lit(1)), size + MAX_EDITS)).alias("length"))
        .select("*", parts).select("*", F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))).alias("shift"))
        .where((start + F.col("shift") >= 0) & (end + F.col("shift") <= size))
        .withColumn("piece", F.substring("value", start + F.col("shift") + 1, end - start))
        .select(key.alias("key"), "value").distinct()
    )
    pieces = stored(pieces, "name-pieces")

    names = stored(graph.nodes.select("display_name", party_name("display_name").alias("name")).where("name IS NOT NULL").distinct(), "names")
    thirds = (
        names.select("display_name", "name", F.length("name").alias("length"), parts)
        .withColumn("piece", F.substring("name", start + 1, end - start)).select(key.alias("key"), "display_name", "name")
    )
    alike = sized_join(thirds, pieces, pieces.count(), "key", hot_keys(thirds.select("key")), spread=["display_name"])
    edits = F.levenshtein("value", "name", MAX_EDITS)
    hits = stored(alike.select("value", "display_name", edits.alias("edits")).where("edits >= 0").distinct(), "name-hits")

    ids = graph.nodes.join(hits.select("display_name").distinct(), "display_name", "left_semi").select("display_name", "id").distinct()
    holders = ids.groupBy("display_name").agg(F.count("id").alias("nodes"), F.min("id").alias("first_id"))
    return watched.join(hits, "value").join(holders, "display_name").select(
        "request_id", "criterion_no", "display_name", "edits", "nodes", "first_id")
