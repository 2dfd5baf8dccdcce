"""Groups of nodes that closed loops of directed links hold together (strongly connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators.adjacency import degree_hot_keys
from graphweave.operators.importance import known_links
from graphweave.session import stored


def closed_loops(graph: Graph) -> DataFrame:
    """(id, loop_id, loop_size) for every distinct node id: the smallest id and the number of ids in its loop group.

    Two ids are in one group if each can be reached from the other along edges whose ends have node rows. An id that
    shares no loop with another is a group of its own. Ids without a link in or out are cut off first, again and again.
    Then each id learns the smallest id that reaches it. The ids that reach this one back are a group; they leave, links
    between ids with different smallest ones go too, and the rest starts anew.
    """
    ids = stored(graph.node_ids(), "node-ids")
    links = known_links(graph, ids, degree_hot_keys(graph.edges)).where("source_id <> target_id")
    links = stored(links.select(F.col("source_id").alias("x"), F.col("target_id").alias("y")).distinct(), "links")
    found = []
    while True:
        links, n = _without_dead_ends(links)
        if not n:
            break
        first = _spread(links, links.select(F.col("x").alias("id"), F.col("x").alias("least")).distinct())
        labelled = links.join(first.toDF("x", "least"), "x").join(first.toDF("y", "y_least"), "y").where("least = y_least")
        inside = stored(labelled.select("x", "y", "least"), "links")
        loop = _reach_back(inside)
        found.append(loop)
        gone = loop.select("id")
        links = stored(inside.join(gone.toDF("x"), "x", "left_anti").join(gone.toDF("y"), "y", "left_anti").select("x", "y"), "links")
    groups = ids.select("id", F.col("id").alias("loop_id")).limit(0)
    for loop in found:
        groups = groups.union(loop)
    groups = ids.join(groups, "id", "left").select("id", F.coalesce("loop_id", "id").alias("loop_id"))
    sizes = groups.groupBy("loop_id").agg(F.count("*").alias("loop_size"))
    return groups.join(sizes, "loop_id").select("id", "loop_id", "loop_size")


def _without_dead_ends(links: DataFrame) -> tuple[DataFrame, int]:
    """The links left, and their number, once no id lacks a link in or a link out."""
    n = links.count()
    while n:
        kept = links.join(links.select(F.col("y").alias("x")).distinct(), "x", "left_semi").join(
            links.select(F.col("x").alias("y")).distinct(), "y", "left_semi")
        links, before = stored(kept.select("x", "y"), "links"), n
        n = links.count()
        if n == before:
            break
    return links, n


def _spread(links: DataFrame, least: DataFrame) -> DataFrame:
    """(id, least): the smallest id from which each id can be reached, itself included."""
    least = stored(least, "least")
    changed = least
    while True:
        offers = links.join(changed.select(F.col("id").alias("x"), "least"), "x").groupBy(F.col("y").alias("id")).agg(F.min("least").alias("offer"))
        state = stored(least.join(offers, "id", "left").select(
            "id", F.least("least", "offer").alias("least"), (F.col("offer") < F.col("least")).alias("changed")), "least")
        least, changed = state.select("id", "least"), state.where("changed").select("id", "least")
        if changed.isEmpty():
            return least


def _reach_back(links: DataFrame) -> DataFrame:
    """(id, loop_id): the ids from which the smallest id of their part of the links can be reached, which reaches them too."""
    reached = stored(links.select(F.col("least").alias("id"), F.col("least").alias("loop_id")).distinct(), "loops")
    new = reached
    while not new.isEmpty():
        back = links.join(new.select(F.col("id").alias("y")), "y", "left_semi").select(F.col("x").alias("id"), F.col("least").alias("loop_id"))
        new = stored(back.distinct().join(reached.select("id"), "id", "left_anti"), "loops")
        reached = reached.union(new)
    return reached
