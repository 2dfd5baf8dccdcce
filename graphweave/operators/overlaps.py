"""Entities that share officers, and officers who served an entity at the same time.

Both questions compare members of a group with each other, and groups can be huge: one officer may serve a tenth of all
entities. The pairs inside such a group are never listed. The first question bounds what they can add; the second counts
them from running totals over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.operators.adjacency import degree_hot_keys
from graphweave.operators.analytics import typed_links
from graphweave.operators.skew import hot_keys, salted_join, top_k_per_group
from graphweave.session import stored

# The entities of an officer who serves more than these aren't paired with each other.
BUSY_OFFICER = 200
# The day on which terms without an end date end.
STILL_SERVING = 2**30


def shared_officer_pairs(graph: Graph, k: int = 100) -> DataFrame:
    """(rank, entity_a, entity_b, shared_officers): the k pairs of entities with the most officers in common.

    Only officers who serve at most BUSY_OFFICER entities have their entities paired. Busy officers, of whom there can't be
    many, are compared as one list for each entity: the k-th best count so far tells which of the pairs found can still
    gain a place from them. Pairs that share busy officers alone come from the groups of entities with the same list, of
    which only those with lists long enough to win are compared, and only their first k + 1 members. Ties are ranked by
    the two ids.
    """
    serves = stored(typed_links(graph, "officer_of", "officer", "entity", degree_hot_keys(graph.edges)).select(
        F.col("source_id").alias("officer"), F.col("target_id").alias("entity")).distinct(), "serves")
    busy = stored(serves.groupBy("officer").count().where(F.col("count") > BUSY_OFFICER).select("officer"), "busy-officers")
    calm = serves.join(busy, "officer", "left_anti")
    pairs = stored(
        calm.withColumnRenamed("entity", "entity_a").join(calm.withColumnRenamed("entity", "entity_b"), "officer")
        .where("entity_a < entity_b").groupBy("entity_a", "entity_b").agg(F.count("*").alias("shared")), "entity-pairs")

    lists = stored(serves.join(busy, "officer").groupBy("entity").agg(F.array_sort(F.collect_set("officer")).alias("busy")), "busy-lists")
    longest = lists.agg(F.max(F.size("busy"))).first()[0] or 0
    hopeful = pairs.where(F.col("shared") + longest >= _kth_best(pairs, k))
    for side in ("a", "b"):
        hopeful = hopeful.join(lists.select(F.col("entity").alias(f"entity_{side}"), F.col("busy").alias(f"busy_{side}")),
                               f"entity_{side}", "left")
    both = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    found = stored(hopeful.select("entity_a", "entity_b", (F.col("shared") + F.greatest(both, F.lit(0))).alias("shared")), "pairs")

    least = max(_kth_best(found, k), 1)
    groups = lists.where(F.size("busy") >= least)
    members = top_k_per_group(groups, ["busy"], [F.col("entity")], F.lit(k + 1)).select("busy", "entity")
    members = stored(members.groupBy("busy").agg(F.collect_list("entity").alias("entities")), "busy-groups")
    # Two lists with `least` officers in common share one outside the last `least - 1` places of each.
    keyed = members.withColumn("officer", F.explode(F.expr(f"slice(busy, 1, size(busy) - {least - 1})")))
    alike = (
        keyed.toDF("busy_a", "entities_a", "officer").join(keyed.toDF("busy_b", "entities_b", "officer"), "officer")
        .withColumn("shared", F.size(F.array_intersect("busy_a", "busy_b")).cast("long"))
        .where((F.col("shared") >= least) & (F.element_at("entities_a", 1) <= F.element_at("entities_b", 1)))
        .dropDuplicates(["busy_a", "busy_b"])
    )
    crossed = alike.withColumn("x", F.explode("entities_a")).withColumn("y", F.explode("entities_b")).where("x <> y").select(
        F.least("x", "y").alias("entity_a"), F.greatest("x", "y").alias("entity_b"), "shared")
    order = [F.desc("shared_officers"), F.col("entity_a"), F.col("entity_b")]
    best = (found.unionByName(crossed).groupBy("entity_a", "entity_b").agg(F.max("shared").alias("shared_officers"))
            .orderBy(*order).limit(k))
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "entity_a", "entity_b", "shared_officers")


def _kth_best(pairs: DataFrame, k: int) -> int:
    """The k-th highest count of shared officers, 0 if there are fewer pairs."""
    top = pairs.select("shared").orderBy(F.desc("shared")).limit(k).agg(F.count("*").alias("n"), F.min("shared").alias("least")).first()
    return top["least"] if top["n"] == k else 0


def day_number(text: str) -> Column:
    """The day of a date like 19-OCT-2000 as a number; null for anything else and for days that don't exist."""
    parts = F.regexp_extract_all(F.upper(F.trim(text)), F.lit(r"^([0-9]{2}-[A-Z]{3}-[0-9]{4})$"), 1)
    date = F.try_element_at(parts, F.lit(1))
    month = (F.instr(F.lit("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"), F.substring(date, 4, 3)) + 3) / 4
    iso = F.concat_ws("-", F.substring(date, 8, 4), F.lpad(month.cast("int").cast("string"), 2, "0"), F.substring(date, 1, 2))
    return F.unix_date(F.try_to_timestamp(F.when(date.isNotNull(), iso), F.lit("yyyy-MM-dd")).cast("date"))


def fellow_officers(graph: Graph) -> DataFrame:
    """(entity_id, officer_id, fellow_officers): how many others served an entity while an officer did.

    A term is an officer_of edge with a start date; it lasts to its end date, both days included, or goes on if that is
    missing. Terms that end before they start don't count. For officers with one unbroken time at an entity, those who
    had begun by its end less those who had left before its start are the ones who overlap. Only officers who came back
    after a break are compared with the others one by one.
    """
    hubs = stored(degree_hot_keys(graph.edges), "hubs")
    links = typed_links(graph, "officer_of", "officer", "entity", hubs, ["start_date", "end_date"])
    terms = links.select(
        F.col("target_id").alias("entity_id"), F.col("source_id").alias("officer_id"), day_number("start_date").alias("first"),
        F.coalesce(day_number("end_date"), F.lit(STILL_SERVING)).alias("last")).where("first <= last").distinct()
    own = Window.partitionBy("entity_id", "officer_id")
    before = F.max("last").over(own.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    stays = (
        terms.withColumn("before", before).withColumn("new", F.when(F.col("first").cast("long") > F.col("before").cast("long") + 1, 1).otherwise(0))
        .withColumn("stay", F.sum("new").over(own.orderBy("first", "last")))
        .groupBy("entity_id", "officer_id", "stay").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    stays = stored(stays.withColumn("stays", F.count("*").over(own)).drop("stay"), "stays")
    steady, returning = stays.where("stays = 1"), stays.where("stays > 1")

    # One row for each beginning, each end, and each day before a beginning, on which nothing happens but a total is needed.
    moments = steady.select("entity_id", F.inline(F.array(*(
        F.struct(day.alias("day"), F.lit(begun).alias("begun"), F.lit(left).alias("left"))
        for day, begun, left in ((F.col("first"), 1, 0), (F.col("last"), 0, 1), (F.col("first") - 1, 0, 0))))))
    days = moments.groupBy("entity_id", "day").agg(F.sum("begun").alias("begun"), F.sum("left").alias("left"))
    so_far = Window.partitionBy("entity_id").orderBy("day")
    days = stored(days.select("entity_id", "day", F.sum("begun").over(so_far).alias("begun"), F.sum("left").over(so_far).alias("left")), "days")
    overlaps = (
        steady.join(days.select("entity_id", F.col("day").alias("last"), "begun"), ["entity_id", "last"])
        .join(days.select("entity_id", (F.col("day") + 1).alias("first"), "left"), ["entity_id", "first"])
        .select("entity_id", "officer_id", (F.col("begun") - F.col("left") - 1).alias("fellows"))
    )

    others = returning.select("entity_id", F.col("officer_id").alias("back"), F.col("first").alias("from"), F.col("last").alias("to"))
    busy_entities = hot_keys(stays.select("entity_id"))
    met = (
        salted_join(stays, others, "entity_id", busy_entities, spread=["officer_id"])
        .where("officer_id <> back AND first <= to AND from <= last").select("entity_id", "officer_id", "back", "stays").distinct()
    )
    counted = (
        overlaps.unionByName(met.where("stays = 1").select("entity_id", "officer_id", F.lit(1).cast("long").alias("fellows")))
        .unionByName(met.select("entity_id", F.col("back").alias("officer_id"), F.lit(1).cast("long").alias("fellows")))
        .unionByName(returning.select("entity_id", "officer_id", F.lit(0).cast("long").alias("fellows")))
    )
    return counted.groupBy("entity_id", "officer_id").agg(F.sum("fellows").alias("fellow_officers"))
