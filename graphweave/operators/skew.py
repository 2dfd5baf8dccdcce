"""Joins and rankings that stay balanced when one key holds a large share of rows.

Graphs of this kind have hubs: one address can be the target of a tenth of
all edges. A plain shuffle join on node id sends all of a hub's rows to one
task. The helpers here find such hot keys with one partial aggregation, split
their rows over several salt buckets and replicate only the hot keys' rows of
the other side. The hot-key list is capped by `limit`, so broadcasting it has a
fixed size bound; keys beyond the cap are joined normally (and adaptive
execution can still split their partitions), so results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key whose rows reach this count is split across salt buckets.
HOT_KEY_MIN_ROWS = 100_000
# At most this many keys are treated as hot; the list is broadcast.
HOT_KEY_LIMIT = 1_000
SALT_BUCKETS = 32


def hot_keys(keys: DataFrame, min_rows: int | None = None, limit: int | None = None) -> DataFrame:
    """The most frequent values of the single column of `keys` that occur at least
    `min_rows` times (default HOT_KEY_MIN_ROWS), at most `limit` of them (default
    HOT_KEY_LIMIT), as a one-column DataFrame `key`."""
    min_rows = HOT_KEY_MIN_ROWS if min_rows is None else min_rows
    limit = HOT_KEY_LIMIT if limit is None else limit
    k = keys.columns[0]
    counts = keys.groupBy(F.col(k).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_rows).orderBy(F.desc("n"), "key").limit(limit).select("key")


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None,
                spread: list[Column | str], how: str = "inner", buckets: int = SALT_BUCKETS,
                partitions: int | None = None) -> DataFrame:
    """Equi-join `big` and `small` on column `key`, splitting hot keys.

    Rows of `big` whose key is hot get a salt in [0, buckets) from a hash of the
    `spread` columns (deterministic, so a recomputed task routes rows the same
    way); `small` rows of hot keys are copied once per salt. Other rows keep
    salt 0. `how` may be 'inner' or 'left' (left keeps unmatched `big` rows).
    Rows of `big` without a key match nothing, so they are spread like hot ones.
    Adaptive execution merges tasks by the size of what they read; a join that makes
    many rows of few can fix its number of `partitions` instead.
    """
    if hot is None:
        return big.join(small, key, how)
    flags = F.broadcast(hot.select(F.col("key").alias(key), F.lit(True).alias("_hot")))
    b = big.join(flags, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*spread), F.lit(buckets))).otherwise(F.lit(0))).drop("_hot")
    s = small.join(flags, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    if partitions is not None:
        b, s = b.repartition(partitions, key, "_salt"), s.repartition(partitions, key, "_salt")
    return b.join(s, [key, "_salt"], how).drop("_salt")


# A table of at most this many rows, counted beforehand, is broadcast to a join.
BROADCAST_ROWS = 1_000_000


def sized_join(big: DataFrame, small: DataFrame, small_rows: int, key: str, hot: DataFrame, spread: list[Column | str]) -> DataFrame:
    """Inner join on `key`: `small` is broadcast if its number of rows allows, and otherwise shuffled as in `salted_join`."""
    if small_rows <= BROADCAST_ROWS:
        return big.join(F.broadcast(small), key)
    return salted_join(big, small, key, hot, spread)


def placed(df: DataFrame, key: str) -> DataFrame:
    """`df` dealt to tasks by `key`, sorted by it and kept there, so that repeated joins on `key` move only the other side.

    The caller frees it with `unpersist()`. A hub's rows stay in one task, which reads them one after another.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key).persist()


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: Column, rank_col: str = "position",
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Keep each group's rows ranked 1..k (k may differ per group) and number them.

    Ranking runs in two rounds: first within (group, bucket) sub-groups, where a
    bucket is a hash of the whole row, keeping each sub-group's best k; then
    over the survivors of the group. A group with millions of rows is thus
    ranked by many tasks, and the second round sees at most buckets * k rows.
    Exact repeats of a row land in the same bucket and get consecutive ranks.
    """
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pruned = (df.withColumn("_bucket", spread).withColumn("_k", k)
              .withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= F.col("_k")))
    ranked = pruned.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= F.col("_k")).drop("_bucket", "_k", "_local")
