"""Split documents into shards of near-equal size, equal texts always together.

Documents with the same text form an atomic group; groups stand in the order of their text's hash. The smallest
capacity at which a greedy pass fits the ordered groups into the shards is found by binary search, and the groups are
cut there. The search runs on interval sums of a bounded number of hash ranges: a cut can only fall into a few of
them, and only these are summed again in finer ranges, until no cut depends on what is inside one.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphweave.session import stored

# A row's own cost beside its text, in bytes.
ROW_BYTES = 16
FIRST_BITS, MORE_BITS = 12, 5
# Slots are numbered in this many runs per shard, so that no task orders a whole shard.
SLOT_RUNS = 1024


class Interval(NamedTuple):
    """Groups whose hash lies in [low, high]: their total size, their number and the largest one."""

    low: int
    high: int
    size: int
    groups: int
    largest: int


def _greedy(ends: list[int], atomic: list[bool], shards: int, capacity: int, anywhere: bool) -> list[int] | None:
    """Ends of the shards when each takes all it can hold, or None if they don't hold everything.

    `anywhere`: a cut may fall anywhere inside an interval of several groups, which is the best case; else only
    between intervals, the worst case.
    """
    at, cuts = 0, []
    for _ in range(shards):
        if at + capacity >= ends[-1]:
            return cuts
        i = bisect_right(ends, at + capacity)
        at = at + capacity if anywhere and not atomic[i] else ends[i - 1] if i else 0
        cuts.append(at)
    return None


def _smallest(low: int, high: int, fits) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _capacity(intervals: list[Interval], shards: int) -> tuple[int, int, list[int]]:
    """(best case, worst case, intervals that a cut may fall into) of the smallest capacity that fits."""
    ends = list(accumulate(i.size for i in intervals))
    atomic = [i.groups == 1 for i in intervals]
    least = max(max(i.largest for i in intervals), -(-ends[-1] // shards))
    best = _smallest(least, ends[-1], lambda c: _greedy(ends, atomic, shards, c, True) is not None)
    worst = _smallest(best, ends[-1], lambda c: _greedy(ends, atomic, shards, c, False) is not None)
    # Before its last shard a pass at `best` may fit no more, so both passes are followed as far as they go.
    open_, low, high = set(), 0, 0
    for _ in range(shards):
        first, last = bisect_right(ends, low + best), bisect_right(ends, high + worst)
        open_.update(i for i in range(first, min(last + 1, len(ends))) if not atomic[i])
        low = ends[first - 1] if 0 < first <= len(ends) else low
        high = min(high + worst, ends[-1])
    return best, worst, sorted(open_)


def _summed(groups: DataFrame, bits: int, within: Column) -> list[Interval]:
    place = F.shiftright("text_hash", 64 - bits)
    rows = groups.where(within).groupBy(place.alias("p")).agg(F.sum("size"), F.count("*"), F.max("size")).collect()
    width = 1 << (64 - bits)
    return sorted(Interval(r[0] * width, r[0] * width + width - 1, r[1], r[2], r[3]) for r in rows)


def _inside(intervals: list[Interval]) -> Column:
    """Whether a text's hash lies in one of the intervals: one set of leading bits for each width, however many there are."""
    starts: dict[int, list[int]] = {}
    for i in intervals:
        shift = (i.high - i.low + 1).bit_length() - 1
        starts.setdefault(shift, []).append(i.low >> shift)
    return reduce(lambda x, y: x | y, [F.shiftright("text_hash", k).isin(v) for k, v in starts.items()])


def _first_hashes(groups: DataFrame, shards: int) -> list[int]:
    """Where each shard after the first begins, as text hashes in order."""
    bits = FIRST_BITS
    intervals = _summed(groups, bits, F.lit(True))
    while intervals:
        best, worst, open_ = _capacity(intervals, shards)
        if best == worst or not open_:
            ends = list(accumulate(i.size for i in intervals))
            cuts = _greedy(ends, [True] * len(ends), shards, worst, False)
            return [intervals[bisect_right(ends, c)].low for c in cuts]
        within = _inside([intervals[i] for i in open_])
        bits, again = min(bits + MORE_BITS, 64), set(open_)
        kept = [x for i, x in enumerate(intervals) if i not in again]
        intervals = sorted(kept + _summed(groups, bits, within))
    return []


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `documents` (doc_id, text, ...).

    size: the text's UTF-8 bytes plus 16. Rows with equal texts share a shard, null texts being equal to each other;
    a group of copies larger than an even share gets a shard of its own, and the others split what is left evenly.
    slot counts the rows of a shard from 0 without gaps. text_crc32 is null for a null text. Rows that repeat are
    placed each for itself, an empty table gives an empty result, and other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "sizes",
    )
    groups = stored(rows.groupBy("text_hash").agg(F.sum("size").alias("size")), "groups")
    rest, own = groups.agg(F.sum("size")).first()[0] or 0, []
    for group in groups.orderBy(F.desc("size"), "text_hash").limit(shards - 1).collect():
        if group["size"] * (shards - len(own)) <= rest:
            break
        own.append(group["text_hash"])
        rest -= group["size"]
    firsts = _first_hashes(groups.where(~F.col("text_hash").isin(own)), shards - len(own))

    shard = reduce(lambda x, y: x + y, [(F.col("text_hash") >= f).cast("int") for f in firsts], F.lit(len(own)))
    for i, text_hash in enumerate(own):
        shard = F.when(F.col("text_hash") == text_hash, i).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_RUNS)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("taken"))
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_hash"))
    return placed.withColumn("place", in_run).join(F.broadcast(runs), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("taken") + F.col("place") - 1).alias("slot"))
