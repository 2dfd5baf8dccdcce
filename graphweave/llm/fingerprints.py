"""Fingerprints of whole texts from closed syncmers of words.

Every run of three words is a candidate. It is chosen when the smallest of its words' hashes stands at its first or last
place, which depends on the run alone: the same passage yields the same anchors in every document that holds it.
`document_anchors` gives all of them with their positions, and likeness is that of the full sets. Only the fingerprint as
text is a digest, of the 64 smallest distinct hashes.
All expressions are Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphweave.operators.skew import BROADCAST_ROWS
from graphweave.session import stored

RUN_WORDS = 3
SKETCH = 64
# Documents whose ids agree in all but the last bits are put in order by one task.
ORDER_BITS = 10
_SPACES = r"[\\x20\\x09-\\x0D]+"
# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese; Khmer; Chinese, Japanese and their neighbours.
_UNSPACED = r"[\\u0E00-\\u109F\\u1780-\\u17FF\\u2E80-\\uD7FF]"


def _anchors(text: str, chosen: str) -> str:
    """SQL for an array with `chosen` for each closed syncmer of the column `text` and null for each other run of words.

    `chosen` may name the number i of words before the run, and its hash {run}. A text of fewer than three words has one
    anchor, the hash of the whole. Each character of a script without spaces is a word.
    """
    last = RUN_WORDS - 1
    inner = [f"get(h, i + {k})" for k in range(1, last)]  # the words between the edges
    least = inner[0] if len(inner) == 1 else f"least({', '.join(inner)})"
    run = ", ".join(["x", *inner, f"get(h, i + {last})"])
    # Most texts need no look at each character. The outer transform names the array of word hashes, so that it is computed once.
    return f"""
        transform(array(transform(
            IF({text} RLIKE '{_UNSPACED}', split({text}, '{_SPACES}|(?<={_UNSPACED})'), split({text}, '{_SPACES}')),
            w -> xxhash64(w))), h ->
            IF(size(h) < {RUN_WORDS}, transform(array(xxhash64({text})), (x, i) -> {chosen.format(run="x")}),
               transform(slice(h, 1, greatest(size(h) - {last}, 0)), (x, i) ->
                   IF(x <= {least} OR get(h, i + {last}) <= {least}, {chosen.format(run=f"xxhash64({run})")}, NULL)))
        )[0]"""


def anchors(text: str) -> Column:
    """The distinct anchors of the column `text`, in order of their hashes."""
    return F.expr(f"sort_array(array_compact(array_distinct({_anchors(text, '{run}')})))")


def document_anchors(documents: DataFrame) -> DataFrame:
    """Every anchor of `documents` (doc_id, text, ...) with its position, one row each: doc_id, position, anchor."""
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.select("doc_id", F.expr(
        f"inline(array_compact({_anchors('text', 'struct(i AS position, {run} AS anchor)')}))"))


def likeness(a: str, b: str) -> Column:
    """Share of common anchors of two sets, 0 to 1; two empty ones are alike."""
    return F.expr(f"""
        transform(array(size(array_intersect({a}, {b}))), n ->
            IF(size({a}) + size({b}) = 0, 1D, n / (size({a}) + size({b}) - n)))[0]""")


def fingerprint(hashes: str) -> Column:
    """The SKETCH smallest of a text's anchors as text: eight hexadecimal digits for each."""
    return F.expr(f"array_join(transform(slice({hashes}, 1, {SKETCH}), a -> lpad(hex(shiftrightunsigned(a, 32)), 8, '0')), '')")


def _next_lower(keys: DataFrame, bits: int) -> DataFrame:
    """(key, follower) for distinct `key`s: the next smaller key, and for the smallest one the largest.

    Keys are put in order in ranges of 2^`bits` values; the ranges' own numbers are put in order the same way.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return keys.select("key", F.col("key").alias("follower"))
    block = F.shiftright("key", bits)
    inside = keys.select("key", F.lead("key").over(Window.partitionBy(block).orderBy(F.desc("key"))).alias("follower"))
    if low >> bits == high >> bits:
        return inside.fillna(high, ["follower"])
    tops = keys.groupBy(block.alias("block")).agg(F.max("key").alias("top"))
    after = _next_lower(tops.select(F.col("block").alias("key")), bits).join(
        tops.select(F.col("block").alias("follower"), "top"), "follower").select(F.col("key").alias("block"), "top")
    return inside.withColumn("block", block).join(after, "block").select(
        "key", F.coalesce("follower", "top").alias("follower"))


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of `documents` with `columns` of the document after it in descending doc_id, as next_<column>.

    After the last document comes the first. Documents are ordered in ranges of ids; only the first document of a
    range travels to a second one, where it follows the range's last.
    """
    block = F.shiftright("doc_id", ORDER_BITS)
    blocks = documents.where("doc_id IS NOT NULL").select(block.alias("key"), "doc_id").groupBy("key").agg(
        F.max("doc_id").alias("top"))
    guests = _next_lower(blocks.select("key"), ORDER_BITS).join(
        blocks.select(F.col("key").alias("follower"), "top"), "follower").select(
        F.col("top").alias("doc_id"), F.col("key").alias("visits"))
    guests = stored(guests, "first-of-ranges")
    if guests.count() <= BROADCAST_ROWS:  # otherwise all texts are shuffled once more
        guests = F.broadcast(guests)
    places = documents.join(guests, "doc_id", "left").select(
        *documents.columns,
        F.explode(F.expr(f"""filter(array(struct(shiftright(doc_id, {ORDER_BITS}) AS block, false AS guest),
                                          struct(visits AS block, true AS guest)),
                                    p -> NOT p.guest OR p.block IS NOT NULL)""")).alias("place"))
    # What follows is much work for few bytes: with a given number, partitions aren't merged for being small.
    placed = places.withColumn("range", F.col("place.block")).repartition(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "range")
    order = Window.partitionBy("range").orderBy("place.guest", F.desc("doc_id"))
    ahead = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select(*documents.columns, "place", *ahead).where("NOT place.guest").drop("place")


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document of `documents` (doc_id, text, ...) and of an edited copy of it.

    The edited copy keeps the first half of the text; the last floor(n_chars / 2) characters give way to as many of the
    next document's first ones. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited copy and to the next document). Null texts count as empty. Rows that repeat a
    doc_id follow each other; rows with a null doc_id follow each other apart from the rest, the last of them having no
    next document. A single document follows itself. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next_document(texts, ["text"])
    half = "CAST(floor(char_length(text) / 2) AS INT)"
    edited = pairs.withColumn("edited", F.expr(
        f"concat(substring(text, 1, char_length(text) - {half}), substring(coalesce(next_text, ''), 1, {half}))"))
    edited = edited.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.col("next_text").isNotNull().alias("has_next"),
                           F.sha2("edited", 256).alias("edited_sha256"), anchors("text").alias("own"),
                           anchors("next_text").alias("next"), anchors("edited").alias("changed"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"),
        fingerprint("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        F.when(F.col("has_next"), likeness("own", "next")).otherwise(0.0).alias("near_next"))
