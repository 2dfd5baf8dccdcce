"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets.

A document's set holds the distinct runs of five words of its text, ASCII letters lower-cased. Two documents are
linked when their sets' Jaccard similarity is at least 0.75; the result gives every document the smallest id it can
reach over links.

1. Signatures. One random permutation places each shingle on a ring; a second one, shifted by one place for each
   coordinate, ranks it. All coordinates of a shingle are therefore one contiguous slice of the second permutation,
   and a signature is the minimum of such slices.
2. Documents with equal sets are one class, compared through its smallest id only.
3. Classes that agree in a band of five coordinates share a bucket. Each is compared with the smallest id of its
   buckets, which links the members of a family of copies with a number of pairs in proportion to the members.
4. A bucket that still holds several components is compared in full, in tiles of bounded size, but only across
   components. So every link between classes in one bucket takes effect, and no step lists all pairs of a group.

With 36 bands, two documents at similarity 0.75 share no bucket with probability 0.00006, and more alike ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import LOWER, Chunk, mix, span_hashes, split_words, text_chunks
from graphweave.operators.components import connected_components
from graphweave.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
BANDS, BAND_ROWS = 36, 5
COORDINATES = BANDS * BAND_ROWS
RING = 1 << 20
# Classes of one bucket that are compared in one task at a time.
TILE = 1024
SHINGLE_BITS = 52

_rng = np.random.default_rng(75)
_second = _rng.permutation(RING).astype(np.int32)
_shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([_second, _second[:COORDINATES]]), COORDINATES)
_WORD_FACTORS = _rng.integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_FACTORS = _rng.integers(1, 1 << 62, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): document i's sorted distinct shingle hashes are `hashes[bounds[i]:bounds[i + 1]]`."""
    words = split_words(chunk)
    h = span_hashes(LOWER[chunk.data], words.starts, words.ends)
    counts = np.bincount(words.doc, minlength=chunk.n)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    # A shingle starts at every word with four more behind it; a shorter text is one shingle as a whole.
    place = np.arange(len(h)) - first[words.doc]
    begins = np.flatnonzero((place <= counts[words.doc] - SHINGLE_WORDS) | (place == 0))
    doc = words.doc[begins]
    value = np.zeros(len(begins), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        there = np.minimum(begins + k, len(h) - 1)
        value += np.where(k < counts[doc], h[there] * _WORD_FACTORS[k], np.uint64(0))
    keys = np.sort((doc.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix(value) >> np.uint64(64 - SHINGLE_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=chunk.n)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), np.concatenate([[0], np.cumsum(sizes)])


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of circulant MinHash coordinates per set; an empty set's row holds RING throughout."""
    out = np.full((len(bounds) - 1, COORDINATES), RING, dtype=np.int32)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = (hashes >> np.uint64(20)).astype(np.int64) & (RING - 1)
    for a in range(0, len(places), 2048):
        part = doc[a : a + 2048]
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        least = np.minimum.reduceat(_shifted[places[a : a + 2048]], cuts, axis=0)
        out[part[cuts]] = np.minimum(out[part[cuts]], least)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            hashes, bounds = shingle_sets(chunk)
            sizes = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
            rows = signatures(hashes, bounds).reshape(chunk.n, BANDS, BAND_ROWS).astype(np.uint64)
            bands = mix((rows * _ROW_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(chunk.first, chunk.n),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_a": pa.array((sums[0][bounds[1:]] - sums[0][bounds[:-1]]).view(np.int64)),
                "set_b": pa.array((sums[1][bounds[1:]] - sums[1][bounds[:-1]]).view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, BANDS * chunk.n + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)
                ),
            })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            hashes, bounds = shingle_sets(chunk)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(chunk.first, chunk.n),
                "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            })


def _alike(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return 100 * shared >= MIN_SIMILARITY * (size_a + size_b - shared)


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose full sets are similar enough."""
    for pairs in batches:
        keep = []
        for x, y in zip(pairs["set_x"], pairs["set_y"]):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]))
            keep.append(bool(_alike(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y))))
        yield pairs.loc[keep, ["a", "b"]]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of `sets`, exact: sums of products of zeros and ones."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[shingle] > 1
    owner, column = owner[common], (np.cumsum(uses > 1) - 1)[shingle[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.diag([float(len(s)) for s in sets]), 4096
    for a in range(0, np.count_nonzero(uses > 1), width):
        lo, hi = np.searchsorted(column, [a, a + width])
        part = np.zeros((len(sets), min(width, hi - lo)), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - a] = 1
        total += part @ part.T
    return total


def _links_of_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """One link between each two components of a tile that hold similar members."""
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    size = np.array([len(s) for s in sets])
    ids, component = tile["doc_id"].to_numpy(), tile["component"].to_numpy()
    apart = component[:, None] < component[None, :]
    i, j = np.nonzero(apart & _alike(shared_counts(sets), size[:, None], size[None, :]))
    found = pd.DataFrame({"a": ids[i], "b": ids[j], "ca": component[i], "cb": component[j]})
    return found.drop_duplicates(["ca", "cb"])[["a", "b"]]


def _links_of_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`_links_of_tile` for every tile of a partition sorted by tile; at most one tile waits for more rows."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch[["bucket", "x", "y"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield _links_of_tile(batch.iloc[a:b])
        rest = batch.iloc[cuts[-1] if len(cuts) else 0 :]
    if rest is not None and len(rest):
        yield _links_of_tile(rest)


def _tiles(members: DataFrame) -> DataFrame:
    """Deal a bucket's members to tiles so that members of different components meet.

    The bucket's most frequent component needs no comparison within itself: its members are spread over blocks, and
    the others visit every block. Only where the others fill several blocks themselves do these meet pairwise.
    Of buckets with the same members, one is enough.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(doc_id))").alias("ids"))
    plan = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("total"), F.count("*").alias("parts"),
             F.expr("bit_xor(ids)").alias("ids"))
        .where("parts > 1")
        .groupBy("ids", "total", "parts", "top").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.col("top.component").alias("main"),
                F.ceil(F.col("top.n") / TILE).cast("int").alias("main_blocks"),
                F.ceil((F.col("total") - F.col("top.n")) / TILE).cast("int").alias("blocks"))
    )
    dealt = members.join(plan, "bucket").withColumn("h", F.xxhash64("doc_id"))
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, F.expr("pmod(h, main_blocks)")).otherwise(F.expr("pmod(h, blocks)")).cast("int")
    # Tile (x, y): others' block x with block y of the main component, or with others' block -y for negative y.
    visits = F.when(in_main, F.expr("transform(sequence(0, blocks - 1), x -> struct(x AS x, block AS y))")).otherwise(
        F.expr("""concat(transform(sequence(0, main_blocks - 1), y -> struct(block AS x, y AS y)),
                         transform(filter(sequence(0, blocks - 1), z -> blocks > 1 AND z <> block),
                                   z -> struct(least(z, block) AS x, -greatest(z, block) AS y)))""")
    )
    return dealt.withColumn("block", block).select("doc_id", "component", "bucket", F.explode(visits).alias("tile")).select(
        "doc_id", "component", "bucket", "tile.x", "tile.y")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text, ...).

    `component_id` is the smallest doc_id reachable over links of similarity 0.75 or more, itself included; `kept`
    marks the document that stays for its component. Texts that are null, empty or without words have no shingles and
    link with nothing, not even with each other. Rows that repeat a doc_id each give a row, in one component. A null
    doc_id keeps its row with a null component and is not kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures"
    )
    classes = (
        signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("leader"))
    )
    classes = stored(classes, "classes")
    leaders = signed.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    places = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    members = stored(places.join(shared.select("bucket", "pivot"), "bucket"), "buckets")

    sets = stored(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_sets, "doc_id long, shingles binary"),
        "sets",
    )
    pairs = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_similar(pairs, sets), "links")
    component = connected_components(links).withColumnRenamed("id", "doc_id")
    tiles = _tiles(members.join(component, "doc_id", "left").select(
        "doc_id", "bucket", F.coalesce("component", "doc_id").alias("component")))
    more = (
        tiles.join(sets, "doc_id").repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
        .mapInPandas(_links_of_tiles, "a long, b long")
    )
    component = connected_components(links.union(more)).select(F.col("id").alias("leader"), "component")

    by_class = classes.join(component, "leader", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "leader").alias("component"))
    return signed.join(by_class, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_y"))
    sized = pairs.join(x, "a").join(y, "b").where(
        f"100 * least(length(set_x), length(set_y)) >= {MIN_SIMILARITY} * greatest(length(set_x), length(set_y))")
    return sized.mapInPandas(_confirm, "a long, b long")
