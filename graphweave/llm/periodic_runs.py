"""Find stretches of text that repeat themselves word by word, and take the repetitions out.

A run is a stretch whose words recur at a fixed distance, its period. If words i and j = i + period begin a run, the text
from i and the text from j share their next words up to the run's end, and no place between them shares as many. So the
places of a text are joined into classes in order of how many words they share, longest first, as Kruskal's method joins
the parts of a spanning tree. Two places that become neighbours in a class while sharing enough words for their distance
are the beginning of a run. Only places whose next few words recur in the text can take part, which in most texts are none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import gather_spans, mix, span_hashes, split_words, text_chunks

_CODE = np.uint64(0xA0761D6478BD642F)
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Places:
    """An ordered set of word numbers, kept in short sorted blocks so that adding one is cheap in a set of any size."""

    BLOCK = 1024

    def __init__(self, place: int):
        self.blocks, self.firsts, self.size = [[place]], [place], 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def add(self, place: int) -> tuple[int | None, int | None]:
        """Put a new place in; returns those before and after it."""
        k = max(bisect_left(self.firsts, place) - 1, 0)
        block = self.blocks[k]
        at = bisect_left(block, place)
        before = block[at - 1] if at else None
        after = block[at] if at < len(block) else self.firsts[k + 1] if k + 1 < len(self.firsts) else None
        block.insert(at, place)
        self.firsts[k] = block[0]
        self.size += 1
        if len(block) > self.BLOCK:
            half = len(block) // 2
            self.blocks[k : k + 1] = [block[:half], block[half:]]
            insort(self.firsts, block[half])
        return before, after


def recurring_places(codes: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Places whose next `width` words also stand elsewhere in the same text.

    `codes` are the words of some texts end to end; `ends` tells where each word's text ends.
    """
    starts = np.flatnonzero(np.arange(len(codes)) + width <= ends)
    windows = mix(ends[starts].astype(np.uint64))
    for i in range(width):
        windows = windows * _CODE + codes[starts + i]
    windows = mix(windows)
    slots = (windows % np.uint64(8 * len(codes) + 1)).astype(np.int64)
    recurs = np.bincount(slots)[slots] > 1  # leaves few to sort
    starts, windows = starts[recurs], windows[recurs]
    _, which, n = np.unique(windows, return_inverse=True, return_counts=True)
    return starts[n[which] > 1]


def suffix_order(codes: np.ndarray, ends: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The places in the order of all words from there to the text's end; those of one text stand together.

    They are first sorted by `width` words. The order is then refined by doubling the number of words, which asks for the
    ranks of recurring places and of those `width` words after one.
    """
    asked = np.unique(np.concatenate([places, places + width]))
    asked = asked[asked < len(codes)]
    words = [np.where(asked + i < ends[asked], codes[np.minimum(asked + i, len(codes) - 1)] | np.uint64(1), 0) for i in range(width)]
    keys = [*reversed(words), ends[asked]]
    order = np.lexsort(keys)
    new, apart = np.zeros(len(asked), dtype=bool), np.zeros(len(asked), dtype=bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    rank, active, first = np.zeros(len(codes), dtype=np.int64), asked[order], np.zeros(len(asked), dtype=np.int64)
    while len(active):
        # `apart` marks where places begin that fewer words told from those before, `new` where those told by now begin.
        at = np.arange(len(active))
        group = np.maximum.accumulate(np.where(new, at, 0))
        rank[active] = first + group - np.maximum.accumulate(np.where(apart, at, 0))
        active = active[np.bincount(group, minlength=len(active))[group] > 1]
        after = np.where(active + width < ends[active], rank[np.minimum(active + width, len(codes) - 1)], -1)
        order = np.lexsort((after, rank[active]))
        active, after = active[order], after[order]
        first = rank[active]
        apart = np.diff(first, prepend=-1) != 0
        new = apart | (np.diff(after, prepend=-2) != 0)
        width *= 2
    return places[np.argsort(rank[places])]


def shared_words(codes: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from place a on equal those from place b on, within one text; 0 for places of two texts."""
    powers = np.full(len(codes) + 1, _CODE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1])])
    low, high = np.minimum(a, b), np.maximum(a, b)
    room = np.where(ends[a] == ends[b], ends[a] - high, 0)
    shift, shared = powers[high - low], np.zeros(len(a), dtype=np.int64)
    for bit in range(int(room.max(initial=0)).bit_length() - 1, -1, -1):
        to = shared + (1 << bit)
        fits = np.flatnonzero(to <= room)
        i, j, to = low[fits], high[fits], to[fits]
        same = (sums[i + to] - sums[i]) * shift[fits] == sums[j + to] - sums[j]
        shared[fits[same]] = to[same]
    return shared


def find_runs(codes: np.ndarray, ends: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (start, period, length) of all runs in some texts end to end, by start and period."""
    width = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))
    order = suffix_order(codes, ends, recurring_places(codes, ends, width), width)
    shared = shared_words(codes, ends, order[:-1], order[1:])
    links = np.flatnonzero(shared >= width)
    links = links[np.argsort(-shared[links], kind="stable")]
    classes: dict[int, Places] = {}
    seeds = []
    for a, b, length in zip(order[links].tolist(), order[links + 1].tolist(), shared[links].tolist()):
        large, small = classes.get(a) or Places(a), classes.get(b) or Places(b)
        if large.size < small.size:
            large, small = small, large
        classes[a] = classes[b] = large
        moved, previous, reach = list(small), None, length // (min_repeats - 1)
        for place, following in zip(moved, [*moved[1:], None]):
            before, after = large.add(place)
            classes[place] = large
            if before is not None and before != previous and place - before <= reach:
                seeds.append((before, place, length))
            if after is not None and (following is None or after < following) and after - place <= reach:
                seeds.append((place, after, length))
            previous = place
    i, j, length = np.array(seeds, dtype=np.int64).reshape(-1, 3).T
    begins = (i == 0) | (ends[i - 1] != ends[i]) | (codes[i - 1] != codes[j - 1])
    runs = np.column_stack([i, j - i, j - i + length])
    return np.unique(runs[begins & (runs[:, 2] >= min_words)], axis=0)


def collapse_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The periodic runs of each text, and the text without their repetitions.

    Words are separated by spaces and the control characters 0x09 to 0x0D. A run is a stretch of at least `min_words`
    words and `min_repeats` (2 or more) times its smallest period that can't be made longer. Columns: doc_id; n_words;
    runs by start and period, start counting words from 0; collapsed: the words joined by single spaces, without those that
    stand in a run after its first period. Null and empty texts have no words. Repeated rows stay, other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                bounds = np.searchsorted(words.doc, np.arange(chunk.n + 1))
                codes = span_hashes(chunk.data, words.starts, words.ends)
                runs = find_runs(codes, bounds[words.doc + 1], min_words, min_repeats)
                start, period, length = runs.T
                repeated = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, start + length, -1)
                kept = np.flatnonzero(np.cumsum(repeated)[:-1] == 0)
                sizes = words.ends[kept] - words.starts[kept] + 1
                joined = gather_spans(np.append(chunk.data, np.uint8(0x20)), words.starts[kept], sizes)
                joined[np.cumsum(sizes) - 1] = 0x20
                cuts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(kept, bounds)]
                run_bounds = np.searchsorted(start, bounds)
                first_words = np.repeat(bounds[:-1], np.diff(run_bounds))
                structs = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (start - first_words, length, period)], ["start", "length", "period"])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(chunk.first, chunk.n), "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), structs),
                    "collapsed": pa.array([joined[i : max(i, j - 1)].tobytes().decode() for i, j in zip(cuts[:-1], cuts[1:])],
                                          pa.string())})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(collapse, SCHEMA)
