"""Whole texts as flat byte arrays, so that numpy handles many documents at once.

Spark hands a task its rows in Arrow batches. `text_chunks` cuts such batches into runs of documents of
about a megabyte and lays each run's UTF-8 bytes end to end; a document is never cut, and one that is longer
than the limit forms a run of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_DOCS = 4096

_rng = np.random.default_rng(20_240_601)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII upper-case letters to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Word separators: the space and the control characters 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


@dataclass
class Chunk:
    """Documents `first` to `first + n` of a batch: `data[offsets[i]:offsets[i + 1]]` is document i's text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_docs: int = CHUNK_DOCS) -> Iterator[Chunk]:
    """The texts of one Arrow column in runs of about `max_bytes`."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.fill_null("").cast(pa.large_string())
    if not len(binary):
        return
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    raw = binary.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(binary):
        j = int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1
        j = min(max(j, i + 1), i + max_docs, len(binary))
        yield Chunk(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _BASE_INVERSE
        _inverses = np.multiply.accumulate(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans `data[start:end]`; equal spans have equal hashes wherever they stand."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


@dataclass
class Words:
    """Words of a chunk in text order: byte spans and the index of the document each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def split_words(chunk: Chunk) -> Words:
    """Maximal runs of bytes other than word separators; words never cross documents."""
    inside = ~IS_SPACE[chunk.data]
    n = len(inside)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    opens[cuts] = inside[cuts]
    last = chunk.offsets[1:][np.diff(chunk.offsets) > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens) if n else np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(closes) + 1 if n else np.zeros(0, dtype=np.int64)
    return Words(starts, ends, np.searchsorted(chunk.offsets, starts, side="right") - 1)


def gather_spans(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The spans `values[start:start + count]` laid end to end."""
    total = np.concatenate([[0], np.cumsum(counts)])
    return values[np.arange(total[-1]) + np.repeat(starts - total[:-1], counts)]
