"""Pack tokenised documents into fixed-length training sequences with no padding and few cuts.

Each task packs the documents it reads, so nothing is shuffled and a lost task is simply run again. Documents longer
than a sequence fill whole sequences first; what is left of each document waits in a pool. A sequence is closed by
minimum bin slack: it takes the longest waiting piece, and a subset-sum search over the multiset of waiting lengths,
held as the bits of one integer, finds the pieces that fill the rest most closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import text_chunks
from graphweave.llm.tokens import piece_encoder

SEQUENCE_TOKENS = 2048
# A task fills sequences once this many tokens wait, and goes on until half of them are placed: enough choice for
# exact fits, and a bound on memory.
POOL_TOKENS = 2_000_000
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_fill(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, each used at most `counts[length]` times, whose sum is the largest possible within `capacity`."""
    reach, steps, full = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left > 0 and not reach >> capacity:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & full
            left, copies = left - copies, 2 * copies
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


class Packer:
    """Turns pieces (doc_id, start, ids, doc_tokens) into placed rows; `rows` gathers what is placed."""

    def __init__(self, first_sequence: int, size: int = SEQUENCE_TOKENS):
        self.size, self.sequence = size, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._place([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2])
        self.waiting.setdefault(n, []).append(piece)
        self.counts[n] = self.counts.get(n, 0) + 1
        self.tokens += n

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.tokens -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _fill(self, size: int) -> None:
        """Close one sequence of exactly `size` tokens; at least as many must wait."""
        longest = max((n for n in self.counts if n <= size), default=0)
        pieces = [self._take(longest)] if longest else []
        pieces += [self._take(n) for n in best_fill(self.counts, size - longest)]
        gap = size - sum(len(p[2]) for p in pieces)
        if gap:  # every piece that still waits is longer than the gap: cut the shortest
            doc_id, start, ids, doc_tokens = self._take(min(self.counts))
            pieces.append((doc_id, start, ids[:gap], doc_tokens))
            self._wait((doc_id, start + gap, ids[gap:], doc_tokens))
        self._place(pieces)

    def fill(self, keep: int) -> None:
        while self.tokens >= max(self.size, keep):
            self._fill(self.size)

    def finish(self) -> None:
        """Place everything; the last tokens go to sequences whose lengths are powers of two."""
        self.fill(0)
        while self.tokens:
            self._fill(1 << (self.tokens.bit_length() - 1))

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a training sequence.

    Columns: doc_id; start, length: which of the document's tokens; ids: those tokens as little-endian unsigned 32-bit
    integers; doc_tokens: the document's tokens, `end_id` after its last one included; sequence_id, offset: where the
    piece stands. Sequences hold 2048 tokens; each task ends with up to 11 shorter ones whose lengths are powers of
    two, so no sequence needs padding. Null and empty texts are the end token alone. Repeated rows are packed each for
    itself; other columns are ignored. `tokenizer_file` is a byte-level BPE file that every executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer_file), np.array([end_id], dtype=np.uint32)
        packer = Packer(TaskContext.get().partitionId() << 36)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                ids, bounds = encoder.encode(chunk)
                for i in range(chunk.n):
                    packer.add(doc_ids[chunk.first + i], np.concatenate([ids[bounds[i] : bounds[i + 1]], end]))
                if packer.tokens > POOL_TOKENS:
                    packer.fill(POOL_TOKENS // 2)
                yield packer.batch()
        packer.finish()
        yield packer.batch()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pack, SCHEMA)
