"""Align the tokens of two tokenizers over the same texts, and count which tokens end together across a corpus.

A text is cut wherever a token of each tokenizer ends at the same byte. The cuts are found by divide and conquer: near the
middle of a stretch of text, bisecting the token ends of both sides in turn leads to the next common end; the two halves are
searched in the same way, and a stretch without a common end inside is one group. All stretches of a chunk of texts are
searched at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from graphweave.llm.bpe import TokenBytes, token_bytes
from graphweave.llm.textbytes import Chunk, text_chunks
from graphweave.llm.tokens import PieceEncoder

# Pieces of text that each of the two encoders remembers, and bytes of text handled at once; both bound memory.
MAX_KNOWN = 400_000
CHUNK_BYTES = 1 << 18
# Rows whose links are counted or looked up at once.
LINK_ROWS = 500


class SentencePieceEncoder(PieceEncoder):
    """Token ids of texts that each begin with a space, from a SentencePiece BPE model that itself puts one in front.

    Its tokens hold spaces at their beginning only, so a text is cut before each space that follows another character.
    """

    def __init__(self, model_file: str):
        self.processor = SentencePieceProcessor(model_file=model_file)
        self._forget()

    def starts(self, chunk: Chunk) -> np.ndarray:
        space = chunk.data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
        return np.flatnonzero(begins)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.processor.encode([piece[1:] or " " for piece in pieces], num_threads=1)
        # A lone space can't be asked for: the model gives nothing for an empty text.
        ids = [x if piece != " " else [self.processor.piece_to_id("▁")] for x, piece in zip(ids, pieces)]
        return np.concatenate([np.array(x, dtype=np.uint32) for x in ids]), np.array([len(x) for x in ids])

    def token_bytes(self) -> TokenBytes:
        """What each token stands for: its text with spaces for U+2581, or one byte; control tokens stand for nothing."""
        p = self.processor
        return TokenBytes({
            i: bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i) else b"" if p.is_control(i) or p.is_unknown(i)
            else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.get_piece_size())})


@lru_cache(maxsize=1)
def encoders(byte_bpe_file: str, sentencepiece_file: str) -> list[tuple[PieceEncoder, TokenBytes]]:
    """Both encoders with their tokens' bytes, shared by all tasks of one Python process."""
    pairs = [(PieceEncoder(byte_bpe_file), token_bytes(byte_bpe_file))]
    other = SentencePieceEncoder(sentencepiece_file)
    pairs.append((other, other.token_bytes()))
    for encoder, _ in pairs:
        encoder.max_known = MAX_KNOWN
    return pairs


def common_ends(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions in `a` of all values that `b` holds too. Both ascend and share their first and last values.

    `bounds` are such positions that are known from the start, the first and the last one among them.
    """
    found, low, high = [bounds], bounds[:-1], bounds[1:]
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        cut = _follow(a, b, middle, high, 1)
        missed = np.flatnonzero(cut == high)
        cut[missed] = _follow(a, b, middle[missed], low[missed], -1)
        inside = cut > low
        low, high, cut = low[inside], high[inside], cut[inside]
        found.append(cut)
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
    return np.sort(np.concatenate(found))


def _follow(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray, way: int) -> np.ndarray:
    """From each start, the next position of `a` in the direction `way` whose value is in `b`; `stop` is one at the latest."""
    at, moving = start.copy(), np.arange(len(start))
    side = "left" if way > 0 else "right"
    while len(moving):
        here = a[at[moving]]
        other = b[np.searchsorted(b, here, side) - (way < 0)]
        moving, other = moving[other != here], other[other != here]
        at[moving] = np.searchsorted(a, other, side) - (way < 0)
        ended = (at[moving] - stop[moving]) * way >= 0
        at[moving[ended]] = stop[moving[ended]]
        moving = moving[~ended]
    return at


def _decimals(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids as decimal text, each followed by its mark (0: none), end to end, and how long each is."""
    width = len(str(int(ids.max(initial=0))))
    text = np.zeros((len(ids), width + 1), dtype=np.uint8)
    rest = ids.copy()
    for place in range(width - 1, -1, -1):
        text[:, place] = np.where((rest > 0) | (place == width - 1), rest % 10 + 48, 0)
        rest //= 10
    text[:, width] = marks
    return text[text > 0], (text > 0).sum(axis=1)


def _group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray) -> list[str]:
    """One text `a1,a2|b1;a3|b2,b3` for each document; `last` are the numbers of the documents' last groups."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    # Tokens of the first side stand after all tokens of both sides in earlier groups, those of the second after these.
    a_at = np.arange(len(a_ids)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)
    b_at = np.arange(len(b_ids)) + np.repeat(a_cuts + 1, b_sizes)
    ids = np.zeros(len(a_ids) + len(b_ids), dtype=np.uint32)
    ids[a_at], ids[b_at] = a_ids, b_ids
    marks = np.full(len(ids), ord(","), dtype=np.uint8)
    marks[a_at[a_cuts]], marks[b_at[b_cuts]] = ord("|"), ord(";")
    marks[b_at[b_cuts[last]]] = 0
    text, sizes = _decimals(ids, marks)
    ends = np.cumsum(sizes)[b_at[b_cuts[last]]]
    raw = text.tobytes()
    return [raw[i:j].decode() for i, j in zip([0, *ends[:-1]], ends)]


def align_batches(batches: Iterable[pa.RecordBatch], byte_bpe_file: str, sentencepiece_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, space and text) as batches of the columns that `align_tokens` returns."""
    for batch in batches:
        for chunk in text_chunks(batch.column(1), CHUNK_BYTES):
            sides = []
            restored = np.diff(chunk.offsets) > 1
            for encoder, table in encoders(byte_bpe_file, sentencepiece_file):
                ids, bounds = encoder.encode(chunk)
                ends = np.concatenate([[0], np.cumsum(table.sizes(ids))])
                joined, ends_of = table.join(ids), ends[bounds]
                if not np.array_equal(joined, chunk.data):
                    restored &= [np.array_equal(joined[i:j], chunk.data[k:m]) for i, j, k, m in zip(
                        ends_of[:-1], ends_of[1:], chunk.offsets[:-1], chunk.offsets[1:])]
                sides.append((ids, bounds, table))
            counts, kept, all_ends = [], [], []
            for ids, bounds, table in sides:
                n = np.diff(bounds)
                ids = ids[np.repeat(restored, n)]
                counts.append(n * restored)
                kept.append(ids)
                all_ends.append(np.concatenate([[0], np.cumsum(table.sizes(ids))]))
            groups, links = [""] * chunk.n, [b""] * chunk.n
            n_groups = np.zeros(chunk.n, dtype=np.int64)
            if restored.any():
                last = np.cumsum(counts[0][restored]) - 1
                cuts = common_ends(*all_ends, np.concatenate([[0], last + 1]))[1:]
                a_cuts, b_cuts = cuts - 1, np.searchsorted(all_ends[1], all_ends[0][cuts]) - 1
                last_groups = np.searchsorted(a_cuts, last)
                n_groups[restored] = np.diff(last_groups, prepend=-1)
                pairs = np.column_stack([kept[0][a_cuts], kept[1][b_cuts]])
                texts = _group_texts(*kept, a_cuts, b_cuts, last_groups)
                for i, text, first, end in zip(np.flatnonzero(restored), texts, [0, *last_groups[:-1] + 1], last_groups + 1):
                    groups[i], links[i] = text, pairs[first:end].tobytes()
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(chunk.first, chunk.n), "n_a": pa.array(counts[0]),
                "n_b": pa.array(counts[1]), "n_groups": pa.array(n_groups), "groups": pa.array(groups, pa.string()),
                "links": pa.array(links, pa.binary())})


def align_tokens(documents: DataFrame, byte_bpe_file: str, sentencepiece_file: str) -> DataFrame:
    """The tokens of two tokenizers over each text, cut into the smallest groups that cover the same bytes.

    Both tokenizers read the text after one space, special tokens' strings as plain text. Columns: doc_id; n_a, n_b,
    n_groups; groups: the ids of each group in order, as `a1,a2|b1;a3|b2,b3`; links: for each group the last id of either
    side, whose tokens end together, as pairs of little-endian unsigned 32-bit integers. Texts that are null, empty or
    not restored exactly by the tokens of both sides have no tokens. Repeated rows stay, other columns are ignored. Every
    executor must be able to read both files.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(" "), F.col("text").cast("string")))
    return texts.mapInArrow(
        lambda batches: align_batches(batches, byte_bpe_file, sentencepiece_file),
        "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of LINK_ROWS, whose links take little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, LINK_ROWS):
            yield batch.slice(first, LINK_ROWS)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of a batch as one number each, and where each row's begin and end."""
    rows = [np.frombuffer(x.as_py() or b"", dtype=np.uint64) for x in batch.column(batch.num_columns - 1)]
    return np.concatenate([np.zeros(0, np.uint64), *rows]), np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, n): how often each pair of ids is linked in all rows that `align_tokens` gave."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pairs, n = np.unique(_links(batch)[0], return_counts=True)
            ids = pairs.view(np.uint32).reshape(-1, 2).astype(np.int64)
            yield pa.record_batch({"a_id": ids[:, 0], "b_id": ids[:, 1], "n": pa.array(n, pa.int64())})

    return (aligned.select("links").mapInArrow(count, "a_id long, b_id long, n long")
            .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports each row's links: the columns of `aligned` but links, then n_links, n_best, count_sum.

    n_best counts the links whose pair is the most frequent one of its second id, ties included; count_sum adds up the
    frequencies of all links. `aligned` is read twice, so store it first. The table of pairs goes to every task. It can't
    outgrow the vocabularies: tokens that end together are endings of one another, so there are at most as many pairs as
    both vocabularies have bytes.
    """
    rows = link_counts(aligned).toPandas()
    keys = np.ascontiguousarray(rows[["a_id", "b_id"]].to_numpy(dtype=np.uint32)).view(np.uint64).ravel()
    best = rows["n"].to_numpy() == rows.groupby("b_id")["n"].transform("max").to_numpy()
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast((keys[order], rows["n"].to_numpy()[order], best[order]))
    others = [c for c in aligned.columns if c != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in _parts(batches):
            links, bounds = _links(batch)
            at = np.searchsorted(known, links)
            sums = [np.concatenate([[0], np.cumsum(x[at])])[bounds] for x in (n, best)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(np.diff(x), pa.int64()) for x in (bounds, sums[1], sums[0]))],
                names=[*others, "n_links", "n_best", "count_sum"])

    schema = aligned.select(*others).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.select(*others, "links").mapInArrow(look_up, schema)
