"""Byte-level BPE written out: exact token ids by backtracking over longest matches, and decoding by an offset table.

Merging pairs in rank order gives each text exactly one token sequence, and a sequence is that one if each two tokens
next to each other are what merging their joined bytes would give. So a word is encoded from left to right: take the
longest token that matches and fits behind the last one, try shorter ones where none fits, and step back from dead ends.
An Aho-Corasick automaton over the reversed word finds the longest token at every byte in one pass. No position is left
more than once, so time grows with the length of the word alone.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import Chunk, gather_spans, text_chunks
from graphweave.llm.tokens import PieceEncoder

# The usual split of byte-level BPE: English clitics, letters, digits, other marks, white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Pairs of tokens whose fit a process remembers; about 25 MB.
KNOWN_PAIRS = 1 << 17


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 for itself, the rest from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenBytes:
    """The bytes of all tokens end to end, and where each one's begin."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens, default=-1) + 1, dtype=np.int64)
        for token, raw in tokens.items():
            sizes[token] = len(raw)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.data = np.frombuffer(b"".join(tokens[t] for t in sorted(tokens)), dtype=np.uint8)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a sequence of ids stands for."""
        return gather_spans(self.data, self.offsets[ids], self.sizes(ids))


def read_tokens(content: dict) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes of the ordinary tokens of a byte-level BPE file, and the ids of its special tokens."""
    byte_of = byte_characters()
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in content["model"]["vocab"].items()}
    return tokens, {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}


def read_file(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as f:
        return json.load(f)


class Merges:
    """The merges of a byte-level BPE file, and which tokens may stand next to each other."""

    def __init__(self, content: dict):
        ids = content["model"]["vocab"]
        self.ranks, self.parts, self.edges = {}, {}, ({}, {})
        for rank, merge in enumerate(content["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[a], ids[b]] = rank
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], rank))

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge (0 left, 1 right) while a token is merged, each with the rank that ends it."""
        if token not in self.edges[side]:
            symbols, at, until = [], token, math.inf
            while True:
                symbols.append((at, until))
                if at not in self.parts:
                    break
                *halves, until = self.parts[at]
                at = halves[side]
            self.edges[side][token] = symbols
        return self.edges[side][token]

    def fits(self, first: int, second: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens again.

        It does unless a merge across their border comes before the merges that take its symbols away. Of equal merges
        the left one comes first.
        """
        right_edge = self.edge(second, 0)
        for left, left_until in self.edge(first, 1):
            for right, right_until in right_edge:
                rank = self.ranks.get((left, right))
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True


class BacktrackingEncoder(PieceEncoder):
    """Token ids of whole texts; special tokens' strings in a text become their ids."""

    max_known = 400_000  # leaves room for the automaton

    def __init__(self, tokenizer_file: str):
        content = read_file(tokenizer_file)
        tokens, self.special = read_tokens(content)
        self.fits = lru_cache(maxsize=KNOWN_PAIRS)(Merges(content).fits)
        self.size = {i: len(raw) for i, raw in tokens.items()}
        self.matches = ahocorasick.Automaton()
        known = {raw: i for i, raw in tokens.items()}
        self.shorter = {}  # the longest other token that begins each token, or None
        for raw, i in known.items():
            self.matches.add_word(raw[::-1].decode("latin-1"), i)
            self.shorter[i] = next((known[raw[:n]] for n in range(len(raw) - 1, 0, -1) if raw[:n] in known), None)
        self.matches.make_automaton()
        self._forget()

    def starts(self, chunk: Chunk) -> np.ndarray:
        starts, raw = super().starts(chunk), chunk.data.tobytes()
        for text in self.special:
            for found in regex.finditer(regex.escape(text.encode()), raw):
                a, b = found.span()
                if not np.any((chunk.offsets > a) & (chunk.offsets < b)):  # not across two documents
                    starts = np.union1d(starts[(starts <= a) | (starts >= b)], [x for x in (a, b) if x < len(raw)])
        return starts

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for piece in pieces:
            before = len(ids)
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                for word in WORDS.findall(piece):
                    ids += self.encode_word(word.encode())
            counts.append(len(ids) - before)
        return np.array(ids, dtype=np.uint32), np.array(counts, dtype=np.int64)

    def encode_word(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        n, size, shorter = len(word), self.size, self.shorter
        longest, seen = array("I", bytes(4 * n + 4)), -1
        for end, token in self.matches.iter(word[::-1].decode("latin-1")):
            if end != seen:  # of the tokens at one place, the longest comes first
                longest[n - 1 - end], seen = token, end
        path, dead, at, token = [], set(), 0, longest[0]
        while at < n:
            while token is not None and (at + size[token] in dead or path and not self.fits(path[-1], token)):
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= size[token]
                token = shorter[token]
            else:
                path.append(token)
                at += size[token]
                token = longest[at]
        return path


@lru_cache(maxsize=1)
def backtracking_encoder(tokenizer_file: str) -> BacktrackingEncoder:
    """The encoder that all tasks of one Python process share, with the pieces it has learnt."""
    return BacktrackingEncoder(tokenizer_file)


@lru_cache(maxsize=1)
def token_bytes(tokenizer_file: str) -> TokenBytes:
    """The bytes of every token of a byte-level BPE file, special tokens included."""
    tokens, special = read_tokens(read_file(tokenizer_file))
    return TokenBytes(tokens | {i: text.encode() for text, i in special.items()})


def encode_batches(batches: Iterable[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, text) as batches of (doc_id, ids)."""
    encoder = backtracking_encoder(tokenizer_file)
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            ids, bounds = encoder.encode(chunk)
            rows = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"doc_id": batch.column(0).slice(chunk.first, chunk.n), "ids": pa.array(rows, pa.binary())})


def decode_batches(batches: Iterable[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids) with the text of the ids as a third column."""
    table = token_bytes(tokenizer_file)
    for batch in batches:
        texts = [table.join(np.frombuffer(ids.as_py() or b"", dtype=np.uint32)).tobytes().decode(errors="replace")
                 for ids in batch.column(1)]
        yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())})


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text as little-endian unsigned 32-bit integers.

    Ids are those of merging by rank; strings of special tokens become their ids, and none are added. Null and empty
    texts have no ids. Repeated rows and null doc_ids stay, other columns are ignored. `tokenizer_file` is a byte-level
    BPE file that every executor can read.
    """
    return _texts(documents).mapInArrow(lambda batches: encode_batches(batches, tokenizer_file), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids): the text that its ids stand for, special tokens as their strings.

    Bytes that are no UTF-8, as where ids were cut inside a character, become U+FFFD. Null ids count as none.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, tokenizer_file), "doc_id long, ids binary, text string")


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """What `decode_ids` gives for the rows of `encode_texts`, in one pass: (doc_id, ids, text restored from the ids)."""
    return _texts(documents).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, tokenizer_file), tokenizer_file),
        "doc_id long, ids binary, text string")
