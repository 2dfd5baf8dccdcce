"""Token ids of whole texts from a byte-level BPE tokenizer file, each distinct piece of text encoded once per task.

Byte-level BPE files with the usual split pattern never join text across these places: before a space or line feed that
a non-space character follows, after such a line feed, and between a letter and a punctuation mark. Texts are cut there,
and the pieces, mostly single words with the space before them, repeat so often that a table of known pieces answers
nearly all of them. Ids are the same as those of encoding each text in one go.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from graphweave.llm.textbytes import Chunk, gather_spans, span_hashes

# Pieces that a task remembers before it starts afresh; about 100 MB.
MAX_KNOWN = 1_500_000
# Pieces that the tokenizer encodes at a time: what it returns takes some hundred bytes a token until the ids are taken out.
PIECES_AT_ONCE = 1 << 13

# Bytes that begin no white space, neither ASCII's nor Unicode's: other ASCII bytes except the control characters
# 0x1C to 0x1F, and the lead bytes of scripts without space characters.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE1] = True
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def piece_starts(chunk: Chunk) -> np.ndarray:
    """Byte positions where pieces begin, in order; every non-empty document begins with one."""
    data = chunk.data
    solid = _SOLID[data]
    begins = np.zeros(len(data), dtype=bool)
    feed = data == 0x0A
    begins[:-1] = ((data[:-1] == 0x20) | feed[:-1]) & solid[1:]
    begins[chunk.offsets[1:][np.diff(chunk.offsets) > 0] - 1] = False  # what follows is another document
    begins[1:] |= feed[:-1] & solid[1:]
    begins[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    begins[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Encodes chunks of texts; keeps the ids of pieces it has seen, up to `max_known` of them."""

    max_known = MAX_KNOWN

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # sorted hashes of known pieces
        self.slots = np.zeros(0, dtype=np.int64)  # where each one's ids begin in `ids`
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def starts(self, chunk: Chunk) -> np.ndarray:
        """Byte positions where texts may be cut without changing their ids; every non-empty document begins with one."""
        return piece_starts(chunk)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces end to end, and how many each piece has."""
        ids, counts = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for a in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[a : a + PIECES_AT_ONCE]
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoding.ids, dtype=np.uint32))
            counts.append(np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, counts = self.encode_pieces(pieces)
        slots = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)
        self.counts = np.insert(self.counts, at, counts)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): document i's token ids are `ids[bounds[i]:bounds[i + 1]]`."""
        starts = self.starts(chunk)
        ends = np.append(starts[1:], len(chunk.data))
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(chunk.n + 1, dtype=np.int64)
        keys, first, which = np.unique(span_hashes(chunk.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.max_known:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = chunk.data.tobytes()
            self._learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in first[new]])
            at = np.searchsorted(self.keys, keys)
        slots, counts = self.slots[at][which], self.counts[at][which]
        total = np.concatenate([[0], np.cumsum(counts)])
        return gather_spans(self.ids, slots, counts), total[np.searchsorted(starts, chunk.offsets)]


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder that all tasks of one Python process share, with the pieces it has learnt."""
    return PieceEncoder(tokenizer_file)
