"""Toxicity scores from class-conditional Kneser-Ney models.

Each class, toxic and ordinary, has a model of its own that predicts every word from the one before it. Counts are
discounted, and what that frees goes to a simpler distribution: from pairs of words to single words, from there to word
beginnings, which count by how many different words of the class begin so, and at last to the beginnings of both classes
together. A rare ending of a word with many toxic forms thus counts as toxic, while one toxic word says little about
others that begin like it.

Insults are few words inside long ordinary texts. The two log-likelihoods are therefore compared at several lengths,
always per word: over the whole text and over its one, two and three most telling words, with and without the word before.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import LOWER, Chunk, span_hashes, split_words, text_chunks
from graphweave.llm.training import fit_logistic, labelled_sample, sigmoid

BEGINNING = 4  # characters
DISCOUNT = 0.75
TOP = 3
FEATURES = 2 * (1 + TOP)
FOLDS = 5

# Everything but ASCII letters and digits and the bytes of other scripts separates words here.
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def expressions(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each word and of its beginning, index of its document), in text order."""
    data = np.where(_WORD_BYTE[chunk.data], LOWER[chunk.data], 0x20).astype(np.uint8)
    words = split_words(Chunk(chunk.first, data, chunk.offsets))
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.minimum(np.searchsorted(characters, words.starts) + BEGINNING, len(characters) - 1)
    begun = np.minimum(words.ends, characters[at])
    spans = [span_hashes(data, words.starts, ends) >> np.uint64(32) for ends in (words.ends, begun)]
    return np.column_stack(spans).astype(np.uint32), words.doc


def _by_document(chunk: Chunk) -> list[np.ndarray]:
    words, doc = expressions(chunk)
    return np.split(words, np.searchsorted(doc, np.arange(1, chunk.n)))


@dataclass
class Table:
    """Values of sorted keys, and what other keys get."""

    keys: np.ndarray
    values: np.ndarray
    other: float = 0.0

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), self.other)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.other)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two 32-bit hashes as one number."""
    return first.astype(np.uint64) << np.uint64(32) | second


def _form(words: np.ndarray) -> np.ndarray:
    """Each word with its beginning."""
    return _joined(words[:, 0], words[:, 1])


def _pairs(words: np.ndarray) -> np.ndarray:
    """Each word but the first with the one before it."""
    return _joined(words[:-1, 0], words[1:, 0])


def _count(parts: list[Iterable[np.ndarray]], least: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct numbers that occur at least so often, sorted, with their counts in the first and in the second part.

    Numbers are counted by their first bits in turn, so that rare ones, which are most, never take room together.
    """
    parts = [np.concatenate([np.zeros(0, np.uint64), *part]) for part in parts]
    kept, counts = [], ([], [])
    for top in range(16):
        found = [np.unique(x[x >> np.uint64(60) == top], return_counts=True) for x in parts]
        keys = np.union1d(found[0][0], found[1][0])
        both = np.zeros((2, len(keys)), dtype=np.int32)
        for n, (own, times) in zip(both, found):
            n[np.searchsorted(keys, own)] = times
        often = both.sum(axis=0) >= least
        kept.append(keys[often])
        for into, n in zip(counts, both):
            into.append(n[often])
    return np.concatenate(kept), [np.concatenate(n) for n in counts]


def _discounted(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Probabilities from discounted counts, and the share that the discounts free."""
    found = np.maximum(counts - DISCOUNT, 0) / max(counts.sum(), 1)
    return found, 1 - found.sum()


class ClassModels:
    """Probabilities of words in toxic text against ordinary text, learnt from (label, expressions) of texts."""

    def __init__(self, sample: list[tuple[int, np.ndarray]]):
        texts = [[x.reshape(-1, 2) for y, x in sample if y == label] for label in (0, 1)]
        words, counts = _count([map(_form, part) for part in texts])
        vocabulary, first = np.unique((words >> np.uint64(32)).astype(np.uint32), return_index=True)
        beginnings, stem = np.unique(words[first].astype(np.uint32), return_inverse=True)
        counts = [np.add.reduceat(n, first) if len(n) else n for n in counts]  # a few words share their hash
        # A beginning counts by the different words that begin so, in a class and in both.
        kinds = np.bincount(stem, minlength=len(beginnings))
        shared = (kinds + 0.5) / (kinds.sum() + 0.5 * (len(kinds) + 1))
        unseen = 0.5 / (kinds.sum() + 0.5 * (len(kinds) + 1))
        word, rare, other = [], [], []
        for n in counts:
            own, freed = _discounted(np.bincount(stem, weights=n > 0, minlength=len(beginnings)))
            begins = own + freed * shared
            own, left = _discounted(n)
            word.append(own + left * begins[stem] / (kinds[stem] + 1))
            rare.append(left * begins)
            other.append(left * freed * unseen)
        self.words = Table(vocabulary, np.log(word[1] / word[0]).astype(np.float32), np.nan)
        self.beginnings = Table(beginnings, np.log(rare[1] / rare[0]).astype(np.float32), float(np.log(other[1] / other[0])))

        # Pairs that occur once in all say nothing yet; a word's followers share what the discounts of its pairs free.
        pairs, in_class = _count([map(_pairs, part) for part in texts], least=2)
        before = np.searchsorted(vocabulary, (pairs >> np.uint64(32)).astype(np.uint32))
        after = np.searchsorted(vocabulary, pairs.astype(np.uint32))
        found, free = [], []
        for n, total, single in zip(in_class, counts, word):
            own = np.maximum(n - DISCOUNT, 0) / np.maximum(total[before], 1)
            free.append(1 - np.bincount(before, weights=own, minlength=len(vocabulary)))
            found.append(own + free[-1][before] * single[after])
        self.pairs = Table(pairs, np.log(found[1] / found[0]).astype(np.float32), np.nan)
        self.followers = Table(vocabulary, np.log(free[1] / free[0]).astype(np.float32))

    def log_ratios(self, words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the log of its toxic over its ordinary probability: by itself, and after the word before it."""
        alone = self.words[words[:, 0]]
        new = np.flatnonzero(np.isnan(alone))
        alone[new] = self.beginnings[words[new, 1]]
        after = alone.copy()
        inner = np.flatnonzero(doc[1:] == doc[:-1]) + 1
        pair = self.pairs[_joined(words[inner - 1, 0], words[inner, 0])]
        after[inner] = np.where(np.isnan(pair), alone[inner] + self.followers[words[inner - 1, 0]], pair)
        return alone, after


def evidence(words: np.ndarray, doc: np.ndarray, n: int, models: ClassModels) -> np.ndarray:
    """Mean log ratios per word of each of `n` documents: over all words, then over its top one, two and three."""
    counts = np.bincount(doc, minlength=n)
    first, out = np.cumsum(counts) - counts, np.zeros((n, FEATURES))
    for part, value in enumerate(models.log_ratios(words, doc)):
        column = part * (1 + TOP)
        out[:, column] = np.bincount(doc, weights=value, minlength=n) / np.maximum(counts, 1)
        value, total = value[np.lexsort((-value, doc))], np.zeros(n)
        for k in range(TOP):
            there = counts > k
            total[there] += value[first[there] + k]
            out[:, column + k + 1] = total / (k + 1)
    return out


def _unseen_evidence(sample: list[tuple[int, np.ndarray]], fold: int) -> tuple[np.ndarray, np.ndarray]:
    """(evidence, label) of the texts of one fold by models learnt from all others."""
    part = [(label, words.reshape(-1, 2)) for label, words in sample[fold::FOLDS]]
    if not part:
        return np.zeros((0, FEATURES)), np.zeros(0)
    models = ClassModels([s for i, s in enumerate(sample) if i % FOLDS != fold])
    doc = np.repeat(np.arange(len(part)), [len(words) for _, words in part])
    return evidence(np.concatenate([words for _, words in part]), doc, len(part), models), np.array([float(y) for y, _ in part])


def toxicity_score(documents: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """The score of the column `text`, near 1 for toxic texts and near 0 for others.

    Learns from the texts of `documents` (doc_id, text) and `labels` (doc_id, toxic), outside the held-out fold. Null,
    empty and wordless texts get the score of a text without evidence. Without usable labels, or with labels of one
    class only, scores follow that class's share.
    """
    sample = labelled_sample(documents, labels, "toxic", _by_document, np.uint32)
    # Weights are fitted on evidence from other texts' counts: in a text's own counts its rare words stand out.
    seen, y = zip(*(_unseen_evidence(sample, fold) for fold in range(FOLDS)))
    weights = fit_logistic(np.concatenate(seen), np.concatenate(y), penalty=1.0)
    model = documents.sparkSession.sparkContext.broadcast((ClassModels(sample), weights))

    def score(texts: pa.Array) -> pa.Array:
        models, weights = model.value
        found = [evidence(*expressions(chunk), chunk.n, models) for chunk in text_chunks(texts)]
        return pa.array(sigmoid(np.concatenate([np.zeros((0, FEATURES)), *found]) @ weights[:-1] + weights[-1]))

    return F.arrow_udf(score, "double")(F.col(text).cast("string"))
