"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words. Every passage is encoded from what its bytes and words look like: letter
case, marks, digits, line breaks, word lengths and repetition. Only whole documents are labelled, so the model learns
from these labels where to look: a gated attention weight for each passage, and a score of the weighted mean passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import LOWER, Chunk, span_hashes, split_words, text_chunks
from graphweave.llm.training import labelled_sample, sigmoid

PASSAGE_WORDS = 64
HIDDEN, GATE = 16, 8
EPOCHS, BATCH, STEP = 30, 64, 0.01

_upper = [chr(b).isascii() and chr(b).isupper() for b in range(256)]
_digit = [0x30 <= b <= 0x39 for b in range(256)]
_stop = [chr(b) in ".,;:" for b in range(256)]
_mark = [0x20 < b < 0x7F and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-" for b in range(256)]
_feed = [b == 0x0A for b in range(256)]
_wide = [b >= 0xC0 for b in range(256)]
_CLASSES = [np.array(c, dtype=np.int32) for c in (_upper, _digit, _stop, _mark, _feed, _wide)]
FEATURES = len(_CLASSES) + 6


def passages(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, index of its document); each document without words has one passage of zeros."""
    words = split_words(chunk)
    n = len(words.starts)
    counts = np.bincount(words.doc, minlength=chunk.n)
    place = np.arange(n) - (np.cumsum(counts) - counts)[words.doc]
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    x = np.zeros((len(first), FEATURES), dtype=np.float32)
    if n:
        size = np.diff(np.append(first, n))
        start, end = words.starts[first], words.ends[np.append(first[1:], n) - 1]
        for k, members in enumerate(_CLASSES):
            sums = np.concatenate([[0], np.cumsum(members[chunk.data], dtype=np.int64)])
            x[:, k] = (sums[end] - sums[start]) / (end - start)
        hashes = span_hashes(LOWER[chunk.data], words.starts, words.ends)
        again = np.zeros(n)
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
        passage = np.repeat(np.arange(len(first)), size)
        keys = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(first))
        length = (words.ends - words.starts).astype(float)
        mean = np.add.reduceat(length, first) / size
        x[:, -6] = np.add.reduceat(again, first) / size
        x[:, -5] = distinct / size
        x[:, -4] = np.minimum(mean, 40) / 10
        x[:, -3] = np.minimum(np.sqrt(np.maximum(np.add.reduceat(length**2, first) / size - mean**2, 0)), 40) / 10
        x[:, -2] = np.add.reduceat((length == 1).astype(float), first) / size
        x[:, -1] = np.log1p(size) / 4
    empty = np.flatnonzero(counts == 0)
    doc = np.concatenate([words.doc[first], empty])
    order = np.argsort(doc, kind="stable")
    return np.concatenate([x, np.zeros((len(empty), FEATURES), dtype=np.float32)])[order], doc[order]


def _by_document(chunk: Chunk) -> list[np.ndarray]:
    x, doc = passages(chunk)
    return np.split(x, np.searchsorted(doc, np.arange(1, chunk.n)))


class AttentionModel:
    """Encoder h = relu(xE), weights a = softmax(w(tanh(hV) * sigmoid(hU))) within a document, score sigmoid(c * sum(ah))."""

    def __init__(self, x: np.ndarray):
        rng = np.random.default_rng(5)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        shapes = {"E": (FEATURES + 1, HIDDEN), "V": (HIDDEN, GATE), "U": (HIDDEN, GATE), "w": (GATE,), "c": (HIDDEN,)}
        self.weights = {k: rng.normal(size=shape) / np.sqrt(shape[0]) for k, shape in shapes.items()} | {"b": np.zeros(1)}

    def forward(self, x: np.ndarray, doc: np.ndarray) -> dict[str, np.ndarray]:
        """Every value of the model for passages `x` sorted by `doc`, whose numbers have no gaps."""
        p = self.weights
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        h = np.maximum(x @ p["E"], 0)
        tanh, gate = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        logit = (tanh * gate) @ p["w"]
        first = np.searchsorted(doc, np.arange(doc[-1] + 1))
        power = np.exp(logit - np.maximum.reduceat(logit, first)[doc])
        a = power / np.add.reduceat(power, first)[doc]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "a": a, "z": z, "score": sigmoid(z @ p["c"] + p["b"])}

    def gradients(self, x: np.ndarray, doc: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f = self.weights, self.forward(x, doc)
        error = (f["score"] - y) / len(y)
        dz = (error[:, None] * p["c"])[doc]
        da = (dz * f["h"]).sum(axis=1)
        first = np.searchsorted(doc, np.arange(len(y)))
        dlogit = f["a"] * (da - np.add.reduceat(f["a"] * da, first)[doc])
        dgated = dlogit[:, None] * p["w"]
        dtanh = dgated * f["gate"] * (1 - f["tanh"] ** 2)
        dgate = dgated * f["tanh"] * f["gate"] * (1 - f["gate"])
        dh = (f["a"][:, None] * dz + dtanh @ p["V"].T + dgate @ p["U"].T) * (f["h"] > 0)
        return {"E": f["x"].T @ dh, "V": f["h"].T @ dtanh, "U": f["h"].T @ dgate,
                "w": (f["tanh"] * f["gate"]).T @ dlogit, "c": f["z"].T @ error, "b": error.sum(keepdims=True)}


def train(sample: list[tuple[int, np.ndarray]]) -> AttentionModel:
    """Fit the model to (label, passage features) of labelled documents with Adam."""
    bags = [x.reshape(-1, FEATURES) for _, x in sample]
    model = AttentionModel(np.concatenate(bags or [np.zeros((1, FEATURES))]))
    y = np.array([label for label, _ in sample], dtype=float)
    if y.min(initial=1) == y.max(initial=0) or not len(y):  # nothing tells the classes apart
        share = (y.sum() + 1) / (len(y) + 2)
        model.weights |= {"c": np.zeros(HIDDEN), "b": np.log([share / (1 - share)])}
        return model
    rng, moments, step = np.random.default_rng(6), {k: (0.0, 0.0) for k in model.weights}, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for a in range(0, len(order), BATCH):
            part, step = order[a : a + BATCH], step + 1
            doc = np.repeat(np.arange(len(part)), [len(bags[i]) for i in part])
            for k, g in model.gradients(np.concatenate([bags[i] for i in part]), doc, y[part]).items():
                m, v = 0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g**2
                moments[k] = m, v
                rate = STEP * (1 - epoch / EPOCHS) / (1 - 0.9**step)
                model.weights[k] = model.weights[k] - rate * m / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def quality_score(documents: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """The score of the column `text`, from 0 for junk to 1 for good texts.

    Learns from the texts of `documents` (doc_id, text) and `labels` (doc_id, quality), outside the held-out fold. Null,
    empty and wordless texts are one passage of zeros and score alike. With labels of one class only, all texts get its
    share, and 0.5 without any.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        train(labelled_sample(documents, labels, "quality", _by_document, np.float32)))

    def score(texts: pa.Array) -> pa.Array:
        scores = [model.value.forward(*passages(chunk))["score"] for chunk in text_chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return F.arrow_udf(score, "double")(F.col(text).cast("string"))
