"""What the text classifiers share: training folds, bounded labelled samples and a small logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import Chunk, text_chunks

# Labelled documents that a classifier is fitted on at most, and the longest text among them in bytes. Both bound what
# the driver receives; scoring has no such bounds.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_TEXT_BYTES = 1 << 16


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, encode: Callable[[Chunk], list[np.ndarray]], kind: type
) -> list[tuple[int, np.ndarray]]:
    """(label, encoded text) of at most SAMPLE_DOCUMENTS training documents, drawn evenly by a hash of their ids.

    Rows without an id, a text or a label of 0 or 1 are left out, as are those of the held-out fold. `encode` gives one
    array of type `kind` for each document of a chunk.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_DOCUMENTS)
    )
    texts = documents.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(chunk.first, chunk.n),
                    "label": batch.column(1).slice(chunk.first, chunk.n),
                    "code": pa.array([x.tobytes() for x in encode(chunk)], pa.binary()),
                })

    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").mapInArrow(
        encoded, "doc_id long, label int, code binary").toPandas().sort_values(["doc_id", "label", "code"])
    return [(y, np.frombuffer(code, dtype=kind)) for y, code in zip(rows["label"], rows["code"])]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights, the constant last, of a logistic regression fitted by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
