"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counts come from every training document: each task adds up its own n-grams, and the sums per language and slot are the
only thing shuffled. The matrix of log-probabilities, languages by slots, is broadcast, and a batch of texts is scored
with it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import LOWER, Chunk, text_chunks

UNDETERMINED = "und"
# Runs of three and of five bytes, the longer ones reaching over letters of two or three bytes.
GRAMS = (3, 5)
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
SMOOTHING = 0.5
# A text is in no known language if n-grams drawn at random explain it better by this factor, as a logarithm. Every byte
# stands in eight n-grams, which count its evidence as often; a key or a name inside a short sentence must not suffice.
FOREIGN_EVIDENCE = 10.0 * sum(GRAMS)
# Digits and ASCII marks say nothing about a language and count as spaces.
_PLAIN = np.array([LOWER[b] if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


def gram_slots(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slots, bounds) for each n-gram length: document i's n-grams are `slots[bounds[i]:bounds[i + 1]]`.

    N-grams that would reach into the next document are left out.
    """
    data = _PLAIN[chunk.data]
    value, length = data.copy(), 1
    for n in GRAMS:
        while length < n:
            value = value[:-1] * np.uint32(257) + data[length:] if len(value) else value
            length += 1
        slots = (value * np.uint32(2_654_435_761)) >> np.uint32(32 - SLOT_BITS)
        inside = np.ones(len(slots), dtype=bool)
        for k in range(1, n):
            inside[np.clip(chunk.offsets[1:] - k, 0, max(len(slots) - 1, 0))[chunk.offsets[1:] - k < len(slots)]] = False
        kept = np.concatenate([[0], np.cumsum(inside)])
        yield slots[inside], kept[np.minimum(chunk.offsets, len(slots))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over one task's documents (text, lang)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for chunk in text_chunks(batch.column(0)):
            names, which = np.unique(langs[chunk.first : chunk.first + chunk.n].astype(str), return_inverse=True)
            for slots, bounds in gram_slots(chunk):
                keys = np.repeat(which, np.diff(bounds)) * SLOTS + slots
                for name, sums in zip(names, np.bincount(keys, minlength=len(names) * SLOTS).reshape(-1, SLOTS)):
                    counts[name] = counts[name] + sums if name in counts else sums
    for name, sums in counts.items():
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "slot": seen.astype(np.int32),
                               "n": sums[seen].astype(np.int64)})


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log-probabilities of each slot in each) from `documents` (text, lang); rows with nulls are left out.

    The result has one row of SLOTS numbers per language, whatever the size of the input.
    """
    sums = (
        documents.select("text", F.col("lang").cast("string").alias("lang")).dropna()
        .mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(set(sums["lang"]))
    counts = np.full((len(names), SLOTS), SMOOTHING)
    counts[np.searchsorted(names, sums["lang"]), sums["slot"]] += sums["n"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def language(training: DataFrame, text: str = "text") -> Column:
    """A struct (lang, score) for the column `text`: one of the languages of `training` (text, lang), and its probability.

    Texts that are null or have no letter, and all texts where nothing can be learnt, are `und` with a score of 0. Ties
    go to the language first in the alphabet.
    """
    names, logs = train(training)
    model = training.sparkSession.sparkContext.broadcast((np.array(names, dtype=object), logs))

    def predict(texts: pa.Array) -> pa.Array:
        names, logs = model.value
        langs, scores = [np.zeros(0, dtype=object)], [np.zeros(0)]
        for chunk in text_chunks(texts):
            total = np.zeros((chunk.n, len(names)))
            for slots, bounds in gram_slots(chunk):
                for k in range(len(names)):
                    sums = np.concatenate([[0], np.cumsum(logs[k][slots], dtype=np.float64)])
                    total[:, k] += sums[bounds[1:]] - sums[bounds[:-1]]
            langs.append(names[total.argmax(axis=1)])
            scores.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))],
                                          ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return nothing
    whole = F.col(text).cast("string")
    found = F.arrow_udf(predict, "lang string, score double")(whole)
    return F.when(F.coalesce(whole.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)


def in_known_language(training: DataFrame, text: str = "text") -> Column:
    """Whether the column `text` is written in one of the languages of `training` (text, lang).

    It isn't if evenly drawn n-grams explain it far better than any language does, as with random letters and languages
    that `training` lacks. Very short texts give too little evidence for that. Texts that are null or have no letter are
    in no language; where nothing can be learnt, all others pass.
    """
    names, logs = train(training)
    model = training.sparkSession.sparkContext.broadcast(logs + np.float32(np.log(SLOTS)))

    def explained(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, dtype=bool)]
        for chunk in text_chunks(texts):
            gain = np.zeros((chunk.n, len(names)))
            for slots, bounds in gram_slots(chunk):
                for k, ratios in enumerate(model.value):
                    sums = np.concatenate([[0], np.cumsum(ratios[slots], dtype=np.float64)])
                    gain[:, k] += sums[bounds[1:]] - sums[bounds[:-1]]
            found.append(gain.max(axis=1) > -FOREIGN_EVIDENCE)
        return pa.array(np.concatenate(found))

    whole = F.col(text).cast("string")
    letters = F.coalesce(whole.rlike(r"\p{L}"), F.lit(False))
    return letters & F.arrow_udf(explained, "boolean")(whole) if names else letters
