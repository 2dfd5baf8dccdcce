"""Draw documents so that sources, languages and topics have given shares of the tokens.

Tokens are summed per cell, a combination of source, language and topic. Iterative proportional fitting rakes the cell
sums to the three marginals in turn, never above what a cell holds; every value of a facet has a target of its own,
however rare it is. Few cells are raked in numpy, many as a table by grouped sums and joins. A document is then drawn with its cell's share of
fitted tokens as the probability, by a hash of its id, so the same documents are drawn on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import LOWER, span_hashes, split_words, text_chunks
from graphweave.session import stored

FACETS = ("source", "lang", "topic")
# Cells that the driver rakes by itself at most; more stay in Spark.
DRIVER_CELLS = 200_000
TOPIC_BITS, TOPIC_WORD_BYTES = 3, 5
# Raking ends when a round moves less than this share of the tokens, or after so many rounds.
SETTLED, ROUNDS = 1e-6, 200


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            words = split_words(chunk)
            long = words.ends - words.starts >= TOPIC_WORD_BYTES
            hashes = span_hashes(LOWER[chunk.data], words.starts[long], words.ends[long])
            topic = np.zeros(chunk.n, dtype=np.int64)
            for bit in range(TOPIC_BITS):
                sign = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(float) * 2 - 1
                topic |= (np.bincount(words.doc[long], weights=sign, minlength=chunk.n) > 0).astype(np.int64) << bit
            part = {name: batch.column(name).slice(chunk.first, chunk.n) for name in ("doc_id", "source", "lang")}
            yield pa.record_batch(part | {"topic": pa.array([f"topic{t}" for t in topic], pa.string()),
                                          "tokens": np.bincount(words.doc, minlength=chunk.n).astype(np.int64)})


def describe(documents: DataFrame) -> DataFrame:
    """(doc_id, source, lang, topic, tokens) of every row of `documents` (doc_id, text, source, lang, ...).

    tokens counts the text's words. Topics are clusters of texts that share longer words: each is one side of three
    random planes through the space of word counts. Null and empty texts have no tokens and fall into `topic0`.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "source", "lang"))]
    return documents.select(*columns).mapInArrow(
        _describe, "doc_id long, source string, lang string, topic string, tokens long")


def even_out(tokens: np.ndarray, power: float = 0.5) -> np.ndarray:
    """Target shares between the natural ones (power 1) and equal ones (power 0)."""
    share = np.where(tokens > 0, np.maximum(tokens, 1e-9) ** power, 0)
    return share / max(share.sum(), 1e-9)


def rake(held: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], total: float) -> np.ndarray:
    """Fit the cells `held` to marginal shares `targets` of `total`, no cell above what it holds.

    For each facet, `values` has the number of each cell's value, and `targets` the share of each value.
    """
    fitted = held * (total / max(held.sum(), 1e-9))
    for _ in range(ROUNDS):
        before = fitted
        for value, target in zip(values, targets):
            now = np.bincount(value, weights=fitted, minlength=len(target))
            factor = np.where(now > 0, target * total / np.where(now > 0, now, 1), 0)
            fitted = np.minimum(fitted * factor[value], held)
        if np.abs(fitted - before).sum() <= SETTLED * total:
            break
    return fitted


def _rake_few(cells: DataFrame, keep: float, given: dict[str, dict[str | None, float]]) -> DataFrame:
    """`cells` with their probability, raked by the driver."""
    rows = cells.toPandas()
    held, values, shares = rows["tokens"].to_numpy(dtype=float), [], []
    for facet in FACETS:
        value, names = pd.factorize(rows[facet].astype(object), use_na_sentinel=False)
        if facet in given:
            share = np.array([given[facet].get(None if pd.isna(n) else n, 0.0) for n in names])
            shares.append(share / max(sum(given[facet].values()), 1e-9))
        else:
            shares.append(even_out(np.bincount(value, weights=held, minlength=len(names))))
        values.append(value)
    fitted = rake(held, values, shares, keep * held.sum())
    probability = np.where(held > 0, fitted / np.maximum(held, 1), keep)
    names = [[None if pd.isna(n) else n for n in rows[facet]] for facet in FACETS]
    schema = ", ".join(f"{f} string" for f in FACETS) + ", probability double"
    return F.broadcast(cells.sparkSession.createDataFrame(list(zip(*names, probability.tolist())), schema))


def _rake_many(cells: DataFrame, keep: float, given: dict[str, dict[str | None, float]]) -> DataFrame:
    """`cells` with their probability, raked in the same steps as by `rake` without leaving Spark."""
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = {}
    for facet in FACETS:
        if facet in given:
            share = cells.sparkSession.createDataFrame(
                [(name, float(x)) for name, x in given[facet].items()], "value string, target double")
        else:
            share = stored(cells.groupBy(F.col(facet).alias("value")).agg(F.sqrt(F.sum("tokens")).alias("target")), "mixing-targets")
        whole = max(share.agg(F.sum("target")).first()[0] or 0, 1e-9)
        targets[facet] = share.withColumn("target", F.col("target") * (total / whole))
    fitted = cells.withColumn("fitted", F.col("tokens") * float(keep))
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("fitted"))
        for facet, target in targets.items():
            now = fitted.groupBy(F.col(facet).alias("present")).agg(F.sum("fitted").alias("now"))
            factors = now.join(target, F.col("present").eqNullSafe(F.col("value")), "left").select(
                "present", F.when(F.col("now") > 0, F.coalesce("target", F.lit(0.0)) / F.col("now")).otherwise(0.0).alias("factor"))
            fitted = stored(fitted.join(factors, F.col(facet).eqNullSafe(F.col("present"))).select(
                *FACETS, "tokens", "before", F.least(F.col("fitted") * F.col("factor"), F.col("tokens")).alias("fitted")), "mixing-cells")
        if (fitted.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0) <= SETTLED * total:
            break
    return fitted.select(*FACETS, F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(float(keep)).alias("probability"))


def mix(described: DataFrame, keep: float = 0.7, targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """`described` (see `describe`) with the columns probability and drawn.

    About `keep` of all tokens are drawn. `targets` gives a facet's values their shares of them, None standing for all
    values not named, null among them; a facet without targets has the natural shares of all its values evened out, null
    being one of them. Where a cell holds too little for its share, all of it is drawn. Rows that repeat a doc_id are
    drawn or left together if they share a cell; a null id is one id. An empty table gives an empty result.
    """
    given = {facet: shares for facet, shares in (targets or {}).items() if shares}
    value = {f: F.when(F.col(f).isin([n for n in given[f] if n is not None]), F.col(f)) if f in given else F.col(f) for f in FACETS}
    cells = stored(described.groupBy(*(value[f].alias(f) for f in FACETS)).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    raked = (_rake_few if cells.count() <= DRIVER_CELLS else _rake_many)(cells, keep, given)
    table = raked.select(*(F.col(f).alias(f"{f}_cell") for f in FACETS), "probability")
    same = [value[f].eqNullSafe(F.col(f"{f}_cell")) for f in FACETS]
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return described.join(table, same, "left").drop(*(f"{f}_cell" for f in FACETS)).withColumn(
        "drawn", chance < F.col("probability"))
