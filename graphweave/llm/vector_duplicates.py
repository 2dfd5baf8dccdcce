"""Near-duplicate embeddings by tiled products of 8-bit vectors with exact error bounds.

Each vector lives in the cell of its nearest pivot, a vector of a bounded sample, and visits those cells that lie within
the linking angle beyond the plane between both pivots. So every linked pair meets in a cell, and none is lost. Vectors
within half that angle of their pivot are all linked with each other, so that a large family of near copies is counted,
not compared. The rest of a cell is compared as matrix products of vectors rounded to 8 bits. Each vector's rounding error
bounds the error of its products, so most pairs are settled by the rounded product alone, and only those that could lie on
either side of the threshold are computed again in double precision. Tiles return counts and one link per vector towards
its group, never lists of pairs.

Vectors spread evenly over many dimensions lie near most planes; they visit most cells, and work grows with the square of
their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.operators.components import connected_components
from graphweave.session import stored

MIN_COSINE = 0.95
# Vectors that one side of a tile holds on average, as does a cell while there are enough pivots.
TILE = 4096
# Vectors that pivots are chosen from, and the most pivots for vectors of one length. They change the work, not the result.
SAMPLE, PIVOTS = 4096, 1024
# The parts of a cell: residents that are all linked with each other, its other residents, and visitors.
CORE, FRINGE, GUEST = 0, 1, 2
_SLAB = 512
# Two vectors at least this near to a pivot are linked; the margin is far above any rounding error.
_CORE_COSINE = math.cos(math.acos(MIN_COSINE) / 2) + 1e-9


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1; the largest component goes first, so that no square overflows."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as (8-bit integers, step sizes, norms of the rounding errors)."""
    step = np.abs(x).max(axis=1) / 127
    q = np.rint(x / step[:, None])
    return q.astype(np.int8), step, np.linalg.norm(x - q * step[:, None], axis=1)


def linked(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each unit vector of `x` and each of `y` have a cosine of at least MIN_COSINE."""
    (qx, sx, ex), (qy, sy, ey) = quantised(x), quantised(y)
    # Sums of 8-bit products are whole numbers below 2^24 for up to 1040 dimensions, which single precision holds exactly.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    qx, qy, out = qx.astype(kind), qy.astype(kind).T, np.zeros((len(x), len(y)), dtype=bool)
    sx, sy = sx.astype(kind), sy.astype(kind)
    worst = ex.max() + (1 + ex.max()) * ey.max() + 1e-5
    for a in range(0, len(x), _SLAB):
        part = slice(a, a + _SLAB)
        near = qx[part] @ qy
        near *= sx[part, None]
        near *= sy
        i, j = np.nonzero(near >= MIN_COSINE - worst)
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, and x' is at most ex longer than 1.
        error = ex[a + i] + (1 + ex[a + i]) * ey[j] + 1e-6
        near = near[i, j].astype(np.float64)
        sure = near - error >= MIN_COSINE
        out[a + i, j] = sure
        unsure = ~sure & (near + error >= MIN_COSINE)
        i, j = i[unsure], j[unsure]
        for b in range(0, len(i), 1 << 16):
            u, v = a + i[b : b + (1 << 16)], j[b : b + (1 << 16)]
            out[u, v] = np.einsum("ij,ij->i", x[u], y[v]) >= MIN_COSINE
    return out


def smallest_reached(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of `links` reaches; `left` and `right` are their own ids."""
    rows, columns = left.copy(), right.copy()
    new_row, new_column = links.any(axis=1), links.any(axis=0)
    for start in np.flatnonzero(new_row):
        if not new_row[start]:
            continue
        new_row[start] = False
        front, found = np.array([start]), ([], [])
        while len(front):
            found[0].append(front)
            across = np.flatnonzero(links[front].any(axis=0) & new_column)
            new_column[across] = False
            found[1].append(across)
            front = np.flatnonzero(links[:, across].any(axis=1) & new_row)
            new_row[front] = False
        i, j = (np.concatenate(part) for part in found)
        rows[i] = columns[j] = min(left[i].min(), right[j].min())
    return rows, columns


def _compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """For each vector of two blocks: the copies linked to it in the other one, and the smallest id it reaches."""
    found = [pd.DataFrame({"vec_id": [], "n": [], "reached": []}, dtype=np.int64)]
    for _, rows in tile.groupby(tile["embedding"].str.len()):
        first = rows["block"] == rows["x"]
        one, other = rows[first], rows[~first]
        alone = rows["x"].iloc[0] == rows["y"].iloc[0]
        if alone:
            other = one
        if not len(one) or not len(other):
            continue
        links = linked(unit(one["embedding"]), unit(other["embedding"]))
        if alone:
            np.fill_diagonal(links, False)
        reached = smallest_reached(links, one["vec_id"].to_numpy(), other["vec_id"].to_numpy())
        sides = [(one, links, other, reached[0])] + ([] if alone else [(other, links.T, one, reached[1])])
        for side, towards, far, least in sides:
            n = towards @ far["copies"].to_numpy()
            found.append(pd.DataFrame({"vec_id": side["vec_id"].to_numpy(), "n": n, "reached": least})[n > 0])
    return pd.concat(found, ignore_index=True)


def choose_pivots(sample: pd.Series, wanted: int) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length in `sample`: the number of its first cell and its pivots.

    Vectors with many near copies in the sample go first, and none is within the linking angle of another.
    """
    pivots, first = {}, 0
    for size, vectors in sample.groupby(sample.str.len()):
        x = unit(vectors)
        cosines = x @ x.T
        free, chosen = np.ones(len(x), dtype=bool), []
        for i in np.argsort(-(cosines >= _CORE_COSINE).sum(axis=1), kind="stable"):
            if free[i] and len(chosen) < wanted:
                chosen.append(i)
                free &= cosines[i] < MIN_COSINE
        pivots[int(size)] = (first, x[chosen])
        first += len(chosen)
    return pivots


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, ...).

    n_links counts the other vectors at a cosine of 0.95 or more, exact copies included; component_id is the smallest
    vec_id reachable over such links. Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing, and vectors of different lengths not with each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind))
    usable = F.expr("""vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)
                       AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    there = rows.where("embedding IS NOT NULL")
    total = there.count()
    sample = there.where(F.pmod(F.xxhash64("embedding"), F.lit(max(total // SAMPLE, 1))) == 0).select("embedding").distinct()
    pivots = spark.sparkContext.broadcast(
        choose_pivots(sample.limit(SAMPLE).toPandas()["embedding"], min(PIVOTS, total // TILE + 1)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Home cell and part of each vector, and the cells it visits: of two cells, that with the lower number."""
        apart = {size: np.sqrt(np.maximum(2 - 2 * p @ p.T, 0)) for size, (_, p) in pivots.value.items()}
        for batch in batches:
            # Lengths that the sample lacks share the cell -1.
            home, core, visits = np.full(len(batch), -1), np.zeros(len(batch), dtype=bool), [[]] * len(batch)
            for size, at in batch.groupby(batch["embedding"].str.len()).indices.items():
                if size not in apart:
                    continue
                first, p = pivots.value[size]
                cosines = unit(batch["embedding"].iloc[at]) @ p.T
                nearest = cosines.argmax(axis=1)
                best = cosines.max(axis=1)
                home[at], core[at] = first + nearest, best >= _CORE_COSINE
                # The sine of the angle to the plane between two pivots is the difference of cosines over their distance.
                near = best[:, None] - cosines <= math.sqrt(1 - MIN_COSINE**2) * apart[size][nearest] + 1e-6
                near &= np.arange(len(p)) < nearest[:, None]
                for i, row in zip(at, near):
                    visits[i] = first + np.flatnonzero(row)
            yield batch.assign(home=home, core=core, visits=visits)

    classes = there.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = stored(classes.mapInPandas(
        place, f"embedding {kind}, vec_id long, copies long, home int, core boolean, visits array<int>"), "vectors")
    placed = classes.select("vec_id", "embedding", "copies", F.explode(F.expr(f"""
        concat(array(struct(home AS cell, IF(core, {CORE}, {FRINGE}) AS part)),
               transform(visits, c -> struct(c AS cell, {GUEST} AS part)))""")).alias("place")).select("*", "place.*")

    def blocks(part: int):
        return F.ceil(F.count(F.when(F.col("part") == part, 1)) / TILE).cast("int")

    # One row for each pivot and one more, at most SAMPLE + 1.
    cells = F.broadcast(placed.groupBy("cell").agg(
        blocks(CORE).alias("cores"), blocks(FRINGE).alias("fringes"), blocks(GUEST).alias("guests")))
    # Blocks are numbered part by part. Core vectors needn't be compared with each other; visitors meet at home.
    tiles = (
        placed.join(cells, "cell")
        .withColumn("block", F.expr(f"""CAST(CASE part
            WHEN {CORE} THEN pmod(xxhash64(vec_id), cores) WHEN {FRINGE} THEN cores + pmod(xxhash64(vec_id), fringes)
            ELSE cores + fringes + pmod(xxhash64(vec_id), guests) END AS INT)"""))
        .withColumn("other", F.explode(F.expr(f"""filter(sequence(0, cores + fringes + guests - 1), o ->
            NOT (part = {CORE} AND o < cores) AND NOT (part = {GUEST} AND o >= cores + fringes))""")))
        .select("cell", "vec_id", "embedding", "copies", "block", F.least("block", "other").alias("x"),
                F.greatest("block", "other").alias("y"))
    )
    compared = tiles.groupBy("cell", "x", "y").applyInPandas(_compare_tile, "vec_id long, n long, reached long")
    families = F.broadcast(classes.where("core").groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("reached")))
    counted = classes.where("core").join(families, "home").select("vec_id", (F.col("all") - F.col("copies")).alias("n"), "reached")
    found = stored(compared.union(counted), "links")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    results = (
        classes.join(links, "vec_id", "left").join(component.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    return rows.join(results, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
