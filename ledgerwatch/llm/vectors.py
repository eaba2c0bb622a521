"""Approximate nearest neighbours by cosine, through low-dimensional projections.

Unit vectors are projected onto a few random Gaussian directions. Divided by the
true distance, a projected distance follows a chi-square law whatever the data.
So neighbours are taken in the order of their projected distance, from a
kd-tree, and checked on the original vectors, until a chi-square test says that
a nearer one than those found would have come by now.

The kd-tree's upper part cuts the vectors into cells, one task each. A query
searches its own cell first, then those that the test does not rule out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.stored import stored

DIRECTIONS = 8
CELL_ROWS = 8192
#: The upper part of the tree is cut at medians of a sample of this many vectors.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 128
CERTAINTY = 0.95


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``DIRECTIONS`` (an even number) degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


def usable(vector: str) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rows_of(vectors: pa.ChunkedArray | pd.Series) -> np.ndarray:
    """Vectors of one length as double-precision rows."""
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(vectors), -1)


def project(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], DIRECTIONS))
    return unit @ directions


@dataclass(frozen=True)
class Cells:
    """Boxes of the projected space, from ``low`` to ``high`` in each direction."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def cut(cls, points: np.ndarray, most: float) -> tuple[Cells, list[np.ndarray]]:
        """Halve the points at the median of their widest direction until no box
        holds more than ``most``; also which points each box holds."""
        size = points.shape[1]
        pending = [(np.arange(len(points)), np.full(size, -np.inf), np.full(size, np.inf))]
        boxes = []
        while pending:
            rows, low, high = pending.pop()
            spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(size)
            axis = int(spread.argmax())
            if len(rows) <= most or spread[axis] == 0:
                boxes.append((rows, low, high))
                continue
            at = np.median(points[rows, axis])
            below = points[rows, axis] < at
            if not below.any():
                at = points[rows, axis][points[rows, axis] > at].min()
                below = points[rows, axis] < at
            up, down = low.copy(), high.copy()
            up[axis] = down[axis] = at
            pending += [(rows[below], low, down), (rows[~below], up, high)]
        return cls(np.array([b[1] for b in boxes]), np.array([b[2] for b in boxes])), [b[0] for b in boxes]

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)

    def home(self, points: np.ndarray) -> np.ndarray:
        """The box each point is in."""
        return np.array([((self.low <= p) & (p < self.high)).all(axis=1).argmax() for p in points], np.int64)


def ruled_out(projected: np.ndarray, found: float) -> np.ndarray:
    """Whether vectors at these squared projected distances are surely no nearer
    than the squared distance ``found``."""
    return chi_square(projected / found) >= CERTAINTY if found > 0 else projected > 0


def search_cell(data: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of one cell for each of ``queries``, found so far."""
    out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
    if data.num_rows and queries.num_rows:
        ids, vectors = data["vec_id"].to_numpy(), rows_of(data["vector"])
        points, norms = project(vectors), np.sqrt((vectors**2).sum(axis=1))
        leaves, members = Cells.cut(points, LEAF_ROWS)
        # Boxes are drawn tightly around their points.
        leaves = Cells(np.array([points[m].min(axis=0) for m in members]), np.array([points[m].max(axis=0) for m in members]))
        asked = rows_of(queries["vector"])
        for query, vector, point, worst in zip(
            queries["query"].to_pylist(), asked, project(asked), queries["found"].to_pylist(), strict=True
        ):
            bounds, norm = leaves.squared_distances(point), math.sqrt((vector**2).sum())
            near, scores = np.zeros(0, np.int64), np.zeros(0)
            for leaf in np.argsort(bounds):
                if ruled_out(bounds[leaf], worst):
                    break
                rows = members[leaf]
                near = np.append(near, rows)
                scores = np.append(scores, (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm))
                best = np.lexsort((ids[near], -scores))[:k]
                near, scores = near[best], scores[best]
                if len(near) == k:
                    worst = min(worst, max(0.0, 2 - 2 * scores[-1]))
            out["query"] += [query] * len(near)
            out["vec_id"] += ids[near].tolist()
            out["score"] += scores.tolist()
    return pa.table(out, pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every row of ``queries`` but its own: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision.

    Both hold ``vec_id`` (a whole number) and ``embedding``. Equal scores go to the
    smaller id. Vectors that are null or zero, or hold null or non-finite
    components, take no part; vectors of different lengths are not compared. With
    fewer than ``k`` candidates a query gets them all, with none no row. Other
    columns are ignored. The search is approximate in which vectors it finds, by
    ``CERTAINTY``, never in their scores.
    """
    both = [
        df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
        )
        for df in (vectors, queries)
    ]
    # Of equal vectors only the first ids can be among the nearest; equal queries are searched once.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    data = both[0].withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    data = stored(data)
    asked = both[1].withColumn("query", F.xxhash64("vector"))
    distinct = asked.select("query", "vector").dropDuplicates(["query"])

    cells = {}
    for row in data.groupBy(F.size("vector").alias("length")).count().collect():
        own = data.where(F.size("vector") == row["length"])
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).toPandas()
        share = min(1.0, len(sample) / row["count"])
        cells[row["length"]] = Cells.cut(project(rows_of(sample["vector"])), max(1, CELL_ROWS * share))[0]
    shared = data.sparkSession.sparkContext.broadcast(cells)

    @F.pandas_udf("string")
    def home(vectors: pd.Series) -> pd.Series:
        lengths = vectors.map(len)
        out = pd.Series("", index=vectors.index)
        for length, own in vectors.groupby(lengths):
            if length in shared.value:
                out[own.index] = [f"{length}:{c}" for c in shared.value[length].home(project(rows_of(own)))]
        return out

    @F.pandas_udf("array<string>")
    def others(vectors: pd.Series, homes: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for vector, own, worst in zip(vectors, homes, found, strict=True):
            boxes = shared.value.get(len(vector))
            if boxes is None:
                out.append([])
                continue
            bounds = boxes.squared_distances(project(vector[None].astype(np.float64))[0])
            open_ = np.flatnonzero(~ruled_out(bounds, worst))
            out.append([c for c in (f"{len(vector)}:{i}" for i in open_) if c != own])
        return pd.Series(out)

    def search(at: DataFrame) -> DataFrame:
        return (
            placed.groupBy("cell").cogroup(at.groupBy("cell"))
            .applyInArrow(lambda a, b: search_cell(a, b, k + 1), "query long, vec_id long, score double")
        )

    placed = data.withColumn("cell", home("vector"))
    # No two unit vectors are further apart than 2, so nothing is ruled out at first.
    start = distinct.withColumn("cell", home("vector")).withColumn("found", F.lit(float("inf")))
    first = stored(search(start))
    worst = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    so_far = F.when(F.col("n") > k, F.greatest(2 - 2 * F.col("least"), F.lit(0.0))).otherwise(float("inf"))
    second = (
        start.drop("found").join(worst, "query", "left")
        .withColumn("found", F.coalesce(so_far, F.lit(float("inf"))))
        .withColumn("cell", F.explode(others("vector", "cell", "found")))
        .select("query", "vector", "cell", "found")
    )
    found = first.unionByName(search(second))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "query")
        .join(found, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
