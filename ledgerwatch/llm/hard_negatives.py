"""Mine hard negatives: for a row and one like it, the most similar rows of other labels
that are still clearly less similar.

Similarity is the inner product. With one more component that brings all rows to the same
length, rows of a given inner product with an anchor lie at one distance from it, so a
range of similarity is a ring around the anchor. The rows are kept in a tree that splits
the space between several points at a time, each row going to the nearest. Every split
point knows the range of its distances to the rows of each of its siblings; a sibling
whose range a ring misses is left out. What remains are leaves, which are searched exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.stored import stored
from ledgerwatch.llm.vectors import rows_of

WAYS = 8
#: The tree is split on a sample of this many rows; every row is then sorted into it.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 4096
#: Queries that a task compares with one leaf.
BLOCK_QUERIES = 2048
#: Allowance for rounding in distances, as a share of the rows' length.
SLACK = 1e-6
FOUND = "query long, ring int, vec_id long, score long"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


@dataclass
class Tree:
    """Split points of each node and where they lead: to a node, or to a leaf (~ its number)."""

    length: float
    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    #: Least and greatest distance of each split point to the rows of each sibling, by node.
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Rows with one more component, so that all have the same length."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def grow(self, sample: np.ndarray, most: float) -> int:
        """Split lifted rows until leaves hold at most ``most`` of them; where this part starts."""
        spread = [0]
        while len(sample) > most and len(spread) < WAYS:
            # The next split point is the row farthest from those before it.
            apart = distances(sample, sample[spread]).min(axis=1)
            if apart.max() <= SLACK * self.length:
                break
            spread.append(int(apart.argmax()))
        if len(spread) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        at, points = len(self.points), sample[spread]
        self.points.append(points)
        self.children.append([])
        nearest = distances(sample, points).argmin(axis=1)
        self.children[at] = [self.grow(sample[nearest == i], most) for i in range(len(points))]
        return at

    def sort_in(self, lifted: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Fill ``leaf`` with the leaf of each row; on the way, yield each node with its
        rows' distances to the split points and the nearest one."""
        pending = [(0 if self.points else ~0, np.arange(len(lifted)))]
        while pending:
            at, rows = pending.pop()
            if at < 0:
                leaf[rows] = ~at
            elif len(rows):
                apart = distances(lifted[rows], self.points[at])
                nearest = apart.argmin(axis=1)
                yield at, apart, nearest
                pending += [(child, rows[nearest == i]) for i, child in enumerate(self.children[at])]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int64)
        for _ in self.sort_in(self.lift(vectors), leaf):
            pass
        return leaf

    def reached(self, vector: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
        """Leaves that may hold rows whose inner product with ``vector`` lies in one of the ranges."""
        both = (vector**2).sum() + self.length**2
        inner, outer = (np.sqrt(np.maximum(both - 2 * x, 0)) for x in (high, low))
        query, slack, out = np.append(vector, 0.0)[None], SLACK * self.length, []
        pending = [0 if self.points else ~0]
        while pending:
            at = pending.pop()
            if at < 0:
                out.append(~at)
                continue
            size = len(self.points[at])
            apart = distances(query, self.points[at])[0][:, None]
            # How far from each split point the rows of a ring can be: one column a ring.
            least, most = np.maximum(apart - outer, inner - apart) - slack, apart + outer + slack
            near, far = self.near[at, :size, :size, None], self.far[at, :size, :size, None]
            open_ = ((near <= most[:, None]) & (far >= least[:, None])).all(axis=0).any(axis=1)
            pending += [child for child, kept in zip(self.children[at], open_, strict=True) if kept]
        return out


def plant(rows: DataFrame) -> Tree:
    """The tree of all ``rows`` (``vec_id``, ``vector``): split on a sample, with the
    distance ranges of every row."""
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    facts = rows.agg(F.count("*").alias("n"), F.max(squares).alias("longest")).first()
    tree = Tree(math.sqrt(facts["longest"] or 0.0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).toPandas()["vector"]
    if len(sample):
        tree.grow(tree.lift(rows_of(sample)), LEAF_ROWS * len(sample) / facts["n"])
    if not tree.points:
        return tree
    tree.near = np.full((len(tree.points), WAYS, WAYS), np.inf)
    tree.far = -tree.near

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = tree.near.copy(), tree.far.copy()
        for batch in batches:
            vectors = rows_of(pa.chunked_array([batch["vector"]]))
            for at, apart, nearest in tree.sort_in(tree.lift(vectors), np.zeros(len(vectors), np.int64)):
                for child in np.unique(nearest):
                    own = apart[nearest == child]
                    size = own.shape[1]
                    near[at, :size, child] = np.minimum(near[at, :size, child], own.min(axis=0))
                    far[at, :size, child] = np.maximum(far[at, :size, child], own.max(axis=0))
        seen = np.flatnonzero(np.isfinite(near))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, near.flat[seen], far.flat[seen])], ["place", "near", "far"])

    found = rows.select("vector").mapInArrow(ranges, "place long, near double, far double")
    for row in found.groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.near.flat[row["place"]], tree.far.flat[row["place"]] = row["near"], row["far"]
    return tree


def search_leaf(data: pa.Table, queries: pa.Table, k: int, same_label: bool) -> pa.Table:
    """For each query and each of its ranges, the first ``k`` rows of a leaf in it."""
    out: dict[str, list] = {"query": [], "ring": [], "vec_id": [], "score": []}
    if data.num_rows and queries.num_rows:
        data = data.sort_by("vec_id")
        ids, labels, vectors = data["vec_id"].to_numpy(), data["label"].to_numpy(), rows_of(data["vector"])
        for start in range(0, queries.num_rows, 256):
            some = queries.slice(start, 256)
            scores = rows_of(some["vector"]) @ vectors.T
            order = np.argsort(-scores, axis=1, kind="stable")
            for i, (query, label, low, high) in enumerate(zip(*(some[c].to_pylist() for c in ("query", "label", "low", "high")), strict=True)):
                rows = order[i][(labels[order[i]] == label) == same_label]
                falling = -scores[i][rows]
                firsts, lasts = np.searchsorted(falling, -np.array(high)), np.searchsorted(falling, -np.array(low), side="right")
                for ring, (first, last) in enumerate(zip(firsts, lasts, strict=True)):
                    near = rows[first : min(last, first + k)]
                    out["query"] += [query] * len(near)
                    out["ring"] += [ring] * len(near)
                    out["vec_id"] += ids[near].tolist()
                    out["score"] += scores[i][near].astype(np.int64).tolist()
    return pa.table(out, pa.schema([("query", pa.int64()), ("ring", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())]))


class Searcher:
    """Finds the best rows within ranges of similarity, for many queries at once."""

    def __init__(self, rows: DataFrame):
        tree = plant(rows)
        self.tree = rows.sparkSession.sparkContext.broadcast(tree)
        shared = self.tree

        @F.pandas_udf("long")
        def leaf(vectors: pd.Series) -> pd.Series:
            return pd.Series(shared.value.leaf_of(rows_of(vectors)))

        self.leaf = leaf
        placed = rows.withColumn("leaf", leaf("vector"))
        # A leaf that grew beyond the sample's forecast is searched in several parts.
        sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
        parts = {leaf: math.ceil(n / (2 * LEAF_ROWS)) for leaf, n in sizes.items()}
        self.parts = F.create_map(*[F.lit(x) for pair in sorted(parts.items()) for x in pair]) if parts else F.lit(None).cast("map<long,int>")
        self.placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), self.parts[F.col("leaf")]))

    def _search(self, queries: DataFrame, k: int, same_label: bool, blocks: int) -> DataFrame:
        """Search the ``leaf`` that each row of ``queries`` names."""
        asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), self.parts[F.col("leaf")] - 1)))
        asked = asked.withColumn("part", F.col("part").cast("long")).withColumn("block", F.pmod("query", F.lit(blocks)))
        data = self.placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        keys = ["leaf", "part", "block"]
        return data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda a, b: search_leaf(a, b, k, same_label), FOUND)

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """At least the best ``k`` rows for each of ``queries`` (``query``, ``label``, ``vector``)
        in each of its ranges of similarity, from ``low`` to ``high``.

        The query's own leaf comes first. What it holds narrows the ranges for the others.
        """
        shared = self.tree

        @F.pandas_udf("array<long>")
        def others(vectors: pd.Series, own: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            return pd.Series([
                [leaf for leaf in shared.value.reached(v.astype(np.float64), lo, hi) if leaf != home]
                for v, home, lo, hi in zip(vectors, own, low, high, strict=True)
            ])

        start = stored(queries.withColumn("leaf", self.leaf("vector")))
        blocks = max(1, math.ceil(start.count() / BLOCK_QUERIES))
        first = stored(self._search(start, k, same_label, blocks))
        full = first.groupBy("query", "ring").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
        least = full.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("ring", F.col("least").cast("double")))).alias("least"))
        narrowed = F.transform("low", lambda x, ring: F.coalesce(F.greatest(x, F.col("least")[ring]), x))
        rest = start.join(least, "query", "left").withColumn("low", narrowed).drop("least")
        rest = rest.withColumn("leaf", F.explode(others("vector", "leaf", "low", "high")))
        return first.unionByName(self._search(rest, k, same_label, blocks))


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For every row of ``anchors`` its ``positives`` most similar ``vectors`` of the same
    label, and for each of these the ``negatives`` most similar of other labels whose
    similarity is within ``percent`` of the positive's.

    Both hold ``vec_id``, ``embedding`` and ``label``, and anchors are among the vectors.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Components are rounded down to whole numbers
    after multiplication with ``scale``, so scores are exact, as long as they stay below
    2**53; ties go to the smaller id.

    Rows with a null id, label or vector, or with null or non-finite components, take no
    part. Shorter vectors count as filled up with zeros. Rows that repeat exactly count
    once, and those with an anchor's id are never its partners. With fewer candidates than
    asked for, all are returned; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    given = [
        df.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")
        )
        for df in (vectors, anchors)
    ]
    width = given[0].agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows, asked = (df.withColumn("vector", filled).distinct() for df in given)
    # Of equal rows only the first ids can be among the best.
    copies = Window.partitionBy(F.xxhash64("vector"), "label", "vector").orderBy("vec_id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    searcher = Searcher(stored(kept))

    asked = stored(asked.withColumn("query", F.xxhash64("vector", "label")))
    queries = asked.select("query", "label", "vector").dropDuplicates(["query"])
    everything = [F.array(F.lit(x)).alias(name) for name, x in (("low", -math.inf), ("high", math.inf))]
    alike = searcher.best(queries.select("*", *everything), positives + 1, same_label=True)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(
        asked.select(F.col("vec_id").alias("anchor_id"), "query")
        .join(alike.select("query", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "query")
        .where("anchor_id != positive_id")
        .withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") <= positives)
        .drop("place")
    )

    # Copies of an anchor share their ranges. Below 0 a range would end before it starts.
    scores = pairs.where("positive_score >= 0").groupBy("query").agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))
    bounds = [
        F.transform("scores", lambda p: F.ceil(p * percent[0] / F.lit(100)).cast("double")).alias("low"),
        F.transform("scores", lambda p: F.floor(p * percent[1] / F.lit(100)).cast("double")).alias("high"),
    ]
    ranged = stored(queries.join(scores, "query").select("query", "label", "vector", "scores", *bounds))
    unlike = searcher.best(ranged.drop("scores"), negatives, same_label=False)
    of_score = ranged.select("query", F.posexplode("scores").alias("ring", "positive_score"))
    best = Window.partitionBy("query", "ring").orderBy(F.desc("score"), "vec_id")
    ranked = unlike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return (
        pairs.join(ranked.join(of_score, ["query", "ring"]), ["query", "positive_score"])
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
