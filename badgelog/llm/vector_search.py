"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector has a codebook of centroids of its own, fitted on a
bounded sample; the pair of nearest centroids is the vector's cell.  A query
visits cells by the sum of both distances, nearest first, drawn from a heap,
until they hold enough entries.  These entries are ranked by their true
distances.

Equal vectors are one entry with their smallest ids, so a vector that makes up
much of a table costs no more than any other.  Queries meet the index in blocks:
a block holds entries of all cells, and each query ranks those whose cells it
visits.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgelog.llm.store import saved

SAMPLE = 8192
CENTROIDS = 256
#: Entries that a query ranks: this share of all, and at least so many.
SHARE = 0.35
CANDIDATES = 4000
#: Entries and queries that meet in one task at once.
BLOCK = 4000
ASKED = 1000
#: Queries of a task that walks the cells: each takes some 40 ms.
WALKED = 50


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(points: np.ndarray, size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        for k in range(points.shape[1]):
            sums = np.bincount(nearest, weights=points[:, k], minlength=len(centroids))
            centroids[counts > 0, k] = sums[counts > 0] / counts[counts > 0]
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1))


def cells_by_distance(first: np.ndarray, second: np.ndarray):
    """Pairs (i, j) by rising ``first[i] + second[j]``, one at a time from a heap."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


def _cells(books: tuple[np.ndarray, np.ndarray], half: int):
    def cells(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int32")
        x = _matrix(vectors)
        first = _distances(x[:, :half], books[0]).argmin(axis=1)
        second = _distances(x[:, half:], books[1]).argmin(axis=1)
        return pd.Series(first * len(books[1]) + second, dtype="int32")
    return F.pandas_udf(cells, "int")


def _reach(books, half: int, held: dict[int, int], enough: float):
    """How far each query goes: the summed distance of the last cell that it visits."""
    def reach(vectors: pd.Series) -> pd.Series:
        out = []
        for x in vectors:
            first, second = _summands(np.asarray(x, dtype=np.float64), books, half)
            seen, last = 0, 0.0
            for i, j in cells_by_distance(first, second):
                seen, last = seen + held.get(i * len(books[1]) + j, 0), first[i] + second[j]
                if seen >= enough:
                    break
            out.append(last)
        return pd.Series(out, dtype="float64")
    return F.pandas_udf(reach, "double")


def _summands(x: np.ndarray, books, half: int) -> tuple[np.ndarray, np.ndarray]:
    return _distances(x[None, :half], books[0])[0], _distances(x[None, half:], books[1])[0]


def _ranked(books, half: int, k: int):
    def ranked(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(entries):
            vectors, ids = _matrix(entries["vector"]), entries["ids"].to_numpy()
            one, two = np.divmod(entries["cell"].to_numpy(), len(books[1]))
            for key, vector, reach in zip(queries["query"], queries["vector"], queries["reach"]):
                x = np.asarray(vector, dtype=np.float64)
                first, second = _summands(x, books, half)
                seen = np.flatnonzero(first[one] + second[two] <= reach)
                far = np.sqrt(((vectors[seen] - x) ** 2).sum(axis=1))
                near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1]) if len(far) > k else range(len(far))
                out += [(key, v, d) for d, v in sorted((float(far[i]), int(v)) for i in near for v in ids[seen[i]])[:k]]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])
    return ranked


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, candidates: int = CANDIDATES,
            share: float = SHARE, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id (a whole number) and embedding; the queries are rows
    of ``vectors``.  The score is the Euclidean distance.  A vector is no
    neighbour of its own id; ties go to the smaller id.  Vectors that are null,
    all zero, not finite or of an unusual length take no part, and equal rows
    count once.
    """
    spark = vectors.sparkSession
    good = lambda df: df.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    result = "query_id long, rank int, vec_id long, score double"
    width = good(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], result)
    width, half = width["n"], (width["n"] + 1) // 2
    of_width = lambda df: good(df).where(F.size("vector") == width).distinct()
    # k + 1 ids are enough: one of them may be the query's own.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = saved(of_width(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    count = entries.count()
    size = max(1, min(CENTROIDS, count // 4))
    rows = entries.orderBy(F.xxhash64(F.col("ids")[0]), F.col("ids")[0]).limit(sample).select("vector").collect()
    points = np.array([r["vector"] for r in rows], dtype=np.float64)
    # A vector of one component has an empty second half, with one centroid.
    books = (codebook(points[:, :half], size, 1), codebook(points[:, half:], size if half < width else 1, 2))
    indexed = saved(entries.withColumn("cell", _cells(books, half)(F.col("vector"))), "vector-index")
    held = {r["cell"]: r["n"] for r in indexed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    asked = saved(of_width(queries).join(entries.select("vector", F.col("ids")[0].alias("query")), "vector"), "queries")
    different = asked.select("query", "vector").dropDuplicates(["query"])
    queried = different.count()
    blocks, parts = -(-count // BLOCK), -(-queried // ASKED)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(max(1, n))).cast("int")
    reach = _reach(books, half, held, max(candidates, share * count))
    sent = (saved(different.repartition(-(-queried // WALKED) or 1, "query").withColumn("reach", reach(F.col("vector"))), "reach")
            .withColumn("part", dealt("query", parts)).withColumn("block", every(blocks)))
    stored = indexed.withColumn("block", dealt(F.col("ids")[0], blocks)).withColumn("part", every(parts))
    found = (sent.groupBy("part", "block").cogroup(stored.groupBy("part", "block"))
             .applyInPandas(_ranked(books, half, k + 1), "query long, vec_id long, score double"))
    by = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("score", "vec_id"))
    best = found.withColumn("place", by("query")).where(F.col("place") <= k + 1).drop("place")
    own = asked.select(F.col("vec_id").alias("query_id"), "query")
    return (own.join(best, "query").where("vec_id <> query_id").withColumn("rank", by("query_id"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
