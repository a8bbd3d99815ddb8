"""Nearest vectors by counting collisions in one-dimensional projections.

All vectors are projected on a number of random directions, and each projection
is kept as a sorted array.  Around a query's own projections, windows are opened
and widened step by step.  A vector that lies in enough of a query's windows is
verified by its exact cosine.  Once k vectors are found, the windows are widened
a last time, so far that any vector nearer than the k-th is found with high
probability.
"""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from foliokit.llm.storage import saved

PROJECTIONS = 64
#: Windows that a vector must lie in to be verified.
ENOUGH = 40
#: Half the width of the first windows, and how much wider each next ones are.
FIRST_WIDTH, WIDER = 0.4, 1.6
#: Standard deviations of the number of windows by which a vector may fall short.
MARGIN = 1.5
#: Vectors of a block, and queries that are searched in it together, on average.
BLOCK, QUERY_BLOCK = 8_000, 1_000


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _spread() -> float:
    """Half the width of windows that nearly all vectors at distance 1 lie in often enough."""
    share = next(p for p in np.arange(0.0, 1.0, 1e-4)
                 if PROJECTIONS * p - MARGIN * sqrt(PROJECTIONS * p * (1 - p)) >= ENOUGH)
    return NormalDist().inv_cdf((1 + share) / 2)


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest vectors of one block for each query: query id, vector id and cosine."""
    norms, query_norms = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    lines = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))
    places, centres = (vectors / norms[:, None] @ lines).T, (queries / query_norms[:, None] @ lines).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    bounds = lambda centre: np.array([np.searchsorted(p, c) for p, c in zip(places, centre, strict=True)])

    n, spread = len(ids), _spread()
    low = high = bounds(centres)
    count = np.zeros((len(queries), n), np.uint8)
    scores = np.full((len(queries), n), -np.inf, np.float64)
    width, last = np.full(len(queries), FIRST_WIDTH), np.full(len(queries), n <= k)
    width[last] = np.inf
    active = np.arange(len(queries))
    while len(active):
        new_low, new_high = low.copy(), high.copy()
        new_low[:, active] = bounds(centres[:, active] - width[active])
        new_high[:, active] = bounds(centres[:, active] + width[active])
        done = last[active]
        for q in active:
            entered = [x for j, o in enumerate(order) for x in (o[new_low[j, q] : low[j, q]], o[high[j, q] : new_high[j, q]])]
            count[q] += np.bincount(np.concatenate(entered), minlength=n).astype(np.uint8)
            new = np.flatnonzero((count[q] >= ENOUGH) & (scores[q] == -np.inf) & (ids != query_ids[q]))
            scores[q, new] = (vectors[new] * queries[q]).sum(axis=1) / (norms[new] * query_norms[q])
            kth = np.partition(scores[q], -k)[-k] if n > k else -np.inf
            if kth > -np.inf:
                last[q], wanted = True, spread * sqrt(max(0.0, 2 - 2 * kth))
                done[np.searchsorted(active, q)] |= wanted <= width[q]
                width[q] = wanted
            else:
                width[q] *= WIDER
                last[q] = width[q] > 4 * sqrt(vectors.shape[1])
                width[q] = np.inf if last[q] else width[q]
        low, high, active = new_low, new_high, active[~done]
    found = []
    for own, score in zip(query_ids, scores, strict=True):
        near = np.flatnonzero(score > -np.inf)
        if len(near) > k:
            near = near[score[near] >= np.partition(score[near], -k)[-k]]
        near = near[np.lexsort((ids[near], -score[near]))[:k]]
        found.append((np.full(len(near), own), ids[near], score[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest cosine to each query, nearest first.

    Both tables have an integer `vec_id` and an array `embedding`.  A query's
    own row is no candidate.  Null and zero vectors and those with null or
    non-finite components take no part, and only vectors of the same length are
    compared.  Ties go to the smaller vec_id.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    vectors, queries = saved(ready(vectors), "vectors"), saved(ready(queries), "query-vectors")
    blocks, query_blocks = -(-vectors.count() // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int, asks: bool) -> DataFrame:
        """Every row once for each block of the other side."""
        return df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.lit(asks).alias("asks"),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
                         F.size("embedding").alias("dim"), "vec_id", "embedding")

    def search(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        values = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": values[:0, 0]})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), _search(
            ids[~asks], values[~asks], ids[asks], values[asks], k), strict=True)))

    found = dealt(vectors, "block", blocks, "query_block", query_blocks, False).unionByName(
        dealt(queries, "query_block", query_blocks, "block", blocks, True)).groupBy(
            "block", "query_block", "dim").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
