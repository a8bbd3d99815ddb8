"""Hard negatives by an inverted multi-index: near vectors with another label, for each anchor and positive.

Every vector is cut into two halves, and each half has a codebook of centres.  The
pair of a vector's nearest centres is its cell.  For an anchor, the scores of its
halves with the centres, plus what the distance of any member from its centre can
add, bound the score of all rows in a cell.  A heap visits the cells by falling sum
of both bounds.  It stops when no unvisited cell can hold a row that belongs into
the anchor's windows, so the results are exact.

Neighbouring cells share a block of the table, and an anchor is sent only to the
blocks that its bounds cannot rule out.  A bounded sample of the rows, from which
the codebooks are learned, also gives each anchor scores that it is sure to reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from foliokit.llm.storage import saved

#: Vectors are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
#: Rows on which the codebooks are fitted, at most.
SAMPLE = 10_000
#: Centres of a half at most, and the rows that a cell should have on average.
CENTRES, CELL_ROWS = 64, 250
#: Rows of a block on average, and rows that are scored at once.
BLOCK, STEP = 16_000, 1_500


class Index(NamedTuple):
    """Codebooks with the largest distance of a member from each centre, and where the cells' rows are.

    Row i of `cells` has a cell's two centres, its first block and the number of
    its blocks.  The other fields are the ids, labels and vectors of the sample.
    """

    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    cells: np.ndarray
    known_ids: np.ndarray
    known_labels: np.ndarray
    known: np.ndarray


def _ready(df: DataFrame) -> DataFrame:
    """Rows that take part, once per vec_id, with whole numbers as components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < inf, F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*", F.size("row.vector").alias("dim")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _quick(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as floats if these hold every inner product exactly, otherwise unchanged."""
    largest = max(float(np.abs(x).max(initial=0)) for x in matrices)
    exact = largest * largest * matrices[0].shape[1] < 2.0**53
    return [x.astype(np.float64) if exact else x for x in matrices]


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle].astype(np.float64), vectors[:, middle:].astype(np.float64)


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2.0 * half @ centres.T, axis=1)


def _codebook(half: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of one half of the sample."""
    centres = half[np.random.default_rng(5).choice(len(half), min(k, len(half)), replace=False)]
    for _ in range(rounds):
        own = _nearest(half, centres)
        n = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, half)
        centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
    return centres


def _bounds(halves: tuple[np.ndarray, np.ndarray], index: Index) -> list[np.ndarray]:
    """For each half, the highest score that an anchor (row) can have with a centre's members (column)."""
    return [h @ c.T + np.sqrt((h**2).sum(axis=1))[:, None] * r for h, c, r in zip(halves, index.centres, index.radii, strict=True)]


def _raised(bound: np.ndarray | float) -> np.ndarray | float:
    """A bound that also holds if its sum was rounded."""
    return bound + 1e-3 + 1e-9 * abs(bound)


def _best(scores: np.ndarray, ids: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """Places of the k highest scores within a window, ties by smaller id."""
    inside = np.flatnonzero((scores >= low) & (scores <= high))
    if len(inside) > k:
        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
    return inside[np.lexsort((ids[inside], -scores[inside]))[:k]]


def _needed(low: float, high: float, sure: float) -> float:
    """Least score that can still count in a window."""
    return max(low, sure) if low <= high else inf


class Block:
    """Rows of one block, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray, vectors: np.ndarray, width: int):
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        found, start = np.unique(cells[order], return_index=True)
        self.spans = dict(zip(found.tolist(), zip(start.tolist(), [*start[1:].tolist(), len(order)], strict=True), strict=True))
        self.width = width
        self.codes = np.unique(found // width), np.unique(found % width)

    def visit(self, bounds: list[np.ndarray]) -> Iterator[tuple[float, list[slice]]]:
        """Rows by falling bound of their cells, several cells at a time, each time with the bound of what is left."""
        order = [own[np.argsort(-b[own], kind="stable")] for own, b in zip(self.codes, bounds, strict=True)]
        (rows, columns), (a, b) = (x.tolist() for x in order), (x[o].tolist() for x, o in zip(bounds, order, strict=True))
        heap, spans, n = [(-(a[0] + b[0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            if (span := self.spans.get(rows[i] * self.width + columns[j])):
                spans.append(slice(*span))
                n += span[1] - span[0]
            if n >= STEP or not heap and n:
                yield _raised(-heap[0][0]) if heap else -inf, spans
                spans, n = [], 0

    def search(self, anchor: int, label: int, vector: np.ndarray, bounds: list[np.ndarray], same: bool,
               windows: list[tuple[float, float, float]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The k best rows of each window (low, high, a score that k rows are sure to reach): its number, ids and scores."""
        ids, scores = self.ids[:0], self.vectors[:0, :0].sum(axis=1)
        least = [_needed(*x) for x in windows]
        for left, spans in self.visit(bounds):
            joined = lambda own: np.concatenate([own[x] for x in spans])
            new_ids = joined(self.ids)
            new = ((joined(self.labels) == label) == same) & (new_ids != anchor)
            ids = np.concatenate([ids, new_ids[new]])
            scores = np.concatenate([scores, np.concatenate([self.vectors[x] @ vector for x in spans])[new]])
            best = [_best(scores, ids, low, high, k) for low, high, _ in windows]
            keep = np.unique(np.concatenate(best))
            place = [np.searchsorted(keep, x) for x in best]
            ids, scores = ids[keep], scores[keep]
            need = min(max(at, scores[p[-1]] if len(p) == k else -inf) for at, p in zip(least, place, strict=True))
            if left < need:
                break
        for i, (low, high, _) in enumerate(windows):
            best = _best(scores, ids, low, high, k)
            yield i, ids[best], scores[best]


def _build(rows: DataFrame) -> tuple[DataFrame, Index]:
    """Cells and blocks for rows of one length: the rows with both, and the index."""
    spark, n = rows.sparkSession, rows.count()
    sample = rows.sample(min(1.0, 0.9 * SAMPLE / n), 7).limit(SAMPLE).toPandas()
    sample = sample if len(sample) else rows.limit(SAMPLE).toPandas()
    known = np.stack(sample["vector"])
    k = int(min(CENTRES, max(1, (n / CELL_ROWS) ** 0.5)))
    centres = tuple(_codebook(h, k) for h in _halves(known))

    @F.arrow_udf("a int, b int, away_a double, away_b double")
    def coded(vectors: pa.Array) -> pa.Array:
        codes, away = [], []
        for half, c in zip(_halves(_matrix(vectors)), centres, strict=True):
            own = _nearest(half, c)
            codes.append(pa.array(own.astype(np.int32)))
            away.append(pa.array(np.sqrt(((half - c[own]) ** 2).sum(axis=1))))
        return pa.StructArray.from_arrays([*codes, *away], ["a", "b", "away_a", "away_b"])

    rows = saved(rows.withColumn("code", coded("vector")).select("vec_id", "label", "vector", "code.*"), "vector-cells")
    # One row per cell, of which there are at most the square of CENTRES.
    sizes = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("away_a").alias("away_a"),
                                       F.max("away_b").alias("away_b")).toPandas().sort_values(["a", "b"])
    radii = tuple(np.zeros(len(c)) for c in centres)
    for radius, code, away in zip(radii, ("a", "b"), ("away_a", "away_b"), strict=True):
        np.maximum.at(radius, sizes[code], sizes[away])
    cells, block, filled = [], 0, 0
    for a, b, size in sizes[["a", "b", "n"]].itertuples(index=False):
        if filled and filled + size > BLOCK:
            block, filled = block + 1, 0
        # A cell that is too large for a block is spread over several of its own.
        parts = -(-int(size) // BLOCK)
        cells.append((int(a), int(b), block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + size)
    places = F.broadcast(spark.createDataFrame(cells, "a int, b int, first long, parts long"))
    return rows.join(places, ["a", "b"]).select(
        "vec_id", "label", "vector", (F.col("a") * len(centres[1]) + F.col("b")).alias("cell"),
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("block")), Index(
            centres, radii, np.array(cells), sample["vec_id"].to_numpy(), sample["label"].to_numpy(), known)


def _send(batch: pa.RecordBatch, index: Index, same: bool, k: int) -> pa.RecordBatch:
    """Each anchor once for every block that may hold some of its results, with the scores it is sure to reach."""
    known, vectors = _quick(index.known, _matrix(batch["vector"]))
    bounds = _bounds(_halves(vectors), index)
    columns, take, blocks, reached = batch.to_pydict(), [], [], []
    for i, (own, label) in enumerate(zip(columns["vec_id"], columns["label"], strict=True)):
        at = np.flatnonzero(((index.known_labels == label) == same) & (index.known_ids != own))
        scores, sure = (known @ vectors[i])[at], []
        for low, high in zip(columns["low"][i], columns["high"][i], strict=True):
            best = _best(scores, index.known_ids[at], low, high, k)
            sure.append(float(scores[best[-1]]) if len(best) == k else -inf)
        bound = bounds[0][i][index.cells[:, 0]] + bounds[1][i][index.cells[:, 1]]
        need = min(map(_needed, columns["low"][i], columns["high"][i], sure))
        near = {int(first) + x for _, _, first, parts in index.cells[_raised(bound) >= need] for x in range(parts)}
        take += [i] * len(near)
        blocks += near
        reached += [sure] * len(near)
    out = batch.take(pa.array(take, pa.int64()))
    return pa.RecordBatch.from_arrays([*out.columns, pa.array(blocks, pa.int64()), pa.array(reached, pa.list_(pa.float64()))],
                                      [*out.schema.names, "block", "sure"])


def _search_block(own: pa.Table, asked: pa.Table, index: Index, same: bool, k: int) -> pa.Table:
    """Results of the anchors that were sent to one block of rows."""
    found = [[np.zeros(0, np.int64)] * 4]
    if own.num_rows and asked.num_rows:
        rows, vectors = _quick(_matrix(own["vector"]), _matrix(asked["vector"]))
        block = Block(*(own[x].to_numpy() for x in ("vec_id", "label", "cell")), rows, len(index.centres[1]))
        bounds = _bounds(_halves(vectors), index)
        asks = zip(*(asked[x].to_pylist() for x in ("vec_id", "label", "low", "high", "sure")), strict=True)
        for i, (anchor, label, *windows) in enumerate(asks):
            for window, ids, scores in block.search(anchor, label, vectors[i], [x[i] for x in bounds], same,
                                                    list(zip(*windows, strict=True)), k):
                found.append([np.full(len(ids), anchor), np.full(len(ids), window), ids, scores.astype(np.int64)])
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["anchor_id", "window", "vec_id", "score"])


def _search(rows: DataFrame, index: Index, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows in every window of the anchors: anchor_id, window, vec_id, score, rank.

    `anchors` has vec_id, label, vector, and the windows as arrays `low` and
    `high`.  With `same` the rows must have the anchor's label, otherwise another.
    """
    dealt = anchors.select("vec_id", "label", "vector", "low", "high").mapInArrow(
        lambda batches: (_send(x, index, same, k) for x in batches if x.num_rows),
        "vec_id long, label long, vector array<long>, low array<double>, high array<double>, block long, sure array<double>")
    found = rows.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(
        lambda own, asked: _search_block(own, asked, index, same, k), "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
         high_percent: int = 95) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    `vectors` has an integer `vec_id`, a `label` and an array `embedding`; `is_anchor`
    is a condition on vec_id.  A score is the inner product of the vectors times SCALE,
    rounded down.  An anchor's positives are its nearest other rows of the same
    label.  Its negatives for one of them are the nearest rows of other labels whose
    score is between the given percentages of the positive's.  Ties go to the smaller vec_id.

    Rows with a null or with a non-finite component take no part, of rows with
    one vec_id only the least counts, and only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    ready = saved(_ready(vectors), "whole-vectors")
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for dim, in ready.where("dim > 0").select("dim").distinct().sort("dim").toLocalIterator():
        rows, index = _build(ready.where(F.col("dim") == dim).drop("dim"))
        anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
        all_scores = anchors.withColumns({"low": F.array(F.lit(-inf)), "high": F.array(F.lit(inf))})
        near = saved(_search(rows, index, all_scores, True, positives), "positives")
        share = lambda percent: F.transform("near", lambda x: x["positive_score"] * percent / F.lit(100.0))
        asked = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
            "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("near"))
        asked = saved(anchors.join(asked, anchors["vec_id"] == asked["anchor_id"]).select(
            "vec_id", "label", "vector", "near", share(low_percent).alias("low"), share(high_percent).alias("high")), "windows")
        found = _search(rows, index, asked, False, negatives)
        pairs = asked.select(F.col("vec_id").alias("anchor_id"), F.posexplode("near").alias("window", "positive"))
        out = out.unionByName(pairs.join(found, ["anchor_id", "window"]).select(
            "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive.positive_score",
            F.col("score").alias("negative_score")))
    return out
