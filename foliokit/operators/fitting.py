"""Fitting benchmark or index blends to a portfolio, as aggregates.

Two-asset fits have one free weight w (the other is 1 - w) and a convex
quadratic objective, so the bounded optimum is the unbounded one clipped to
[0, 1]:

* returns (centred moments over dates):  w = cov(x, y) / var(x)
* weights (plain sums over symbols):     w = sum(x*y) / sum(x*x)

with x = a - b and y = p - b.  A zero denominator makes every w optimal;
0.5 is returned.  Both are grouped aggregates, so any number of portfolios is
fitted in one job.

Fits over three or more assets on the simplex (weights >= 0, summing to 1)
aggregate the second-moment matrix per portfolio in Spark and solve the small
quadratic programmes of a batch of portfolios together: every subset of
assets is tried as the support, the equality-constrained optimum on each
subset is solved exactly, and the best feasible one is kept.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NEUTRAL_WEIGHT = 0.5


def clipped_weight(num: Column, den: Column) -> Column:
    """num / den clipped to [0, 1]; 0.5 when den is 0 (or NULL)."""
    raw = F.try_divide(num, den)
    return (F.when(den.isNull() | (den == 0) | raw.isNull(), F.lit(NEUTRAL_WEIGHT))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw))))


def fit_two_returns(aligned: DataFrame, key: str, p: str = "port_ret", a: str = "ret_a",
                    b: str = "ret_b", periods_per_year: int = 252) -> DataFrame:
    """Per key: w_a, w_b minimising the variance of p - w_a*a - w_b*b, n_days and tracking_error.

    One grouped aggregate of population moments (partial aggregation happens
    before the shuffle).  With x = a - b and y = p - b the residual variance
    at the fitted w is var(y) - 2 w cov(x, y) + w^2 var(x), so the tracking
    error needs no second pass over the rows.
    """
    x = F.col(a) - F.col(b)
    y = F.col(p) - F.col(b)
    w = F.col("w_a")
    var = F.col("_vy") - F.lit(2.0) * w * F.col("_cxy") + w * w * F.col("_vx")
    return (aligned.groupBy(key)
            .agg(F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
                 F.var_pop(y).alias("_vy"), F.count(F.lit(1)).alias("n_days"))
            .withColumn("w_a", clipped_weight(F.col("_cxy"), F.col("_vx")))
            .select(key, "w_a", "n_days",
                    F.sqrt(F.lit(float(periods_per_year)) * F.greatest(F.lit(0.0), var))
                    .alias("tracking_error"))
            .withColumn("w_b", F.lit(1.0) - F.col("w_a")))


def with_two_return_fit(aligned: DataFrame, key: str, p: str = "port_ret", a: str = "ret_a",
                        b: str = "ret_b") -> DataFrame:
    """``aligned`` with the per-key w_a and w_b of ``fit_two_returns`` on every row."""
    x = F.col(a) - F.col(b)
    y = F.col(p) - F.col(b)
    whole = Window.partitionBy(key)
    return (aligned.withColumn("w_a", clipped_weight(F.covar_pop(x, y).over(whole),
                                                     F.var_pop(x).over(whole)))
            .withColumn("w_b", F.lit(1.0) - F.col("w_a")))


def trailing_moments(rows: DataFrame, key: str, order: str, x: Column, y: Column, window: int) -> DataFrame:
    """``rows`` that end a full window, with the population moments ``_vx``, ``_vy`` and ``_cxy`` of its rows.

    The rows of a key are cut into blocks as long as the window.  A window is then the
    end of one block and the start of the next, whose running moments are merged.
    So each row costs the same whatever the window, and as moments are never
    subtracted, an outlier leaves no rounding error behind once it is out of the window.
    """
    ordered = Window.partitionBy(key).orderBy(order)
    blocks = Window.partitionBy(key, "_block")

    def running(by: Column) -> Column:
        frame = blocks.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(F.count(F.lit(1)).over(frame).cast("double").alias("n"), F.avg("_x").over(frame).alias("x"),
                        F.avg("_y").over(frame).alias("y"), F.var_pop("_x").over(frame).alias("xx"),
                        F.var_pop("_y").over(frame).alias("yy"), F.covar_pop("_x", "_y").over(frame).alias("xy"))

    numbered = (rows.withColumn("_x", x).withColumn("_y", y).withColumn("_row", F.row_number().over(ordered) - 1)
                .withColumn("_block", F.floor(F.col("_row") / window)))
    parts = (numbered.withColumn("_end", running(F.col("_row").desc())).withColumn("_start", running(F.col("_row").asc()))
             .withColumn("_end", F.lag("_end", window - 1).over(ordered)).filter(F.col("_row") >= window - 1))

    def merged(a: str, b: str) -> Column:
        start, end = F.col("_start"), F.col("_end")
        total = start["n"] + end["n"]
        apart = (end[a] - start[a]) * (end[b] - start[b])
        both = (start[a + b] * start["n"] + end[a + b] * end["n"]) / total + apart * start["n"] * end["n"] / (total * total)
        # The start of a block is a whole window only at the block's last row.
        return F.when(start["n"] == window, start[a + b]).otherwise(both)

    return parts.select(*rows.columns, merged("x", "x").alias("_vx"), merged("y", "y").alias("_vy"), merged("x", "y").alias("_cxy"))


def tracking_error(aligned: DataFrame, key: str, weights: dict[str, Column],
                   p: str = "port_ret", periods_per_year: int = 252) -> DataFrame:
    """Per key: sqrt(periods x population variance of p - sum(w_k * r_k)), and n_days.

    ``weights`` maps return columns to weight columns (or literals) present
    on ``aligned``.
    """
    resid = F.col(p)
    for col, w in weights.items():
        resid = resid - w * F.col(col)
    return aligned.groupBy(key).agg(
        F.sqrt(F.lit(float(periods_per_year)) * F.greatest(F.lit(0.0), F.var_pop(resid)))
        .alias("tracking_error"),
        F.count(F.lit(1)).alias("n_days"))


def fit_two_weights(aligned: DataFrame, key: str, p: str = "weight_p", a: str = "weight_a",
                    b: str = "weight_b") -> DataFrame:
    """Per key: w_a, w_b minimising sum((p - w_a*a - w_b*b)^2), and that distance."""
    sums = aligned.groupBy(key).agg(*moment_columns(p, [a, b], centred=False))
    return fit_two_weights_from_sums(sums, key)


def fit_two_weights_from_sums(sums: DataFrame, key: str) -> DataFrame:
    """``fit_two_weights`` from the ``_m_i_j`` sums of products of ``moment_columns``.

    """
    return (sums.withColumn("w_a", two_weight_fit())
            .withColumn("w_b", F.lit(1.0) - F.col("w_a"))
            .select(key, "w_a", "w_b", squared_distance([F.col("w_a"), F.col("w_b")]).alias("distance")))


def two_weight_fit() -> Column:
    """w_a from the ``_m_i_j`` sums: sum(x y) and sum(x^2) are differences of these."""
    m = {ij: F.col(f"_m_{ij}") for ij in ("0_1", "0_2", "1_1", "1_2", "2_2")}
    sxy = m["0_1"] - m["0_2"] - m["1_2"] + m["2_2"]
    sxx = m["1_1"] - F.lit(2.0) * m["1_2"] + m["2_2"]
    return clipped_weight(sxy, sxx)


def squared_distance(weights: Sequence[Column]) -> Column:
    """sum((p - w_1*a_1 - w_2*a_2 - ...)^2) from the ``_m_i_j`` sums of products."""
    signed = [F.lit(1.0), *[-w for w in weights]]
    total = F.lit(0.0)
    for i, j in itertools.combinations_with_replacement(range(len(signed)), 2):
        total = total + F.lit(1.0 if i == j else 2.0) * signed[i] * signed[j] * F.col(f"_m_{i}_{j}")
    return F.greatest(F.lit(0.0), total)


def with_two_weight_fit(aligned: DataFrame, key: str, p: str = "weight_p",
                        a: str = "weight_a", b: str = "weight_b") -> DataFrame:
    """``aligned`` with the per-key fitted w_a and w_b of ``fit_two_weights`` on every row.

    The sums are window aggregates over the key, so rows already
    hash-partitioned by the key get their fit without a join back to a
    grouped result (and without evaluating ``aligned`` twice).
    """
    x = F.col(a) - F.col(b)
    y = F.col(p) - F.col(b)
    whole = Window.partitionBy(key)
    return (aligned.withColumn("w_a", clipped_weight(F.sum(x * y).over(whole),
                                                     F.sum(x * x).over(whole)))
            .withColumn("w_b", F.lit(1.0) - F.col("w_a")))


# --- simplex-constrained least squares ------------------------------------------

def moment_columns(p: str, assets: Sequence[str], centred: bool) -> list[Column]:
    """Aggregates for the quadratic form: (p, asset) and (asset, asset) second moments.

    Centred moments use population covariances (stable one-pass updates);
    plain ones use sums of products.
    """
    cols = [p, *assets]
    out = []
    for i, j in itertools.combinations_with_replacement(range(len(cols)), 2):
        ci, cj = F.col(cols[i]), F.col(cols[j])
        agg = F.covar_pop(ci, cj) if centred else F.sum(ci * cj)
        out.append(agg.alias(f"_m_{i}_{j}"))
    return out


def solve_simplex(q: np.ndarray, c: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise s - 2 c.w + w.Q.w over w >= 0, sum w = 1 for many portfolios at once.

    ``q`` has shape (portfolios, k, k), ``c`` (portfolios, k) and ``s``
    (portfolios,), with a small k.  Every subset of the assets is tried as the
    support: the optimum under the sum constraint is solved exactly for all
    portfolios together (the shortest solution where assets are
    interchangeable), solutions with negative weights are rejected, and the
    lowest objective wins.
    """
    n, k = c.shape
    value = lambda w: s - 2.0 * (c * w).sum(1) + np.einsum("ni,nij,nj->n", w, q, w)
    best_w = np.full((n, k), 1.0 / k)
    best_f = np.full(n, np.inf)
    # Dividing the moments by their size leaves the weights as they are and
    # keeps the equations well conditioned next to the constraint's ones.
    size = np.trace(q, axis1=1, axis2=2) / k
    size = np.where(size > 0, size, 1.0)
    for m in range(1, k + 1):
        for subset in map(list, itertools.combinations(range(k), m)):
            kkt = np.zeros((n, m + 1, m + 1))
            kkt[:, :m, :m] = 2.0 * q[:, subset][:, :, subset] / size[:, None, None]
            kkt[:, :m, m] = kkt[:, m, :m] = 1.0
            rhs = np.concatenate([2.0 * c[:, subset] / size[:, None], np.ones((n, 1))], axis=1)
            part = np.einsum("nij,nj->ni", np.linalg.pinv(kkt, rcond=1e-14, hermitian=True), rhs)[:, :m]
            valid = (part >= -1e-12).all(1) & (np.abs(part.sum(1) - 1.0) <= 1e-9)
            part = np.where(valid[:, None], np.clip(part, 0.0, None), 1.0)
            w = np.zeros((n, k))
            w[:, subset] = part / part.sum(1, keepdims=True)
            f = value(w)
            better = valid & (f < best_f - 1e-18)
            best_w[better], best_f[better] = w[better], f[better]
    return best_w, np.maximum(np.where(np.isinf(best_f), value(best_w), best_f), 0.0)


def simplex_fit(moments: DataFrame, key: str, n_assets: int, names: Sequence[str]) -> DataFrame:
    """Solve the simplex least-squares problem for every row of aggregated moments.

    ``moments`` holds the ``_m_i_j`` columns of ``moment_columns`` (index 0 is
    the portfolio, 1..n the assets).  Returns key, one weight column per
    name and the minimised objective (the residual variance, or sum of
    squares, at the optimum).  Each Arrow batch of portfolios is solved at once.
    """
    pairs = list(itertools.combinations_with_replacement(range(n_assets + 1), 2))
    m_cols = [f"_m_{i}_{j}" for i, j in pairs]
    schema = ", ".join([f"{key} long"] + [f"{n} double" for n in names] + ["objective double"])

    def solve(batches):
        for pdf in batches:
            full = np.zeros((len(pdf), n_assets + 1, n_assets + 1))
            for (i, j), name in zip(pairs, m_cols):
                full[:, i, j] = full[:, j, i] = pdf[name].fillna(0.0)
            w, f = solve_simplex(full[:, 1:, 1:], full[:, 0, 1:], full[:, 0, 0])
            yield pd.DataFrame({key: pdf[key], **dict(zip(names, w.T)), "objective": f})

    return moments.select(key, *m_cols).mapInPandas(solve, schema)
