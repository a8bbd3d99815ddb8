"""Return and risk metrics of daily return series, computed in one pass per key.

For a series keyed by ``keys`` (a portfolio, a symbol, a scenario ...) the
series is windowed once in date order (row number, running growth, peak and
drawdown share one sort) and then reduced by a single aggregate.  Both steps
run on the same hash partitioning of ``keys``, so the whole metric table
costs one shuffle of the series.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIODS_PER_YEAR = 252
MIN_OBS = 11
HORIZONS = {"ret_1y": 252, "ret_3y": 756, "ret_5y": 1260, "ret_10y": 2520}
RISK_FREE = 0.03
# The stress period left out of the second drawdown measure (both ends excluded).
STRESS_START = dt.date(2020, 2, 15)
STRESS_END = dt.date(2020, 5, 15)


@dataclass(frozen=True)
class MetricParams:
    periods_per_year: int = PERIODS_PER_YEAR
    min_obs: int = MIN_OBS
    risk_free: float = RISK_FREE
    ytd_year: int | None = None
    exclude_from: dt.date = STRESS_START
    exclude_to: dt.date = STRESS_END


def compound(ret: Column, in_set: Column, min_obs: int) -> Column:
    """Aggregate: product of (1 + ret) over rows in the set, minus 1.

    NULL when the set holds fewer than ``min_obs`` non-null returns.
    """
    one_plus = F.when(in_set & ret.isNotNull(), F.lit(1.0) + ret)
    n = F.count(one_plus)
    return F.when(n >= min_obs, F.product(one_plus) - F.lit(1.0))


def cagr(ret: Column, periods_per_year: int) -> Column:
    """Aggregate: (product of (1 + ret)) ^ (periods / n) - 1, no minimum count.

    NULL when more than everything was lost, as such a growth has no yearly rate.
    """
    growth = F.product(F.lit(1.0) + ret)
    return F.when(growth >= 0, F.pow(growth, F.try_divide(F.lit(float(periods_per_year)), F.count(ret))) - F.lit(1.0))


def volatility(ret: Column, periods_per_year: int) -> Column:
    """Aggregate: sample standard deviation x sqrt(periods); NULL when n < 2."""
    return F.when(F.count(ret) >= 2, F.stddev_samp(ret) * F.lit(math.sqrt(periods_per_year)))


def sharpe(cagr_col: Column, vol_col: Column, risk_free: float) -> Column:
    """(growth rate - risk free) / volatility; NULL when volatility is 0 or NULL."""
    return F.when(vol_col != 0, (cagr_col - F.lit(risk_free)) / vol_col)


def worst(drawdown: Column, date: Column, where: Column | None = None) -> Column:
    """Aggregate: struct(drawdown, date) of the lowest drawdown, earliest date on ties."""
    s = F.struct(drawdown.alias("dd"), date.alias("date"))
    cond = drawdown.isNotNull() if where is None else (where & drawdown.isNotNull())
    return F.min(F.when(cond, s))


def with_series_windows(series: DataFrame, keys: Sequence[str], ret: str = "ret") -> DataFrame:
    """Add _rn (1-based, date order), _n (rows per key), growth, peak and drawdown."""
    ordered = Window.partitionBy(*keys).orderBy("trade_date")
    run = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    growth = F.product(F.lit(1.0) + F.col(ret)).over(run)
    return (series.withColumn("_rn", F.row_number().over(ordered))
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .withColumn("growth", growth)
            .withColumn("peak", F.max("growth").over(run))
            .withColumn("drawdown", F.try_divide(F.col("growth"), F.col("peak")) - F.lit(1.0)))


def series_metrics(series: DataFrame, keys: Sequence[str], params: MetricParams = MetricParams(),
                   ret: str = "ret") -> DataFrame:
    """All metrics of each key's return series in one aggregate.

    ``series`` holds keys, trade_date and a non-null ``ret``.  Columns: ytd
    (when ``params.ytd_year`` is set), ret_1y, ret_3y, ret_5y, ret_10y (over
    the last 252/756/1260/2520 rows, or all rows when fewer; not annualised),
    cagr, n_obs, volatility, sharpe, max_dd, max_dd_date, max_dd_ex,
    max_dd_ex_date.  Compound figures are NULL under ``min_obs`` returns.
    """
    p = params
    r = F.col(ret)
    win = with_series_windows(series, keys, ret)
    aggs: list[Column] = []
    if p.ytd_year is not None:
        aggs.append(compound(r, F.year("trade_date") == p.ytd_year, p.min_obs).alias("ytd"))
    for name, rows in HORIZONS.items():
        aggs.append(compound(r, F.col("_rn") > F.col("_n") - rows, p.min_obs).alias(name))
    outside = (F.col("trade_date") < F.lit(p.exclude_from)) | (F.col("trade_date") > F.lit(p.exclude_to))
    aggs += [cagr(r, p.periods_per_year).alias("cagr"),
             F.count(r).alias("n_obs"),
             volatility(r, p.periods_per_year).alias("volatility"),
             worst(F.col("drawdown"), F.col("trade_date")).alias("_dd"),
             worst(F.col("drawdown"), F.col("trade_date"), outside).alias("_dd_ex")]
    out = win.groupBy(*keys).agg(*aggs)
    return (out.withColumn("sharpe", sharpe(F.col("cagr"), F.col("volatility"), p.risk_free))
            .withColumn("max_dd", F.col("_dd.dd")).withColumn("max_dd_date", F.col("_dd.date"))
            .withColumn("max_dd_ex", F.col("_dd_ex.dd"))
            .withColumn("max_dd_ex_date", F.col("_dd_ex.date"))
            .drop("_dd", "_dd_ex"))
