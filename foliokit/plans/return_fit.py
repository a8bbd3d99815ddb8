"""Return fit: which blend of benchmarks best tracks a stock sleeve's daily returns.

Alignment.  A statement's symbols are its priced stock symbols (lots summed,
weights rescaled to 1) plus the benchmarks.  Its calendar is every date on
which any of them has a price in the look-back window; rows are the calendar
dates after the first.  Under forward fill a symbol's return on a calendar
date is its close over its own previous window close, minus 1 (0 on dates it
is unpriced); with no fill the return counts only when the symbol was also
priced on the statement's previous calendar date.  Missing returns count as 0.

Plan.  The window's closes are saved once.  Each symbol's returns form one array,
and a statement's returns are the weighted sum of its symbols' arrays (see
``operators.panel``); the benchmarks' returns are the same for every statement and
are added to that sum.  The few dates on which no benchmark has a return are
aligned row by row.  All of it keeps the partitioning by statement_id, which the
fit, tracking error, curves and rolling fits use again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators import fitting as FT
from foliokit.operators.joins import fanout_join, is_small
from foliokit.operators.panel import (WindowDates, return_arrays, summed_returns, symbol_history,
                                      window_dates)
from foliokit.operators.returns import running, simple_return, simple_returns
from foliokit.operators.weights import priced_weights as rescale_priced
from foliokit.plans import backtest as B
from foliokit.plans.statements import sleeve
from foliokit.sources.prices import BENCHMARKS, close_prices
from foliokit.sources.tables import read_table, saved

AS_OF = dt.date(2026, 4, 17)
LOOKBACK_DAYS = 730
GROWTH_BASE = 100.0
ROLLING_WINDOW = 252
MULTI_BENCHMARKS = ("BXM", "QTN", "EQV", "EQS")
QUANTILES = (0.5, 0.9, 0.99)
PERIODS = 252


def window_prices(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    return close_prices(read_table(spark, data_dir, "daily_bars"), start, as_of)


def return_columns(benchmarks: Sequence[str]) -> list[str]:
    return [f"ret_{b.lower()}" for b in benchmarks]


def align_returns(weights: DataFrame, prices: DataFrame, benchmarks: Sequence[str],
                  gaps: str = "ffill") -> DataFrame:
    """One row per statement and aligned date: port_ret and ret_<b> per benchmark b.

    ``gaps`` is "ffill" or "none".  With "none" a return counts only if its
    symbol was also priced on the statement's previous calendar date, and
    dates without any such return are dropped.  ``prices`` should be a stored
    table, as it is read several times; every symbol of ``weights`` is in it.
    """
    if gaps not in ("ffill", "none"):
        raise ValueError(f"unknown gap policy: {gaps}")
    names = ["port_ret", *return_columns(benchmarks)]
    dates = window_dates(prices, benchmarks, gaps == "none")
    arrays = return_arrays(prices, dates, gaps == "none")
    n_symbols = prices.select("symbol").distinct().count()
    summed = summed_returns(weights, arrays, n_symbols, len(dates.regular), "statement_id")
    bench = prices.sparkSession.createDataFrame(
        [([d for d, _, _ in dates.regular], *([r[i] for _, _, r in dates.regular] for i in range(len(benchmarks))))],
        ", ".join(["trade_date array<date>", *(f"`{n}` array<double>" for n in names[1:])]))
    aligned = summed.join(F.broadcast(bench)).select("statement_id", F.inline(F.arrays_zip(
        "trade_date", F.col("returns").alias("port_ret"), *names[1:])))
    # The window's first date has no returns.
    if len(dates.other) > 1:
        aligned = aligned.unionByName(_align_by_row(weights, prices, benchmarks, gaps, dates, names))
    return aligned


def _align_by_row(weights: DataFrame, prices: DataFrame, benchmarks: Sequence[str], gaps: str,
                  dates: WindowDates, names: Sequence[str]) -> DataFrame:
    """``align_returns`` for the dates that are not regular."""
    regular = [d for d, _, _ in dates.regular]
    other = prices.sparkSession.createDataFrame(
        [(d, max((x for x in regular if x < d), default=None)) for d in dates.other], "trade_date date, last_regular date")
    history = symbol_history(prices).join(F.broadcast(other), "trade_date")
    role = F.array_position(F.array(*[F.lit(b) for b in benchmarks]), F.col("symbol")).cast("int")
    held = fanout_join(weights.select("statement_id", "symbol", "weight"), history, "symbol", "statement_id")
    # One small row, bounded by the benchmarks and the window's days.
    bench = (history.filter(F.col("symbol").isin(*benchmarks))
             .agg(F.collect_list(F.struct(role.alias("role"), "trade_date", "prev_date", "last_regular", "r")).alias("legs")))
    every = weights.select("statement_id").distinct().join(F.broadcast(bench)).select("statement_id", F.inline("legs"))
    legs = (held.select("statement_id", F.lit(0).alias("role"), "trade_date", "prev_date", "last_regular",
                        (F.col("weight") * F.col("r")).alias("r"))
            .unionByName(every).repartition("statement_id"))
    sums = [F.sum(F.when(F.col("role") == i, F.col("r"))).alias(n) for i, n in enumerate(names)]
    before = (Window.partitionBy("statement_id").orderBy(F.unix_date("trade_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    last_date = F.greatest("last_regular", F.max("trade_date").over(before))
    if gaps == "ffill":
        found = (legs.groupBy("statement_id", "trade_date", "last_regular").agg(*sums)
                 .withColumn("last_date", last_date).filter(F.col("last_date").isNotNull()))
    else:
        found = (legs.groupBy("statement_id", "trade_date", "last_regular", "prev_date").agg(*sums, F.count("r").alias("n"))
                 .withColumn("last_date", last_date)
                 .filter((F.col("prev_date") == F.col("last_date")) & (F.col("n") > 0))
                 .groupBy("statement_id", "trade_date").agg(*[F.sum(n).alias(n) for n in names]))
    return found.select("statement_id", "trade_date", *[F.coalesce(n, F.lit(0.0)).alias(n) for n in names])


def weights_and_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Each statement's weights over its priced stocks, and the stored closes of the window."""
    prices = saved(window_prices(spark, data_dir), "window-prices")
    symbols = prices.select("symbol").distinct()
    # A ticker takes less than 100 bytes in memory.
    return rescale_priced(sleeve(spark, data_dir, "basic"), symbols, is_small(symbols, 100)), prices


def aligned_pair(spark: SparkSession, data_dir: str, gaps: str = "ffill",
                 benchmarks: Sequence[str] = BENCHMARKS) -> DataFrame:
    """Per statement and date: port_ret, ret_a, ret_b for the two benchmarks."""
    weights, prices = weights_and_prices(spark, data_dir)
    a, b = return_columns(benchmarks)
    return (align_returns(weights, prices, benchmarks, gaps)
            .withColumnRenamed(a, "ret_a").withColumnRenamed(b, "ret_b"))


def fit_report(aligned: DataFrame, key: str = "statement_id") -> DataFrame:
    """w_a, w_b, tracking_error, n_days per key from port_ret, ret_a, ret_b rows."""
    return (FT.fit_two_returns(aligned, key, periods_per_year=PERIODS)
            .select(key, "w_a", "w_b", "tracking_error", "n_days"))


# --- queries -------------------------------------------------------------------

def priced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock weights by symbol over symbols priced in the fit window, summing to 1."""
    prices = window_prices(spark, data_dir)
    return rescale_priced(sleeve(spark, data_dir, "basic"), prices.select("symbol"))


def panel_returns(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every symbol's returns on the shared calendar under both gap policies.

    The calendar is the set of distinct dates in the window; its size is
    bounded by the window's days, so it is broadcast.  After its first price
    a symbol has a forward-fill return on every calendar date: its own
    simple return where it is priced, 0 on the calendar dates between its
    closes (generated as date sequences between consecutive own closes and
    kept where they are calendar dates).  The no-fill return needs a price on
    the date and on the previous calendar date.
    """
    prices = window_prices(spark, data_dir, as_of, days)
    w_cal = Window.orderBy("trade_date")
    calendar = (prices.select("trade_date").distinct()
                .select("trade_date", F.lag("trade_date").over(w_cal).alias("prev_cal")))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    own = prices.select("symbol", "trade_date", "close",
                        F.lag("trade_date").over(w).alias("prev_date"),
                        F.lag("close").over(w).alias("prev_close"),
                        F.lead("trade_date").over(w).alias("next_date"))
    last_day = F.lit(as_of - dt.timedelta(days=1))
    gap_end = F.coalesce(F.date_sub("next_date", 1), last_day)
    gaps = (own.filter(F.date_add("trade_date", 1) <= gap_end)
            .select("symbol", F.explode(F.sequence(F.date_add("trade_date", 1), gap_end))
                    .alias("trade_date"))
            .join(F.broadcast(calendar.select("trade_date")), "trade_date")
            .select("symbol", "trade_date", F.lit(0.0).alias("ret_ffill"),
                    F.lit(None).cast("double").alias("ret_none")))
    r = simple_return(F.col("close"), F.col("prev_close"))
    priced = (own.filter(F.col("prev_date").isNotNull())
              .join(F.broadcast(calendar), "trade_date")
              .select("symbol", "trade_date", r.alias("ret_ffill"),
                      F.when(F.col("prev_date") == F.col("prev_cal"), r).alias("ret_none")))
    return (priced.unionByName(gaps)
            .filter(F.col("ret_ffill").isNotNull() | F.col("ret_none").isNotNull()))


def align_benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement and date: sleeve return next to both benchmarks' returns."""
    return aligned_pair(spark, data_dir, "ffill")


def return_proxy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best two-benchmark blend per statement and its tracking error (forward fill)."""
    return fit_report(aligned_pair(spark, data_dir, "ffill"))


def return_proxy_report_nofill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit under the no-fill gap policy."""
    return fit_report(aligned_pair(spark, data_dir, "none"))


def _with_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_two_return_fit(aligned_pair(spark, data_dir), "statement_id")


def proxy_curves(spark: SparkSession, data_dir: str, base: float = GROWTH_BASE) -> DataFrame:
    """Growth of ``base`` for each sleeve and its fitted blend, per date."""
    df = _with_fit(spark, data_dir)
    w = running(["statement_id"])
    blend = F.col("w_a") * F.col("ret_a") + F.col("w_b") * F.col("ret_b")
    return df.select("statement_id", "trade_date",
                     (F.lit(base) * F.product(F.lit(1.0) + F.col("port_ret")).over(w))
                     .alias("sleeve_growth"),
                     (F.lit(base) * F.product(F.lit(1.0) + blend).over(w)).alias("proxy_growth"))


def blend_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of each statement's fitted blend and the active return."""
    df = _with_fit(spark, data_dir)
    blend = F.col("w_a") * F.col("ret_a") + F.col("w_b") * F.col("ret_b")
    return df.select("statement_id", "trade_date", blend.alias("blend_ret"),
                     (F.col("port_ret") - blend).alias("active_ret"))


def tracking_error(spark: SparkSession, data_dir: str, w_a: float = 0.5,
                   w_b: float = 0.5) -> DataFrame:
    """Tracking error against a fixed, given blend."""
    return FT.tracking_error(aligned_pair(spark, data_dir), "statement_id",
                             {"ret_a": F.lit(w_a), "ret_b": F.lit(w_b)}, periods_per_year=PERIODS)


def rolling_return_blend_fit(spark: SparkSession, data_dir: str,
                             window: int = ROLLING_WINDOW) -> DataFrame:
    """The two-benchmark fit refitted on each trailing ``window`` of aligned dates.

    The tracking error follows from the windows' moments:
    var(y - w x) = var(y) - 2 w cov + w^2 var(x).
    """
    x = F.col("ret_a") - F.col("ret_b")
    y = F.col("port_ret") - F.col("ret_b")
    mom = FT.trailing_moments(aligned_pair(spark, data_dir), "statement_id", "trade_date", x, y, window)
    wa = FT.clipped_weight(F.col("_cxy"), F.col("_vx"))
    var = F.col("_vy") - 2 * F.col("w_a") * F.col("_cxy") + F.col("w_a") ** 2 * F.col("_vx")
    return (mom.withColumn("w_a", wa)
            .select("statement_id", "trade_date", "w_a", (F.lit(1.0) - F.col("w_a")).alias("w_b"),
                    F.sqrt(F.lit(float(PERIODS)) * F.greatest(F.lit(0.0), var))
                    .alias("tracking_error")))


def multi_benchmark_return_fit(spark: SparkSession, data_dir: str,
                               benchmarks: Sequence[str] = MULTI_BENCHMARKS) -> DataFrame:
    """Non-negative weights on several benchmarks, summing to 1, minimising tracking error."""
    weights, prices = weights_and_prices(spark, data_dir)
    aligned = align_returns(weights, prices, benchmarks)
    names = return_columns(benchmarks)
    moments = aligned.groupBy("statement_id").agg(
        *FT.moment_columns("port_ret", names, centred=True))
    wnames = [f"w_{b.lower()}" for b in benchmarks]
    # With centred moments the minimised objective is the residual variance.
    fit = FT.simplex_fit(moments, "statement_id", len(benchmarks), wnames)
    return fit.select("statement_id", *wnames,
                      F.sqrt(F.lit(float(PERIODS)) * F.greatest(F.lit(0.0), F.col("objective")))
                      .alias("tracking_error"))


def portfolios_with_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model portfolio's daily returns next to both benchmarks' (0 where missing).

    Benchmark returns over the backtest window are bounded by the calendar,
    so they are broadcast to the portfolio returns.
    """
    rets = B.daily_returns(spark, data_dir)
    bars = read_table(spark, data_dir, "daily_bars")
    a, b = BENCHMARKS
    win = B.BacktestWindow()
    bench = (simple_returns(close_prices(bars, win.start, win.as_of,
                                         symbols=spark.createDataFrame([(a,), (b,)], "symbol string")))
             .groupBy("trade_date")
             .agg(F.max(F.when(F.col("symbol") == a, F.col("ret"))).alias("ret_a"),
                  F.max(F.when(F.col("symbol") == b, F.col("ret"))).alias("ret_b")))
    return (rets.join(F.broadcast(bench), "trade_date", "left")
            .select("portfolio_id", "trade_date", F.col("ret").alias("port_ret"),
                    F.coalesce("ret_a", F.lit(0.0)).alias("ret_a"),
                    F.coalesce("ret_b", F.lit(0.0)).alias("ret_b")))


def fit_return_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-benchmark fit for every model portfolio's daily returns."""
    return fit_report(portfolios_with_benchmarks(spark, data_dir), "portfolio_id")


def approx_tracking_error_quantiles(spark: SparkSession, data_dir: str,
                                    quantiles: Sequence[float] = QUANTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of tracking error across statements (Greenwald-Khanna).

    ``percentile_approx`` merges fixed-size summaries map-side; its rank
    error is at most n / accuracy and every value is an input value.
    """
    te = return_proxy_report(spark, data_dir).select("tracking_error")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = te.agg(F.percentile_approx("tracking_error", qs, accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n_statements"))
    return (summary.filter(F.col("n_statements") > 0)
            .select(F.posexplode("v").alias("i", "value"), "n_statements")
            .select(F.element_at(qs, F.col("i") + 1).alias("quantile"), "value",
                    "n_statements"))
