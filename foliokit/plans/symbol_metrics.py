"""Return and risk metrics of every priced symbol.

All single-metric queries and the one-pass risk table share one plan: current
closes in the window, per-symbol returns, then ``series_metrics``.  Catalyst
prunes the aggregates a query does not select, so each query pays only for
its own columns, and the whole table costs one shuffle of the bars by symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.operators import metrics as M
from foliokit.operators import returns as R
from foliokit.sources.prices import close_prices, lookback_prices as bound_history
from foliokit.sources.tables import read_table

AS_OF = dt.date(2026, 4, 17)
BACKTEST_START = dt.date(2016, 3, 10)
FIT_LOOKBACK_DAYS = 730
COMPOUND_LOOKBACK_DAYS = 365


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def close_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current adjusted close per symbol and trading date."""
    return close_prices(bars(spark, data_dir))


def lookback_prices(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                    days: int = FIT_LOOKBACK_DAYS) -> DataFrame:
    """Current closes in the ``days`` calendar days before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    return bound_history(close_prices(bars(spark, data_dir), start, as_of), as_of, days)


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily simple return of every symbol from consecutive current closes."""
    prices = close_prices(bars(spark, data_dir), by_symbol=True)
    return R.simple_returns(prices, keep_null=True)


def window_returns(spark: SparkSession, data_dir: str, start: dt.date = BACKTEST_START,
                   end: dt.date = AS_OF) -> DataFrame:
    """Non-null per-symbol returns taken within ``start <= date < end``."""
    prices = close_prices(bars(spark, data_dir), start, end, by_symbol=True)
    return R.simple_returns(prices)


def compound_return(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                    days: int = COMPOUND_LOOKBACK_DAYS, min_obs: int = M.MIN_OBS) -> DataFrame:
    """Compound return of every symbol over the last year; NULL under ``min_obs`` returns.

    Symbols priced in the window but without a return still get a row.
    """
    start = as_of - dt.timedelta(days=days)
    prices = close_prices(bars(spark, data_dir), start, as_of, by_symbol=True)
    rets = R.simple_returns(prices, keep_null=True)
    per_symbol = rets.groupBy("symbol").agg(
        F.count("ret").alias("n_obs"),
        M.compound(F.col("ret"), F.lit(True), min_obs).alias("compound"))
    listed = prices.select("symbol").distinct()
    return (listed.join(per_symbol, "symbol", "left")
            .select("symbol", F.coalesce("n_obs", F.lit(0)).alias("n_obs"), "compound"))


def ytd_return(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
               min_obs: int = M.MIN_OBS) -> DataFrame:
    """Year-to-date compound return per symbol, measured from the prior year's last close."""
    rets = simple_returns(spark, data_dir)
    in_ytd = (F.year("trade_date") == as_of.year) & (F.col("trade_date") < F.lit(as_of))
    return rets.groupBy("symbol").agg(
        F.count(F.when(in_ytd, F.col("ret"))).alias("n_obs"),
        M.compound(F.col("ret"), in_ytd, min_obs).alias("ytd"))


def symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of every symbol over the backtest window (see ``series_metrics``)."""
    return M.series_metrics(window_returns(spark, data_dir), ["symbol"])


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "ret_1y", "ret_3y", "ret_5y",
                                                  "ret_10y", "n_obs")


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "cagr", "n_obs")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "volatility", "n_obs")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "sharpe")


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drawdown from the running peak per symbol (no base row)."""
    return (R.growth_and_drawdown(window_returns(spark, data_dir), ["symbol"])
            .select("symbol", "trade_date", "drawdown"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "max_dd", "max_dd_date")


def max_drawdown_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_metrics(spark, data_dir).select("symbol", "max_dd_ex", "max_dd_ex_date")


def symbol_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass return and risk table for every priced symbol."""
    return symbol_metrics(spark, data_dir).select(
        "symbol", "n_obs", "ret_1y", "cagr", "volatility", "sharpe", "max_dd", "max_dd_date",
        "max_dd_ex")
