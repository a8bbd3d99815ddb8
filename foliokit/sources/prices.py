"""Current closes from raw vendor bar deliveries, and price history scans.

A vendor may deliver the same (symbol, trade_date) bar several times: exact
re-deliveries, late rows, corrections and, after a split, a re-delivery of the
whole history split-adjusted.  The delivery with the latest ``loaded_at`` is
the current one; if its close is NULL or NaN the date has no price.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BENCHMARKS = ("BXM", "QTN")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(micros_per_day)).cast("int"))


def usable(close: Column) -> Column:
    """A close that is neither NULL nor NaN."""
    return close.isNotNull() & ~F.isnan(close)


def date_range_filter(col: str, start: dt.date | str | None, end: dt.date | str | None,
                      end_inclusive: bool = False) -> Column:
    """``start <= col < end`` (or ``<= end``); either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(_as_date(start)))
    if end is not None:
        bound = F.lit(_as_date(end))
        cond = cond & ((F.col(col) <= bound) if end_inclusive else (F.col(col) < bound))
    return cond


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def current_deliveries(bars: DataFrame) -> DataFrame:
    """The current delivery per (symbol, trade_date): symbol, trade_date, close, loaded_at.

    One hash aggregate on the key with a partial (map-side) step, so repeats
    collapse before the shuffle.  ``max_by`` keeps the latest delivery's
    close even when it is NULL or NaN (deliveries tied on loaded_at are
    copies), and its fixed-width buffer keeps the aggregate hash-based.
    """
    return (bars.select("symbol", "trade_date", "loaded_at", "close")
            .groupBy("symbol", "trade_date")
            .agg(F.max_by("close", "loaded_at").alias("close"),
                 F.max("loaded_at").alias("loaded_at")))


def close_prices(bars: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None,
                 symbols: DataFrame | None = None, by_symbol: bool = False) -> DataFrame:
    """Current adjusted close per (symbol, trade_date) with a usable close.

    ``start``/``end`` bound trade_date (end exclusive) and are pushed to the
    scan.  ``symbols`` (a one-column DataFrame of wanted symbols) is applied as
    a semi join before the aggregate.  With ``by_symbol`` the de-duplicated
    closes are then hash-partitioned by symbol, so per-symbol windows that
    follow reuse that partitioning.  The raw bars are never shuffled by
    symbol alone: re-deliveries of a hot symbol would all land in one task,
    while after the dedupe a symbol holds at most one row per trading day.
    """
    rows = bars.filter(date_range_filter("trade_date", start, end))
    if symbols is not None:
        rows = rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    cur = current_deliveries(rows)
    out = cur.filter(usable(F.col("close"))).select("symbol", "trade_date", "close")
    return out.repartition("symbol") if by_symbol else out


def lookback_prices(prices: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Rows with ``as_of - days <= trade_date < as_of`` (a year counts as 365 days)."""
    start = _as_date(as_of) - dt.timedelta(days=days)
    return prices.filter(date_range_filter("trade_date", start, as_of))


def requested_symbols(model_portfolios: DataFrame,
                      benchmarks: Iterable[str] = BENCHMARKS) -> DataFrame:
    """Every symbol listed by a model portfolio plus the benchmarks, once each."""
    spark = model_portfolios.sparkSession
    listed = model_portfolios.select(F.explode("symbols").alias("symbol"))
    bench = spark.createDataFrame([(b,) for b in benchmarks], "symbol string")
    return listed.unionByName(bench).filter(F.col("symbol").isNotNull()).distinct()


def price_history_scan(bars: DataFrame, model_portfolios: DataFrame,
                       start: dt.date | str, end: dt.date | str,
                       benchmarks: Iterable[str] = BENCHMARKS) -> DataFrame:
    """Current closes of the symbols models and benchmarks need, ``start <= date < end``."""
    return close_prices(bars, start, end, symbols=requested_symbols(model_portfolios, benchmarks))


def price_delivery_audit(bars: DataFrame, late_days: int = 3) -> DataFrame:
    """Per-symbol audit of raw deliveries.

    deliveries: rows; repeated: rows minus distinct rows; restated_dates:
    trade dates delivered at two or more load times; late: distinct
    (trade_date, loaded_at) deliveries loaded more than ``late_days`` days
    after the trade date (UTC); no_close_dates: dates whose current delivery
    has no usable close; first_date/last_date: range of current usable closes.
    """
    # Rows equal in (symbol, trade_date, loaded_at) are copies of one delivery,
    # so the delivery key identifies distinct rows.  Partial aggregation folds
    # the copies before the shuffle.
    per_delivery = (bars.groupBy("symbol", "trade_date", "loaded_at")
                    .agg(F.count(F.lit(1)).alias("rows"), F.first("close").alias("close")))
    per_date = (per_delivery
                .withColumn("late", (F.datediff(utc_date("loaded_at"), F.col("trade_date"))
                                     > late_days).cast("long"))
                .groupBy("symbol", "trade_date")
                .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("loads"),
                     F.sum("late").alias("late"),
                     F.max_by("close", "loaded_at").alias("close")))
    priced = usable(F.col("close"))
    return (per_date.groupBy("symbol").agg(
        F.sum("rows").alias("deliveries"),
        (F.sum("rows") - F.sum("loads")).alias("repeated"),
        F.count(F.when(F.col("loads") >= 2, True)).alias("restated_dates"),
        F.sum("late").alias("late"),
        F.count(F.when(~priced, True)).alias("no_close_dates"),
        F.min(F.when(priced, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(priced, F.col("trade_date"))).alias("last_date")))
