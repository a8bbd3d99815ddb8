"""The latest price of a symbol on a day, as it was known at some moment.

A delivery is the known close of its trade date from its load time until the next
delivery for that date, so each one becomes an interval.  The intervals of a symbol
are gathered by month.  Whoever asks for a day meets one such list, normally the
month of that day, and takes the last trade date with an interval that holds the
asked moment.  Only symbols without a price in that month, such as suspended or
delisted ones, are looked up in all their earlier months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.joins import is_small
from foliokit.sources.prices import usable
from foliokit.sources.tables import saved

#: Bytes that a month of intervals takes in memory: about 30 deliveries of 50 bytes.
MONTH_BYTES = 1_500


def known_intervals(bars: DataFrame) -> DataFrame:
    """Per usable delivery: symbol, its month, trade_date, close, when it was known, and the current close of that date.

    ``known_until`` is NULL for the current delivery, and ``close_now`` where the
    date has no usable close any more.
    """
    # All steps, and the grouping by month, keep one partitioning.
    per_date = Window.partitionBy("symbol", "_month", "trade_date")
    by_load = per_date.orderBy("loaded_at")
    whole = by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    now = F.last("close").over(whole)
    return (bars.select("symbol", F.trunc("trade_date", "month").alias("_month"), "trade_date", "loaded_at", "close")
            .repartition("symbol", "_month").dropDuplicates(["symbol", "_month", "trade_date", "loaded_at"])
            .select("symbol", "_month", "trade_date", "close", F.col("loaded_at").alias("known_from"),
                    F.lead("loaded_at").over(by_load).alias("known_until"), F.when(usable(now), now).alias("close_now"))
            .filter(usable(F.col("close"))))


def _latest(intervals: Column, day: Column, moment: Column | None) -> Column:
    """The interval with the last trade date up to a day that holds the moment, or NULL."""
    def holds(x: Column) -> Column:
        known = x["known_until"].isNull() if moment is None else (
            (x["known_from"] <= moment) & (x["known_until"].isNull() | (moment < x["known_until"])))
        return (x["trade_date"] <= day) & known
    return F.try_element_at(F.filter(intervals, holds), F.lit(-1))


def _with_price(rows: DataFrame, intervals: str, day: str, moment: Column | None, kept: list[str], name: str) -> DataFrame:
    """The columns ``kept`` and the price that a list of intervals gives for a day, or NULL."""
    found = F.col("_found")
    return rows.withColumn("_found", _latest(F.col(intervals), F.col(day), moment)).select(*kept, F.when(found.isNotNull(), F.struct(
        *[found[c].alias(c) for c in ("trade_date", "close", "close_now")])).alias(name))


def with_known_price(asked: DataFrame, bars: DataFrame, day: str, moment: str | None, name: str = "price") -> DataFrame:
    """Add the price of ``symbol`` on ``day`` as it was known at ``moment``, or as it is known now.

    The new column is a struct of trade_date, close and close_now, or NULL if the
    symbol had no price up to that day.  Each list of prices is shuffled once; adaptive
    execution splits the rows of a widely held symbol over several tasks.
    """
    at = F.col(moment) if moment else None
    entry = F.struct("trade_date", "known_from", "known_until", "close", "close_now")
    months = saved(known_intervals(bars).groupBy("symbol", "_month").agg(F.sort_array(F.collect_list(entry)).alias("_own")),
                   "price-months")
    by_month = F.broadcast(months) if is_small(months, MONTH_BYTES) else months
    in_month = asked.withColumn("_month", F.trunc(day, "month")).join(by_month, ["symbol", "_month"], "left")
    found = saved(_with_price(in_month, "_own", day, at, asked.columns, name), "month-prices")
    # The others look through the symbol's earlier months.
    rest = found.filter(F.col(name).isNull()).drop(name)
    earlier = months.join(rest.select("symbol").distinct(), "symbol", "left_semi").groupBy("symbol").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("_month", "_own"))), lambda x: x["_own"])).alias("_all"))
    older = _with_price(rest.join(earlier, "symbol", "left"), "_all", day, at, asked.columns, name)
    return found.filter(F.col(name).isNotNull()).unionByName(older)
