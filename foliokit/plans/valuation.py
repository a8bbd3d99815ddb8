"""Holdings valued at the prices of their day: checks of stated values and returns between statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.asof import with_known_price
from foliokit.operators.returns import running
from foliokit.plans.statements import ingest
from foliokit.sources.prices import BENCHMARKS
from foliokit.sources.tables import read_table, saved

#: A gap this small is rounding.
ROUNDING = 0.00001


def value_check(holdings: DataFrame, statements: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each position's market value with shares times the price known when its statement arrived.

    ``restated`` says whether the price of that day has changed since, or is gone.
    A position without any known price has NULL in the columns from price_date on.
    """
    received = statements.groupBy("statement_id").agg(F.max("received_at").alias("received_at"))
    asked = holdings.filter(F.col("symbol").isNotNull()).drop("security").join(received, "statement_id")
    priced = with_known_price(asked, bars, "as_of", "received_at")
    value = F.col("shares") * F.col("price.close")
    gap = F.col("market_value") - value
    return priced.select(
        "account_id", "as_of", "line_no", "statement_id", "symbol", "shares", "market_value",
        F.col("price.trade_date").alias("price_date"), F.col("price.close").alias("price_known"), value.alias("value_known"),
        F.when(F.abs(gap) <= ROUNDING, 0.0).otherwise(gap).alias("value_gap"), F.col("price.close_now").alias("price_now"),
        F.when(F.col("price").isNotNull(), ~F.col("price.close").eqNullSafe(F.col("price.close_now"))).alias("restated"))


def statement_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated against recomputed value of every position, with prices as known on receipt."""
    return value_check(ingest(spark, data_dir)[0], read_table(spark, data_dir, "statements"),
                       read_table(spark, data_dir, "daily_bars"))


def performance(holdings: DataFrame, bars: DataFrame, benchmark: str = BENCHMARKS[0]) -> DataFrame:
    """Return of each account's holdings from one statement date to the next, if left untouched.

    ``covered`` is the share of market value in lines with a price on the earlier
    date.  ``growth`` compounds the returns up to a date, leaving out missing ones.
    """
    own = holdings.filter(F.col("symbol").isNotNull())
    dates = (own.select("account_id", "as_of").distinct().withColumn(
        "next", F.lead("as_of").over(Window.partitionBy("account_id").orderBy("as_of"))).filter(F.col("next").isNotNull()))
    held = own.groupBy("account_id", "as_of", "symbol").agg(F.sum(F.coalesce("market_value", F.lit(0.0))).alias("value"))
    # The benchmark takes part as a line without value.
    lines = held.join(dates, ["account_id", "as_of"]).withColumn("is_bench", F.lit(False)).unionByName(
        dates.select("account_id", "as_of", "next", F.lit(benchmark).alias("symbol"), F.lit(0.0).alias("value"), F.lit(True).alias("is_bench")))
    days = saved(lines.select("symbol", "as_of", "next").distinct(), "priced-days")
    asked = days.select("symbol", F.col("as_of").alias("day")).union(days.select("symbol", "next")).distinct()
    prices = saved(with_known_price(asked, bars, "day", None).select("symbol", "day", F.col("price.close").alias("close")), "day-prices")
    change = (days.join(prices.select("symbol", F.col("day").alias("as_of"), F.col("close").alias("before")), ["symbol", "as_of"])
              .join(prices.select("symbol", F.col("day").alias("next"), F.col("close").alias("after")), ["symbol", "next"])
              .filter(F.col("before") > 0).select("symbol", "as_of", "next", (F.col("after") / F.col("before")).alias("change")))
    priced = lines.join(change, ["symbol", "as_of", "next"], "left")
    held, known = ~F.col("is_bench"), F.col("change").isNotNull()
    total = lambda value, rows: F.sum(F.when(rows, value))
    above_zero = lambda x: F.when(x > 0, x)
    returns = priced.groupBy("account_id", "as_of", "next").agg(
        (total(F.col("value") * F.col("change"), held & known) / above_zero(total(F.col("value"), held & known)) - 1).alias("hold_return"),
        (F.coalesce(total(F.col("value"), held & known), F.lit(0.0)) / above_zero(total(F.col("value"), held))).alias("covered"),
        (F.max(F.when(F.col("is_bench"), F.col("change"))) - 1).alias("bench_return"))
    growth = F.coalesce(F.product(1 + F.col("hold_return")).over(running(["account_id"], "as_of")), F.lit(1.0))
    return returns.select("account_id", F.col("next").alias("as_of"), F.col("as_of").alias("prev_as_of"), "hold_return", "covered",
                          "bench_return", growth.alias("growth"))


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account's holdings earned between its statements, beside the broad benchmark."""
    holdings = ingest(spark, data_dir)[0].select("account_id", "as_of", "symbol", "market_value")
    return performance(saved(holdings, "holdings"), read_table(spark, data_dir, "daily_bars"))
