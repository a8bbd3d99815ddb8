"""Fixed-share weight drift: how far price moves alone shifted position weights.

Share counts from the statement are held fixed and valued at the first and
last dates of a window.  The dates are per statement: the first and last
window dates on which any of its stocks has a price.

Plan: one aggregate over the window's closes gives each symbol its first and
last priced dates with their closes.  Those two closes are all that a statement
can need: its window starts with the earliest first date among its symbols, so
a symbol priced on that day has it as its own first date, and likewise at the
end.  The aggregate is stored, and as it has one row per symbol it is broadcast
unless there are very many.  Sleeve lines look it up as they are parsed, and
per-statement windows over the same lines pick the dates and normalise the weights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.joins import is_small, lookup_join
from foliokit.plans.statements import sleeve
from foliokit.sources.prices import close_prices
from foliokit.functions.fmt import format_percent, format_signed_percent, format_text
from foliokit.sources.tables import read_table, saved

WINDOW_START = dt.date(2025, 10, 16)
WINDOW_END = dt.date(2026, 4, 16)  # inclusive
TOP_K = 35
MIN_TRADE = 1e-6  # shares
#: Bytes that a symbol's endpoints take in memory, at most.
ENDS_BYTES = 200


def symbol_window_prices(prices: DataFrame) -> DataFrame:
    """Per symbol: its first and last priced dates and the closes on them."""
    return prices.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"))


def with_endpoints(held: DataFrame, ends: DataFrame, small: bool = False) -> DataFrame:
    """``held`` with its statement's then_date and now_date, and its symbol's price_then and price_now.

    ``ends`` is the output of ``symbol_window_prices``, broadcast if it is ``small``.
    """
    per_stmt = Window.partitionBy("statement_id")
    return (lookup_join(held, ends, "symbol", "statement_id", "left", small=small)
            .withColumn("then_date", F.min("first_date").over(per_stmt))
            .withColumn("now_date", F.max("last_date").over(per_stmt))
            .select(*held.columns, "then_date", "now_date",
                    F.when(F.col("first_date") == F.col("then_date"), F.col("first_close"))
                    .alias("price_then"),
                    F.when(F.col("last_date") == F.col("now_date"), F.col("last_close"))
                    .alias("price_now")))


def endpoint_lookup(strict_sleeve: DataFrame, ends: DataFrame, small: bool = False) -> DataFrame:
    """(statement_id, symbol, then_date, now_date, price_then, price_now) per held symbol."""
    return with_endpoints(strict_sleeve.select("statement_id", "symbol").distinct(), ends, small)


def drift_positions_of(strict_sleeve: DataFrame, ends: DataFrame, small: bool = False) -> DataFrame:
    """Weights then and now with shares fixed, drift and holding return per line."""
    per_stmt = Window.partitionBy("statement_id")
    valued = (with_endpoints(strict_sleeve, ends, small)
              .withColumn("value_then", F.col("shares") * F.col("price_then"))
              .withColumn("value_now", F.col("shares") * F.col("price_now")))

    def weight(value: str) -> F.Column:
        total = F.sum(value).over(per_stmt)
        return F.when(total != 0, F.col(value) / total)

    return (valued.withColumn("weight_then", weight("value_then"))
            .withColumn("weight_now", weight("value_now"))
            .select("statement_id", "line_no", "security", "symbol", "shares", "price_then",
                    "price_now", "weight_then", "weight_now",
                    (F.col("weight_now") - F.col("weight_then")).alias("drift"),
                    (F.try_divide(F.col("price_now"), F.col("price_then")) - F.lit(1.0))
                    .alias("holding_return")))


def top_current_weights(positions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per statement, the ``k`` lines with the largest current weight, ranked."""
    order = Window.partitionBy("statement_id").orderBy(
        F.col("weight_now").desc_nulls_last(), F.col("symbol").asc(), F.col("line_no").asc())
    return (positions.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("statement_id", "rank", "line_no", "security", "symbol", "weight_then",
                    "weight_now", "drift", "holding_return"))


def rebalance_trades(positions: DataFrame) -> DataFrame:
    """Per statement and symbol, the share trade that restores the window-start weights.

    The current value of the symbols with both prices is kept and split among
    them by what the same shares were worth at the start.  Other symbols, and
    statements where either total is 0, have NULL trades.
    """
    whole = Window.partitionBy("statement_id")
    tradable = (F.col("price_then") > 0) & (F.col("price_now") > 0)
    held = (positions.groupBy("statement_id", "symbol")
            .agg(F.sum("shares").alias("shares"), F.max("price_then").alias("price_then"),
                 F.max("price_now").alias("price_now"))
            .withColumn("then", F.when(tradable, F.col("shares") * F.col("price_then")))
            .withColumn("now", F.when(tradable, F.col("shares") * F.col("price_now"))))
    total_then, total_now = F.sum("then").over(whole), F.sum("now").over(whole)
    target = F.when((total_then != 0) & (total_now != 0), total_now * F.col("then") / total_then)
    trade = target / F.col("price_now") - F.col("shares")
    return (held.withColumn("trade", trade)
            .withColumn("trade_shares", F.when(F.abs("trade") < MIN_TRADE, F.lit(0.0)).otherwise(F.col("trade")))
            .select("statement_id", "symbol", "shares", "price_now", "trade_shares",
                    (F.col("trade_shares") * F.col("price_now")).alias("trade_value")))


# --- queries -------------------------------------------------------------------

def window_prices(spark: SparkSession, data_dir: str, start: dt.date = WINDOW_START,
                  end: dt.date = WINDOW_END) -> DataFrame:
    return close_prices(read_table(spark, data_dir, "daily_bars"), start,
                        end + dt.timedelta(days=1))


def window_ends(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The stored ``symbol_window_prices`` of the window, and whether they are few enough to be broadcast."""
    ends = saved(symbol_window_prices(window_prices(spark, data_dir)), "window-ends")
    return ends, is_small(ends, ENDS_BYTES)


def endpoint_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held stock's close on its statement's first and last window dates."""
    return endpoint_lookup(sleeve(spark, data_dir, "strict"), *window_ends(spark, data_dir))


def drift_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_positions_of(sleeve(spark, data_dir, "strict"), *window_ends(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every statement's ``k`` largest stock lines by current weight, with drift."""
    return top_current_weights(drift_positions(spark, data_dir), k)


def drift_rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that would bring every statement's stocks back to their window-start weights."""
    return rebalance_trades(drift_positions(spark, data_dir))


def drift_report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift report as text: names cut to width, shares and returns as percentages."""
    even = lambda name: F.when(F.abs(name) < 1e-12, F.lit(0.0)).otherwise(F.col(name))
    return drift_report(spark, data_dir).select(
        "statement_id", "rank", format_text(F.col("security"), 45).alias("security"), "symbol",
        format_percent(even("weight_then")).alias("weight_then"),
        format_percent(even("weight_now")).alias("weight_now"),
        format_signed_percent(even("drift")).alias("drift"),
        format_signed_percent(even("holding_return"), 1).alias("holding_return"))
