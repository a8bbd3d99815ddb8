"""Model-portfolio daily returns kept current while price deliveries stream in.

Each micro-batch is merged into the current price table (see
``foliokit.streaming.prices``), finds the portfolios holding a symbol the
batch touched, and recomputes those portfolios' whole return series from the
current closes in the window.  The result is written as the portfolios' new
version; the return table is each portfolio's newest version.  A late or
restated bar therefore rewrites every return it affects, including returns
emitted by earlier batches, and a portfolio that loses coverage gets an
empty newest version.

Recomputing a portfolio from all its closes is bounded by its symbols times
the window's trading days, and only touched portfolios are recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from foliokit.operators.returns import portfolio_daily_returns
from foliokit.sources.prices import date_range_filter
from foliokit.streaming.changelog import BATCH_COLUMN, newest_version, read_log, write_batch
from foliokit.streaming.prices import apply_bar_batch, current_prices

RETURNS_SCHEMA = (StructType().add("portfolio_id", LongType()).add("trade_date", DateType())
                  .add("ret", DoubleType()))
PORTFOLIO_SCHEMA = StructType().add("portfolio_id", LongType())


def _path(table_dir: str, part: str) -> str:
    return f"{table_dir.rstrip('/')}/{part}"


def apply_return_batch(batch: DataFrame, batch_id: int, table_dir: str, allocations: DataFrame,
                       start: dt.date, end: dt.date) -> None:
    """Merge one batch of bars and rewrite the returns of the portfolios it touches."""
    spark = batch.sparkSession
    prices_dir = _path(table_dir, "prices")
    folded = apply_bar_batch(batch, batch_id, prices_dir)
    touched = folded.select("symbol").distinct()
    affected = allocations.join(touched, "symbol", "left_semi").select("portfolio_id").distinct()
    alloc = allocations.join(affected, "portfolio_id", "left_semi")
    prices = (current_prices(spark, prices_dir).filter(date_range_filter("trade_date", start, end))
              .join(alloc.select("symbol").distinct(), "symbol", "left_semi"))
    write_batch(portfolio_daily_returns(alloc, prices), _path(table_dir, "returns"), batch_id)
    write_batch(affected, _path(table_dir, "portfolios"), batch_id)


def current_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily returns of every portfolio from its newest version."""
    versions = newest_version(read_log(spark, _path(table_dir, "portfolios"), PORTFOLIO_SCHEMA),
                              ["portfolio_id"])
    rows = read_log(spark, _path(table_dir, "returns"), RETURNS_SCHEMA)
    return (rows.join(versions, ["portfolio_id", BATCH_COLUMN], "left_semi")
            .select(*RETURNS_SCHEMA.fieldNames()))


def start_return_updates(bars: DataFrame, allocations: DataFrame, table_dir: str,
                         checkpoint: str, start: dt.date, end: dt.date,
                         available_now: bool = True) -> StreamingQuery:
    """Start keeping portfolio returns current from a streaming bar source."""
    writer = (bars.select("symbol", "trade_date", "close", "loaded_at").writeStream
              .foreachBatch(lambda df, bid: apply_return_batch(df, bid, table_dir, allocations,
                                                               start, end))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
