"""The current price table kept up to date from a stream of vendor bar deliveries.

The table holds the latest delivery per (symbol, trade_date), NULL and NaN
closes included, and is stored by the trade date's year.  Each micro-batch is
merged into the years it touches, which get a new version; the other years are
neither read nor written, so a batch costs the same however long the stream has
run.  Because "latest loaded_at wins" is associative and commutative, arrival
order, batch sizes, late older deliveries and exact re-deliveries cannot change
the result: a late older delivery loses to the newer one already stored, and an
unusable newest delivery masks any older close for its date.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from foliokit.sources.prices import current_deliveries, usable
from foliokit.streaming.changelog import BATCH_COLUMN, newest_version, read_log, write_batch

BAR_COLUMNS = ("symbol", "trade_date", "close", "loaded_at")
YEARS_SCHEMA = StructType().add("year", IntegerType())


def stored_years(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """The newest version, a batch id, of each stored year; only batches under ``before`` if given."""
    years = read_log(spark, f"{table_dir}/years", YEARS_SCHEMA)
    if before is not None:
        years = years.filter(F.col(BATCH_COLUMN) < before)
    return {r.year: r[BATCH_COLUMN] for r in newest_version(years, ["year"]).collect()}


def stored_bars(spark: SparkSession, table_dir: str, versions: dict[int, int]) -> DataFrame | None:
    """Rows of the given versions; both conditions are on partition columns.  None without versions."""
    if not versions:
        return None
    wanted = [(F.col("year") == y) & (F.col(BATCH_COLUMN) == b) for y, b in versions.items()]
    return spark.read.parquet(f"{table_dir}/bars").filter(reduce(or_, wanted)).select(*BAR_COLUMNS)


def apply_bar_batch(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Merge one micro-batch of bars into the table; returns its folded deliveries."""
    spark = batch.sparkSession
    folded = current_deliveries(batch).select(*BAR_COLUMNS)
    touched = {r.year for r in folded.select(F.year("trade_date").alias("year")).distinct().collect()}
    before = {y: b for y, b in stored_years(spark, table_dir, batch_id).items() if y in touched}
    stored = stored_bars(spark, table_dir, before)
    merged = folded if stored is None else current_deliveries(stored.unionByName(folded))
    write_batch(merged.withColumn("year", F.year("trade_date")), f"{table_dir}/bars", batch_id, "year")
    # The years go last: a version counts only once its rows are written.
    write_batch(spark.createDataFrame([(y,) for y in sorted(touched)], YEARS_SCHEMA), f"{table_dir}/years", batch_id)
    return folded


def current_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: latest delivery per (symbol, trade_date), usable closes only."""
    bars = stored_bars(spark, table_dir, stored_years(spark, table_dir))
    if bars is None:
        return spark.createDataFrame([], "symbol string, trade_date date, close double")
    return bars.filter(usable(F.col("close"))).select("symbol", "trade_date", "close")


def start_bar_upsert(bars: DataFrame, table_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the upsert of a streaming bar source into the table at ``table_dir``."""
    writer = (bars.select(*BAR_COLUMNS).writeStream
              .foreachBatch(lambda df, bid: apply_bar_batch(df, bid, table_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
