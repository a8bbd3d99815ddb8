"""A stored price snapshot: writing it, auditing its freshness, refreshing it.

A store is a folder with one Parquet folder per snapshot, partitioned by the trade
date's year, and a manifest with one row per finished snapshot.  The row is a
single small file, written after the snapshot's data: before it appears, the
earlier snapshot is in force, and after it, the new one.  Readers go by the
manifest, so they never see parts of a snapshot or rows of an earlier one.

Each price row carries ``loaded_on``, the UTC date of the delivery it came from, so a
later run can tell how current the stored prices are without asking the source.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.sources.prices import close_prices, current_deliveries, usable, utc_date
from foliokit.sources.tables import read_or_empty

STORE_COLUMNS = ("symbol", "trade_date", "close", "loaded_on", "year")
STORE_SCHEMA = "symbol string, trade_date date, close double, loaded_on date, year int"
MANIFEST = "snapshot long, as_of date"


def snapshot_rows(bars: DataFrame) -> DataFrame:
    """Current usable closes, tagged with their delivery's UTC date and the trade year."""
    cur = current_deliveries(bars)
    return (cur.filter(usable(F.col("close")))
            .select("symbol", "trade_date", "close",
                    utc_date("loaded_at").alias("loaded_on"),
                    F.year("trade_date").alias("year")))


def write_store(rows: DataFrame, path: str, as_of: dt.date | None = None) -> DataFrame:
    """Store ``rows`` as the snapshot in force under ``path``; returns them read back.

    ``as_of`` is the day whose knowledge the prices represent, if any.  Years
    with many rows are written by several tasks.  Earlier snapshots stay on
    disk for readers that still use them; ``superseded`` names their folders.
    """
    spark, snapshot = rows.sparkSession, time.time_ns()
    rows.select(*STORE_COLUMNS).hint("rebalance", "year").write.partitionBy("year").parquet(_folder(path, snapshot))
    (spark.createDataFrame([(snapshot, as_of)], MANIFEST).coalesce(1)
     .write.mode("append").parquet(f"{path}/manifest"))
    return _snapshot(spark, path, snapshot)


def _folder(path: str, snapshot: int) -> str:
    return f"{path}/snapshots/{snapshot}"


def _snapshot(spark: SparkSession, path: str, snapshot: int) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(_folder(path, snapshot))


def snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Finished snapshots with their ``as_of``; none if nothing was stored under ``path`` yet."""
    return read_or_empty(spark, f"{path}/manifest", MANIFEST)


def read_store(spark: SparkSession, path: str, as_of: dt.date | None = None) -> DataFrame | None:
    """The snapshot in force, columns in store order, or None if there is none.

    With ``as_of`` it is the newest one that was stored for that day.
    """
    finished = snapshots(spark, path)
    if as_of is not None:
        finished = finished.filter(F.col("as_of") == F.lit(as_of))
    newest = finished.agg(F.max("snapshot")).first()[0]
    return None if newest is None else _snapshot(spark, path, newest)


def superseded(spark: SparkSession, path: str, before: dt.datetime) -> list[str]:
    """Folders of snapshots that another one replaced before a given time.

    Once no reader that started earlier is left, they may be deleted; the
    library itself deletes no snapshot.
    """
    newer = F.lead("snapshot").over(Window.partitionBy("as_of").orderBy("snapshot"))
    replaced = (snapshots(spark, path).withColumn("newer", newer)
                .filter(F.col("newer") < int(before.timestamp() * 1_000_000_000)))
    return [_folder(path, r.snapshot) for r in replaced.orderBy("snapshot").collect()]


def stored_or_written(spark: SparkSession, path: str, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot stored for ``as_of`` under ``path``, or ``rows`` written as such if there is none."""
    stored = read_store(spark, path, as_of)
    return write_store(rows, path, as_of) if stored is None else stored


def freshness(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol: last UTC load date over all rows, last priced date, fresh flag.

    A symbol is fresh exactly when its last load happened on ``as_of``.  One
    aggregate by symbol over the current deliveries (which are themselves one
    aggregate by (symbol, trade_date), so the second shuffle is tiny).
    """
    per_date = (bars.groupBy("symbol", "trade_date")
                .agg(F.max("loaded_at").alias("loaded_at"),
                     F.max_by("close", "loaded_at").alias("close")))
    return (per_date.groupBy("symbol").agg(
        F.max(utc_date("loaded_at")).alias("last_loaded_on"),
        F.max(F.when(usable(F.col("close")), F.col("trade_date"))).alias("last_trade_date"))
        .withColumn("fresh", F.col("last_loaded_on") == F.lit(as_of)))


def refresh_window(store: DataFrame, source: DataFrame, start: dt.date, end: dt.date,
                   force: bool = False) -> DataFrame:
    """Serve the store per symbol when it covers the window, else the source.

    ``store`` and ``source`` are current closes (symbol, trade_date, close).
    For each symbol the source's first and last window dates are the dates the
    store must price for the symbol to count as covered.  A symbol is served
    wholly from one side: its store window rows tagged 'store', or its source
    window rows tagged 'source'.  Symbols without source prices in the window
    give no rows.

    Plan: both sides are cut to the window, tagged and unioned, then one
    shuffle by symbol; per-symbol windows find the endpoints and coverage.  A
    symbol holds at most one row per window date on each side, so the
    per-symbol partition is bounded by the window length, not the data size.
    """
    def cut(df: DataFrame, origin: str) -> DataFrame:
        return (df.filter(F.col("trade_date").between(F.lit(start), F.lit(end)))
                .select("symbol", "trade_date", "close", F.lit(origin).alias("origin")))

    both = cut(source, "source").unionByName(cut(store, "store"))
    w = Window.partitionBy("symbol")
    is_src = F.col("origin") == "source"
    first = F.min(F.when(is_src, F.col("trade_date"))).over(w)
    last = F.max(F.when(is_src, F.col("trade_date"))).over(w)
    on_store = (F.col("origin") == "store")
    covered = ((F.max((on_store & (F.col("trade_date") == first)).cast("int")).over(w) == 1)
               & (F.max((on_store & (F.col("trade_date") == last)).cast("int")).over(w) == 1))
    pick = F.lit("source") if force else F.when(covered, "store").otherwise("source")
    return (both.withColumn("first", first).withColumn("last", last)
            .withColumn("pick", pick)
            .filter(F.col("first").isNotNull() & (F.col("origin") == F.col("pick")))
            .select("symbol", "trade_date", "close", "origin"))


def store_prices(bars: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current closes as a store loaded before ``cutoff`` would hold them."""
    return close_prices(bars.filter(F.col("loaded_at") < F.lit(cutoff)))
