"""Price jobs: history scans, delivery audits and the stored price snapshot.

Jobs that persist a table write it under the cluster's shared folder
(``spark.checkpoint.dir``) and return the table read back, so the result a
caller sees is exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from foliokit.session import new_run_dir, shared_dir
from foliokit.sources import prices as P
from foliokit.sources import store as ST
from foliokit.sources.tables import read_table

SCAN_START = dt.date(2016, 3, 10)
SCAN_END = dt.date(2026, 4, 17)  # exclusive
FRESH_AS_OF = dt.date(2026, 4, 17)
LATE_DAYS = 3
REFRESH_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
REFRESH_START = dt.date(2025, 10, 16)
REFRESH_END = dt.date(2025, 12, 30)  # inclusive


def price_history_scan(spark: SparkSession, data_dir: str, start: dt.date = SCAN_START,
                       end: dt.date = SCAN_END) -> DataFrame:
    """Current closes of model-portfolio symbols and benchmarks in ``[start, end)``."""
    return P.price_history_scan(read_table(spark, data_dir, "daily_bars"),
                                read_table(spark, data_dir, "model_portfolios"), start, end)


def price_delivery_audit(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS
                         ) -> DataFrame:
    """Per-symbol counts of repeats, restatements, late and unusable deliveries."""
    return P.price_delivery_audit(read_table(spark, data_dir, "daily_bars"), late_days)


def store_path(spark: SparkSession) -> str:
    """The price store's folder under the shared folder."""
    return f"{shared_dir(spark)}/foliokit/price_snapshots"


def price_store_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the stored snapshot with today's current closes; returns it read back."""
    rows = ST.snapshot_rows(read_table(spark, data_dir, "daily_bars"))
    return ST.write_store(rows, path or store_path(spark))


def price_store_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = FRESH_AS_OF
                          ) -> DataFrame:
    """Per symbol: when its prices were last loaded and whether that is ``as_of``."""
    return ST.freshness(read_table(spark, data_dir, "daily_bars"), as_of)


def price_store_refresh(spark: SparkSession, data_dir: str,
                        cutoff: dt.datetime = REFRESH_CUTOFF, start: dt.date = REFRESH_START,
                        end: dt.date = REFRESH_END, force: bool = False,
                        out_dir: str | None = None) -> DataFrame:
    """Refresh a store loaded before ``cutoff`` for the window ``[start, end]``.

    The store holds what deliveries before the cutoff said; the source is
    every delivery.  The refreshed window is written to a fresh folder and
    returned read back.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    refreshed = ST.refresh_window(ST.store_prices(bars, cutoff), P.close_prices(bars),
                                  start, end, force)
    out = out_dir or new_run_dir(spark, "price_store_refresh")
    refreshed.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
