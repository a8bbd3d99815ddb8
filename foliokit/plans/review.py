"""One row per account: its latest statement seen through every analysis.

The prices are saved once and all analyses read them from there, so their
figures belong together even while new deliveries arrive.  Only the accounts'
latest valid statements are parsed for the analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.operators import fitting as FT
from foliokit.operators import weights as W
from foliokit.operators.cleaning import stock_sleeve
from foliokit.plans import drift as D
from foliokit.plans import return_fit as RF
from foliokit.plans import weight_fit as WF
from foliokit.plans.statements import ingest
from foliokit.session import new_run_dir
from foliokit.sources.prices import BENCHMARKS, date_range_filter, lookback_prices
from foliokit.sources.statements import statement_fields
from foliokit.sources.store import snapshot_rows, write_store
from foliokit.sources.tables import read_table


def latest_per_account(holdings: DataFrame) -> DataFrame:
    """account_id, statement_id and as_of of each account's newest ingested statement."""
    newest = F.max(F.struct("as_of", "statement_id"))
    return (holdings.groupBy("account_id").agg(newest.alias("s"))
            .select("account_id", "s.statement_id", "s.as_of"))


def review(latest: DataFrame, fields: DataFrame, prices: DataFrame, index_weights: DataFrame) -> DataFrame:
    """Join each latest statement to its stock value, benchmark mix, index mix and drift.

    ``fields`` are the parsed lines of these statements.  An analysis that has
    nothing to say about a statement leaves its columns NULL.
    """
    basic, standard, strict = (stock_sleeve(fields, p) for p in ("basic", "standard", "strict"))
    window = lookback_prices(prices, RF.AS_OF, RF.LOOKBACK_DAYS).repartition("symbol")
    mix = RF.fit_report(RF.align_returns(W.priced_weights(basic, window), window, BENCHMARKS)
                        .withColumnsRenamed(dict(zip(RF.return_columns(BENCHMARKS), ("ret_a", "ret_b")))))
    index_mix = FT.fit_two_weights_from_sums(
        WF.universe_sums(W.collapse_lots(standard), index_weights, (WF.INDEX_A, WF.INDEX_B)), "statement_id")
    recent = prices.filter(date_range_filter("trade_date", D.WINDOW_START, D.WINDOW_END, end_inclusive=True))
    drift = (D.drift_positions_of(strict, D.symbol_window_prices(recent)).groupBy("statement_id")
             .agg((F.sum(F.abs("drift")) / 2).alias("price_drift")))
    return (latest.join(W.sleeve_summary(standard), "statement_id", "left")
            .join(mix.select("statement_id", F.col("w_a").alias("bench_w_a"), F.col("w_b").alias("bench_w_b"),
                             "tracking_error"), "statement_id", "left")
            .join(index_mix.select("statement_id", F.col("w_a").alias("index_w_a"),
                                   F.col("w_b").alias("index_w_b"), "distance"), "statement_id", "left")
            .join(drift, "statement_id", "left")
            .select("account_id", "statement_id", "as_of", "n_lines", "total_value", "bench_w_a", "bench_w_b",
                    "tracking_error", "index_w_a", "index_w_b", "distance", "price_drift"))


def account_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review every account, keeping the prices and parsed lines it used under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "account_review")
    prices = write_store(snapshot_rows(read_table(spark, data_dir, "daily_bars")), f"{out}/prices")
    latest_per_account(ingest(spark, data_dir)[0]).write.parquet(f"{out}/latest")
    latest = spark.read.parquet(f"{out}/latest")
    lines = read_table(spark, data_dir, "statement_lines").join(latest, "statement_id", "left_semi")
    statement_fields(lines).write.parquet(f"{out}/fields")
    return review(latest, spark.read.parquet(f"{out}/fields"), prices.select("symbol", "trade_date", "close"),
                  read_table(spark, data_dir, "index_weights"))
