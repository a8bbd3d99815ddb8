"""Studies of model portfolios that build on the backtest's daily returns.

They answer what the summary report leaves open: how each fall went, how
returns vary with the day one starts, and whether a portfolio earned more than
the benchmark blend that it resembles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators import fitting as FT
from foliokit.plans import backtest as B
from foliokit.plans import return_fit as RF

#: Holding periods in trading days: one, three, five and ten years.
HORIZONS = (252, 756, 1260, 2520)
#: Drawdowns and tracking errors below these are rounding noise.
MIN_DRAWDOWN = 1e-9
MIN_TRACKING_ERROR = 1e-8


def episodes(curves: DataFrame) -> DataFrame:
    """Every unbroken run of dates in drawdown per portfolio, ranked from the deepest.

    ``curves`` has portfolio_id, trade_date and drawdown.  peak_date is the
    date before the run, NULL if the series starts in drawdown; recovery_date
    is the date after it, NULL while the run lasts.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("trade_date")
    down = F.coalesce(F.col("drawdown") <= -MIN_DRAWDOWN, F.lit(False))
    # All dates of a run have the same number of dates out of drawdown before them.
    runs = (curves.withColumn("down", down)
            .withColumn("run", F.count(F.when(~F.col("down"), True)).over(by_date))
            .withColumn("before", F.lag("trade_date").over(by_date))
            .withColumn("after", F.lead("trade_date").over(by_date))
            .filter("down"))
    found = runs.groupBy("portfolio_id", "run").agg(
        F.min_by("before", "trade_date").alias("peak_date"), F.min("drawdown").alias("depth"),
        F.min(F.struct("drawdown", "trade_date")).alias("trough"),
        F.max_by("after", "trade_date").alias("recovery_date"),
        F.count(F.lit(1)).alias("n_days"))
    order = Window.partitionBy("portfolio_id").orderBy("depth", "peak_date")
    return found.select("portfolio_id", "peak_date", F.row_number().over(order).cast("int").alias("rank"),
                        "depth", F.col("trough.trade_date").alias("trough_date"), "recovery_date", "n_days")


def return_ranges(returns: DataFrame, keys: Sequence[str],
                  horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Worst, median and best return over every run of ``horizon`` consecutive returns.

    A period's return is the ratio of two running growth factors, so its cost
    does not depend on the horizon.  Returns of -1 are left out of the growth
    and counted: a period with such a total loss in it has the return -1.
    """
    by_date = Window.partitionBy(*keys).orderBy("trade_date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) + F.col("ret")
    growth = (returns.filter(F.col("ret").isNotNull()).withColumn("n", F.row_number().over(by_date))
              .withColumn("growth", F.product(F.when(factor != 0, factor).otherwise(1.0)).over(running))
              .withColumn("losses", F.count(F.when(factor == 0, True)).over(running)))
    before = lambda name, first, h: F.when(F.col("n") == h, F.lit(first)).otherwise(F.lag(name, h).over(by_date))
    spans = [F.struct(F.lit(h).alias("horizon"), F.when(F.col("n") >= h, F.when(
        F.col("losses") > before("losses", 0, h), -1.0).otherwise(F.col("growth") / before("growth", 1.0, h) - 1))
        .alias("period")) for h in horizons]
    periods = (growth.select(*keys, "trade_date", F.array(*spans).alias("spans"))
               .select(*keys, "trade_date", F.inline("spans")).filter(F.col("period").isNotNull()))
    settled = F.round("period", 12)  # so that rounding noise neither breaks ties nor makes losses
    return periods.groupBy(*keys, "horizon").agg(
        F.count(F.lit(1)).alias("n_periods"), F.min("period").alias("worst"),
        F.min(F.struct(settled, "trade_date")).getField("trade_date").alias("worst_end"),
        F.median("period").alias("median"), F.max("period").alias("best"),
        F.avg((settled < 0).cast("double")).alias("loss_share"))


def relative_to_blend(aligned: DataFrame, report: DataFrame) -> DataFrame:
    """Excess return, beta and information ratio against each portfolio's best blend.

    ``aligned`` has portfolio_id, trade_date, port_ret, ret_a and ret_b;
    ``report`` has the after-tax cagr per portfolio.  The blend is not taxed.
    """
    blend = F.col("w_a") * F.col("ret_a") + F.col("w_b") * F.col("ret_b")
    rated = (FT.with_two_return_fit(aligned, "portfolio_id").withColumn("blend", blend)
             .groupBy("portfolio_id")
             .agg(F.first("w_a").alias("w_a"), F.first("w_b").alias("w_b"),
                  F.count(F.lit(1)).alias("n_days"),
                  F.product(F.lit(1.0) + F.col("blend")).alias("growth"),
                  F.covar_pop("port_ret", "blend").alias("cov"), F.var_pop("blend").alias("var"),
                  F.sqrt(F.lit(float(RF.PERIODS)) * F.var_pop(F.col("port_ret") - F.col("blend")))
                  .alias("tracking_error")))
    excess = F.col("cagr") - F.col("blend_cagr")
    return (rated.join(report.select("portfolio_id", "cagr"), "portfolio_id", "left")
            .withColumn("blend_cagr", F.pow("growth", F.lit(float(RF.PERIODS)) / F.col("n_days")) - F.lit(1.0))
            .select("portfolio_id", "w_a", "w_b", "n_days", "cagr", "blend_cagr",
                    excess.alias("excess_return"), F.try_divide(F.col("cov"), F.col("var")).alias("beta"),
                    "tracking_error",
                    F.when(F.col("tracking_error") >= MIN_TRACKING_ERROR, excess / F.col("tracking_error"))
                    .alias("information_ratio")))


# --- queries -------------------------------------------------------------------

def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every after-tax drawdown of each model portfolio from peak to recovery."""
    return episodes(B.backtest_curves(spark, data_dir))


def rolling_return_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of returns over all one to ten year holding periods, before and after tax."""
    return return_ranges(B.tax_scenarios(spark, data_dir), ["portfolio_id", "scenario"])


def benchmark_relative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model portfolio earned beyond its best-fitting blend of two benchmarks."""
    return relative_to_blend(RF.portfolios_with_benchmarks(spark, data_dir),
                             B.backtest_aftertax_report(spark, data_dir))
