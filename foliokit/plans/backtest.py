"""Backtest of fixed-weight model portfolios before and after tax.

Each job reads the input tables from a data folder, curates current closes
for the symbols the models hold over the backtest window, and builds every
portfolio's daily return series on its complete dates.  The metric reports,
curves and ranking all derive from that one series, so a caller that needs
several of them can persist the result of ``daily_returns`` once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.functions.fmt import format_date, format_percent, format_ratio, format_text
from foliokit.operators import metrics as M
from foliokit.operators import returns as R
from foliokit.operators import tax as T
from foliokit.operators.joins import is_small
from foliokit.sources.models import model_portfolio_load
from foliokit.sources.prices import close_prices
from foliokit.session import new_run_dir, shared_dir
from foliokit.sources.store import snapshot_rows, stored_or_written
from foliokit.sources.tables import read_table, saved

AS_OF = dt.date(2026, 4, 17)
# Backtest look-back in calendar days before as_of (about ten years).
LOOKBACK_DAYS = 3690
GROWTH_BASE = 100_000.0
TOP_N = 20
#: Bytes that a symbol, a date and a close take in a broadcast table.
PRICE_BYTES = 64


@dataclass(frozen=True)
class BacktestWindow:
    as_of: dt.date = AS_OF
    lookback_days: int = LOOKBACK_DAYS

    @property
    def start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback_days)


def allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation rows of the well-formed model portfolios."""
    return model_portfolio_load(read_table(spark, data_dir, "model_portfolios"))[0]


def backtest_prices(spark: SparkSession, data_dir: str, alloc: DataFrame,
                    window: BacktestWindow = BacktestWindow()) -> DataFrame:
    """Current closes of the symbols the models hold, inside the backtest window."""
    return close_prices(read_table(spark, data_dir, "daily_bars"), window.start, window.as_of,
                        symbols=alloc.select("symbol"))


def daily_returns(spark: SparkSession, data_dir: str,
                  window: BacktestWindow = BacktestWindow()) -> DataFrame:
    """Daily returns of the covered portfolios, from closes that are curated once and stored."""
    alloc = allocations(spark, data_dir)
    prices = saved(backtest_prices(spark, data_dir, alloc, window), "backtest-prices")
    return R.portfolio_daily_returns(alloc, prices, is_small(prices, PRICE_BYTES))


def drag(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tax_drag(tax_lookup(spark, data_dir))


def tax_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.asset_tax_lookup(allocations(spark, data_dir),
                              read_table(spark, data_dir, "securities"),
                              read_table(spark, data_dir, "tax_assumptions"))


# --- queries -----------------------------------------------------------------

def model_portfolio_load_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the allocations and the quarantined portfolios; returns the allocations read back."""
    out = out_dir or new_run_dir(spark, "model_portfolios")
    good, bad = model_portfolio_load(read_table(spark, data_dir, "model_portfolios"))
    good.write.parquet(f"{out}/allocations")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out}/allocations")


def covered_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model portfolios have prices for every asset in the window."""
    alloc = allocations(spark, data_dir)
    return R.coverage(alloc, backtest_prices(spark, data_dir, alloc))


def align_complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per covered portfolio, the dates on which all its assets are priced."""
    alloc = allocations(spark, data_dir)
    return R.complete_dates(alloc, backtest_prices(spark, data_dir, alloc))


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of each covered model portfolio on its complete dates."""
    return daily_returns(spark, data_dir)


def asset_tax_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_lookup(spark, data_dir)


def tax_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    return drag(spark, data_dir)


def tax_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tax_scenarios(daily_returns(spark, data_dir), drag(spark, data_dir))


def pretax_report(returns: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    m = M.series_metrics(returns, ["portfolio_id"], M.MetricParams(ytd_year=as_of.year))
    return m.select("portfolio_id", "ytd", "ret_1y", "ret_3y", "ret_5y", "ret_10y", "cagr",
                    "n_obs")


def backtest_pretax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date, trailing and annualised pre-tax returns per model portfolio."""
    return pretax_report(daily_returns(spark, data_dir))


AFTERTAX_COLUMNS = ["ytd", "ret_1y", "ret_3y", "ret_5y", "ret_10y", "cagr", "n_obs",
                    "volatility", "sharpe", "max_dd", "max_dd_date", "max_dd_ex",
                    "max_dd_ex_date"]


def aftertax_report(returns: DataFrame, drag_df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """After-tax metrics; every metric is NULL for a portfolio whose drag is unknown."""
    series = T.after_tax(returns, drag_df)
    m = M.series_metrics(series, ["portfolio_id", "tax_drag"],
                         M.MetricParams(ytd_year=as_of.year))
    known = F.col("tax_drag").isNotNull()
    return m.select("portfolio_id", *[F.when(known, F.col(c)).alias(c) for c in AFTERTAX_COLUMNS],
                    "tax_drag")


def backtest_aftertax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-tax returns, risk, Sharpe ratio, drawdowns and tax drag per model portfolio."""
    return aftertax_report(daily_returns(spark, data_dir), drag(spark, data_dir))


def backtest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-tax growth of 100,000 and drawdown per portfolio and date."""
    scen = T.tax_scenarios(daily_returns(spark, data_dir), drag(spark, data_dir))
    after = scen.filter(F.col("scenario") == "after_tax").select("portfolio_id", "trade_date",
                                                                  "ret")
    return (R.growth_and_drawdown(after, ["portfolio_id"], base=GROWTH_BASE)
            .select("portfolio_id", "trade_date", "growth", "drawdown"))


def growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tax growth of one unit and its running peak per portfolio and date."""
    return (R.growth_and_drawdown(daily_returns(spark, data_dir), ["portfolio_id"], base=1.0)
            .select("portfolio_id", "trade_date", "growth", "peak"))


def backtest_ranking(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """The model portfolios with the best after-tax Sharpe ratio, ranked.

    A global top-k: each partition keeps its best ``top_n`` and only those
    meet in the final merge, so no full sort of the report happens.
    """
    report = backtest_aftertax_report(spark, data_dir).filter(F.col("sharpe").isNotNull())
    names = read_table(spark, data_dir, "model_portfolios").select("portfolio_id",
                                                                   "portfolio_name")
    top = (report.join(names, "portfolio_id", "left")
           .orderBy(F.col("sharpe").desc(), F.col("portfolio_id").asc()).limit(top_n))
    rank = F.row_number().over(Window.orderBy(F.col("sharpe").desc(), F.col("portfolio_id")))
    return top.select(rank.cast("int").alias("rank"), "portfolio_id", "portfolio_name", "sharpe",
                      "cagr", "volatility", "max_dd")


PERCENT_COLUMNS = ["ytd", "ret_1y", "ret_3y", "ret_5y", "ret_10y", "cagr", "volatility",
                   "max_dd", "max_dd_ex", "tax_drag"]


def format_aftertax_report(report: DataFrame, names: DataFrame, name_width: int = 45
                           ) -> DataFrame:
    """Display text for the after-tax report: percentages, ratio, dates, N/A."""
    cols = {c: format_percent(F.col(c)) for c in PERCENT_COLUMNS}
    cols["sharpe"] = format_ratio(F.col("sharpe"))
    cols["max_dd_date"] = format_date(F.col("max_dd_date"))
    cols["max_dd_ex_date"] = format_date(F.col("max_dd_ex_date"))
    order = ["ytd", "ret_1y", "ret_3y", "ret_5y", "ret_10y", "cagr", "volatility", "sharpe",
             "max_dd", "max_dd_date", "max_dd_ex", "max_dd_ex_date", "tax_drag"]
    return (report.join(names, "portfolio_id", "left")
            .select("portfolio_id",
                    format_text(F.col("portfolio_name"), name_width).alias("portfolio_name"),
                    *[cols[c].alias(c) for c in order]))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display version of the after-tax backtest report."""
    names = read_table(spark, data_dir, "model_portfolios").select("portfolio_id",
                                                                   "portfolio_name")
    return format_aftertax_report(backtest_aftertax_report(spark, data_dir), names)


def backtest_from_store(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 31),
                        path: str | None = None) -> DataFrame:
    """After-tax report from the prices that were known on ``as_of`` and saved then.

    The first run for a day saves the prices; later runs read them again, so
    corrections that arrive afterwards change nothing.
    """
    of = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    known = read_table(spark, data_dir, "daily_bars").filter(
        F.col("loaded_at") < F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)))
    store = stored_or_written(spark, path or f"{shared_dir(spark)}/foliokit/known_prices/{of}", snapshot_rows(known), as_of)
    alloc = allocations(spark, data_dir)
    start = as_of - dt.timedelta(days=LOOKBACK_DAYS)
    prices = store.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(as_of))).join(
        alloc.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "trade_date", "close")
    returns = R.portfolio_daily_returns(alloc, prices)
    last = returns.groupBy("portfolio_id").agg(F.max("trade_date").alias("last_price_date"))
    return last.join(aftertax_report(returns, drag(spark, data_dir), as_of), "portfolio_id")


def scenario_tax_drag_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each model portfolio's annual tax drag every asset class brings."""
    lookup = tax_lookup(spark, data_dir)
    taxed = F.col("weight") * F.col("income_yield") * F.col("tax_rate")
    unknown = F.max((F.col("income_yield").isNull() | F.col("tax_rate").isNull()).cast("int")) == 1
    classes = lookup.groupBy("portfolio_id", "asset_class").agg(
        F.sum("weight").alias("weight"), F.when(~unknown, F.sum(taxed)).alias("class_drag"))
    return classes.join(T.tax_drag(lookup), "portfolio_id").select(
        "portfolio_id", "asset_class", "weight", "class_drag",
        (F.col("class_drag") / F.nullif("tax_drag", F.lit(0.0))).alias("drag_share"))
