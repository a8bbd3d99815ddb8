"""Return series: per-symbol simple returns, gap policies and portfolio returns.

Time-series windows are partitioned by symbol, portfolio or statement, so a
window partition is bounded by the length of the calendar (a few thousand
trading days) and parallelism comes from the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.joins import fanout_join, lookup_join


def running(keys: Sequence[str], order: str = "trade_date") -> Window:
    """Frame from the first row of the key to the current row, in date order."""
    return (Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def simple_return(close: Column, prev_close: Column) -> Column:
    """close / previous close - 1; NULL when the previous close is 0 or missing."""
    return F.try_divide(close, prev_close) - F.lit(1.0)


def simple_returns(prices: DataFrame, keys: Sequence[str] = ("symbol",),
                   keep_null: bool = False) -> DataFrame:
    """Return on every priced date but the key's first, whatever the gap.

    ``prices`` has ``keys``, trade_date and close.  Output: keys, trade_date,
    ret.  Returns after a zero close are NULL and dropped unless ``keep_null``.
    """
    w = Window.partitionBy(*keys).orderBy("trade_date")
    prev = F.lag("close").over(w)
    # The key's first date has no previous close at all (lag is NULL); a NULL
    # from a zero previous close is a real but undefined return.
    rn = F.row_number().over(w)
    out = (prices.select(*keys, "trade_date", "close", prev.alias("prev_close"), rn.alias("_rn"))
           .filter(F.col("_rn") > 1)
           .select(*keys, "trade_date", simple_return(F.col("close"), F.col("prev_close"))
                   .alias("ret")))
    return out if keep_null else out.filter(F.col("ret").isNotNull())


def growth_and_drawdown(series: DataFrame, keys: Sequence[str], ret: str = "ret",
                        base: float = 1.0) -> DataFrame:
    """Add growth (base x running product of 1 + ret), peak and drawdown.

    There is no base row: the first growth already includes the first return,
    so a loss on the first day is not a drawdown.  drawdown = growth / peak - 1.
    """
    w = running(keys)
    growth = F.lit(base) * F.product(F.lit(1.0) + F.col(ret)).over(w)
    return (series.withColumn("growth", growth)
            .withColumn("peak", F.max("growth").over(w))
            .withColumn("drawdown", F.try_divide(F.col("growth"), F.col("peak")) - F.lit(1.0)))


# --- model portfolios --------------------------------------------------------

def coverage(allocations: DataFrame, prices: DataFrame, small: bool = False) -> DataFrame:
    """Per portfolio: n_symbols, n_unpriced (symbols with no price), covered."""
    priced = prices.select("symbol").distinct().withColumn("_priced", F.lit(True))
    return (lookup_join(allocations, priced, "symbol", "portfolio_id", "left", small=small)
            .groupBy("portfolio_id")
            .agg(F.count(F.lit(1)).alias("n_symbols"),
                 F.count(F.when(F.col("_priced").isNull(), True)).alias("n_unpriced"))
            .withColumn("covered", F.col("n_unpriced") == 0))


def covered_allocations(allocations: DataFrame, prices: DataFrame, small: bool = False) -> DataFrame:
    """Allocation rows of portfolios whose every symbol has a price, with n_symbols."""
    cov = coverage(allocations, prices, small).filter("covered").select("portfolio_id", "n_symbols")
    return allocations.join(cov, "portfolio_id")


def complete_panel(allocations: DataFrame, prices: DataFrame, small: bool = False) -> DataFrame:
    """Covered portfolios' (portfolio, symbol, weight, trade_date, close) on complete dates.

    A complete date is one on which every symbol of the portfolio is priced.
    The holdings-by-history expansion goes through ``fanout_join`` and is then
    hash-partitioned once by portfolio_id; every later window and aggregate
    keys on portfolio_id and reuses that partitioning.  With prices known to be
    ``small``, the allocations are partitioned instead and the prices broadcast
    to them, so that no row of the expansion is shuffled.
    """
    alloc = covered_allocations(allocations, prices, small).select(
        "portfolio_id", "symbol", "weight", "n_symbols")
    closes = prices.select("symbol", "trade_date", "close")
    if small:
        # With a given number, the few allocations are not drawn together into one task.
        tasks = int(alloc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        panel = alloc.repartition(tasks, "portfolio_id").join(F.broadcast(closes), "symbol")
    else:
        panel = fanout_join(alloc, closes, "symbol", "portfolio_id").repartition("portfolio_id")
    n_priced = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id", "trade_date"))
    return (panel.withColumn("_n_priced", n_priced)
            .filter(F.col("_n_priced") == F.col("n_symbols"))
            .drop("_n_priced"))


def complete_dates(allocations: DataFrame, prices: DataFrame) -> DataFrame:
    """(portfolio_id, trade_date) on which all of a covered portfolio's symbols are priced."""
    return complete_panel(allocations, prices).select("portfolio_id", "trade_date").distinct()


def portfolio_daily_returns(allocations: DataFrame, prices: DataFrame, small: bool = False) -> DataFrame:
    """Daily return of each covered fixed-weight portfolio on its complete dates.

    Each symbol's return runs from the portfolio's previous complete date, so
    a return can span skipped days; ret = sum of weight x return with weights
    as given (daily rebalancing).  The first complete date has no return.
    ``small`` says that the prices are few enough to be broadcast.
    """
    panel = complete_panel(allocations, prices, small)
    w = Window.partitionBy("portfolio_id", "symbol").orderBy("trade_date")
    legs = (panel.withColumn("_prev", F.lag("close").over(w))
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") > 1))
    return (legs.groupBy("portfolio_id", "trade_date")
            .agg(F.sum(F.col("weight") * simple_return(F.col("close"), F.col("_prev")))
                 .alias("ret")))
