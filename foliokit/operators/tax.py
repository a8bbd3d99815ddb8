"""Tax drag of fixed-weight portfolios and the after-tax return scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliokit.operators.metrics import PERIODS_PER_YEAR


def asset_tax_lookup(allocations: DataFrame, securities: DataFrame,
                     tax_assumptions: DataFrame) -> DataFrame:
    """Attach asset class, income yield and tax rate to each allocation row.

    The class comes from the security master (exact symbol match); yield and
    rate from the class's tax assumption.  Unknown symbols or classes without
    an assumption (such as crypto) give NULLs.  Both lookups are left joins
    on small dimension tables that adaptive execution broadcasts.
    """
    classes = securities.select("symbol", "asset_class")
    taxes = tax_assumptions.select("asset_class", "income_yield", "tax_rate")
    return (allocations.join(classes, "symbol", "left")
            .join(taxes, "asset_class", "left")
            .select("portfolio_id", "symbol", "weight", "asset_class", "income_yield",
                    "tax_rate"))


def tax_drag(lookup: DataFrame) -> DataFrame:
    """Annual drag per portfolio: sum of weight x yield x rate, NULL if any input is missing."""
    term = F.col("weight") * F.col("income_yield") * F.col("tax_rate")
    missing = F.count(F.when(F.col("income_yield").isNull() | F.col("tax_rate").isNull()
                             | F.col("weight").isNull(), True))
    return (lookup.groupBy("portfolio_id")
            .agg(F.when(missing == 0, F.sum(term)).alias("tax_drag")))


def after_tax(returns: DataFrame, drag: DataFrame,
              periods_per_year: int = PERIODS_PER_YEAR) -> DataFrame:
    """Returns less a daily share of the annual drag; NULL ret when the drag is NULL."""
    return (returns.join(drag, "portfolio_id", "left")
            .withColumn("ret", F.col("ret") - F.col("tax_drag") / F.lit(float(periods_per_year))))


def tax_scenarios(returns: DataFrame, drag: DataFrame,
                  periods_per_year: int = PERIODS_PER_YEAR) -> DataFrame:
    """Rows per return: scenario 'pre_tax' (ret as is) and, with a drag, 'after_tax'."""
    d = F.col("tax_drag")
    cells = F.array(
        F.struct(F.lit("pre_tax").alias("scenario"), F.col("ret").alias("ret")),
        F.when(d.isNotNull(), F.struct(F.lit("after_tax").alias("scenario"),
                                       (F.col("ret") - d / F.lit(float(periods_per_year)))
                                       .alias("ret"))))
    return (returns.join(drag, "portfolio_id", "left")
            .select("portfolio_id", "trade_date",
                    F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
            .select("portfolio_id", F.col("c.scenario").alias("scenario"), "trade_date",
                    F.col("c.ret").alias("ret")))
