"""Model portfolios: fixed-weight allocations stored as parallel lists or as maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_portfolio_load(model_portfolios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode each portfolio's symbol and weight lists into allocation rows.

    Returns (allocations, quarantine).  Symbols and weights are kept exactly as
    given (weights need not sum to 1).  A portfolio whose lists differ in
    length, hold a NULL, or list a symbol twice is quarantined whole.
    """
    syms, wts = F.col("symbols"), F.col("weights")
    reason = (F.when(syms.isNull() | wts.isNull(), "missing_lists")
              .when(F.size(syms) != F.size(wts), "length_mismatch")
              .when(F.exists(syms, lambda x: x.isNull()) | F.exists(wts, lambda x: x.isNull()),
                    "null_entry")
              .when(F.size(F.array_distinct(syms)) != F.size(syms), "repeated_symbol"))
    checked = model_portfolios.select("portfolio_id", "portfolio_name", "symbols", "weights",
                                      reason.alias("reason"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "portfolio_id", "portfolio_name", "reason")
    allocations = (checked.filter(F.col("reason").isNull())
                   .select("portfolio_id", "portfolio_name",
                           F.explode(F.arrays_zip(syms.alias("symbol"), wts.alias("weight")))
                           .alias("leg"))
                   .select("portfolio_id", "portfolio_name",
                           F.col("leg.symbol").alias("symbol"), F.col("leg.weight").alias("weight")))
    return allocations, quarantine


def allocations_from_maps(portfolios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn portfolios given as a map from symbol to weight into allocation rows.

    ``portfolios`` has portfolio_id, portfolio_name and the map ``weights``.
    Returns (allocations, quarantine).  Symbols and weights are kept exactly as
    given.  A portfolio without a map or with a NULL weight is quarantined whole;
    an empty map gives no rows.
    """
    weights = F.col("weights")
    reason = (F.when(weights.isNull(), "missing_map")
              .when(F.exists(F.map_values(weights), lambda x: x.isNull()), "null_weight"))
    checked = portfolios.select("portfolio_id", "portfolio_name", "weights", reason.alias("reason"))
    return (checked.filter(F.col("reason").isNull())
            .select("portfolio_id", "portfolio_name", F.explode("weights").alias("symbol", "weight")),
            checked.filter(F.col("reason").isNotNull()).select("portfolio_id", "portfolio_name", "reason"))
