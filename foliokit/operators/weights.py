"""Position weights within a statement's stock sleeve.

Sleeve rows arrive hash-partitioned by statement_id (the statement parser
partitions lines that way), so the per-statement windows and aggregates here
add no shuffle.  A statement's size is bounded (at most a few hundred lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.joins import lookup_join


def sleeve_weights(sleeve: DataFrame) -> DataFrame:
    """Each line's market value over its statement's sleeve total (lots separate)."""
    total = F.sum("market_value").over(Window.partitionBy("statement_id"))
    return sleeve.select("statement_id", "line_no", "symbol", "market_value",
                         F.try_divide(F.col("market_value"), total).alias("weight"))


def sleeve_summary(sleeve: DataFrame) -> DataFrame:
    """Lines (not distinct symbols) and total market value per statement."""
    return sleeve.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.sum("market_value").alias("total_value"))


def collapse_lots(sleeve: DataFrame) -> DataFrame:
    """One row per (statement, symbol) when a symbol has several lots.

    weight_last: the weight of the symbol's line with the greatest line_no
    (and security is that line's name); weight_sum: the sum over its lines;
    n_lots: its line count.  Weights divide by the sleeve total of all lines.
    """
    total = F.sum("market_value").over(Window.partitionBy("statement_id"))
    weighted = sleeve.withColumn("weight", F.try_divide(F.col("market_value"), total))
    last = F.max_by(F.struct("weight", "security"), "line_no")
    return (weighted.groupBy("statement_id", "symbol")
            .agg(last.alias("_last"), F.sum("weight").alias("weight_sum"),
                 F.count(F.lit(1)).alias("n_lots"))
            .select("statement_id", "symbol", F.col("_last.security").alias("security"),
                    F.col("_last.weight").alias("weight_last"), "weight_sum", "n_lots"))


def lots_summed(sleeve: DataFrame) -> DataFrame:
    """Market value per (statement, symbol) with all lots added."""
    return sleeve.groupBy("statement_id", "symbol").agg(F.sum("market_value").alias("value"))


def priced_weights(sleeve: DataFrame, priced_symbols: DataFrame, small: bool = False) -> DataFrame:
    """Weights by symbol over the statement's priced symbols only, summing to 1.

    Lots of one symbol are summed first; symbols absent from
    ``priced_symbols`` are dropped before rescaling.  ``small`` says that
    these are few enough to be broadcast.
    """
    by_symbol = lookup_join(lots_summed(sleeve), priced_symbols.select("symbol").distinct(),
                            "symbol", "statement_id", "left_semi", small=small)
    total = F.sum("value").over(Window.partitionBy("statement_id"))
    return by_symbol.select("statement_id", "symbol",
                            F.try_divide(F.col("value"), total).alias("weight"))
