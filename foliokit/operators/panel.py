"""Weighted returns of many portfolios, by one array of returns per symbol.

The dates of a price window are few, so a symbol's returns fit into one array
with a place for each date.  A portfolio's daily returns are then the weighted
sum of its symbols' arrays: one row per holding is joined, not one per holding
and date.

This works for *regular* dates, on which some benchmark has a return since the
date just before.  Every portfolio is compared with the benchmarks, so both dates
are in its own calendar whatever it holds, and the return of a symbol counts in the
same way for all portfolios.  Any other date, such as one on which no benchmark was
priced, has to be looked at portfolio by portfolio.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.operators.joins import fanout_join
from foliokit.operators.returns import simple_return

#: Bytes up to which the returns of all symbols are sent to every task: 60,000 symbols over two years.
BROADCAST_BYTES = 256 << 20


class WindowDates(NamedTuple):
    """The dates of a price window.

    ``regular`` has each regular date with the date before it and the benchmarks'
    returns; ``other`` has the remaining dates.
    """

    regular: list[tuple[dt.date, dt.date, list[float]]]
    other: list[dt.date]


def symbol_history(prices: DataFrame) -> DataFrame:
    """Per symbol and priced date: the return since its previous window close and that date."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return prices.select("symbol", "trade_date", F.lag("trade_date").over(w).alias("prev_date"),
                         simple_return(F.col("close"), F.lag("close").over(w)).alias("r"))


def window_dates(prices: DataFrame, benchmarks: Sequence[str], since_last_date: bool) -> WindowDates:
    """Sort the dates of the prices into regular and other ones.

    With ``since_last_date`` a benchmark's return counts only if the benchmark
    was also priced on the date before; missing returns are 0.  The rows that
    come to the driver are bounded by the benchmarks and the window's days.
    """
    dates = sorted(r[0] for r in prices.select("trade_date").distinct().collect())
    before = dict(zip(dates[1:], dates, strict=False))
    rows = symbol_history(prices.filter(F.col("symbol").isin(*benchmarks))).filter(F.col("r").isNotNull()).collect()
    sure = {r.trade_date for r in rows if r.prev_date == before[r.trade_date]}
    found = {(r.symbol, r.trade_date): r.r for r in rows
             if not since_last_date or r.prev_date == before[r.trade_date]}
    return WindowDates([(d, before[d], [found.get((b, d), 0.0) for b in benchmarks]) for d in dates if d in sure],
                       [d for d in dates if d not in sure])


def return_arrays(prices: DataFrame, dates: WindowDates, since_last_date: bool) -> DataFrame:
    """One row per symbol with its returns on the regular dates, 0 where it has none."""
    places = prices.sparkSession.createDataFrame([(d, before, i) for i, (d, before, _) in enumerate(dates.regular)],
                                                 "trade_date date, before date, place int")
    counts = F.col("r").isNotNull() & F.col("place").isNotNull()
    if since_last_date:
        counts = counts & (F.col("prev_date") == F.col("before"))
    own = (symbol_history(prices).join(F.broadcast(places), "trade_date", "left").groupBy("symbol")
           .agg(F.sort_array(F.collect_list(F.when(counts, F.struct("place", "r")))).alias("own")))

    def gap(end: Column, last: Column) -> Column:
        return F.array_repeat(F.lit(0.0), (end - F.coalesce(last, F.lit(-1)) - 1).cast("int"))

    filled = F.transform("own", lambda x, i: F.concat(
        gap(x["place"], F.when(i > 0, F.get("own", i - 1)["place"])), F.array(x["r"])))
    last = F.get("own", F.size("own") - 1)["place"]
    return own.select("symbol", F.concat(F.flatten(filled), gap(F.lit(len(dates.regular)), last)).alias("returns"))


def summed_returns(weights: DataFrame, arrays: DataFrame, n_symbols: int, n_dates: int, key: str) -> DataFrame:
    """Per portfolio, the weighted sum of its symbols' arrays as ``returns``.

    ``weights`` has the key, symbol and weight, with every symbol in ``arrays``.
    A portfolio holds a symbol at most once, so what is gathered for one portfolio
    is bounded by the number of symbols.  Unless the arrays are very large, every task
    gets them as one matrix, and a portfolio gathers only the rows and weights it needs.
    """
    weight = F.coalesce("weight", F.lit(0.0)).alias("weight")
    if n_symbols * n_dates * 8 <= BROADCAST_BYTES:
        table = arrays.toArrow()
        matrix = table["returns"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, n_dates)
        places = arrays.sparkSession.createDataFrame(list(zip(table["symbol"].to_pylist(), range(table.num_rows))), "symbol string, place int")
        return (weights.join(F.broadcast(places), "symbol").groupBy(key).agg(F.collect_list(F.struct("place", weight)).alias("held"))
                .select(key, _matrix_sums(arrays.sparkSession, matrix)(F.col("held.place"), F.col("held.weight")).alias("returns"))
                # Partitioned again as arrays, or the many rows made of them would have to be.
                .repartition(key))
    held = fanout_join(weights.select(key, "symbol", "weight"), arrays, "symbol", key)
    zero = F.array_repeat(F.lit(0.0), n_dates)
    total = F.reduce("held", zero, lambda done, x: F.zip_with(done, x["returns"], lambda a, r: a + x["weight"] * r))
    return held.groupBy(key).agg(F.collect_list(F.struct(weight, "returns")).alias("held")).select(key, total.alias("returns"))


def _matrix_sums(spark: SparkSession, matrix: np.ndarray) -> Callable[..., Column]:
    """A function of places and weights that adds up the weighted rows of a matrix at these places."""
    shared = spark.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<double>")
    def sums(places: pa.Array, weights: pa.Array) -> pa.Array:
        rows = shared.value
        ends = places.offsets.to_numpy()
        ends, place, weight = ends - ends[0], places.flatten().to_numpy(), weights.flatten().to_numpy()
        out = np.empty((len(places), rows.shape[1]))
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            np.dot(weight[start:end], rows[place[start:end]], out=out[i])
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype="int32") * rows.shape[1], out.ravel())

    return sums
