"""Mixing document sources to target weights by Poisson replication.

A source is repeated at the rate that brings it to its target weight.  Each
document draws its number of copies from a Poisson distribution with that mean,
by inverting the distribution at a number made from the document's hash, so
that the same documents always give the same mix.  All copies are then dealt
out and ordered at random.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import free_name, join_small, saved

#: Without target weights, a source's weight is its size to this power, which
#: repeats small sources and thins large ones.
EXPONENT = 0.7
#: Largest mean of one draw; higher rates are the sum of several draws.
MAX_MEAN = 100.0


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                     exponent: float = EXPONENT) -> DataFrame:
    """Per source, its characters and the rate that brings it to its target weight.

    The mix gets as many characters as there are.  Weights need not sum to one;
    sources without a weight are left out.  Sources without text have rate 0.
    """
    sizes = saved(docs.groupBy("source").agg(
        F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")), "source-sizes")
    if weights is None:
        target = F.pow("chars", F.lit(exponent))
    else:
        pairs = [x for s, w in weights.items() if s is not None for x in (F.lit(s), F.lit(float(w)))]
        known = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None).cast("double")
        target = F.coalesce(F.when(F.col("source").isNull(), F.lit(weights.get(None))).otherwise(known), F.lit(0.0))
    wanted = sizes.withColumn("target", F.when(F.col("chars") > 0, target).otherwise(0.0))
    totals = wanted.agg(F.sum("chars").alias("all_chars"), F.sum("target").alias("all_targets"))
    return wanted.join(F.broadcast(totals)).select("source", "chars", F.coalesce(
        F.col("target") / F.nullif("all_targets", F.lit(0)) * F.col("all_chars") / F.nullif("chars", F.lit(0)),
        F.lit(0.0)).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... up to a negligible rest."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 25).cast("int")
    start = F.struct(F.lit(0.0).alias("log"), F.array().cast("array<double>").alias("all"))

    def step(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -mean).otherwise(state.log + F.log(mean) - F.log(k.cast("double")))
        before = F.coalesce(F.get(state.all, k - 1), F.lit(0.0))
        return F.struct(log.alias("log"), F.array_append(state.all, before + F.exp(log)).alias("all"))

    return F.aggregate(F.sequence(F.lit(0), last), start, step, lambda state: state.all)


def _uniform(*of: Column) -> Column:
    """A number from 0 to 1, excluding 1, from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11).cast("double") / float(1 << 53)


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, exponent: float = EXPONENT,
        seed: int = 0, copy: str | None = None) -> DataFrame:
    """Documents repeated to the target weights, in random order.

    The columns are those of `docs`; `copy` names a further one that numbers
    the copies of a document from 1.  Null sources are a source of their own.
    Repeated rows draw alike.
    """
    name, key, n = (free_name(docs, x) for x in ("of_source", "shuffle_key", copy or "copy"))
    rates = repetition_rates(docs, weights, exponent).where(F.col("rate") > 0)
    draws = F.ceil(F.col("rate") / MAX_MEAN).cast("int")
    rates = saved(rates.select("source", draws.alias("draws"), (F.col("rate") / draws).alias("mean")).select(
        F.struct("source", "draws", _cumulative(F.col("mean")).alias("at_most")).alias(name)), "repetition-rates")
    joined = join_small(docs, rates, docs["source"].eqNullSafe(F.col(name).source))
    document = F.xxhash64(F.lit(seed), *(docs[x] for x in ("doc_id", "text")))
    copies = F.aggregate(F.sequence(F.lit(1), F.col(name).draws), F.lit(0), lambda total, i: total + F.size(
        F.filter(F.col(name).at_most, lambda p: p <= _uniform(document, i))))
    repeated = joined.withColumn(key, document).withColumn(n, copies).where(F.col(n) > 0).withColumn(
        n, F.explode(F.sequence(F.lit(1), F.col(n)))).withColumn(key, F.xxhash64(key, n))
    return repeated.repartition(F.col(key)).sortWithinPartitions(key).select(*docs.columns, *([n] if copy else []))
