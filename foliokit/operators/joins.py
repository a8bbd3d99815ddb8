"""Join helpers that stay safe when a few keys are very hot.

Portfolios and statements hold symbols; prices are keyed by symbol.  A widely
held symbol can have a large share of all holdings, and a plain shuffle join
would send all of them to one task.

``lookup_join`` is for right sides with few rows per key, such as one row per
symbol: the right rows are copied a fixed number of times and each left row
picks one copy, so a key's left rows meet them in many tasks.

``fanout_join`` is for right sides with a longer, bounded history per key.  It
gives each key only as many buckets as its left rows need, so the history of a
rarely held symbol is not copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the left rows of one key are spread when joined to a lookup table.
COPIES = 32
#: Bytes up to which a table is sent whole to every executor.
BROADCAST_BYTES = 64 << 20


def is_small(saved: DataFrame, row_bytes: int) -> bool:
    """Whether a table fits into a broadcast, by its counted rows; ask this of stored tables, as it reads them."""
    return saved.count() * row_bytes <= BROADCAST_BYTES


def lookup_join(left: DataFrame, right: DataFrame, key: Sequence[str] | str, spread_by: Sequence[str] | str,
                how: str = "inner", copies: int = COPIES, small: bool = False) -> DataFrame:
    """``left.join(right, key, how)`` with each key's left rows spread over ``copies`` tasks.

    ``how`` is inner, left, left_semi or left_anti: the copies of unmatched
    right rows would show up in the other kinds.  ``spread_by`` names the left
    columns whose hash picks the copy.  A right side known to be ``small`` is
    broadcast instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if small:
        return left.join(F.broadcast(right), keys, how)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    lhs = left.withColumn("_copy", F.pmod(F.xxhash64(*spread), F.lit(copies)).cast("int"))
    rhs = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return lhs.join(rhs, [*keys, "_copy"], how).drop("_copy")


def key_buckets(left: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Per key, the number of buckets needed to cap left rows per bucket."""
    return (left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .select(key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
                    .cast("int").alias("_buckets")))


def fanout_join(left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str] | str,
                rows_per_bucket: int = 2000) -> DataFrame:
    """Inner equi-join on ``key`` where ``right`` has a bounded number of rows per key.

    ``spread_by`` names the left columns hashed to pick a bucket (for example
    the portfolio id), so all rows of one portfolio and symbol land in the
    same bucket.  The result equals ``left.join(right, key)``.
    """
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    buckets = key_buckets(left, key, rows_per_bucket)
    lhs = (lookup_join(left, buckets, key, spread)
           .withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.col("_buckets")).cast("int"))
           .drop("_buckets"))
    rhs = (right.join(buckets, key)
           .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
           .drop("_buckets"))
    return lhs.join(rhs, [key, "_bucket"]).drop("_bucket")
