"""Intermediate tables in the shared folder, and joins with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.session import new_run_dir

#: Rows that a table may have to be sent whole to every executor.  The tables
#: in question hold keys and a few numbers, so this is some tens of megabytes.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared storage and read it back.

    Cuts the lineage: what follows reads the table, also after executors are
    lost, and does not compute it again.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_small(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join with a saved table, broadcast only if its counted rows are few."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `df` has it."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
