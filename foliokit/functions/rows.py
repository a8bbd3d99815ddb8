"""Columns that a row computes once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, *kept: str, **values: Column) -> DataFrame:
    """The columns ``kept`` and new ones, each computed once per row however often it is used later.

    A filter on the columns of a plain ``select`` is moved below it and works out
    their expressions again for every mention, which is slow for parsed text.  It
    cannot move below the one-row table that holds these columns.
    """
    rows = df.select(*kept, *[value.alias(f"_{name}") for name, value in values.items()])
    return rows.select(*kept, F.inline(F.array(F.struct(*[F.col(f"_{name}").alias(name) for name in values]))))
