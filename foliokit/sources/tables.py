"""Locating the input tables inside a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foliokit.session import new_run_dir

TABLES = ("securities", "daily_bars", "statements", "statement_lines", "model_portfolios",
          "index_weights", "tax_assumptions")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table, or no rows if nothing was written to its folder yet.

    Any other failure, such as a folder that cannot be read, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    For tables that a job uses several times: they are computed once, and a
    lost executor costs no more than reading them again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
