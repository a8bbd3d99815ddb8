"""Wide price panels: CSV files with a row per date and a column per symbol.

Downloads of many symbols come in two kinds, which may lie in one folder:

* closes alone: the header row starts with ``Date`` and goes on with the symbols;
* several fields: a row that starts with ``Price`` names each column's field and one
  that starts with ``Ticker`` its symbol; a row that only says ``Date`` may follow.

Columns are told apart by their place and never by name.  Symbols may therefore
hold dots, commas or spaces, equal a field's name, or differ only in case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.sources.prices import usable
from foliokit.sources.statements import split_csv

FIELDS, SYMBOLS, DATES, CLOSE = "Price", "Ticker", "Date", "Close"


def read_price_panels(spark: SparkSession, folder: str) -> DataFrame:
    """symbol, trade_date and close of every usable close in the panels of a folder.

    Large files are read in parts.  Their data rows find the file's header by its
    path, and only the cells that hold a close become rows.
    """
    rows = (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("file"), split_csv(F.col("value")).alias("cells"))
            .withColumn("kind", F.get("cells", F.lit(0))))
    header = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("cells")))
    headers = (rows.filter(F.col("kind").isin(FIELDS, SYMBOLS, DATES)).groupBy("file")
               .agg(header(FIELDS).alias("fields"), F.coalesce(header(SYMBOLS), header(DATES)).alias("symbols")))
    columns = headers.select("file", F.filter(
        F.transform("symbols", lambda x, i: F.struct(x.alias("symbol"), i.alias("place"))),
        lambda x: (x["place"] > 0) & (F.col("fields").isNull() | F.get("fields", x["place"]).eqNullSafe(CLOSE))).alias("columns"))
    date = F.expr("try_cast(kind AS date)")
    return (rows.filter(~F.col("kind").isin(FIELDS, SYMBOLS, DATES)).join(columns, "file")
            .select(date.alias("trade_date"), F.explode(F.transform("columns", lambda x: F.struct(
                x["symbol"].alias("symbol"), F.get("cells", x["place"]).try_cast("double").alias("close")))).alias("x"))
            .select("x.symbol", "trade_date", "x.close")
            .filter(usable(F.col("close")) & F.col("trade_date").isNotNull()))
