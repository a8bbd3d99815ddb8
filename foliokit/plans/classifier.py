"""Security-type classification of statement lines whose symbol is unknown.

The security master labels every known symbol as stock, ETF, mutual fund,
money market or bond.  Statements also hold symbols the master lacks; this
job learns the labels from the master's names and symbol shapes and predicts
a type for each such statement line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.functions.text import trim_ws
from foliokit.operators import classify as K
from foliokit.operators.joins import lookup_join
from foliokit.sources import statements as S
from foliokit.sources.tables import read_table


def labelled_securities(securities: DataFrame) -> DataFrame:
    """Training rows: symbol, security_type and feature tokens from the master."""
    return securities.select(
        "symbol", "security_type",
        K.feature_tokens(F.col("security_name"), F.col("symbol")).alias("tokens"))


def unknown_symbol_lines(fields: DataFrame, securities: DataFrame) -> DataFrame:
    """Parsed position lines (no report rows) whose trimmed symbol the master lacks."""
    sym = trim_ws(F.col("symbol"))
    lines = (fields.filter(~S.is_report_row(F.col("symbol"), F.col("security")))
             .filter(F.col("symbol").isNotNull() & (sym != ""))
             .select("statement_id", "line_no", "security", sym.alias("symbol")))
    return lookup_join(lines, securities.select("symbol"), "symbol", ["statement_id", "line_no"],
                       "left_anti")


def security_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted security type of every statement line with a symbol the master lacks.

    Columns: statement_id, line_no, symbol, security, predicted_type,
    confidence.
    """
    securities = read_table(spark, data_dir, "securities")
    model = K.train(labelled_securities(securities))
    lines = unknown_symbol_lines(S.statement_fields(read_table(spark, data_dir,
                                                               "statement_lines")), securities)
    rows = lines.withColumn("tokens", K.feature_tokens(F.col("security"), F.col("symbol")))
    return K.classify(model, rows).select("statement_id", "line_no", "symbol", "security",
                                          "predicted_type", "confidence")
