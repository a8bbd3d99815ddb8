"""Statement jobs: parsing, single cleaning rules, stock sleeves, lots and holders.

Every job starts from the raw statement lines and parses them once; cleaning
rules and profiles are filters on the parsed lines, and per-statement steps
reuse the parser's partitioning by statement_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.functions.text import money_value, shares_value, trim_ws
from foliokit.operators import cleaning as C
from foliokit.operators import weights as W
from foliokit.session import new_run_dir
from foliokit.sources import statements as S
from foliokit.sources.prices import BENCHMARKS, close_prices
from foliokit.sources.tables import read_table, saved

KEYS = ["statement_id", "line_no"]


def fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed position lines of every statement (text fields)."""
    return S.statement_fields(read_table(spark, data_dir, "statement_lines"))


def sleeve(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    return C.stock_sleeve(fields(spark, data_dir), profile)


def _trimmed() -> F.Column:
    return trim_ws(F.col("symbol")).alias("symbol")


# --- parsing and single rules --------------------------------------------------

def statement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security, Symbol, Shares and Market Value text of every position line."""
    return fields(spark, data_dir)


def drop_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines without ruler and total rows, fields unchanged."""
    f = fields(spark, data_dir)
    return f.filter(~S.is_report_row(F.col("symbol"), F.col("security")))


def symbol_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed symbols; lines with a missing, empty or 'nan' symbol dropped."""
    f = fields(spark, data_dir)
    return f.filter(~C.missing_symbol(trim_ws("symbol"))).select(*KEYS, _trimmed())


def money_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value as a number with percent signs stripped and kept."""
    f = fields(spark, data_dir)
    return f.select(*KEYS,
                    money_value("market_value", strip_percent=True).alias("value_strip_percent"),
                    money_value("market_value", strip_percent=False).alias("value_keep_percent"))


def shares_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share counts as numbers; unparsable text stays missing."""
    return fields(spark, data_dir).select(*KEYS, shares_value("shares").alias("shares"))


def exclude_symbols(spark: SparkSession, data_dir: str,
                    excluded: tuple[str, ...] = C.EXCLUDED_SYMBOLS) -> DataFrame:
    """Lines whose trimmed symbol is not on the exclusion list."""
    f = fields(spark, data_dir)
    return (f.filter(~C.excluded_symbol(trim_ws("symbol"), excluded))
            .select(*KEYS, "security", _trimmed()))


def exclude_cash(spark: SparkSession, data_dir: str,
                 keywords: tuple[str, ...] = C.CASH_KEYWORDS) -> DataFrame:
    """Lines without a cash keyword in the name and without symbol 'USD'."""
    f = fields(spark, data_dir)
    return (f.filter(~C.cash_line(F.upper("security"), trim_ws("symbol"), keywords))
            .select(*KEYS, "security", _trimmed()))


def exclude_mutual_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose trimmed symbol is not five characters ending in capital X."""
    f = fields(spark, data_dir)
    return f.filter(~C.mutual_fund(trim_ws("symbol"))).select(*KEYS, "security", _trimmed())


def exclude_fund_names(spark: SparkSession, data_dir: str,
                       keywords: tuple[str, ...] = C.FUND_KEYWORDS_STANDARD) -> DataFrame:
    """Lines whose upper-cased name holds no ETF, fund, trust or bond keyword."""
    f = fields(spark, data_dir)
    return (f.filter(~C.fund_name(F.upper("security"), keywords))
            .select(*KEYS, "security", _trimmed()))


def valid_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose trimmed symbol is one to five letters."""
    f = fields(spark, data_dir)
    return f.filter(~C.bad_ticker(trim_ws("symbol"))).select(*KEYS, "security", _trimmed())


def positive_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a positive market value (percent signs stripped)."""
    f = fields(spark, data_dir)
    value = money_value("market_value", strip_percent=True)
    return f.filter(value > 0).select(*KEYS, "security", _trimmed(),
                                      value.alias("market_value"))


def complete_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, symbol, shares and value, keeping lines where all four are present."""
    f = fields(spark, data_dir)
    out = f.select(*KEYS, "security", _trimmed(), shares_value("shares").alias("shares"),
                   money_value("market_value", strip_percent=False).alias("market_value"))
    return out.dropna(subset=["security", "symbol", "shares", "market_value"])


# --- profiles ------------------------------------------------------------------

def stock_sleeve_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleeve(spark, data_dir, "basic")


def stock_sleeve_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleeve(spark, data_dir, "standard")


def stock_sleeve_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleeve(spark, data_dir, "strict")


def statement_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each cleaning rule removed, per statement and profile, and lines kept."""
    return C.filter_audit(fields(spark, data_dir))


def sleeve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sleeve_weights(sleeve(spark, data_dir, "basic"))


def sleeve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sleeve_summary(sleeve(spark, data_dir, "standard"))


def collapse_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.collapse_lots(sleeve(spark, data_dir, "standard"))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct held stock symbols and how many statements hold each."""
    s = sleeve(spark, data_dir, "basic")
    return s.groupBy("symbol").agg(F.countDistinct("statement_id").alias("n_statements"))


def required_symbols(spark: SparkSession, data_dir: str,
                     benchmarks: tuple[str, ...] = BENCHMARKS) -> DataFrame:
    """Held stock symbols plus the benchmarks, each once, flagged and checked for prices."""
    held = sleeve(spark, data_dir, "basic").select("symbol")
    bench = spark.createDataFrame([(b,) for b in benchmarks], "symbol string")
    wanted = held.unionByName(bench).distinct()
    priced = (close_prices(read_table(spark, data_dir, "daily_bars"), symbols=wanted)
              .select("symbol").distinct().withColumn("has_prices", F.lit(True)))
    return (wanted.join(priced, "symbol", "left")
            .select("symbol", F.col("symbol").isin(*benchmarks).alias("is_benchmark"),
                    F.coalesce("has_prices", F.lit(False)).alias("has_prices")))


# --- ingest --------------------------------------------------------------------

def ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return S.statement_ingest(read_table(spark, data_dir, "statements"),
                              read_table(spark, data_dir, "statement_lines"))


def write_holdings(holdings: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the holdings table and the quarantine list under ``out_dir``."""
    holdings.write.mode("errorifexists").parquet(f"{out_dir}/holdings")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered statements, write holdings and quarantine, return holdings.

    The tables go to a new run folder under the shared folder; the returned
    DataFrame reads the written holdings back.
    """
    holdings, quarantine = ingest(spark, data_dir)
    out = new_run_dir(spark, "statement_ingest")
    write_holdings(holdings, quarantine, out)
    return spark.read.parquet(f"{out}/holdings")


def statement_files_ingest(spark: SparkSession, data_dir: str, files_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Ingest a folder of statement CSV files named by statement id, with the manifest in ``data_dir``.

    Holdings and quarantine are written as by ``statement_ingest``.
    """
    out = out_dir or new_run_dir(spark, "statement_files_ingest")
    statements = read_table(spark, data_dir, "statements")
    # Stored, as the ingest uses the lines several times.
    lines = saved(S.read_statement_files(spark, files_dir, statements), "statement-file-lines")
    holdings, quarantine = S.statement_ingest(statements, lines)
    write_holdings(holdings, quarantine, out)
    return spark.read.schema(holdings.schema).parquet(f"{out}/holdings")


def holder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-statement holdings rows of every account, NULL symbols ignored."""
    holdings, _ = ingest(spark, data_dir)
    return S.latest_holdings(holdings).filter(F.col("symbol").isNotNull())


def symbol_holder_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, lines and value per symbol across all accounts' latest holdings."""
    rows = holder_rows(spark, data_dir)
    return rows.groupBy("symbol").agg(F.countDistinct("account_id").alias("n_accounts"),
                                      F.count(F.lit(1)).alias("n_lines"),
                                      F.sum("market_value").alias("total_value"))


def turnover(holdings: DataFrame) -> DataFrame:
    """How each symbol's weight changed between an account's consecutive statements.

    Every (date, symbol) weight is offered to two comparisons: as the new
    weight on its own date and as the old one on the account's next date.  One
    grouping then pairs them, without joining the holdings to themselves.
    Weights are NULL on a date whose total is not above 0.
    """
    dates = Window.partitionBy("account_id").orderBy("as_of")
    # Stored, as both the totals and the comparisons read it.
    held = saved(holdings.filter(F.col("symbol").isNotNull()).groupBy("account_id", "as_of", "symbol")
                 .agg(F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("value")), "symbol-values")
    per_date = (held.groupBy("account_id", "as_of").agg(F.sum("value").alias("total"))
                .withColumn("total", F.when(F.col("total") > 0, F.col("total")))
                .withColumn("prev_as_of", F.lag("as_of").over(dates))
                .withColumn("prev_total", F.lag("total").over(dates))
                .withColumn("next_as_of", F.lead("as_of").over(dates)))
    sides = held.join(per_date.select("account_id", "as_of", "next_as_of"), ["account_id", "as_of"]).select(
        "account_id", "symbol", F.inline(F.array(
            F.struct("as_of", F.col("value").alias("after"), F.lit(0.0).alias("before")),
            F.struct(F.col("next_as_of").alias("as_of"), F.lit(0.0).alias("after"), F.col("value").alias("before")))))
    compared = per_date.filter(F.col("prev_as_of").isNotNull()).drop("next_as_of")
    whole = Window.partitionBy("account_id", "as_of")
    return (sides.groupBy("account_id", "as_of", "symbol").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
            .join(compared, ["account_id", "as_of"])
            .withColumn("weight_before", F.col("before") / F.col("prev_total"))
            .withColumn("weight_after", F.col("after") / F.col("total"))
            .withColumn("change", F.col("weight_after") - F.col("weight_before"))
            .select("account_id", "as_of", "symbol", "prev_as_of", "weight_before", "weight_after", "change",
                    (F.sum(F.abs("change")).over(whole) / 2).alias("turnover")))


def statement_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight changes and turnover of every account from statement to statement."""
    return turnover(ingest(spark, data_dir)[0])


# HyperLogLog++ relative standard deviation for approximate holder counts.
HOLDER_COUNT_RSD = 0.02


def approx_symbol_holder_counts(spark: SparkSession, data_dir: str,
                                rsd: float = HOLDER_COUNT_RSD) -> DataFrame:
    """Approximate distinct accounts per symbol with HyperLogLog++ sketches.

    Each symbol's sketch has a fixed size whatever its number of holders, and
    sketches merge map-side, so even a symbol held by a third of all accounts
    costs one small buffer per task.
    """
    rows = holder_rows(spark, data_dir)
    return rows.groupBy("symbol").agg(
        F.approx_count_distinct("account_id", rsd).alias("n_accounts_approx"))
