"""Brokerage statements delivered as CSV text, one table row per file line.

Layout of a statement: lines 1-4 are a preamble, line 5 is the header and
each later non-empty line is a position (or a ruler, total or note line).  Where
senders write preambles of other lengths, a table says how long each one is.
Headers differ between senders, so the four needed columns (Security, Symbol,
Shares, Market Value) are located by trimmed name in each file's own header.

Parsing runs as column expressions on the executors: a regular expression
splits each line into CSV fields (a double-quoted field may hold commas; two
double quotes inside it stand for one), and each statement's header positions
are joined back to its lines.  Lines are hash-partitioned once by
``statement_id``; de-duplication, header extraction and the header join all
reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.functions.rows import computed
from foliokit.functions.text import RULER, money_value, shares_value, trim_ws
from foliokit.sources.files import NumberedLines, read_named_files

HEADER_LINE = 5
NEEDED_COLUMNS = {"security": "Security", "symbol": "Symbol", "shares": "Shares",
                  "market_value": "Market Value"}

# Cell texts read as missing values, matched against the whole (unquoted)
# field, case-sensitively: the common spreadsheet and CSV missing-value tokens.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

# One CSV field and the comma before it: a quoted field ("" escapes a quote)
# or a run of non-comma characters.  Lines get a leading comma so that every
# match consumes its separator (no zero-length matches to skip over).  The
# possessive quantifiers keep the matcher's stack small whatever a field's length.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def raw_cells(line: Column) -> Column:
    """Split one CSV line into an array of field texts as written, with their quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """The text of one field without the quotes around it."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)


def split_csv(line: Column) -> Column:
    """Split one CSV line into an array of field texts, quotes removed."""
    return F.transform(raw_cells(line), unquoted)


def read_statement_files(spark: SparkSession, folder: str, statements: DataFrame | None = None) -> DataFrame:
    """statement_id, line_no and line of every ``<statement_id>.csv`` file in a folder.

    Many small files share a task, and a large one is streamed.  Files with
    other names are skipped.  With ``statements`` only the files of their ids are
    read, and the folder is never listed, so it may hold any number of files.
    """
    statement = F.regexp_extract("file_name", r"^(\d+)\.csv$", 1)
    if statements is None:
        spark.dataSource.register(NumberedLines)
        found = spark.read.format("numbered_lines").option("suffix", ".csv").load(folder)
    else:
        names = statements.select(F.concat(F.col("statement_id").cast("string"), F.lit(".csv")).alias("file_name")).distinct()
        found = read_named_files(names, folder)
    return (found.filter(statement != "").select(statement.cast("long").alias("statement_id"), "line_no", "line"))


def distinct_lines(statement_lines: DataFrame) -> DataFrame:
    """Statement lines with repeated (statement_id, line_no) rows counted once.

    The lines are hash-partitioned by statement_id, which every later step
    (header join, per-statement windows) keys on.
    """
    return (statement_lines.select("statement_id", "line_no", "line")
            .repartition("statement_id")
            .dropDuplicates(["statement_id", "line_no"]))


def header_positions(lines: DataFrame, header_line: str | int = HEADER_LINE) -> DataFrame:
    """Per statement, the 1-based positions of the needed columns in its header.

    ``header_line`` is the header's line number or a column that holds it.
    ``has_header`` is true when all four names are present after trimming.
    """
    names = F.transform(split_csv(F.col("line")), lambda x: trim_ws(x))
    pos = {k: F.array_position(F.col("names"), v).cast("int") for k, v in NEEDED_COLUMNS.items()}
    has_all = F.lit(True)
    for p in pos.values():
        has_all = has_all & (p > 0)
    return (computed(lines.filter(F.col("line_no") == _number(header_line)), "statement_id", names=names)
            .select("statement_id", *[p.alias(f"pos_{k}") for k, p in pos.items()],
                    has_all.alias("has_header")))


def _number(line: str | int) -> Column:
    return F.col(line) if isinstance(line, str) else F.lit(line)


def statement_fields(statement_lines: DataFrame, preambles: DataFrame | None = None) -> DataFrame:
    """Parse each statement's lines after the header into its four text fields.

    One row per non-empty line after the header (ruler and total lines included)
    of a statement whose header names all four columns.  Fields keep their
    exact text; a missing field or missing-value token gives NULL.

    The header is line 5 unless ``preambles`` gives the number of lines before
    it as ``n_lines`` per statement_id.  Then a statement that is missing there,
    or has a NULL, gives no rows.
    """
    lines = distinct_lines(statement_lines)
    if preambles is None:
        return fields_of(lines, header_positions(lines))
    before = preambles.groupBy("statement_id").agg((F.max("n_lines") + 1).alias("header_line"))
    lines = lines.join(before, "statement_id")
    return fields_of(lines, header_positions(lines, "header_line"), "header_line")


def fields_of(lines: DataFrame, headers: DataFrame, header_line: str | int = HEADER_LINE) -> DataFrame:
    """Join de-duplicated lines to their header positions and cut out the fields."""
    body = lines.filter((F.col("line_no") > _number(header_line)) & (F.col("line") != ""))
    joined = body.join(headers.filter("has_header"), "statement_id")
    # Only the needed cells are unquoted; each select uses what the one before it worked out.
    cells = joined.select("statement_id", "line_no", *[f"pos_{k}" for k in NEEDED_COLUMNS], raw_cells(F.col("line")).alias("cells"))
    texts = cells.select("statement_id", "line_no", *[unquoted(F.get("cells", F.col(f"pos_{k}") - 1)).alias(k) for k in NEEDED_COLUMNS])
    return computed(texts, "statement_id", "line_no",
                    **{k: F.when(~F.col(k).isin(*MISSING_TOKENS), F.col(k)) for k in NEEDED_COLUMNS})


def is_report_row(symbol: Column, security: Column) -> Column:
    """Ruler row (symbol exactly 25 hyphens) or total row (security holds 'total')."""
    ruler = F.coalesce(symbol == RULER, F.lit(False))
    total = F.coalesce(F.lower(security).contains("total"), F.lit(False))
    return ruler | total


def latest_statements(statements: DataFrame, eligible: DataFrame) -> DataFrame:
    """For each (account_id, as_of), the eligible statement received last.

    Ties on received_at go to the larger statement_id.  ``eligible`` is a
    DataFrame of statement ids that may count.
    """
    pick = F.max(F.struct("received_at", "statement_id")).alias("latest")
    return (statements.join(eligible, "statement_id", "left_semi")
            .groupBy("account_id", "as_of").agg(pick)
            .select("account_id", "as_of", F.col("latest.statement_id").alias("statement_id")))


def checked_statements(statements: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The manifest rows with ``n_lines`` and the ``reason`` why a statement cannot be used, if any.

    It is 'truncated' when its distinct line count differs from the declared
    ``line_count``, and 'no_header' when it has lines but its header lacks a
    needed column.
    """
    counts = lines.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (statements.select("statement_id", "account_id", "as_of", "received_at", "line_count")
            .join(counts, "statement_id", "left")
            .join(headers.select("statement_id", "has_header"), "statement_id", "left")
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
            .withColumn("reason", F.when(F.col("n_lines") != F.col("line_count"), "truncated")
                        .when((F.col("n_lines") > 0) & ~F.coalesce("has_header", F.lit(False)), "no_header"))
            .drop("has_header"))


def quarantined(checked: DataFrame) -> DataFrame:
    """The statements that cannot be used, and why."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "statement_id", "account_id", "as_of", "line_count", "n_lines", "reason")


def holdings_of(lines: DataFrame, headers: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parsed position lines of the chosen statements, without ruler and total rows.

    Security as given, symbol trimmed (NULL if empty), shares and market value
    parsed (percent signs kept, so '12%' is 0).
    """
    fields = fields_of(lines.join(chosen.select("statement_id"), "statement_id", "left_semi"),
                       headers)
    sym = trim_ws(F.col("symbol"))
    return (fields.filter(~is_report_row(F.col("symbol"), F.col("security")))
            .join(chosen, "statement_id")
            .select("account_id", "as_of", "statement_id", "line_no", "security",
                    F.when(sym != "", sym).alias("symbol"),
                    shares_value("shares").alias("shares"),
                    money_value("market_value", strip_percent=False).alias("market_value")))


def statement_ingest(statements: DataFrame, statement_lines: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """Load delivered statements into holdings; returns (holdings, quarantine).

    Statements that fail ``checked_statements`` are quarantined.  Of the rest,
    each (account_id, as_of) keeps only its latest delivery.
    """
    lines = distinct_lines(statement_lines)
    headers = header_positions(lines)
    checked = checked_statements(statements, lines, headers)
    eligible = checked.filter(F.col("reason").isNull()).select("statement_id")
    chosen = latest_statements(statements, eligible)
    return holdings_of(lines, headers, chosen), quarantined(checked)


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """Each account's holdings rows from its greatest as_of."""
    latest = holdings.groupBy("account_id").agg(F.max("as_of").alias("as_of"))
    return holdings.join(latest, ["account_id", "as_of"], "left_semi")
