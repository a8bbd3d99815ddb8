"""Isolating the individual-stock sleeve of a statement.

A statement mixes stocks with cash sweeps, money-market and mutual funds,
ETFs, bonds, options and report rows.  Three cleaning profiles select the
stock lines for three analyses:

* ``basic``    (return fit): report rows, missing symbols, excluded symbols,
  fund names, ticker shape, positive value (percent signs stripped).
* ``standard`` (weight fit): ``basic`` plus cash keywords and the 'USD'
  symbol, five-letter mutual-fund tickers ending in X, and a longer fund list.
* ``strict``   (drift): ``standard`` with more cash and fund keywords, money
  parsed with percent signs kept, no positive-value rule, and every one of
  security, symbol, shares and market value required.

Each rule is a column predicate, so a profile only filters the parsed lines,
without a shuffle.  The texts that several rules test are computed
once per line.  The same predicates give the per-rule audit, which charges every
line to the first rule it fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.functions.rows import computed
from foliokit.functions.text import contains_any, is_ticker, money_value, shares_value, trim_ws
from foliokit.sources.statements import is_report_row

# The employer stock held in many lots; excluded by default.
EXCLUDED_SYMBOLS = ("HBK",)

# Cash, sweep and money-market name keywords (upper-case substrings).
CASH_KEYWORDS = ("CASH", "MONEY MARKET", "BDA", "DEPOSIT", "REPURCHASE", "LIQUIDITY")
CASH_KEYWORDS_STRICT = CASH_KEYWORDS + ("FEDERATED",)

# ETF, fund, trust and bond name keywords; the spaces are significant.
FUND_KEYWORDS_BASIC = (" ETF", " FUND", " FD ", " INDEX", " TRUST", " ISHARES", " VANGUARD")
FUND_KEYWORDS_STANDARD = FUND_KEYWORDS_BASIC + (
    " INVESCO", " SCHWAB", " SPDR", " DIMENSIONAL", " SELECT ", " TREASURY", " MUNICIPAL",
    " TAX FREE", " INCOME", " BOND", " BD ", " TR ")
FUND_KEYWORDS_STRICT = FUND_KEYWORDS_STANDARD + (
    " STRATEGIC ADVISERS", " PIMCO", " METROPOLITAN WEST", " T ROWE PRICE")

# Audit rule names in the order a line is charged to the first one it fails.
RULES = ("report_row", "missing_symbol", "excluded_symbol", "cash", "mutual_fund", "fund_name",
         "ticker_shape", "non_positive_value", "incomplete", "kept")


@dataclass(frozen=True)
class Profile:
    """A cleaning profile: which rules apply and with which keyword lists."""
    name: str
    cash_keywords: Sequence[str] | None
    mutual_fund_rule: bool
    fund_keywords: Sequence[str]
    strip_percent: bool
    positive_value: bool
    require_complete: bool
    excluded: Sequence[str] = field(default=EXCLUDED_SYMBOLS)


BASIC = Profile("basic", None, False, FUND_KEYWORDS_BASIC, True, True, False)
STANDARD = Profile("standard", CASH_KEYWORDS, True, FUND_KEYWORDS_STANDARD, True, True, False)
STRICT = Profile("strict", CASH_KEYWORDS_STRICT, True, FUND_KEYWORDS_STRICT, False, False, True)
PROFILES = {p.name: p for p in (BASIC, STANDARD, STRICT)}


# --- single rules (each returns True where a line FAILS the rule) -------------
# They take trimmed symbols and upper-cased security names.

def missing_symbol(symbol: Column) -> Column:
    """Symbol NULL, empty, or 'nan' in any case."""
    return symbol.isNull() | (symbol == "") | (F.lower(symbol) == "nan")


def excluded_symbol(symbol: Column, excluded: Sequence[str]) -> Column:
    """Symbol on the exclusion list (case-sensitive)."""
    return F.coalesce(symbol.isin(*excluded), F.lit(False)) if excluded else F.lit(False)


def cash_line(name: Column, symbol: Column, keywords: Sequence[str]) -> Column:
    """Cash keyword in the name, or symbol 'USD'."""
    return contains_any(name, keywords) | F.coalesce(symbol == "USD", F.lit(False))


def mutual_fund(symbol: Column) -> Column:
    """Five-character symbol ending in capital X."""
    return F.coalesce((F.length(symbol) == 5) & symbol.endswith("X"), F.lit(False))


def fund_name(name: Column, keywords: Sequence[str]) -> Column:
    """Fund keyword in the name (NULL matches nothing)."""
    return contains_any(name, keywords)


def bad_ticker(symbol: Column) -> Column:
    """Symbol is not 1 to 5 letters."""
    return ~is_ticker(symbol)


def prepared(fields: DataFrame) -> DataFrame:
    """Parsed lines with a trimmed symbol, the upper-cased name and whether it is a report row."""
    return computed(fields, "statement_id", "line_no", "security", "shares", "market_value",
                    symbol=trim_ws(F.col("symbol")), name=F.upper("security"),
                    report_row=is_report_row(F.col("symbol"), F.col("security")))


def rule_failures(profile: Profile) -> dict[str, Column]:
    """Each audit rule of ``profile`` as a failure predicate (never NULL) over ``prepared`` lines."""
    name, symbol = F.col("name"), F.col("symbol")
    value = money_value("market_value", profile.strip_percent)
    never = F.lit(False)
    fails = {
        "report_row": F.col("report_row"),
        "missing_symbol": missing_symbol(symbol),
        "excluded_symbol": excluded_symbol(symbol, profile.excluded),
        "cash": cash_line(name, symbol, profile.cash_keywords) if profile.cash_keywords
        else never,
        "mutual_fund": mutual_fund(symbol) if profile.mutual_fund_rule else never,
        "fund_name": fund_name(name, profile.fund_keywords),
        "ticker_shape": bad_ticker(symbol),
        "non_positive_value": F.coalesce(~(value > 0), F.lit(True)) if profile.positive_value
        else never,
        "incomplete": (name.isNull() | symbol.isNull() | shares_value("shares").isNull()
                       | value.isNull()) if profile.require_complete else never,
    }
    return fails


def first_failed_rule(profile: Profile) -> Column:
    """Name of the first rule that one of the ``prepared`` lines fails, or 'kept'."""
    fails = rule_failures(profile)
    out = None
    for name in RULES[:-1]:
        out = F.when(fails[name], F.lit(name)) if out is None else out.when(fails[name],
                                                                             F.lit(name))
    return out.otherwise(F.lit("kept"))


def stock_sleeve(fields: DataFrame, profile: Profile | str) -> DataFrame:
    """The stock lines of each statement under a cleaning profile.

    ``fields`` holds parsed lines (statement_id, line_no, security, symbol,
    shares, market_value as text).  Output: statement_id, line_no, security as
    given, trimmed symbol, cleaned market_value, and shares for ``strict``.
    Repeated symbols (tax lots) stay separate lines.
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    fails = rule_failures(p)
    # The short symbols are tested first, then the names, and amounts are parsed only in lines that pass.
    symbols = F.lit(True)
    for rule in ("missing_symbol", "excluded_symbol", "mutual_fund", "ticker_shape"):
        symbols = symbols & ~fails[rule]
    trimmed = computed(fields, "statement_id", "line_no", "security", "shares", "market_value", symbol=trim_ws(F.col("symbol"))).filter(symbols)
    # A ruler's symbol is no ticker, so trimming hides no report row.  Cash and fund keywords are looked for together.
    cash = p.cash_keywords or ()
    named = trimmed.filter(~fund_name(F.upper("security"), (*cash, *p.fund_keywords)) & ~is_report_row(F.col("symbol"), F.col("security")))
    if cash:
        named = named.filter(F.col("symbol") != "USD")
    amounts = {"market_value": money_value("market_value", p.strip_percent)}
    if p.require_complete:
        amounts = {"shares": shares_value("shares"), **amounts}
    stocks = computed(named, "statement_id", "line_no", "security", "symbol", **amounts)
    if p.positive_value:
        stocks = stocks.filter(F.col("market_value") > 0)
    return stocks.dropna(subset=["security", *amounts]) if p.require_complete else stocks


def filter_audit(fields: DataFrame, profiles: Sequence[Profile] = (BASIC, STANDARD, STRICT)
                 ) -> DataFrame:
    """Lines removed by each rule, per statement and profile, plus lines kept.

    Every statement with parsed lines gets all profiles x all rule names, zero
    counts included.  One aggregate keyed by statement: the per-profile rule
    is computed as a column, counted with conditional sums, then unpivoted.
    """
    charged = computed(prepared(fields), "statement_id", **{p.name: first_failed_rule(p) for p in profiles})
    wide = charged.groupBy("statement_id").agg(*[
        F.count(F.when(F.col(p.name) == r, True)).alias(f"{p.name}__{r}") for p in profiles for r in RULES])
    stack = F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("profile"), F.lit(r).alias("rule"),
                 F.col(f"{p.name}__{r}").alias("lines"))
        for p in profiles for r in RULES])).alias("cell")
    return wide.select("statement_id", stack).select(
        "statement_id", "cell.profile", "cell.rule", "cell.lines")
