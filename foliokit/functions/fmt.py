"""Display formatting of report values; missing values print as 'N/A'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"


def format_percent(value: Column, decimals: int = 2) -> Column:
    """value x 100 with fixed decimals and a '%' sign: '-12.34%', '0.88%'."""
    text = F.format_string(f"%.{decimals}f%%", value * F.lit(100.0))
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(text)


def format_signed_percent(value: Column, decimals: int = 2) -> Column:
    """Like ``format_percent`` with an explicit '+' for positive values."""
    text = F.format_string(f"%+.{decimals}f%%", value * F.lit(100.0))
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(text)


def format_ratio(value: Column, decimals: int = 2) -> Column:
    """Fixed decimals, no sign for positives: '1.05'."""
    text = F.format_string(f"%.{decimals}f", value)
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(text)


def format_date(value: Column) -> Column:
    """ISO date text."""
    return F.coalesce(F.date_format(value, "yyyy-MM-dd"), F.lit(MISSING))


def format_dollars(value: Column, decimals: int = 2) -> Column:
    """Grouped dollars: '$1,234.56'."""
    text = F.concat(F.lit("$"), F.format_number(value, decimals))
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(text)


def format_text(value: Column, width: int) -> Column:
    """The first ``width`` characters of a name, 'N/A' when missing."""
    return F.coalesce(F.substring(value, 1, width), F.lit(MISSING))
