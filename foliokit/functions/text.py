"""Column expressions for statement text: trimming, number parsing, keyword tests.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: spaces, tabs, line ends and Unicode spaces.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number: optional sign, digits with at most one decimal point
# (at least one digit), optional exponent.  Nothing else parses: no 'inf',
# no '1_000', no parentheses.  White space around it is left out of the group.
PLAIN_NUMBER = (rf"^[{WHITE_SPACE}]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
                rf"[{WHITE_SPACE}]*+\z")

# The symbol text of a statement's ruler row: 25 hyphens.
RULER = "-" * 25


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space, including tabs and Unicode spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_plain_number(text: Column) -> Column:
    """The value of ``text`` without the white space around it if it is a plain number, else NULL.

    The text is named once, so that whatever cleans it runs once per row.
    """
    return F.regexp_extract(text, PLAIN_NUMBER, 1).try_cast("double")


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of the characters removed."""
    for x in characters:
        text = F.replace(text, F.lit(x), F.lit(""))
    return text


def money_value(raw: Column | str, strip_percent: bool) -> Column:
    """Clean a money cell.

    NULL stays NULL.  Otherwise ',' and '$' (and '%' when ``strip_percent``)
    are removed and white space trimmed; a plain number is its value, and anything
    else, such as empty text, '-' or '---', is 0.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    number = parse_plain_number(without(c, ",$%" if strip_percent else ",$"))
    return F.when(c.isNotNull(), F.coalesce(number, F.lit(0.0)))


def shares_value(raw: Column | str) -> Column:
    """Clean a share-count cell: drop ',' and trim; a plain number or NULL."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return parse_plain_number(without(c, ","))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when ``text`` holds any keyword as a literal substring.

    NULL text matches nothing (the result is False, never NULL).  All keywords are
    looked for together, and each only where its first character stands.
    """
    words = list(keywords)
    if not words:
        return F.lit(False)
    if not all(words):
        return text.isNotNull()
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[0], []).append(re.escape(word[1:]))
    start = f"(?=[{''.join(sorted(map(re.escape, rests)))}])"
    return F.coalesce(text.rlike(start + "(?:" + "|".join(f"{re.escape(x)}(?:{'|'.join(rest)})" for x, rest in rests.items()) + ")"), F.lit(False))


def is_ticker(symbol: Column) -> Column:
    """One to five letters of any script or case, nothing else."""
    return F.coalesce(symbol.rlike(r"^\p{L}{1,5}\z"), F.lit(False))
