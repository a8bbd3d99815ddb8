"""Training texts for filling gaps: a text's middle is moved behind what surrounds it.

A text is a row of units, single characters unless told otherwise.  One match of
a repeated group over the whole text keeps the end of every repetition; the
number of these ends is the number of units, and two of them are the places where
the text is cut.  Which places, and which order the three parts get, follows from
a checksum of the text's key, so a text is cut alike in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks that stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One code point.
CHARACTER = r"(?s:.)"
#: Characters up to which one match covers a text: the matcher's own stack is
#: bounded.  Longer texts are matched in several steps, each from the last one's end.
ONE_MATCH = 1_000_000


def unit_ends(text: str, whole: regex.Pattern, part: regex.Pattern) -> list[int] | None:
    """Where each unit ends, or None if the text is not made of units.

    `whole` is a repeated group, and `part` the same with a limit on its repetitions.
    """
    if len(text) <= ONE_MATCH:
        match = whole.fullmatch(text)
        return match.ends(1) if match else None
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        match = part.match(text, ends[-1] if ends else 0)
        if not match or match.end() == match.start():
            return None
        ends += match.ends(1)
    return ends


def cuts(text: Column, first: Column, second: Column, unit: str = CHARACTER) -> Column:
    """Number of units `n` of a text, and where its prefix and its middle end, in code points.

    `first` and `second` are any non-negative integers.  Their remainders by
    n + 1 say after how many units to cut, the smaller one first.  All three
    values are null for a text that is not made of units.
    """
    whole, part = regex.compile(f"({unit})*+"), regex.compile(f"({unit}){{1,{ONE_MATCH}}}+")

    @F.arrow_udf("n long, prefix_end long, middle_end long")
    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            rows = []
            for own, *drawn in zip(texts, *(x.to_pylist() for x in numbers), strict=True):
                ends = unit_ends(own.as_py() or "", whole, part)
                if ends is None:
                    rows.append((None, None, None))
                    continue
                low, high = sorted(x % (len(ends) + 1) for x in drawn)
                rows.append((len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0))
            yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else
                                             [pa.array([], pa.int64())] * 3, ["n", "prefix_end", "middle_end"])

    return found(text, first, second)


def rearrange(text: Column, key: Column, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20,
              unit: str = CHARACTER) -> Column:
    """Move the middle of a text to its end.

    The result is a struct: the number of units `n`, the `form`, the lengths
    `prefix_chars` and `middle_chars` in code points, and the `output`.  Forms:

    * psm: prefix, suffix, middle, each after its mark;
    * spm: suffix, prefix, middle, for `suffix_first_percent` of the moved texts;
    * plain: the text itself, without lengths.  So are texts that are empty, hold
      a mark of their own or are not made of units, and all but `moved_percent` of the rest.

    A null text is empty, and a null key counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    first, second, moved, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    text = F.coalesce(text, F.lit(""))
    at = cuts(text, first, second, unit)
    start, end = at["prefix_end"].cast("int"), at["middle_end"].cast("int")
    plain = ((text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
             | at["n"].isNull() | (moved % 100 >= moved_percent))
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), text.substr(F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), text.substr(start + 1, end - start))
    suffix = F.concat(F.lit(SUFFIX), text.substr(end + 1, F.length(text)))
    output = (F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle))
              .otherwise(F.concat(prefix, suffix, middle)))
    return F.struct(at["n"].alias("n"), form.alias("form"), F.when(~plain, at["prefix_end"]).alias("prefix_chars"),
                    F.when(~plain, at["middle_end"] - at["prefix_end"]).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that `rearrange` was given, from its output and form alone."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
