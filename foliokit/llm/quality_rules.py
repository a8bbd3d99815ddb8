"""Quality rules whose thresholds adapt to each language and source.

Every text is measured with DataFrame functions alone.  Mergeable quantile
sketches of each measure, per language and source, then say what is usual
there, and a document is rejected when it lies far outside of that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import free_name, join_small, saved

SPACE = r"[\x20\x09-\x0D]+"
SPACES = (" ", "\n", "\t", "\r", "\f", "\x0b")
SYMBOLS = "#*$%&|<>"

#: Measures that are compared with what is usual, and the spread that is taken
#: as normal even where all texts agree.
MEASURES = {"symbol_rate": 0.01, "dup_line_rate": 0.1, "repeat_rate": 0.1, "word_length": 0.5}
#: How many spreads above the upper quartile a measure may lie.
FENCE = 4.0
#: A language and source with fewer texts than this is judged by its language,
#: and a language with fewer by the whole table.
MIN_TEXTS = 200

#: A text with fewer words, or with more than this share of words in repeated
#: three-word windows, is rejected wherever it comes from.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

#: Accuracy parameter of the sketches: ranks are off by about 1 %.
SKETCH_K = 200


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body`."""
    return F.transform(F.array(value), body)[0]


def _shift(way: str, value: Column, bits: Column) -> Column:
    return F.call_function(way, value, bits)


def _without(text: Column, letters) -> Column:
    return reduce(lambda rest, x: F.replace(rest, F.lit(x), F.lit("")), letters, text)


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are compared by hash.  Hash and position share one number, so that
    sorting the numbers brings equal windows together.
    """
    def positions(packed: Column, bits: Column) -> Column:
        same = lambda x, j: _shift("shiftright", x, bits) == _shift("shiftright", F.get(packed, j), bits)
        twice = F.filter(packed, lambda x, j: F.coalesce(same(x, j + 1), F.lit(False))
                         | F.coalesce(same(x, j - 1), F.lit(False)))
        return F.transform(twice, lambda x: x - _shift("shiftleft", _shift("shiftright", x, bits), bits))

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long"))).cast("int")
        packed = F.sort_array(F.transform(
            hashes, lambda h, i: _shift("shiftleft", h, bits) + i.cast("long")))
        at = _let(packed, lambda p: positions(p, bits))
        return _let(at, lambda a: F.size(F.array_union(F.array_union(
            a, F.transform(a, lambda i: i + 1)), F.transform(a, lambda i: i + 2))))

    windows = _let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(covered(h))).cast("long")


def measures(text: Column) -> Column:
    """Counts of a whole text as one struct.  A null or empty text has all 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(_without(x, SPACES)) > 0)
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            repeated_words(w).alias("n_repeat_words")))
    parts = F.struct(counts.alias("counts"), _without(text, SPACES).alias("solid"), lines.alias("lines"))
    return _let(parts, lambda x: F.struct(
        x.counts.n_words.alias("n_words"),
        F.length(x.solid).cast("long").alias("word_chars"),
        (F.length(x.solid) - F.length(_without(x.solid, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(x.lines) - F.size(F.array_distinct(x.lines))).cast("long").alias("n_dup_lines"),
        x.counts.n_repeat_words.alias("n_repeat_words"),
        F.size(x.lines).cast("long").alias("n_lines")))


def _rates(m: Column) -> dict[str, Column]:
    return {"symbol_rate": m.n_symbols / m.word_chars, "dup_line_rate": m.n_dup_lines / m.n_lines,
            "repeat_rate": m.n_repeat_words / m.n_words, "word_length": m.word_chars / m.n_words}


def base_failed(m: Column) -> Column:
    """Whether a text is too short or too repetitive anywhere."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def thresholds(measured: DataFrame, m: str) -> DataFrame:
    """The highest usual value of each measure, per language and source.

    Texts that fail the fixed rules do not count as usual.  A hot source is
    sketched in every task that reads some of it, and only sketches are moved.
    """
    rates = _rates(F.col(m))
    sketches = saved(
        measured.where(~base_failed(F.col(m))).groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *(F.kll_sketch_agg_double(x, SKETCH_K).alias(k) for k, x in rates.items())), "quality-sketches")
    merged = lambda prefix: [F.sum("n").alias(f"{prefix}n"), *(
        F.kll_merge_agg_double(k).alias(f"{prefix}{k}") for k in MEASURES)]
    by_lang = sketches.groupBy(F.col("lang").alias("lang_")).agg(*merged("lang_"))
    every = sketches.agg(*merged("all_"))
    chosen = lambda k: (F.when(F.col("n") >= MIN_TEXTS, F.col(k))
                        .when(F.col("lang_n") >= MIN_TEXTS, F.col(f"lang_{k}")).otherwise(F.col(f"all_{k}")))

    def highest(k: str) -> Column:
        at = lambda q: F.kll_sketch_get_quantile_double(chosen(k), F.lit(q))
        return at(0.75) + FENCE * F.greatest(at(0.75) - at(0.25), F.lit(MEASURES[k]))

    return saved(sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_"))).join(F.broadcast(every)).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *(highest(k).alias(f"most_{k}") for k in MEASURES)), "quality-thresholds")


def judge(docs: DataFrame, measured: str, kept: str = "kept") -> DataFrame:
    """Add the boolean `kept` to documents whose `measured` column holds measures().

    Null languages and sources are groups of their own.  The other columns are
    returned as they are.
    """
    m = F.col(measured)
    limits = thresholds(docs.select("lang", "source", measured), measured)
    limit = F.struct(*limits.columns)
    name = free_name(docs, "limits")
    limits = limits.select(limit.alias(name))
    joined = join_small(docs, limits, docs["lang"].eqNullSafe(F.col(name).of_lang)
                        & docs["source"].eqNullSafe(F.col(name).of_source), "left")
    far = reduce(lambda a, b: a | b, (
        F.coalesce(x > F.col(name)[f"most_{k}"], F.lit(False)) for k, x in _rates(m).items()))
    return joined.withColumn(kept, ~base_failed(m) & ~far).drop(name)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    m, kept = free_name(docs, "measured"), free_name(docs, "kept")
    return judge(docs.withColumn(m, measures(F.col("text"))), m, kept).where(F.col(kept)).drop(m, kept)
