"""Weight fit: which blend of index weights best matches a sleeve's stock weights.

A statement's comparison universe is its held stock symbols plus every
member of the compared indexes.  Reports that list the universe join the
constituent lists, gathered into a single row, to every statement.  The fits
and distances need only sums over it.  A member that is not held adds nothing
to the sums with the statement's own weights, so these come from the held
symbols alone; the sums between indexes are the same for every statement.
The comparison report takes its few rows from the held symbols and the members
that are not held, without listing the universe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliokit.functions.fmt import format_dollars, format_percent, format_signed_percent, format_text
from foliokit.operators import fitting as FT
from foliokit.operators import weights as W
from foliokit.operators.cleaning import stock_sleeve
from foliokit.operators.joins import is_small, lookup_join
from foliokit.plans.statements import ingest, sleeve
from foliokit.sources.statements import statement_fields
from foliokit.sources.tables import read_table, saved

INDEX_A = "LC30"
INDEX_B = "TQ25"
MULTI_INDEXES = ("LC30", "TQ25", "DV20")
CONSTITUENT_LABEL = "--- INDEX CONSTITUENT ---"
BAND = 0.5  # percentage points
TOP_K = 40
#: Bytes that an index member takes in memory, at most.
MEMBER_BYTES = 200


def member_weights(index_weights: DataFrame, indexes: Sequence[str]) -> DataFrame:
    """Per member of any of the indexes: symbol and its weights w0, w1, ... in them."""
    wanted = index_weights.filter(F.col("index_id").isin(*indexes))
    return wanted.groupBy("symbol").agg(*[
        F.coalesce(F.max(F.when(F.col("index_id") == ix, F.col("weight"))), F.lit(0.0))
        .alias(f"w{i}") for i, ix in enumerate(indexes)])


def index_members(index_weights: DataFrame, indexes: Sequence[str]) -> DataFrame:
    """One row whose ``members`` array holds (symbol, w0, w1, ...) of all members of the indexes."""
    by_symbol = member_weights(index_weights, indexes)
    return by_symbol.agg(F.collect_list(F.struct(*by_symbol.columns)).alias("members"))


def product_sums(n_indexes: int, p: str) -> list[Column]:
    """Sums of products of a statement's own weights ``p`` and the index weights w0, w1, ... beside them."""
    own = F.col(p)
    return [F.coalesce(F.sum(own * x), F.lit(0.0)).alias(f"_m_0_{i}")
            for i, x in enumerate([own, *(F.col(f"w{i}") for i in range(n_indexes))])]


def between_sums(n_indexes: int) -> list[Column]:
    """Sums of products of the index weights w0, w1, ... among each other."""
    w = [F.col(f"w{i}") for i in range(n_indexes)]
    return [F.coalesce(F.sum(w[i] * w[j]), F.lit(0.0)).alias(f"_m_{i + 1}_{j + 1}")
            for i in range(n_indexes) for j in range(i, n_indexes)]


def sums_between(index: DataFrame, n_indexes: int) -> DataFrame:
    """One row with the ``between_sums``, which are the same for every statement."""
    return index.agg(*between_sums(n_indexes))


def universe_sums(lots: DataFrame, index_weights: DataFrame, indexes: Sequence[str]) -> DataFrame:
    """Per statement, the sums of products of its own and the index weights over its universe.

    Columns are named as by ``moment_columns``: 0 is the statement, 1.. the indexes.
    """
    index = member_weights(index_weights, indexes)
    own = (lookup_join(lots.select("statement_id", "symbol", "weight_last"), index, "symbol",
                       "statement_id", "left", small=is_small(index, MEMBER_BYTES))
           .groupBy("statement_id").agg(*product_sums(len(indexes), "weight_last")))
    return own.join(F.broadcast(sums_between(index, len(indexes))))


def largest_compared(lots: DataFrame, index_weights: DataFrame, indexes: Sequence[str], k: int,
                     use_sum: bool = False) -> DataFrame:
    """Each statement's fitted blend and the ``k`` first symbols of its universe, by weight and then by symbol.

    The universe itself is never built.  Its first ``k`` symbols are among the ``k``
    largest held ones and the first ``k`` members, in the order of symbols, that are
    not held.  Returns the columns of ``align_weights`` with rank, w_a and w_b.
    """
    index = member_weights(index_weights, indexes)
    zeros = dict.fromkeys(("w0", "w1"), 0.0)
    held = lookup_join(lots.select("statement_id", "symbol", "security", F.col("weight_sum" if use_sum else "weight_last").alias("weight_p")),
                       index, "symbol", "statement_id", "left", small=is_small(index, MEMBER_BYTES)).fillna(zeros)
    entry = lambda weight, security, held: F.struct(
        (F.lit(0.0) - weight).alias("order"), "symbol", security.alias("security"), F.lit(held).alias("held"),
        weight.alias("weight_p"), F.col("w0").alias("weight_a"), F.col("w1").alias("weight_b"))
    members = index.agg(F.sort_array(F.collect_list(entry(F.lit(0.0), F.lit(CONSTITUENT_LABEL), False))).alias("members"))
    own = held.groupBy("statement_id").agg(
        *product_sums(2, "weight_p"), F.collect_list("symbol").alias("symbols"),
        F.slice(F.sort_array(F.collect_list(entry(F.col("weight_p"), F.col("security"), True))), 1, k).alias("held"))
    sums = own.join(F.broadcast(sums_between(index, 2).join(members)))
    others = F.slice(F.filter("members", lambda x: ~F.array_contains("symbols", x["symbol"])), 1, k)
    first = F.slice(F.sort_array(F.concat("held", others)), 1, k)
    fit = FT.two_weight_fit()
    return (sums.select("statement_id", fit.alias("w_a"), (F.lit(1.0) - fit).alias("w_b"), F.posexplode(first).alias("place", "x"))
            .select("statement_id", (F.col("place") + 1).alias("rank"), "w_a", "w_b", "x.*").drop("order"))


def comparison_universe(lots: DataFrame, index_weights: DataFrame, indexes: Sequence[str],
                        use_sum: bool = False) -> DataFrame:
    """Per statement and universe symbol: security, held, weight_p and w0.. index weights.

    ``lots`` is the output of ``collapse_lots``; weight_p is weight_last (or
    weight_sum with ``use_sum``) for held symbols and 0 otherwise.
    """
    members = index_members(index_weights, indexes)
    wcols = [f"w{i}" for i in range(len(indexes))]
    weight_p = F.col("weight_sum") if use_sum else F.col("weight_last")
    held = lots.select("statement_id", "symbol", "security", F.lit(True).alias("held"),
                       weight_p.alias("weight_p"),
                       *[F.lit(None).cast("double").alias(c) for c in wcols])
    ids = lots.select("statement_id").distinct()
    listed = (ids.join(F.broadcast(members)).select("statement_id", F.explode("members").alias("m"))
              .select("statement_id", F.col("m.symbol").alias("symbol"),
                      F.lit(None).cast("string").alias("security"), F.lit(False).alias("held"),
                      F.lit(0.0).alias("weight_p"), *[F.col(f"m.{c}").alias(c) for c in wcols]))
    both = held.unionByName(listed).repartition("statement_id")
    return (both.groupBy("statement_id", "symbol")
            .agg(F.max("security").alias("security"), F.max("held").alias("held"),
                 F.sum("weight_p").alias("weight_p"),
                 *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in wcols])
            .withColumn("security", F.when(F.col("held"), F.col("security"))
                        .otherwise(F.lit(CONSTITUENT_LABEL))))


def aligned_weights(spark: SparkSession, data_dir: str, use_sum: bool = False,
                    indexes: Sequence[str] = (INDEX_A, INDEX_B)) -> DataFrame:
    lots = W.collapse_lots(sleeve(spark, data_dir, "standard"))
    uni = comparison_universe(lots, read_table(spark, data_dir, "index_weights"), indexes,
                              use_sum)
    return uni


def statement_sums(spark: SparkSession, data_dir: str,
                   indexes: Sequence[str] = (INDEX_A, INDEX_B)) -> DataFrame:
    """``universe_sums`` of every delivered statement."""
    lots = W.collapse_lots(sleeve(spark, data_dir, "standard"))
    return universe_sums(lots, read_table(spark, data_dir, "index_weights"), indexes)


def _pair(uni: DataFrame) -> DataFrame:
    return (uni.withColumnRenamed("w0", "weight_a").withColumnRenamed("w1", "weight_b")
            .select("statement_id", "symbol", "security", "held", "weight_p", "weight_a",
                    "weight_b"))


def fits_by_date(lots: DataFrame, dated: DataFrame, index_history: DataFrame, index_a: str = INDEX_A,
                 index_b: str = INDEX_B) -> DataFrame:
    """The two-index fit of each statement with the member lists in force on its own date.

    ``dated`` has account_id, as_of and statement_id of the statements to fit, and
    ``index_history`` the whole member list of every review.  A list is in force
    until the next one of its index.  Statements older than either index's first list
    give no row.  ``prev_w_a`` is the account's fit on its date before.
    """
    members = index_history.filter(F.col("index_id").isin(index_a, index_b)).groupBy("index_id", "effective_date", "symbol").agg(
        F.max("weight").alias("weight"))
    small = is_small(members, MEMBER_BYTES)
    of = lambda index, side: members.filter(F.col("index_id") == index).select(
        "symbol", F.col("effective_date").alias(f"list_{side}"), F.col("weight").alias("w0" if side == "a" else "w1"))
    a, b = of(index_a, "a"), of(index_b, "b")
    # One row with the dates of all reviews.
    reviews = index_history.agg(*[F.array_sort(F.collect_set(F.when(F.col("index_id") == i, F.col("effective_date")))).alias(f"dates_{s}")
                                  for i, s in ((index_a, "a"), (index_b, "b"))])
    in_force = lambda side: F.try_element_at(F.filter(f"dates_{side}", lambda d: d <= F.col("as_of")), F.lit(-1)).alias(f"list_{side}")
    listed = dated.join(F.broadcast(reviews)).select("account_id", "as_of", "statement_id", in_force("a"), in_force("b")).dropna()
    zeros = dict.fromkeys(("w0", "w1"), 0.0)
    held = lots.select("statement_id", "symbol", "weight_last").join(listed, "statement_id")
    for side, own in (("a", a), ("b", b)):
        held = lookup_join(held, own, ["symbol", f"list_{side}"], "statement_id", "left", small=small)
    own_sums = held.fillna(zeros).groupBy("account_id", "as_of", "statement_id", "list_a", "list_b").agg(*product_sums(2, "weight_last"))
    # Sums between the lists, one row for each pair of reviews.
    pairs = listed.select("list_a", "list_b").distinct()
    between = (pairs.join(a, "list_a").select("list_a", "list_b", "symbol", "w0", F.lit(0.0).alias("w1"))
               .unionByName(pairs.join(b, "list_b").select("list_a", "list_b", "symbol", F.lit(0.0).alias("w0"), "w1"))
               .groupBy("list_a", "list_b", "symbol").agg(F.sum("w0").alias("w0"), F.sum("w1").alias("w1")))
    sums = own_sums.join(between.groupBy("list_a", "list_b").agg(*between_sums(2)), ["list_a", "list_b"])
    fits = FT.fit_two_weights_from_sums(sums, "statement_id")
    by_date = Window.partitionBy("account_id").orderBy("as_of")
    return listed.join(fits, "statement_id").select(
        "account_id", "as_of", "statement_id", "list_a", "list_b", "w_a", "w_b", "distance", F.lag("w_a").over(by_date).alias("prev_w_a"))


def labelled(compared: DataFrame, band: float = BAND) -> DataFrame:
    """Add holding and fitted blended index weight in percent, their difference and a band label."""
    sleeve_pct = F.lit(100.0) * F.col("weight_p")
    index_pct = F.lit(100.0) * (F.col("w_a") * F.col("weight_a") + F.col("w_b") * F.col("weight_b"))
    diff = F.col("sleeve_pct") - F.col("index_pct")
    action = (F.when(diff > band, F.lit("OVERWEIGHT")).when(diff < -band, F.lit("UNDERWEIGHT"))
              .otherwise(F.lit("MATCH")))
    return (compared.withColumn("sleeve_pct", sleeve_pct).withColumn("index_pct", index_pct)
            .withColumn("diff_pct", diff).withColumn("action", action))


def bands_of(aligned: DataFrame, band: float = BAND) -> DataFrame:
    """``labelled`` rows of whole universes.

    The two-index fit is computed per statement on the same rows (window
    sums over the statement), so the universe is built once.
    """
    return labelled(FT.with_two_weight_fit(aligned, "statement_id"), band)


def comparison_report(lots: DataFrame, index_weights: DataFrame, k: int = TOP_K, use_sum: bool = False) -> DataFrame:
    """Top ``k`` universe rows by holding weight, then rows with neither weight positive dropped."""
    return (labelled(largest_compared(lots, index_weights, (INDEX_A, INDEX_B), k, use_sum))
            .filter((F.col("sleeve_pct") > 0) | (F.col("index_pct") > 0))
            .select("statement_id", "rank", "symbol", "security", "w_a", "w_b", "sleeve_pct",
                    "index_pct", "diff_pct", "action"))


# --- queries -------------------------------------------------------------------

def align_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock weights next to both indexes' weights over the comparison universe."""
    return _pair(aligned_weights(spark, data_dir))


def fit_weight_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement, the two-index blend closest to its weights in squared distance."""
    return FT.fit_two_weights_from_sums(statement_sums(spark, data_dir), "statement_id")


def weight_distance(spark: SparkSession, data_dir: str, w_a: float = 0.5,
                    w_b: float = 0.5) -> DataFrame:
    """Squared distance to a fixed, given index blend."""
    return statement_sums(spark, data_dir).select(
        "statement_id", FT.squared_distance([F.lit(w_a), F.lit(w_b)]).alias("distance"))


def active_weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding vs fitted index weight in percent with an over/match/under label."""
    al = align_weights(spark, data_dir)
    return bands_of(al).select(
        "statement_id", "symbol", "security", "sleeve_pct", "index_pct", "diff_pct", "action")


def weight_comparison_report(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The fitted blend and each statement's largest holdings against it (last lot)."""
    return comparison_report(W.collapse_lots(sleeve(spark, data_dir, "standard")),
                             read_table(spark, data_dir, "index_weights"), k)


def weight_comparison_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight comparison as text, with each statement's stock value and number of lines."""
    # Stored, as the report and the summary both read the lines.
    lines = saved(sleeve(spark, data_dir, "standard"), "stock-lines")
    report = comparison_report(W.collapse_lots(lines), read_table(spark, data_dir, "index_weights"))
    even = lambda name: F.when(F.abs(name) < 1e-12, F.lit(0.0)).otherwise(F.col(name))
    share = lambda name: F.col(name) / F.lit(100.0)
    return (report.join(W.sleeve_summary(lines), "statement_id")
            .withColumn("diff_pct", even("diff_pct")).withColumn("sleeve_pct", even("sleeve_pct"))
            .withColumn("index_pct", even("index_pct"))
            .select("statement_id", "rank", format_text(F.col("security"), 45).alias("security"), "symbol",
                    format_percent(even("w_a")).alias("w_a"), format_percent(even("w_b")).alias("w_b"),
                    format_percent(share("sleeve_pct")).alias("sleeve_pct"),
                    format_percent(share("index_pct")).alias("index_pct"),
                    format_signed_percent(share("diff_pct")).alias("diff_pct"), "action",
                    format_dollars(F.col("total_value")).alias("total_value"), "n_lines"))


def weight_comparison_report_sum_lots(spark: SparkSession, data_dir: str,
                                      k: int = TOP_K) -> DataFrame:
    """The same comparison with all lots of a symbol added together."""
    return comparison_report(W.collapse_lots(sleeve(spark, data_dir, "standard")),
                             read_table(spark, data_dir, "index_weights"), k, use_sum=True)


def index_fit_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's index blend at every statement date, by the member lists of that date."""
    dated = saved(ingest(spark, data_dir)[0].select("account_id", "as_of", "statement_id").distinct(), "dated-statements")
    lines = read_table(spark, data_dir, "statement_lines").join(dated, "statement_id", "left_semi")
    return fits_by_date(W.collapse_lots(stock_sleeve(statement_fields(lines), "standard")), dated,
                        read_table(spark, data_dir, "index_history"))


def index_overweight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol across statements: how often it is over, in line with or under the blend."""
    bands = active_weight_bands(spark, data_dir)
    return bands.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count(F.when(F.col("action") == "OVERWEIGHT", True)).alias("n_overweight"),
        F.count(F.when(F.col("action") == "MATCH", True)).alias("n_match"),
        F.count(F.when(F.col("action") == "UNDERWEIGHT", True)).alias("n_underweight"),
        F.avg("diff_pct").alias("avg_diff_pct"))


def multi_index_weight_fit(spark: SparkSession, data_dir: str,
                           indexes: Sequence[str] = MULTI_INDEXES) -> DataFrame:
    """Non-negative weights on several indexes, summing to 1, closest to the sleeve."""
    moments = statement_sums(spark, data_dir, indexes)
    names = [f"w_{ix.lower()}" for ix in indexes]
    # With plain sums of products the minimised objective is the squared distance.
    fit = FT.simplex_fit(moments, "statement_id", len(indexes), names)
    return fit.select("statement_id", *names,
                      F.greatest(F.lit(0.0), F.col("objective")).alias("distance"))
