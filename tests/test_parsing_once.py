"""Each statement line is split once, whatever the rules that follow ask of its fields."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from foliokit.functions.text import WHITE_SPACE, contains_any, money_value, shares_value, trim_ws
from foliokit.operators.cleaning import filter_audit, stock_sleeve
from foliokit.plans.drift import drift_positions_of
from foliokit.plans.statements import statement_turnover
from foliokit.plans.weight_fit import weight_comparison_display
from foliokit.sources.statements import statement_fields


@pytest.mark.parametrize("job", [filter_audit, *(lambda f, p=p: stock_sleeve(f, p) for p in ("basic", "standard", "strict"))])
def test_lines_are_split_once(spark, job):
    lines = spark.createDataFrame([], "statement_id long, line_no int, line string")
    # The plan is built from a table that is not known to be empty.
    fields = statement_fields(lines.unionByName(spark.range(3).selectExpr("id AS statement_id", "5 AS line_no", "uuid() AS line")))
    plan = job(fields)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the header and once for the lines after it.
    assert 1 <= plan.count("regexp_extract_all(") <= 2


def test_white_space_of_any_kind_is_trimmed(spark):
    texts = [WHITE_SPACE + "a b" + WHITE_SPACE, "\u200ba", "", WHITE_SPACE, None, "\u00e9\u3000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(trim_ws("t")).collect()
    assert [r[0] for r in rows] == ["a b", "\u200ba", "", "", None, "\u00e9"]


@pytest.mark.parametrize("clean", [lambda c: money_value(c, True), lambda c: money_value(c, False), shares_value])
def test_a_cell_is_cleaned_once(spark, clean):
    cells = spark.range(3).select(clean(F.reverse(F.col("id").cast("string"))).alias("value"))
    # Once for the value and, for money, once to see whether there is any.
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("reverse(") <= 2


def test_keywords_are_literal_text(spark):
    names = spark.createDataFrame([("A.B FUND",), ("AXB",), ("A (C)",), ("",), (None,)], "name string")
    found = lambda words: [r[0] for r in names.select(contains_any(F.col("name"), words)).collect()]
    assert found(["A.B", "(C)"]) == [True, False, True, False, False]
    assert found([" FUND", "]X", "^"]) == [True, False, False, False, False]
    assert found([]) == [False] * 5
    assert found([""]) == [True] * 4 + [False]


def test_drift_reads_the_lines_once(spark):
    source = spark.range(3).selectExpr("id AS statement_id", "5 AS line_no", "uuid() AS line")
    ends = spark.createDataFrame([], "symbol string, first_date date, last_date date, first_close double, last_close double")
    ends = ends.unionByName(spark.range(3).selectExpr("uuid() AS symbol", "current_date() AS first_date", "current_date() AS last_date",
                                                      "rand() AS first_close", "rand() AS last_close"))
    positions = drift_positions_of(stock_sleeve(statement_fields(source), "strict"), ends)
    assert positions._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") <= 2


def test_displayed_comparison_reads_stored_lines(spark, sf0001):
    shown = weight_comparison_display(spark, sf0001)
    assert "regexp_extract_all(" not in shown._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("profile, amounts", [("basic", 1), ("standard", 1), ("strict", 2)])
def test_amounts_are_parsed_once(spark, profile, amounts):
    fields = spark.range(3).selectExpr("id AS statement_id", "5 AS line_no", *[f"uuid() AS {c}" for c in ("security", "symbol", "shares", "market_value")])
    plan = stock_sleeve(fields, profile)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == amounts


@pytest.mark.parametrize("profile", ["basic", "standard", "strict"])
def test_names_are_searched_once(spark, profile):
    fields = spark.range(3).selectExpr("id AS statement_id", "5 AS line_no", *[f"uuid() AS {c}" for c in ("security", "symbol", "shares", "market_value")])
    plan = stock_sleeve(fields, profile)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the shape of the symbol and once for all keywords in the name.
    assert plan.count("RLIKE") == 2


def test_turnover_reads_stored_values(spark, sf0001):
    plan = statement_turnover(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all(" not in plan
