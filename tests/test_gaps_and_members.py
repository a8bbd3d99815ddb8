"""Dates without returns, indexes of any size, and change logs before their first batch."""

from __future__ import annotations

import datetime as dt

from foliokit.plans.return_fit import align_returns
from foliokit.plans.weight_fit import comparison_universe


def test_dates_without_a_return_are_dropped_when_gaps_stay_open(spark):
    # Prices alternate, so that no symbol has one on two dates in a row.
    days = [dt.date(2026, 1, d) for d in (5, 6, 7, 8)]
    prices = spark.createDataFrame(
        [("AAA" if i % 2 else "BBB", day, 10.0 + i) for i, day in enumerate(days)],
        "symbol string, trade_date date, close double")
    weights = spark.createDataFrame([(1, "AAA", 1.0)], "statement_id long, symbol string, weight double")
    assert align_returns(weights, prices, ["BBB"], "none").count() == 0
    assert align_returns(weights, prices, ["BBB"], "ffill").count() == 3


def test_universe_holds_every_member_of_a_large_index(spark):
    index = spark.range(6000).selectExpr("'BIG' AS index_id", "concat('S', id) AS symbol", "1.0 / 6000 AS weight")
    lots = spark.createDataFrame([(1, "S5", "Five", 0.7, 0.7), (1, "OWN", "Own", 0.3, 0.3)],
                                 "statement_id long, symbol string, security string, weight_last double, weight_sum double")
    rows = comparison_universe(lots, index, ["BIG"]).collect()
    assert len(rows) == 6001
    assert {(r.symbol, r.weight_p, r.w0 > 0) for r in rows if r.held} == {("S5", 0.7, True), ("OWN", 0.3, False)}
