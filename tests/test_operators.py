"""Operators checked on small hand-built rows against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliokit.functions.text import money_value, shares_value
from foliokit.operators import fitting as FT
from foliokit.operators.joins import fanout_join
from foliokit.operators.returns import growth_and_drawdown, simple_returns
from foliokit.sources.prices import close_prices
from foliokit.sources.statements import statement_fields


def test_statement_fields_by_header_name(spark):
    # Made-up statement text for the test: headers in a different order, padded
    # names, a quoted name holding a comma and an escaped quote, a missing token.
    lines = [
        (1, 1, "Account X"), (1, 2, ""), (1, 3, "Positions"), (1, 4, ""),
        (1, 5, " Symbol ,Quantity, Security ,Shares,Market Value"),
        (1, 6, 'ABC,1,"Abc, ""Inc""",10,"$1,000.00"'),
        (1, 7, "XYZ,2,Xyz Corp,N/A,50"),
        (1, 7, "XYZ,2,Xyz Corp,N/A,50"),
        (1, 8, ""),
        (2, 5, "Symbol,Security,Value"),
        (2, 6, "QQQ,Fund,3"),
    ]
    df = spark.createDataFrame(lines, "statement_id long, line_no long, line string")
    got = {(r.statement_id, r.line_no): r for r in statement_fields(df).collect()}
    assert set(got) == {(1, 6), (1, 7)}
    assert got[(1, 6)].security == 'Abc, "Inc"'
    assert got[(1, 6)].symbol == "ABC"
    assert got[(1, 6)].shares == "10"
    assert got[(1, 6)].market_value == "$1,000.00"
    assert got[(1, 7)].shares is None


@pytest.mark.parametrize("text,strip,keep,shares", [
    ("$1,234.50", 1234.5, 1234.5, None),
    ("12%", 12.0, 0.0, None),
    ("-", 0.0, 0.0, None),
    ("---", 0.0, 0.0, None),
    ("abc", 0.0, 0.0, None),
    ("  7  ", 7.0, 7.0, 7.0),
    ("1,000", 1000.0, 1000.0, 1000.0),
    (None, None, None, None),
])
def test_money_and_shares(spark, text, strip, keep, shares):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(money_value("t", True).alias("a"), money_value("t", False).alias("b"),
                  shares_value("t").alias("c")).first()
    assert (r.a, r.b, r.c) == (strip, keep, shares)


def test_current_close_is_latest_delivery(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    t = dt.datetime
    rows = [("A", d1, 10.0, t(2024, 1, 2, 22)), ("A", d1, 11.0, t(2024, 1, 5, 1)),
            ("A", d1, 11.0, t(2024, 1, 5, 1)),
            ("A", d2, 12.0, t(2024, 1, 3, 22)), ("A", d2, float("nan"), t(2024, 1, 6)),
            ("B", d1, None, t(2024, 1, 2, 22))]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close double, "
                                       "loaded_at timestamp")
    got = sorted(tuple(r) for r in close_prices(bars).collect())
    # The restated close wins; a later unusable delivery removes the date.
    assert got == [("A", d1, 11.0)]


def test_returns_and_drawdown_match_brute_force(spark):
    closes = [100.0, 110.0, 99.0, 120.0, 60.0, 66.0]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(closes))]
    prices = spark.createDataFrame([("S", d, c) for d, c in zip(days, closes)],
                                   "symbol string, trade_date date, close double")
    rets = simple_returns(prices)
    out = growth_and_drawdown(rets, ["symbol"]).orderBy("trade_date").collect()
    expect_ret = [closes[i] / closes[i - 1] - 1 for i in range(1, len(closes))]
    growth, peak = 1.0, -math.inf
    for r, e in zip(out, expect_ret):
        growth *= 1 + e
        peak = max(peak, growth)
        assert math.isclose(r.ret, e, rel_tol=1e-12)
        assert math.isclose(r.drawdown, growth / peak - 1, rel_tol=1e-12, abs_tol=1e-15)


def test_two_benchmark_fit_is_the_grid_optimum(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key in range(4):
        a = rng.normal(0, 0.01, 200)
        b = rng.normal(0, 0.012, 200)
        mix = [0.3, 1.4, -0.5, 0.8][key]
        p = mix * a + (1 - mix) * b + rng.normal(0, 0.002, 200)
        rows += [(key, float(x), float(y), float(z)) for x, y, z in zip(p, a, b)]
    df = spark.createDataFrame(rows, "k long, port_ret double, ret_a double, ret_b double")
    fit = {r.k: r for r in FT.fit_two_returns(df, "k").collect()}
    data = np.array(rows)
    grid = np.linspace(0, 1, 10001)
    for key in range(4):
        sub = data[data[:, 0] == key]
        te = [np.var(sub[:, 1] - w * sub[:, 2] - (1 - w) * sub[:, 3]) for w in grid]
        best = grid[int(np.argmin(te))]
        assert abs(fit[key].w_a - best) <= 1e-4
        assert math.isclose(fit[key].w_a + fit[key].w_b, 1.0)


def test_two_index_weight_fit_is_the_grid_optimum(spark):
    rows = [(1, "A", 0.5, 0.4, 0.1), (1, "B", 0.3, 0.1, 0.6), (1, "C", 0.2, 0.5, 0.3),
            (2, "A", 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "k long, symbol string, weight_p double, weight_a double, "
                                     "weight_b double")
    fit = {r.k: r for r in FT.fit_two_weights(df, "k").collect()}
    grid = np.linspace(0, 1, 100001)
    p, a, b = (np.array([r[i] for r in rows[:3]]) for i in (2, 3, 4))
    dist = [np.sum((p - w * a - (1 - w) * b) ** 2) for w in grid]
    assert abs(fit[1].w_a - grid[int(np.argmin(dist))]) <= 1e-5
    assert math.isclose(fit[1].distance, min(dist), rel_tol=1e-6, abs_tol=1e-12)
    # Every blend is optimal when the indexes agree: the neutral weight is used.
    assert fit[2].w_a == 0.5


def test_simplex_solver_beats_a_fine_grid():
    rng = np.random.default_rng(3)
    for _ in range(20):
        x = rng.normal(size=(50, 4))
        y = x @ rng.dirichlet(np.ones(4)) * rng.uniform(0.5, 1.5) + rng.normal(0, 0.3, 50)
        q, c, s = x.T @ x, x.T @ y, float(y @ y)
        w, f = (out[0] for out in FT.solve_simplex(q[None], c[None], np.array([s])))
        assert np.all(w >= 0) and math.isclose(w.sum(), 1.0)
        steps = 40
        best = math.inf
        for i, j, k in itertools.product(range(steps + 1), repeat=3):
            if i + j + k <= steps:
                g = np.array([i, j, k, steps - i - j - k]) / steps
                best = min(best, s - 2 * c @ g + g @ q @ g)
        assert f <= best + 1e-9


def test_fanout_join_equals_plain_join(spark):
    # One hot key holding most of the left rows, spread over many buckets.
    left = spark.createDataFrame([(i, "HOT" if i % 10 else f"K{i}") for i in range(500)],
                                 "pid long, symbol string")
    right = spark.createDataFrame([(s, d) for s in ["HOT", "K0", "K10", "NONE"] for d in range(3)],
                                  "symbol string, d long")
    got = fanout_join(left, right, "symbol", "pid", rows_per_bucket=7)
    want = left.join(right, "symbol")
    cols = ["pid", "symbol", "d"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert got.count() == 450 * 3 + 2 * 3


def test_window_weight_fit_equals_grouped_fit(spark):
    rows = [(1, "A", 0.5, 0.4, 0.1), (1, "B", 0.3, 0.1, 0.6), (1, "C", 0.2, 0.5, 0.3),
            (2, "A", 1.0, 0.2, 0.9), (2, "D", 0.0, 0.8, 0.1), (3, "A", 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "k long, symbol string, weight_p double, weight_a double, "
                                     "weight_b double")
    grouped = {r.k: r.w_a for r in FT.fit_two_weights(df, "k").collect()}
    windowed = FT.with_two_weight_fit(df, "k").collect()
    assert len(windowed) == len(rows)
    for r in windowed:
        assert math.isclose(r.w_a, grouped[r.k], rel_tol=1e-12, abs_tol=1e-15)
        assert math.isclose(r.w_a + r.w_b, 1.0)
