"""Aligned returns against a version that walks through every statement's own calendar."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from foliokit.operators import panel
from foliokit.plans.return_fit import align_returns

BENCHMARKS = ["BBB", "CCC"]


def made_prices(seed: int, benchmark_gaps: float) -> dict[str, dict[dt.date, float]]:
    """Invented closes of six symbols, with missing days and a worthless stock."""
    rng = random.Random(seed)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30) if i % 7 < 5]
    prices = {s: {d: rng.uniform(5, 9) for d in days if rng.random() >= (benchmark_gaps if s in BENCHMARKS else 0.3)}
              for s in ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]}
    if prices["FFF"]:
        prices["FFF"][min(prices["FFF"])] = 0.0
    return {s: p for s, p in prices.items() if p}


def walked(held: dict[str, float], prices: dict[str, dict[dt.date, float]], gaps: str) -> dict[dt.date, tuple]:
    """Per aligned date, the statement's return and the benchmarks' returns."""
    own = {s: prices.get(s, {}) for s in {*held, *BENCHMARKS}}
    calendar = sorted({d for p in own.values() for d in p})
    out = {}
    for before, day in zip(calendar, calendar[1:]):
        found = {}
        for symbol, closes in own.items():
            earlier = [d for d in closes if d < day]
            if day in closes and earlier and closes[max(earlier)] and (gaps == "ffill" or max(earlier) == before):
                found[symbol] = closes[day] / closes[max(earlier)] - 1
        if found or gaps == "ffill":
            out[day] = (sum(w * found.get(s, 0.0) for s, w in held.items()), *(found.get(b, 0.0) for b in BENCHMARKS))
    return out


@pytest.mark.parametrize("gaps", ["ffill", "none"])
@pytest.mark.parametrize("benchmark_gaps", [0.0, 0.1, 0.6, 1.0])
def test_alignment_equals_a_walk_through_each_calendar(spark, monkeypatch, gaps, benchmark_gaps):
    if benchmark_gaps == 0.1:
        monkeypatch.setattr(panel, "BROADCAST_BYTES", 0)
    prices = made_prices(int(benchmark_gaps * 10), benchmark_gaps)
    statements = {1: {"AAA": 0.5, "DDD": 0.5}, 2: {"BBB": 0.25, "EEE": 0.75}, 3: {"FFF": 1.0}, 4: {"AAA": 0.2, "EEE": 0.3, "FFF": 0.5}}
    found = align_returns(
        spark.createDataFrame([(i, s, w) for i, held in statements.items() for s, w in held.items() if s in prices],
                              "statement_id long, symbol string, weight double"),
        spark.createDataFrame([(s, d, c) for s, p in prices.items() for d, c in p.items()], "symbol string, trade_date date, close double"),
        BENCHMARKS, gaps).collect()
    expected = {(i, d): r for i, held in statements.items() if any(s in prices for s in held)
                for d, r in walked({s: w for s, w in held.items() if s in prices}, prices, gaps).items()}
    assert len(found) == len(expected)
    for r in found:
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(r[2:], expected[r.statement_id, r.trade_date], strict=True))


def test_returns_are_summed_as_one_matrix(spark):
    arrays = spark.createDataFrame([("A", [1.0, 2.0]), ("B", [10.0, -4.0]), ("C", [5.0, 5.0])], "symbol string, returns array<double>")
    weights = spark.createDataFrame([(1, "A", 0.5), (1, "B", 0.5), (2, "C", None), (3, "B", 1.0)], "k long, symbol string, weight double")
    summed = panel.summed_returns(weights, arrays, 3, 2, "k")
    assert {r.k: r.returns for r in summed.collect()} == {1: [5.5, -1.0], 2: [0.0, 0.0], 3: [10.0, -4.0]}
    # A portfolio gathers places in the matrix, not copies of the arrays.
    assert "zip_with" not in summed._jdf.queryExecution().optimizedPlan().toString()
