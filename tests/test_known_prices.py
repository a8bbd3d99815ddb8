"""Values of holdings against a search through all deliveries, on invented ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from foliokit.operators import joins
from foliokit.plans.valuation import performance, value_check

BARS = "symbol string, trade_date date, loaded_at timestamp, close double"
HOLDINGS = "account_id long, as_of date, statement_id long, line_no int, symbol string, shares double, market_value double"


def made_rows(seed: int) -> tuple[list, list, list]:
    """Late, repeated, corrected and withdrawn deliveries of four symbols, and holdings of six."""
    rng = random.Random(seed)
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    moment = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=n)
    bars = [(s, day(n), moment(24 * n + rng.randrange(18, 900)), rng.choice([None, math.nan, *([rng.uniform(5, 9)] * 6)]))
            for s in ("AAA", "BBB", "BXM", "old") for n in range(0, 20 if s == "old" else 130) for _ in range(rng.randrange(0, 3))]
    bars += rng.sample(bars, 30)
    statements = [(i, moment(24 * (20 * (i % 6) + 15) + rng.randrange(400))) for i in range(24)]
    holdings = [(i // 6, day(20 * (i % 6) + 14), i, k, s, rng.choice([None, 2.0, 3.5]), rng.choice([None, 0.0, 12.0, 40.0]))
                for i in range(24) for k, s in enumerate(rng.sample(["AAA", "BBB", "old", "unknown", "aaa", None], 4))]
    return bars, statements, holdings


def close_on(bars: list, symbol: str, day: dt.date, moment: dt.datetime | None) -> tuple | None:
    """Last trade date up to a day with a usable close among the deliveries known at a moment."""
    latest = {}
    for s, date, loaded, close in bars:
        if s == symbol and date <= day and (moment is None or loaded <= moment) and (date not in latest or loaded > latest[date][0]):
            latest[date] = loaded, close
    good = [(date, close) for date, (_, close) in latest.items() if close is not None and not math.isnan(close)]
    return max(good, default=None)


@pytest.mark.parametrize("broadcast", [True, False])
def test_values_use_the_prices_known_on_receipt(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    bars, statements, holdings = made_rows(3)
    found = value_check(spark.createDataFrame(holdings, HOLDINGS), spark.createDataFrame(statements, "statement_id long, received_at timestamp"),
                        spark.createDataFrame(bars, BARS)).collect()
    received = dict(statements)
    assert len(found) == sum(h[4] is not None for h in holdings) and any(r.restated for r in found)
    for r in found:
        known = close_on(bars, r.symbol, r.as_of, received[r.statement_id])
        assert (r.price_date, r.price_known) == (known or (None, None))
        now = close_on([b for b in bars if known and b[1] == known[0]], r.symbol, r.as_of, None)
        assert r.price_now == (now and now[1]) and r.restated == (None if known is None else r.price_now != r.price_known)
        if known and r.shares is not None:
            assert r.value_known == pytest.approx(r.shares * known[1])
            assert r.market_value is None or r.value_gap == pytest.approx(r.market_value - r.value_known)


def test_performance_between_statements(spark):
    bars, _, holdings = made_rows(5)
    found = {(r.account_id, r.as_of): r for r in performance(spark.createDataFrame(holdings, HOLDINGS), spark.createDataFrame(bars, BARS)).collect()}
    price = lambda symbol, day: (close_on(bars, symbol, day, None) or (None, None))[1]
    assert len(found) == 4 * 5
    for account in range(4):
        dates, growth = sorted({h[1] for h in holdings if h[0] == account}), 1.0
        for before, day in zip(dates, dates[1:]):
            lines = [(h[4], h[6] or 0.0) for h in holdings if h[0] == account and h[1] == before and h[4] is not None]
            priced = [(s, v) for s, v in lines if price(s, before)]
            base, total = sum(v for _, v in priced), sum(v for _, v in lines)
            r = found[account, day]
            expected = sum(v * price(s, day) / price(s, before) for s, v in priced) / base - 1 if base > 0 else None
            growth *= 1 + (expected or 0.0)
            assert r.prev_as_of == before and r.growth == pytest.approx(growth)
            assert r.hold_return == (None if expected is None else pytest.approx(expected))
            assert r.covered == (pytest.approx(base / total) if total > 0 else None)
            assert r.bench_return == pytest.approx(price("BXM", day) / price("BXM", before) - 1)


def test_prices_are_not_copied_for_each_task(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    bars, statements, holdings = made_rows(4)
    found = value_check(spark.createDataFrame(holdings, HOLDINGS), spark.createDataFrame(statements, "statement_id long, received_at timestamp"),
                        spark.createDataFrame(bars, BARS))
    assert "_copy" not in found._jdf.queryExecution().optimizedPlan().toString()
