"""Return and risk metrics, audits and fits against plain NumPy versions, on invented price histories."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliokit.operators.fitting import trailing_moments
from foliokit.operators.weights import collapse_lots
from foliokit.plans import backtest, portfolio_studies, prices, symbol_metrics, weight_fit

AS_OF, START = dt.date(2026, 4, 17), dt.date(2016, 3, 10)
STRESS = dt.date(2020, 2, 15), dt.date(2020, 5, 15)
METRICS = ("ytd", "ret_1y", "ret_3y", "ret_5y", "ret_10y", "cagr", "n_obs", "volatility", "sharpe",
           "max_dd", "max_dd_date", "max_dd_ex", "max_dd_ex_date")


@pytest.fixture(scope="module")
def deliveries() -> list[tuple]:
    """Histories with gaps, short ones, a total loss, unusable closes, repeats, late rows and corrections."""
    rng = np.random.default_rng(6)
    days = [d for n in range(3800) if (d := dt.date(2016, 1, 4) + dt.timedelta(days=n)).weekday() < 5 and d < dt.date(2026, 4, 25)]
    kept = {"FULL": days, "GAPS": [d for d in days if rng.random() < 0.6], "NEW": days[-14:], "FEW": days[-9:], "ONE": days[-7:-6],
            "GONE": days[300:420], "LOSS": days[-60:], "NONE": days[-5:]}
    rows = []
    for symbol, own in kept.items():
        closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, len(own))))
        for i, (day, close) in enumerate(zip(own, closes.tolist(), strict=True)):
            close = 0.0 if symbol == "LOSS" and i == 30 else math.nan if symbol == "NONE" or rng.random() < 0.01 else close
            late = int(rng.integers(0, 6))
            rows.append((symbol, day, dt.datetime.combine(day, dt.time(20)) + dt.timedelta(days=late), close))
            if rng.random() < 0.05:
                rows.append(rows[-1])
            if rng.random() < 0.05:
                rows.append((symbol, day, dt.datetime.combine(day, dt.time(21)) + dt.timedelta(days=late + 9), close * 1.01))
    return rows


@pytest.fixture(scope="module")
def data(spark, deliveries, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("metrics"))
    spark.createDataFrame(deliveries, "symbol string, trade_date date, loaded_at timestamp, close double").write.parquet(f"{folder}/daily_bars.parquet")
    return folder


def closes(deliveries: list[tuple], start: dt.date, end: dt.date) -> dict[str, list[tuple[dt.date, float]]]:
    """Latest usable closes per symbol within a range of dates."""
    latest = {(s, d): c for s, d, _, c in sorted(deliveries, key=lambda x: x[2])}
    out: dict[str, list] = {}
    for (s, d), c in sorted(latest.items()):
        if start <= d < end and not math.isnan(c):
            out.setdefault(s, []).append((d, c))
    return out


def returns(history: list[tuple[dt.date, float]]) -> list[tuple[dt.date, float]]:
    return [(d, c / before - 1) for (_, before), (d, c) in zip(history, history[1:]) if before != 0]


def compound(values: list[float]) -> float | None:
    return float(np.prod(1 + np.array(values)) - 1) if len(values) >= 11 else None


def measured(series: list[tuple[dt.date, float]]) -> dict:
    dates, r = [d for d, _ in series], np.array([x for _, x in series])
    growth = np.cumprod(1 + r)
    peak = np.maximum.accumulate(growth)
    fall = [(g / p - 1, d) for g, p, d in zip(growth, peak, dates, strict=True) if p]
    outside = [x for x in fall if not STRESS[0] <= x[1] <= STRESS[1]]
    cagr = float(growth[-1] ** (252 / len(r)) - 1) if growth[-1] >= 0 else None
    vol = r.std(ddof=1) * 252**0.5 if len(r) > 1 else None
    worst, other = min(fall, default=(None, None)), min(outside, default=(None, None))
    return {"ytd": compound([x for d, x in series if d.year == AS_OF.year]), "n_obs": len(r), "cagr": cagr, "volatility": vol,
            "sharpe": (cagr - 0.03) / vol if vol and cagr is not None else None, "max_dd": worst[0], "max_dd_date": worst[1], "max_dd_ex": other[0],
            "max_dd_ex_date": other[1], **{f"ret_{y}y": compound(r[-252 * y :]) for y in (1, 3, 5, 10)}}


def assert_row(row, expected: dict) -> None:
    for name in row.asDict():
        if name in expected:
            want = expected[name]
            assert row[name] == (pytest.approx(want, rel=1e-9, abs=1e-12) if isinstance(want, float) else want), name


def test_metrics_of_symbols(spark, data, deliveries):
    expected = {s: measured(r) for s, h in closes(deliveries, START, AS_OF).items() if (r := returns(h))}
    for job in (symbol_metrics.trailing_returns, symbol_metrics.cagr, symbol_metrics.volatility, symbol_metrics.sharpe_ratio,
                symbol_metrics.max_drawdown, symbol_metrics.max_drawdown_excluding, symbol_metrics.symbol_risk_metrics):
        found = {r.symbol: r for r in job(spark, data).collect()}
        assert found.keys() == expected.keys()
        for symbol, row in found.items():
            assert_row(row, expected[symbol])


def test_year_and_year_to_date_returns(spark, data, deliveries):
    year = closes(deliveries, AS_OF - dt.timedelta(days=365), AS_OF)
    assert {tuple(r)[:2] for r in symbol_metrics.compound_return(spark, data).collect()} == {(s, len(returns(h))) for s, h in year.items()}
    for r in symbol_metrics.compound_return(spark, data).collect():
        assert_row(r, {"compound": compound([x for _, x in returns(year[r.symbol])])})
    ever = closes(deliveries, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    for r in symbol_metrics.ytd_return(spark, data).collect():
        own = [x for d, x in returns(ever[r.symbol]) if d.year == 2026 and d < AS_OF]
        assert_row(r, {"n_obs": len(own), "ytd": compound(own)})
    bounded = closes(deliveries, AS_OF - dt.timedelta(days=730), AS_OF)
    assert {tuple(r) for r in symbol_metrics.lookback_prices(spark, data).collect()} == {(s, d, c) for s, h in bounded.items() for d, c in h}


def test_delivery_audit_and_history_scan(spark, data, deliveries):
    usable = closes(deliveries, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    for r in prices.price_delivery_audit(spark, data).collect():
        own = [(d, at) for s, d, at, _ in deliveries if s == r.symbol]
        dates = {d for d, _ in own}
        priced = [d for d, _ in usable.get(r.symbol, [])]
        assert tuple(r)[1:] == (
            len(own), len(own) - len({*own}), sum(len({at for x, at in own if x == d}) > 1 for d in dates),
            sum((at.date() - d).days > 3 for d, at in {*own}), len(dates) - len(priced), min(priced, default=None), max(priced, default=None))
    spark.createDataFrame([(["GAPS", "NONE"],), (["GONE"],)], "symbols array<string>").write.parquet(f"{data}/model_portfolios.parquet")
    lo, hi = dt.date(2017, 3, 1), dt.date(2017, 8, 1)
    assert {tuple(r) for r in prices.price_history_scan(spark, data, lo, hi).collect()} == {
        (s, d, c) for s, h in closes(deliveries, lo, hi).items() if s in ("GAPS", "NONE", "GONE") for d, c in h}


def test_reports_before_and_after_tax(spark, deliveries):
    series = {i: returns(h) for i, h in enumerate(closes(deliveries, START, AS_OF).values()) if returns(h)}
    rows = spark.createDataFrame([(i, d, r) for i, own in series.items() for d, r in own], "portfolio_id long, trade_date date, ret double")
    drags = {i: None if i == 1 else 0.004 * i for i in series}
    drag = spark.createDataFrame([*drags.items()], "portfolio_id long, tax_drag double")
    for r in backtest.pretax_report(rows).collect():
        assert_row(r, measured(series[r.portfolio_id]))
    found = backtest.aftertax_report(rows, drag).collect()
    assert len(found) == len(series)
    for r in found:
        cost = drags[r.portfolio_id]
        assert_row(r, dict.fromkeys(METRICS) if cost is None else measured([(d, x - cost / 252) for d, x in series[r.portfolio_id]]))


def test_ranges_over_a_total_loss(spark):
    rng = np.random.default_rng(2)
    r = rng.normal(0, 0.1, 40)
    r[17] = -1.0
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1) + dt.timedelta(days=i), float(x)) for i, x in enumerate(r)], "id long, trade_date date, ret double")
    for row in portfolio_studies.return_ranges(rows, ["id"], [1, 5, 40, 41]).collect():
        own = [float(np.prod(1 + r[i : i + row.horizon]) - 1) for i in range(41 - row.horizon)]
        assert row.n_periods == len(own) == 41 - row.horizon and row.worst == -1.0
        assert (row["median"], row.best, row.loss_share) == pytest.approx((np.median(own), max(own), np.mean(np.array(own) < 0)))


def test_trailing_moments_forget_an_outlier(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(0, 0.01, (2, 95))
    x[20] = y[20] = 1e9
    rows = [(k, i, float(a), float(b)) for k, n in ((1, 95), (2, 10), (3, 9)) for i, (a, b) in enumerate(zip(x[:n], y[:n], strict=True))]
    found = trailing_moments(spark.createDataFrame(rows, "k int, i int, a double, b double"), "k", "i", F.col("a"), F.col("b"), 10).collect()
    assert sorted((r.k, r.i) for r in found) == [(1, i) for i in range(9, 95)] + [(2, 9)]
    for r in found:
        own = slice(r.i - 9, r.i + 1)
        expected = np.cov(x[own], y[own], bias=True)
        assert (r._vx, r._vy, r._cxy) == pytest.approx((expected[0, 0], expected[1, 1], expected[0, 1]), rel=1e-9)


@pytest.mark.parametrize("use_sum", [False, True])
def test_comparison_takes_the_first_of_the_whole_universe(spark, use_sum):
    rng = np.random.default_rng(4)
    index = [(i, f"S{n:02}", float(rng.uniform(0.01, 0.1))) for i, first in (("LC30", 0), ("TQ25", 8)) for n in range(first, first + 14)]
    lines = [(s, k, f"S{n:02}", f"name {k}", float(rng.uniform(1, 9))) for s in range(4) for k, n in enumerate(rng.integers(0, 40, 2 + 9 * s).tolist())]
    lots = collapse_lots(spark.createDataFrame(lines, "statement_id long, line_no int, symbol string, security string, market_value double"))
    members = spark.createDataFrame(index, "index_id string, symbol string, weight double")
    whole = weight_fit.bands_of(weight_fit._pair(weight_fit.comparison_universe(lots, members, ("LC30", "TQ25"), use_sum)))
    expected = {}
    for s in range(4):
        universe = sorted((r for r in whole.filter(F.col("statement_id") == s).collect()), key=lambda r: (-r.weight_p, r.symbol))
        expected |= {(s, i): r for i, r in enumerate(universe[:15], 1) if r.sleeve_pct > 0 or r.index_pct > 0}
    found = {(r.statement_id, r["rank"]): r for r in weight_fit.comparison_report(lots, members, 15, use_sum).collect()}
    assert found.keys() == expected.keys()
    for at, r in found.items():
        assert (r.symbol, r.security, r.action) == (expected[at].symbol, expected[at].security, expected[at].action)
        assert (r.w_a, r.index_pct, r.diff_pct) == pytest.approx((expected[at].w_a, expected[at].index_pct, expected[at].diff_pct), abs=1e-9)


def test_index_fits_use_the_lists_in_force(spark):
    rng = np.random.default_rng(9)
    day = lambda month: dt.date(2025, month, 15)
    reviews = {("LC30", 1): "ABC", ("LC30", 4): "BCD", ("LC30", 9): "AE", ("TQ25", 2): "AF", ("TQ25", 6): "DF", ("other", 1): "AB"}
    history = [(i, s, float(rng.uniform(0.1, 0.5)), day(m)) for (i, m), symbols in reviews.items() for s in symbols]
    dated = [(k % 2, day(m), 100 * k + m) for k in range(2) for m in (1, 2, 3, 6, 8, 12)]
    held = {s: {x: float(w) for x, w in zip("ACDFG", rng.dirichlet(np.ones(5)), strict=True)} for _, _, s in dated}
    lots = spark.createDataFrame([(s, x, w) for s, own in held.items() for x, w in own.items()], "statement_id long, symbol string, weight_last double")
    found = {r.statement_id: r for r in weight_fit.fits_by_date(
        lots, spark.createDataFrame(dated, "account_id long, as_of date, statement_id long"),
        spark.createDataFrame(history, "index_id string, symbol string, weight double, effective_date date")).collect()}
    assert found.keys() == {s for _, as_of, s in dated if as_of >= day(2)}
    before = {}
    for account, as_of, s in dated:
        if s not in found:
            continue
        last = [max(d for i, _, _, d in history if i == index and d <= as_of) for index in ("LC30", "TQ25")]
        a, b = ({x: w for i, x, w, d in history if (i, d) == at} for at in zip(("LC30", "TQ25"), last, strict=True))
        p, a, b = (np.array([own.get(x, 0.0) for x in "ABCDEFG"]) for own in (held[s], a, b))
        w = min(1.0, max(0.0, (p - b) @ (a - b) / ((a - b) @ (a - b))))
        row = found[s]
        assert [row.list_a, row.list_b] == last and row.prev_w_a == before.get(account)
        assert (row.w_a, row.w_b, row.distance) == pytest.approx((w, 1 - w, ((p - w * a - (1 - w) * b) ** 2).sum()))
        before[account] = row.w_a
