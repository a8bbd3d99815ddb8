"""Every analysis over one small made-up account and two model portfolios, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foliokit.operators import classify
from foliokit.plans import backtest, drift, portfolio_studies, prices, return_fit, review, statements, weight_fit
from foliokit.plans.classifier import labelled_securities
from foliokit.sources.store import refresh_window
from foliokit.streaming import prices as price_stream
from foliokit.streaming import returns as return_stream
from tests.conftest import data_root

D13, D14, D15, D16 = (dt.date(2026, 4, d) for d in (13, 14, 15, 16))
MARCH = dt.date(2026, 3, 31)
CLOSES = {"BXM": (100.0, 110.0, 110.0, 121.0), "QTN": (50.0, 50.0, 60.0, 60.0), "AAA": (10.0, 11.0, None, 22.0),
          "BBB": (20.0, 20.0, 20.0, 10.0), "DED": (None, 1.0, 1.0, None)}
PREAMBLE = ["Positions", "", "As of some day", ""]
# A made-up statement: its lines 6 to 20 each meet another cleaning rule.
APRIL = PREAMBLE + [
    "Security, Symbol ,Shares,,Market Value",
    'Alpha Inc,AAA,10,,"$220.00"', "Alpha Inc second lot,AAA,5,,110.00", '"Beta, Co", BBB ,7,,70', "Home Bank,HBK,1,,5",
    "CASH SWEEP,USD,1,,5", "Growth Shares,ABCDX,1,,5", "World Index Shares,WIT,1,,5", "Dead Corp,DED,3,,0",
    "Option Corp,AB1,1,,5", "Uncounted Corp,NSH,,,5", "Percent Corp,PCT,2,,12%", "Nameless,nan,1,,5",
    f",{'-' * 25},,,", 'Account Total,,,,"$9,999.00"', "Federated Prime,FFP,1,,5"]
OLD = PREAMBLE + ["Symbol,Security,Market Value,Shares", "AAA,Alpha Inc,100,1", "BBB,Beta,300,1"]


def day(d: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def data(spark) -> str:
    folder = tempfile.mkdtemp(prefix="foliokit-example-")

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    table("daily_bars", [(s, d, c, day(D16 if s == "BBB" else dt.date(2026, 4, 17)))
                         for s, closes in CLOSES.items() for d, c in zip((D13, D14, D15, D16), closes) if c]
          + [("AAA", D13, 99.0, day(D13))], "symbol string, trade_date date, close double, loaded_at timestamp")
    table("statements", [(1, 7, D16, "a.csv", day(D16), 20), (2, 7, MARCH, "b.csv", day(D13), 7),
                         (3, 7, MARCH, "b.csv", day(D14), 9), (4, 7, MARCH, "b.csv", day(MARCH), 7),
                         (5, 8, MARCH, "c.csv", day(MARCH), 5)],
          "statement_id long, account_id long, as_of date, file_name string, received_at timestamp, line_count int")
    lines = {1: APRIL, 2: OLD, 3: OLD, 4: PREAMBLE + [OLD[4], "AAA,Alpha Inc,1,1", "CCC,Gamma,1,1"], 5: ["no header"] * 5}
    table("statement_lines", [(i, n, text) for i, ls in lines.items() for n, text in enumerate(ls, 1)] + [(1, 6, APRIL[5])],
          "statement_id long, line_no int, line string")
    table("model_portfolios", [(1, "Half", ["AAA", "BBB"], [0.5, 0.5]), (2, "Unpriced", ["BXM", "ZZZ"], [0.6, 0.4])],
          "portfolio_id long, portfolio_name string, symbols array<string>, weights array<double>")
    table("securities", [("AAA", "equity"), ("BBB", "reit"), ("BXM", None)], "symbol string, asset_class string")
    table("tax_assumptions", [("equity", 0.02, 0.25), ("reit", 0.04, 0.5)],
          "asset_class string, income_yield double, tax_rate double")
    table("index_weights", [("LC30", "AAA", 0.5), ("LC30", "BBB", 0.2), ("TQ25", "AAA", 0.1), ("TQ25", "CCC", 0.4),
                            ("DV20", "BBB", 0.3)], "index_id string, symbol string, weight double")
    return folder


def keyed(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.mark.parametrize("profile, kept", [("basic", [6, 7, 8, 10, 11, 15, 16, 20]), ("standard", [6, 7, 8, 15, 16, 20]),
                                           ("strict", [6, 7, 8, 13, 16])])
def test_stock_lines_of_each_profile(spark, data, profile, kept):
    rows = keyed(statements.sleeve(spark, data, profile).filter("statement_id = 1"), "line_no")
    assert sorted(rows) == kept
    assert (rows[8].security, rows[8].symbol, rows[8].market_value) == ("Beta, Co", "BBB", 70.0)
    assert rows[16].market_value == (0.0 if profile == "strict" else 12.0)


def test_audit_charges_each_line_to_its_first_failed_rule(spark, data):
    audit = {k: r.lines for k, r in keyed(statements.statement_filter_audit(spark, data).filter("statement_id = 1"),
                                          "profile", "rule").items() if r.lines}
    assert {r: n for (p, r), n in audit.items() if p == "standard"} == {
        "report_row": 2, "missing_symbol": 1, "excluded_symbol": 1, "cash": 1, "mutual_fund": 1, "fund_name": 1,
        "ticker_shape": 1, "non_positive_value": 1, "kept": 6}


@pytest.mark.parametrize("job, dropped", [
    (statements.drop_report_rows, {18, 19}), (statements.symbol_normalize, {17, 19}), (statements.exclude_symbols, {9}),
    (statements.exclude_cash, {10}), (statements.exclude_mutual_funds, {11}), (statements.exclude_fund_names, {12}),
    (statements.valid_tickers, {14, 17, 18, 19}), (statements.positive_positions, {13, 18}),
    (statements.complete_positions, {15, 17, 18, 19})])
def test_single_rules_drop_only_their_lines(spark, data, job, dropped):
    assert set(range(6, 21)) - set(keyed(job(spark, data).filter("statement_id = 1"), "line_no")) == dropped


def test_lots_weights_and_universe(spark, data):
    lots = keyed(statements.collapse_lots(spark, data).filter("statement_id = 1"), "symbol")
    assert (lots["AAA"].security, lots["AAA"].n_lots) == ("Alpha Inc second lot", 2)
    assert (lots["AAA"].weight_last, lots["AAA"].weight_sum) == (approx(110 / 422), approx(330 / 422))
    lines = keyed(statements.sleeve_weights(spark, data).filter("statement_id = 1"), "line_no")
    assert lines[6].weight == approx(220 / 432)
    total = keyed(statements.sleeve_summary(spark, data), "statement_id")[1]
    assert (total.n_lines, total.total_value) == (6, approx(422))
    assert keyed(statements.ticker_universe(spark, data), "symbol")["AAA"].n_statements == 4
    wanted = keyed(statements.required_symbols(spark, data), "symbol")
    assert wanted["QTN"].is_benchmark and wanted["QTN"].has_prices and not wanted["NSH"].has_prices


def test_ingest_keeps_the_latest_whole_delivery(spark, data):
    holdings, quarantine = statements.ingest(spark, data)
    rows = keyed(holdings, "account_id", "as_of", "line_no")
    assert {r.statement_id for r in rows.values()} == {1, 2}
    assert (rows[7, MARCH, 7].symbol, rows[7, MARCH, 7].market_value, rows[7, D16, 17].symbol) == ("BBB", 300.0, None)
    assert {r.statement_id: r.reason for r in quarantine.collect()} == {3: "truncated", 5: "no_header"}
    held = keyed(statements.symbol_holder_exposure(spark, data), "symbol")["AAA"]
    assert (held.n_accounts, held.n_lines, held.total_value) == (1, 2, 330.0)


def test_turnover_between_statements(spark, data):
    rows = keyed(statements.statement_turnover(spark, data), "symbol")
    after = {"AAA": 330, "BBB": 70, "HBK": 5, "USD": 5, "ABCDX": 5, "WIT": 5, "DED": 0, "AB1": 5, "NSH": 5, "PCT": 0, "FFP": 5}
    assert {s: r.weight_after for s, r in rows.items()} == approx({s: v / 435 for s, v in after.items()})
    assert (rows["BBB"].weight_before, rows["FFP"].weight_before, rows["BBB"].prev_as_of) == (0.75, 0.0, MARCH)
    assert rows["AAA"].turnover == approx(0.75 - 70 / 435)
    assert sum(r.change for r in rows.values()) == approx(0)


def test_aligned_returns_under_both_gap_policies(spark, data):
    got = {k[1]: (r.port_ret, r.ret_a, r.ret_b) for k, r in
           keyed(return_fit.align_benchmark_returns(spark, data), "statement_id", "trade_date").items() if k[0] == 1}
    assert got == {D14: approx((0.0825, 0.1, 0)), D15: approx((0, 0, 0.2)), D16: approx((0.825 - 0.0875, 0.1, 0))}
    strict = keyed(return_fit.aligned_pair(spark, data, "none").filter("statement_id = 1"), "trade_date")
    assert strict[D16].port_ret == approx(-0.0875)
    fit = keyed(return_fit.return_proxy_report(spark, data), "statement_id")[1]
    assert (fit.w_a, fit.w_b, fit.n_days) == (1.0, 0.0, 3)
    assert fit.tracking_error == approx(np.sqrt(252) * np.std([-0.0175, 0, 0.6375]))
    fixed = keyed(return_fit.tracking_error(spark, data), "statement_id")[1]
    assert fixed.tracking_error == approx(np.sqrt(252) * np.std([0.0325, -0.1, 0.6875]))
    curve = keyed(return_fit.proxy_curves(spark, data).filter("statement_id = 1"), "trade_date")[D16]
    assert (curve.sleeve_growth, curve.proxy_growth) == (approx(100 * 1.0825 * 1.7375), approx(121))
    panel = keyed(return_fit.panel_returns(spark, data), "symbol", "trade_date")
    assert (panel["AAA", D15].ret_ffill, panel["AAA", D15].ret_none) == (0.0, None)
    assert (panel["AAA", D16].ret_ffill, panel["AAA", D14].ret_none) == (approx(1.0), approx(0.1))


def test_index_fit_equals_a_fine_grid(spark, data):
    # Order: AAA, BBB, CCC, and the three stocks that no index holds.
    p = np.array([110, 70, 0, 5, 12, 5]) / 422
    a, b = np.array([0.5, 0.2, 0, 0, 0, 0]), np.array([0.1, 0, 0.4, 0, 0, 0])
    grid = np.linspace(0, 1, 10_001)
    cost = ((p - np.outer(grid, a) - np.outer(1 - grid, b)) ** 2).sum(axis=1)
    fit = keyed(weight_fit.fit_weight_blend(spark, data), "statement_id")[1]
    assert (fit.w_a, fit.distance) == (approx(grid[cost.argmin()], abs=1e-4), approx(cost.min(), abs=1e-8))
    assert keyed(weight_fit.weight_distance(spark, data), "statement_id")[1].distance == approx(cost[5000])
    bands = keyed(weight_fit.active_weight_bands(spark, data).filter("statement_id = 1"), "symbol")
    assert {s: r.action for s, r in bands.items()} == {
        s: "OVERWEIGHT" if d > 0.005 else "UNDERWEIGHT" if d < -0.005 else "MATCH"
        for s, d in zip(("AAA", "BBB", "CCC", "NSH", "PCT", "FFP"), p - fit.w_a * a - fit.w_b * b)}
    shown = keyed(weight_fit.weight_comparison_display(spark, data).filter("statement_id = 1"), "symbol")
    assert (shown["AAA"].sleeve_pct, shown["AAA"].total_value, shown["AAA"].rank) == ("26.07%", "$422.00", 1)


def test_drift_and_the_trades_that_undo_it(spark, data):
    rows = keyed(drift.drift_positions(spark, data).filter("statement_id = 1"), "line_no")
    assert (rows[6].weight_then, rows[6].weight_now) == (approx(100 / 290), approx(220 / 400))
    assert (rows[8].drift, rows[8].holding_return) == (approx(70 / 400 - 140 / 290), approx(-0.5))
    assert (rows[13].price_then, rows[13].price_now, rows[13].drift) == (None, None, None)
    top = keyed(drift.drift_report(spark, data).filter("statement_id = 1"), "rank")
    assert [top[i].line_no for i in (1, 2, 3)] == [6, 7, 8]
    trades = keyed(drift.drift_rebalance_trades(spark, data).filter("statement_id = 1"), "symbol")
    assert trades["AAA"].trade_shares == approx(400 * 150 / 290 / 22 - 15)
    assert trades["AAA"].trade_value + trades["BBB"].trade_value == approx(0)
    assert trades["DED"].trade_shares is None


def test_backtest_and_tax(spark, data):
    returns = keyed(backtest.portfolio_daily_returns(spark, data), "portfolio_id", "trade_date")
    assert {k: r.ret for k, r in returns.items()} == {(1, D14): approx(0.05), (1, D16): approx(0.25)}
    assert {i: r.covered for i, r in keyed(backtest.covered_portfolios(spark, data), "portfolio_id").items()} == {1: True, 2: False}
    assert {i: r.tax_drag for i, r in keyed(backtest.tax_drag(spark, data), "portfolio_id").items()} == {1: approx(0.0125), 2: None}
    after = keyed(backtest.tax_scenarios(spark, data), "scenario", "trade_date")["after_tax", D16].ret
    assert after == approx(0.25 - 0.0125 / 252)
    by_class = keyed(backtest.scenario_tax_drag_by_class(spark, data).filter("portfolio_id = 1"), "asset_class")
    assert (by_class["reit"].class_drag, by_class["reit"].drag_share) == (approx(0.01), approx(0.8))
    relative = portfolio_studies.benchmark_relative_report(spark, data).collect()[0]
    assert (relative.n_days, relative.w_a, relative.beta) == (2, 0.5, None)  # both benchmark returns are equal: 0.1


def test_price_store_freshness_and_refresh(spark, data):
    fresh = keyed(prices.price_store_freshness(spark, data), "symbol")
    assert (fresh["AAA"].fresh, fresh["BBB"].fresh, fresh["BBB"].last_loaded_on) == (True, False, D16)
    schema = "symbol string, trade_date date, close double"
    source = spark.createDataFrame([("OLD", D13, 1.0), ("OLD", D14, 2.0), ("NEW", D13, 3.0), ("NEW", D15, 4.0)], schema)
    store = spark.createDataFrame([("OLD", D13, 8.0), ("OLD", D14, 9.0), ("NEW", D13, 7.0), ("GONE", D13, 6.0)], schema)
    got = keyed(refresh_window(store, source, D13, D15), "symbol", "trade_date")
    assert {k: (r.close, r.origin) for k, r in got.items()} == {
        ("OLD", D13): (8.0, "store"), ("OLD", D14): (9.0, "store"), ("NEW", D13): (3.0, "source"), ("NEW", D15): (4.0, "source")}


def test_review_repeats_the_single_analyses(spark, data, scratch_dir):
    row, = review.account_review(spark, data, f"{scratch_dir}/review").collect()
    assert (row.account_id, row.statement_id, row.n_lines, row.bench_w_a) == (7, 1, 6, 1.0)
    assert row.price_drift == approx(140 / 290 - 70 / 400)
    assert row.distance == approx(keyed(weight_fit.fit_weight_blend(spark, data), "statement_id")[1].distance)


def test_falls_and_holding_periods(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    curve = spark.createDataFrame([(1, d, x) for d, x in zip(days, (0.0, -0.1, -0.3, -0.3, 0.0, -1e-12, -0.2, -0.1))],
                                  "portfolio_id long, trade_date date, drawdown double")
    falls = keyed(portfolio_studies.episodes(curve), "rank")
    assert tuple(falls[1]) == (1, days[0], 1, -0.3, days[2], days[4], 3)
    assert tuple(falls[2]) == (1, days[5], 2, -0.2, days[6], None, 2)
    rets = [0.1, -0.2, 0.3, 0.0, -0.1]
    frame = spark.createDataFrame([(1, d, r) for d, r in zip(days, rets)], "portfolio_id long, trade_date date, ret double")
    got = keyed(portfolio_studies.return_ranges(frame, ["portfolio_id"], (2, 5, 6)), "horizon")
    twos = [(1 + a) * (1 + b) - 1 for a, b in zip(rets, rets[1:])]
    assert set(got) == {2, 5} and got[2].n_periods == 4 and got[2].worst_end == days[1]
    assert (got[2].worst, got[2].median, got[2].best) == approx((min(twos), np.median(twos), max(twos)))
    assert (got[2].loss_share, got[5].best) == (0.5, approx(np.prod([1 + r for r in rets]) - 1))


def test_streamed_prices_keep_the_latest_delivery(spark, data, scratch_dir):
    assert price_stream.current_prices(spark, scratch_dir).count() == 0
    bars = spark.read.parquet(f"{data}/daily_bars.parquet")
    price_stream.apply_bar_batch(bars.filter("close != 99 AND symbol != 'BBB'"), 0, scratch_dir)
    old = bars.filter("symbol = 'BBB'").withColumn("trade_date", F.date_sub("trade_date", 365))
    for _ in range(2):  # a batch that is repeated after a failure
        price_stream.apply_bar_batch(old, 1, scratch_dir)
    price_stream.apply_bar_batch(bars.filter("close = 99"), 2, scratch_dir)  # an older delivery that comes late
    price_stream.apply_bar_batch(bars.limit(0), 3, scratch_dir)
    got = keyed(price_stream.current_prices(spark, scratch_dir), "symbol", "trade_date")
    assert got["AAA", D13].close == 10.0 and got["BBB", dt.date(2025, 4, 16)].close == 10.0
    assert len(got) == sum(c is not None for closes in CLOSES.values() for c in closes)


def test_streamed_returns_follow_restated_closes(spark, data, scratch_dir):
    bars = spark.read.parquet(f"{data}/daily_bars.parquet")
    alloc = backtest.allocations(spark, data)
    span = (dt.date(2026, 1, 1), dt.date(2026, 5, 1))
    return_stream.apply_return_batch(bars, 0, scratch_dir, alloc, *span)
    later = bars.filter("symbol = 'AAA' AND trade_date = '2026-04-16'").withColumn("close", F.lit(33.0)).withColumn(
        "loaded_at", F.lit(day(dt.date(2026, 4, 20))))
    return_stream.apply_return_batch(later, 1, scratch_dir, alloc, *span)
    got = keyed(return_stream.current_returns(spark, scratch_dir), "trade_date")
    assert {d: r.ret for d, r in got.items()} == {D14: approx(0.05), D16: approx(0.5 * 2 - 0.25)}


def test_security_types_of_held_out_symbols(spark):
    securities = spark.read.parquet(os.path.join(data_root(), "sf0.1", "securities.parquet"))
    rows = labelled_securities(securities).withColumn("fold", F.crc32("symbol") % 4)
    tested = classify.classify(classify.train(rows.filter("fold != 0")), rows.filter("fold = 0"))
    right = tested.agg(F.avg((F.col("predicted_type") == F.col("security_type")).cast("double"))).first()[0]
    largest = rows.groupBy("security_type").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right > max(0.9, largest)
