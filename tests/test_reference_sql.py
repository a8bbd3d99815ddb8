"""Jobs that have reference SQL agree with DuckDB running it over the same tables."""

from __future__ import annotations

import os

import pytest

from foliokit.plans import backtest, symbol_metrics
from foliokit.plans.sql import reference_sql
from tests.compare import assert_same, run_sql
from tests.conftest import data_root

CASES = {
    "close_prices": (symbol_metrics.close_prices_query, ["symbol", "trade_date"]),
    "portfolio_daily_returns": (backtest.portfolio_daily_returns, ["portfolio_id", "trade_date"]),
    "symbol_risk_metrics": (symbol_metrics.symbol_risk_metrics, ["symbol"]),
}


def folders() -> list[str]:
    """The sf0.01 tables and, when present, the small tables with odd rows."""
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, keys = CASES[name]
    for folder in folders():
        expected = run_sql(folder, reference_sql(name))
        assert_same(job(spark, folder), expected, keys, rel=1e-9, abs_tol=1e-12)
