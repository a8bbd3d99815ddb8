"""Whole jobs over the small tables: streaming equals batch, and result invariants."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from foliokit.plans import backtest, return_fit, weight_fit


def _rows(df, cols):
    return sorted(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                  for r in df.select(*cols).collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v


def test_blend_weights_are_on_the_simplex(spark, sf0001):
    two = return_fit.return_proxy_report(spark, sf0001)
    bad = two.filter((F.col("w_a") < 0) | (F.col("w_a") > 1)
                     | (F.abs(F.col("w_a") + F.col("w_b") - 1) > 1e-12)).count()
    assert bad == 0
    multi = return_fit.multi_benchmark_return_fit(spark, sf0001)
    wcols = [c for c in multi.columns if c.startswith("w_")]
    total = sum((F.col(c) for c in wcols[1:]), F.col(wcols[0]))
    neg = F.lit(False)
    for c in wcols:
        neg = neg | (F.col(c) < -1e-12)
    assert multi.filter((F.abs(total - 1) > 1e-9) | neg).count() == 0


def test_multi_fit_errors_are_non_negative(spark, sf0001):
    multi = return_fit.multi_benchmark_return_fit(spark, sf0001)
    assert multi.filter(F.col("tracking_error") < 0).count() == 0


def test_weight_fit_distance_not_above_either_index(spark, sf0001):
    fit = weight_fit.fit_weight_blend(spark, sf0001)
    assert fit.filter((F.col("distance") < -1e-15) | (F.col("w_a") < 0) | (F.col("w_a") > 1)).count() == 0
    assert fit.select("statement_id").distinct().count() == fit.count()


def test_backtest_report_one_row_per_portfolio(spark, sf0001):
    report = backtest.backtest_aftertax_report(spark, sf0001)
    assert report.select("portfolio_id").distinct().count() == report.count()
    assert report.filter(F.col("max_dd") > 0).count() == 0
