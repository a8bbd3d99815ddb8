"""The price store across failed and repeated writes, and reports built on it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from foliokit.plans import backtest
from foliokit.sources.store import read_store, write_store

ROWS = "symbol string, trade_date date, close double, loaded_on date, year int"


def test_a_failed_write_keeps_the_last_snapshot(spark, scratch_dir):
    path = f"{scratch_dir}/store"
    row = lambda symbol, year: (symbol, dt.date(year, 1, 5), 1.0, dt.date(year, 1, 6), year)
    write_store(spark.createDataFrame([row("OLD", 2020), row("OLD", 2021)], ROWS), path)
    broken = spark.createDataFrame([row("BAD", 2022)], ROWS).withColumn("close", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(Exception, match="stop"):
        write_store(broken, path)
    assert {r.symbol for r in read_store(spark, path).collect()} == {"OLD"}
    new = write_store(spark.createDataFrame([row("NEW", 2021)], ROWS), path)
    assert [(r.symbol, r.year) for r in new.collect()] == [("NEW", 2021)]


def test_stored_backtest_repeats_itself_and_shares_sum_to_one(spark, sf0001, scratch_dir):
    first = backtest.backtest_from_store(spark, sf0001, path=f"{scratch_dir}/known").orderBy("portfolio_id").collect()
    again = backtest.backtest_from_store(spark, sf0001, path=f"{scratch_dir}/known").orderBy("portfolio_id").collect()
    assert first and first == again
    assert all(r.last_price_date < dt.date(2025, 12, 31) for r in first)
    shares = backtest.scenario_tax_drag_by_class(spark, sf0001).groupBy("portfolio_id").agg(F.sum("drag_share").alias("all"))
    assert all(r["all"] == pytest.approx(1) for r in shares.where("all IS NOT NULL").collect())


def test_malformed_portfolios_are_written_to_quarantine(spark, scratch_dir):
    rows = [(1, "good", ["A", "B"], [0.5, 0.5]), (2, "short", ["A", "B"], [1.0]), (3, "twice", ["A", "A"], [0.5, 0.5])]
    spark.createDataFrame(rows, "portfolio_id long, portfolio_name string, symbols array<string>, weights array<double>").write.parquet(
        f"{scratch_dir}/model_portfolios.parquet")
    assert backtest.model_portfolio_load_query(spark, scratch_dir, f"{scratch_dir}/out").count() == 2
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert {(r.portfolio_id, r.reason) for r in bad} == {(2, "length_mismatch"), (3, "repeated_symbol")}
