"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("securities", "daily_bars", "statements", "statement_lines", "model_portfolios",
          "index_weights", "tax_assumptions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    return v


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-12) -> None:
    """Same key set and, per key, equal values (floats within tolerance)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    expected = expected[cols]
    g = {tuple(_norm(r[k]) for k in keys): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in keys): r for r in expected.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (f"{len(missing)} missing e.g. {list(missing)[:3]}, "
                                       f"{len(extra)} extra e.g. {list(extra)[:3]}")
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in cols:
            a, b = _norm(gr[c]), _norm(er[c])
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    ok = a is None and b is None
                else:
                    ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
