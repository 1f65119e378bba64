"""Comparison helpers for tests: order-insensitive row equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["companies", "uploads", "order_lines", "engagement_events", "analysis_results", "alert_log",
          "alert_setting_changes", "agent_cycles", "recommendations", "metric_snapshots"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)),
                  key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str]) -> None:
    """The Spark result equals ``expected`` as a multiset of rows (floats within 1e-9)."""
    got = spark_df.toPandas()
    expected = expected[list(got.columns)]
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(_norm(x) for x in r): r for r in got[key].itertuples(index=False)}
    assert len(g) == len(got), "key not unique in result"
    exp = {tuple(_norm(x) for x in r[:len(key)]): r for r in expected[key + [c for c in got.columns if c not in key]]
           .itertuples(index=False)}
    got_full = {tuple(_norm(x) for x in r[:len(key)]): r for r in got[key + [c for c in got.columns if c not in key]]
                .itertuples(index=False)}
    assert exp.keys() == got_full.keys()
    cols = key + [c for c in got.columns if c not in key]
    for k, r in got_full.items():
        e = exp[k]
        for c, a, b in zip(cols, r, e):
            assert _same(_norm(a), _norm(b)), (k, c, a, b)
