"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("clinics", "patients", "uploads", "cgm_readings", "pump_events")


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits=6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")):
        return tuple(_norm(x, digits) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _cells_equal(a, b, tol: float | None) -> bool:
    if tol is not None and isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0.0, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str, columns=None, digits: int = 6, tol: float | None = None):
    """Same rows in any order, doubles rounded to ``digits`` decimals.

    With ``tol``, rounded doubles may also differ by up to ``tol``: for sums
    whose float rounding depends on the order of the terms.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, source_dir)
    columns = list(columns or got.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns)
    g, w = rows_of(got, columns, digits), rows_of(want, columns, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_cells_equal(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
