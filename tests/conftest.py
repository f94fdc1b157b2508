"""Shared fixtures: a local Spark session, table folders and an SQL comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from enerlytics.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = f"{DATA_ROOT}/sf0.001"
MEDIUM = f"{DATA_ROOT}/sf0.01"
ODD = f"{DATA_ROOT}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="enerlytics-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def run_sql(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over every table under ``root``, registered by name."""
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-7, abs_tol: float = 1e-7):
    """Both frames hold the same rows (matched on ``key``), floats within tolerance."""
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(_rows(actual, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    e = sorted(_rows(expected, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (name, ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (name, ra, re_)
            else:
                if hasattr(va, "isoformat") and hasattr(ve, "isoformat"):
                    va, ve = str(va)[:19], str(ve)[:19]
                assert va == ve, (name, ra, re_)


def compare_with_sql(df, root: str, sql: str, key: list[str], **tol):
    """Compare a Spark result with the same statement run in DuckDB."""
    actual = df.toPandas()
    expected = run_sql(root, sql)[list(actual.columns)]
    assert_same_rows(actual, expected, key, **tol)
