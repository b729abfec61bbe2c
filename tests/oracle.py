"""Run reference SQL in DuckDB over the same Parquet tables and compare it
with a Spark result, ignoring row order and tolerating float rounding."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timedelta):
        return v.to_pytimedelta()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _exact_kinds(df: pd.DataFrame) -> bool:
    return all(pd.api.types.is_integer_dtype(t) or pd.api.types.is_bool_dtype(t) for t in df.dtypes)


def _fast_equal(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Multiset equality of integer-only frames, computed in DuckDB."""
    con = duckdb.connect()
    con.register("a", actual)
    con.register("e", expected)
    cols = ", ".join(f'"{c}"' for c in actual.columns)
    only_a = con.execute(f"SELECT {cols} FROM a EXCEPT ALL SELECT {cols} FROM e").fetchall()
    only_e = con.execute(f"SELECT {cols} FROM e EXCEPT ALL SELECT {cols} FROM a").fetchall()
    assert not only_a and not only_e, f"only in actual: {only_a[:3]}, only in expected: {only_e[:3]}"


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if len(actual) > 50_000 and _exact_kinds(actual) and _exact_kinds(expected):
        _fast_equal(actual, expected)
        return
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(spark_df, sql: str, base: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_df.toPandas(), duckdb_result(sql, base), rel)
