"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("vector_lines", "customer_attrs", "attribute_catalog", "model_centers", "run_configs")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    table = con.sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names)


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _canon(v.item(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits + 3}g}") + 0.0
    if isinstance(v, (np.floating,)):
        return _canon(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not hasattr(v, "hour") else _canon(pd.Timestamp(v), digits)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _nullish(v):
    try:
        return v is None or (not isinstance(v, (list, tuple, np.ndarray, str)) and pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if _nullish(v) else _canon(v, digits) for v in rec))
    return sorted(out, key=repr)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a, b = rows(got, cols, digits), rows(duck_df, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:2]}"
