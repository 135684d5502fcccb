"""DuckDB over the Parquet tables, and a row-set comparison with a floating-point tolerance.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["tx_features", "tx_classes", "tx_edges", "tx_scores", "search_trials", "tree_nodes", "raw_lines"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_pandas(pdf, columns):
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(actual_df, expected_pdf, rel=1e-9, abs_=1e-12):
    """The Spark result and the expected pandas frame hold the same multiset of rows."""
    cols = actual_df.columns
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    got = sorted([tuple(_norm(v) for v in r) for r in actual_df.collect()], key=_sort_key)
    exp = sorted(rows_of_pandas(expected_pdf, cols), key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), (g, e)
