"""Comparing results: DuckDB over the same files, and rows as multisets."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for file in Path(folder).glob("*.parquet"):
        con.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.as_unit("us").astype("int64")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    assert list(got.columns) == list(expected.columns)
    g, x = _normalise(got), _normalise(expected)
    cols = list(g.columns)
    g = g.sort_values(cols, na_position="first").reset_index(drop=True)
    x = x.sort_values(cols, na_position="first").reset_index(drop=True)
    assert len(g) == len(x), f"{len(g)} rows, expected {len(x)}"
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c], x[c])):
            if pd.isna(a) and pd.isna(b):
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)
