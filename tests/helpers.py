"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

LINE_TABLES = ["obs_lines", "aqi_lines", "station_lines", "inventory_lines", "obs_archives"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v == int(v) and abs(v) < 2**53:
            return str(int(v))
        return repr(round(v, 6))
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    a, b = canonical(got, cols), canonical(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:5]}"
