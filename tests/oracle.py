"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = list(rel.columns)
    data = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    return cols, data


def rows_of_df(df, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def assert_same(df, tables_dir: str, sql: str) -> int:
    cols, expected = rows_of_sql(tables_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = rows_of_df(df, cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(expected.values())
