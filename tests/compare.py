"""Compare a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("badge_sessions", "badge_lines", "summary_store", "staff", "departments")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(got, want, limit: int = 5) -> str:
    g, w = normalize(got), normalize(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    if not extra and not missing:
        return ""
    return f"{sum((g - w).values())} unexpected rows, e.g. {extra}; {sum((w - g).values())} missing rows, e.g. {missing}"


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = duckdb_rows(tables_dir, sql)
    assert cols == want_cols, f"columns {cols} != {want_cols}"
    problem = diff_rows(got, want)
    assert not problem, problem
