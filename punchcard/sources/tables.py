"""Explicit schemas and readers for the attendance tables.

Nothing is inferred: each table is read with its declared schema, so a change in the
files surfaces as an error instead of a silently different plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Archived session records, one per line of the daily files, every field as text.
BADGE_SESSIONS = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("login_time", T.StringType()),
    T.StructField("logout_time", T.StringType()),
    T.StructField("door", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

# Raw lines of incoming files.
BADGE_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The legacy five-column summary store: day and month rows keyed by (empid, period).
SUMMARY_STORE = T.StructType([
    T.StructField("empid", T.StringType()),
    T.StructField("workingtime", T.LongType()),
    T.StructField("absenttime", T.LongType()),
    T.StructField("arrivaltime", T.LongType()),
    T.StructField("period", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("emp_no", T.LongType()),
    T.StructField("emp_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("dept_code", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("left_on", T.DateType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dept_code", T.StringType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("site", T.StringType()),
])

SCHEMAS = {
    "badge_sessions": BADGE_SESSIONS,
    "badge_lines": BADGE_LINES,
    "summary_store": SUMMARY_STORE,
    "staff": STAFF,
    "departments": DEPARTMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the attendance tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
