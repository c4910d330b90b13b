"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import utc_date
from punchcard.sources.tables import BADGE_LINES, BADGE_SESSIONS


def archive(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """badge_sessions rows: (emp_id, login_time, logout_time, door, source_file)."""
    return spark.createDataFrame(rows, BADGE_SESSIONS)


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """badge_lines rows: (source_file, line_no, line)."""
    return spark.createDataFrame(rows, BADGE_LINES)


def sessions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed sessions from (emp_id, login_ms, logout_ms)."""
    df = spark.createDataFrame(rows, "emp_id string, login_ms bigint, logout_ms bigint")
    return df.withColumn("work_date", utc_date(F.col("login_ms"))).withColumn(
        "source_file", F.concat(F.date_format("work_date", "yyyy-MM-dd"), F.lit("_eventsData.json"))
    )


def as_set(df: DataFrame, *cols: str) -> set:
    return {tuple(r) for r in df.select(*(cols or df.columns)).collect()}
