"""Calendar tables: every date of a range with its weekday and shift boundaries.

A calendar is generated from a one-row frame by ``explode(sequence(start, end))``; its
bounds are literals (given, or resolved once from the facts by a one-row aggregate).
Its size is bounded by the length of the range, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import (
    date_bounds,
    day_start_ms,
    is_business_day,
    iso_weekday,
    month_label,
    week_label,
)
from punchcard.policy import DEFAULT_POLICY, Policy

DateLike = str | dt.date | Column | None


def work_date_bounds(sessions: DataFrame) -> tuple[Column, Column]:
    """Least and greatest work date of the sessions, resolved once as literals."""
    return date_bounds(sessions)


def _as_date(value: DateLike, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def calendar_days(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    """One row per date from start to end inclusive (column ``day``); empty if start > end."""
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("day"))


def calendar_for(spark: SparkSession, sessions: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Calendar of [start, end]; each bound defaults to the sessions' least / greatest work date."""
    lo, hi = work_date_bounds(sessions)
    return calendar_days(spark, _as_date(start, lo), _as_date(end, hi))


def calendar_columns(calendar: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weekday, business-day flag, shift boundaries in epoch ms, and month and week labels."""
    start = day_start_ms(F.col("day"))
    return calendar.select(
        "day",
        iso_weekday(F.col("day")).alias("iso_weekday"),
        is_business_day(F.col("day")).alias("is_business_day"),
        start.alias("day_start_ms"),
        (start + F.lit(policy.arrive_from_ms)).alias("arrive_from_ms"),
        (start + F.lit(policy.arrive_to_ms)).alias("arrive_to_ms"),
        (start + F.lit(policy.leave_by_ms)).alias("leave_by_ms"),
        month_label(F.col("day")).alias("month_label"),
        week_label(F.col("day")).alias("week_label"),
    )


def business_days(calendar: DataFrame) -> DataFrame:
    """The Monday-to-Friday dates of a calendar."""
    return calendar.where(is_business_day(F.col("day"))).select("day")
