"""Shift-policy checks: arrival window, late departures, overtime and weekend work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import day_start_ms, month_start
from punchcard.policy import DEFAULT_POLICY, Policy

BUCKET_MS = 900_000  # 15 minutes


def shift_compliance(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day row: arrival before or after the arrival window, and departure after closing time.

    An arrival exactly at the end of the window is on time. ``days`` must carry
    last_logout_ms (see ``day_rows``).
    """
    return days.select(
        "emp_id",
        "work_date",
        "arrival_tod_ms",
        "last_logout_ms",
        (F.col("arrival_tod_ms") < F.lit(policy.arrive_from_ms)).alias("early"),
        (F.col("arrival_tod_ms") > F.lit(policy.arrive_to_ms)).alias("late"),
        (F.col("last_logout_ms") > day_start_ms(F.col("work_date")) + F.lit(policy.leave_by_ms)).alias("stayed_late"),
    )


def punctuality_monthly(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and month: days present, early and late arrivals, late departures."""
    flags = shift_compliance(days, policy)

    def count_if(c: str):
        return F.sum(F.col(c).cast("bigint"))

    return (
        flags.withColumn("period_start", month_start(F.col("work_date")))
        .groupBy("emp_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("days_present"),
            count_if("early").alias("early_days"),
            count_if("late").alias("late_days"),
            count_if("stayed_late").alias("stayed_late_days"),
        )
    )


def overtime_days(days: DataFrame) -> DataFrame:
    """Per employee and month: days worked beyond the contracted day and the total overtime."""
    over = F.col("absent_ms") < 0
    return (
        days.withColumn("period_start", month_start(F.col("work_date")))
        .groupBy("emp_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("days_present"),
            F.sum(over.cast("bigint")).alias("overtime_days"),
            F.coalesce(F.sum(F.when(over, -F.col("absent_ms"))), F.lit(0).cast("bigint")).alias("overtime_ms"),
        )
    )


def weekend_work(days: DataFrame) -> DataFrame:
    """Per employee and month: Saturday and Sunday day rows and their working time."""
    return (
        days.where(F.weekday(F.col("work_date")) >= 5)
        .withColumn("period_start", month_start(F.col("work_date")))
        .groupBy("emp_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("weekend_days"),
            F.sum("working_ms").alias("weekend_working_ms"),
        )
    )


def arrival_distribution(days: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Histogram of arrival times of day per month, in buckets of ``bucket_ms``."""
    bucket = F.call_function("div", F.col("arrival_tod_ms"), F.lit(bucket_ms)) * F.lit(bucket_ms)
    return (
        days.select(month_start(F.col("work_date")).alias("period_start"), bucket.cast("bigint").alias("bucket_start_tod_ms"))
        .groupBy("period_start", "bucket_start_tod_ms")
        .agg(F.count(F.lit(1)).alias("day_rows"))
    )
