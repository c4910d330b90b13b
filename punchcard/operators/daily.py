"""Day rows: one per employee and UTC work date with at least one valid session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import day_label, time_of_day
from punchcard.policy import DEFAULT_POLICY, Policy


def day_rows(sessions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reduce sessions to day rows.

    ``sessions`` needs emp_id, login_ms, logout_ms and work_date. Repeated and
    overlapping sessions count as given. Returns emp_id, work_date, period (yyyy-MM-dd),
    working_ms (sum of logout minus login), absent_ms (contracted time minus working
    time, negative on overtime), arrival_ms (least login), arrival_tod_ms, last_logout_ms
    and sessions. Unused outputs are pruned by Catalyst.

    The aggregate is algebraic, so Spark combines map-side before the shuffle: a shared
    account that holds a large share of all rows still sends one partial row per
    (employee, date, map task).
    """
    agg = sessions.groupBy("emp_id", "work_date").agg(
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working_ms"),
        F.min("login_ms").alias("arrival_ms"),
        F.max("logout_ms").alias("last_logout_ms"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return agg.select(
        "emp_id",
        "work_date",
        day_label(F.col("work_date")).alias("period"),
        "working_ms",
        (F.lit(policy.expected_ms).cast("bigint") - F.col("working_ms")).alias("absent_ms"),
        "arrival_ms",
        time_of_day(F.col("arrival_ms")).alias("arrival_tod_ms"),
        "last_logout_ms",
        "sessions",
    )


def daily_summary(sessions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and work date: working time, absence and first arrival."""
    return day_rows(sessions, policy).select(
        "emp_id", "work_date", "period", "working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms"
    )


def daily_headcount(sessions: DataFrame) -> DataFrame:
    """Distinct employees with a valid session per work date.

    Deduplicating on (work_date, emp_id) first turns the distinct count into a plain
    count, and the deduplication itself combines map-side.
    """
    return (
        sessions.select("work_date", "emp_id")
        .distinct()
        .groupBy("work_date")
        .agg(F.count(F.lit(1)).alias("headcount"))
    )


def approx_daily_headcount(sessions: DataFrame, size_bits: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct employees per work date.

    A date's sketch grows with its employees up to 2^size_bits counters (64 KiB, with a
    standard error of 0.4 %) and no further, so it suits dashboards over very large histories.
    """
    return sessions.groupBy("work_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("emp_id", size_bits)).cast("double").alias("headcount_estimate")
    )
