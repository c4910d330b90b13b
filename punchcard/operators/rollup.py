"""Week and month rows, whole-history medians and arrival order per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import (
    median_floor,
    month_label,
    month_start,
    week_label,
    week_start,
)

_GRAINS = {
    "week": (week_start, week_label),
    "month": (month_start, month_label),
}


def period_rows(days: DataFrame, grain: str) -> DataFrame:
    """Aggregate day rows into ISO-week or calendar-month rows per employee.

    Sums of working and absent time, floored exact medians of the arrival instant and
    of its time of day, and the number of day rows. A group holds at most one row per
    date of its period, so the median buffer is bounded by the calendar.
    """
    start_of, label_of = _GRAINS[grain]
    return (
        days.withColumn("period_start", start_of(F.col("work_date")))
        .groupBy("emp_id", "period_start")
        .agg(
            F.sum("working_ms").alias("working_ms"),
            F.sum("absent_ms").alias("absent_ms"),
            median_floor(F.col("arrival_ms")).alias("arrival_ms"),
            median_floor(F.col("arrival_tod_ms")).alias("arrival_tod_ms"),
            F.count(F.lit(1)).alias("days_present"),
        )
        .select(
            "emp_id",
            "period_start",
            label_of(F.col("period_start")).alias("period"),
            "working_ms",
            "absent_ms",
            "arrival_ms",
            "arrival_tod_ms",
            "days_present",
        )
    )


def weekly_summary(days: DataFrame) -> DataFrame:
    return period_rows(days, "week")


def monthly_summary(days: DataFrame) -> DataFrame:
    return period_rows(days, "month")


def median_arrival(days: DataFrame) -> DataFrame:
    """Each employee's median arrival over the whole history, as instant and time of day."""
    return days.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("days_present"),
        median_floor(F.col("arrival_ms")).alias("median_arrival_ms"),
        median_floor(F.col("arrival_tod_ms")).alias("median_arrival_tod_ms"),
    )


def arrival_history(days: DataFrame) -> DataFrame:
    """Each employee's days in ascending arrival order (ties by date), with position and count."""
    by_emp = Window.partitionBy("emp_id")
    return days.select(
        "emp_id",
        "work_date",
        "arrival_ms",
        F.row_number().over(by_emp.orderBy("arrival_ms", "work_date")).cast("bigint").alias("arrival_rank"),
        F.count(F.lit(1)).over(by_emp).alias("days_present"),
    )


def summary_export(days: DataFrame) -> DataFrame:
    """Day and month rows in the legacy five-column store format.

    Day rows carry the padded date as period; month rows carry the unpadded month label
    (2016-8) with summed times and the floored median arrival instant.
    """
    day_part = days.select(
        F.col("emp_id").alias("empid"),
        F.col("working_ms").alias("workingtime"),
        F.col("absent_ms").alias("absenttime"),
        F.col("arrival_ms").alias("arrivaltime"),
        "period",
    )
    month_part = period_rows(days, "month").select(
        F.col("emp_id").alias("empid"),
        F.col("working_ms").alias("workingtime"),
        F.col("absent_ms").alias("absenttime"),
        F.col("arrival_ms").alias("arrivaltime"),
        "period",
    )
    return day_part.unionByName(month_part)


def week_over_week_change(days: DataFrame) -> DataFrame:
    """Each employee's weekly working time beside the preceding ISO week's.

    One window per employee (bounded by the number of weeks) instead of a self-join: the
    previous row is used only when it is exactly the week before.
    """
    weeks = days.withColumn("period_start", week_start(F.col("work_date"))).groupBy(
        "emp_id", "period_start"
    ).agg(F.sum("working_ms").alias("working_ms"))
    prev = F.lag(F.struct("period_start", "working_ms")).over(
        Window.partitionBy("emp_id").orderBy("period_start")
    )
    with_prev = weeks.withColumn("__prev", prev)
    prev_working = F.when(
        F.col("__prev.period_start") == F.date_sub(F.col("period_start"), 7), F.col("__prev.working_ms")
    )
    return with_prev.select(
        "emp_id",
        "period_start",
        "working_ms",
        prev_working.alias("prev_working_ms"),
        (F.col("working_ms") - prev_working).alias("change_ms"),
    )
