"""Organisation-wide and per-department summaries.

These groups grow with the number of employees, so their medians use the two-level
histogram of ``grouped_median_floor`` rather than a single in-memory buffer per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import month_label, month_start, week_label, week_start
from punchcard.functions.quantiles import grouped_median_floor

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in keys])


def org_daily_summary(days: DataFrame) -> DataFrame:
    """Per work date: headcount, totals, average per present employee and median arrival."""
    totals = days.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("working_ms").alias("total_working_ms"),
        F.sum("absent_ms").alias("total_absent_ms"),
    )
    medians = grouped_median_floor(days, ["work_date"], "arrival_tod_ms", "median_arrival_tod_ms")
    return totals.join(medians, "work_date", "left").select(
        "work_date",
        "headcount",
        "total_working_ms",
        "total_absent_ms",
        (F.col("total_working_ms") / F.col("headcount")).alias("avg_working_ms"),
        "median_arrival_tod_ms",
    )


def org_monthly_summary(days: DataFrame) -> DataFrame:
    """Per month: employees, employee-days, totals, average per employee-day and median arrival."""
    monthly = days.withColumn("period_start", month_start(F.col("work_date")))
    totals = monthly.groupBy("period_start").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("working_ms").alias("total_working_ms"),
        F.sum("absent_ms").alias("total_absent_ms"),
    )
    medians = grouped_median_floor(monthly, ["period_start"], "arrival_tod_ms", "median_arrival_tod_ms")
    return totals.join(medians, "period_start", "left").select(
        "period_start",
        month_label(F.col("period_start")).alias("period"),
        "employees",
        "day_rows",
        "total_working_ms",
        "total_absent_ms",
        (F.col("total_working_ms") / F.col("day_rows")).alias("avg_working_ms"),
        "median_arrival_tod_ms",
    )


def monthly_headcount_trend(days: DataFrame) -> DataFrame:
    """Per month: distinct employees present, beside the previous calendar month's count.

    ``previous_employees`` and ``change`` are null when the previous calendar month has
    no day rows. The (month, employee) pairs are deduplicated map-side before the count;
    the per-month table is bounded by the calendar, so its self-join is small.
    """
    monthly = (
        days.select(month_start(F.col("work_date")).alias("period_start"), "emp_id")
        .distinct()
        .groupBy("period_start")
        .agg(F.count(F.lit(1)).alias("employees"))
    )
    previous = monthly.select(
        F.add_months(F.col("period_start"), 1).alias("period_start"), F.col("employees").alias("previous_employees")
    )
    return monthly.join(previous, "period_start", "left").select(
        "period_start",
        month_label(F.col("period_start")).alias("period"),
        "employees",
        "previous_employees",
        (F.col("employees") - F.col("previous_employees")).alias("change"),
    )


def normalized_dept(code) -> F.Column:
    """Department code with surrounding white space removed and letters upper-cased; null stays null."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def _dept_period_summary(days: DataFrame, staff: DataFrame, departments: DataFrame, start) -> DataFrame:
    """Per department and period (``start`` maps a work date to its period start)."""
    roster = staff.select("emp_id", normalized_dept(F.col("dept_code")).alias("dept_code"))
    matched = days.join(roster, "emp_id").withColumn("period_start", start(F.col("work_date")))
    keys = ["dept_code", "period_start"]
    totals = matched.groupBy(*keys).agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("working_ms").alias("total_working_ms"),
    )
    medians = grouped_median_floor(matched, keys, "arrival_tod_ms", "median_arrival_tod_ms")
    names = departments.select("dept_code", "dept_name").dropDuplicates(["dept_code"])
    out = _null_safe_join(_null_safe_join(totals, medians, keys), names, ["dept_code"])
    return out.select(
        "dept_code",
        "dept_name",
        "period_start",
        "employees",
        "day_rows",
        "total_working_ms",
        (F.col("total_working_ms") / F.col("day_rows")).alias("avg_working_ms"),
        "median_arrival_tod_ms",
    )


def dept_monthly_summary(days: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and month: employees present, day rows, working time and median arrival.

    Day rows are matched to staff by exact emp_id; unmatched rows are left out and a
    null department forms its own group.
    """
    return _dept_period_summary(days, staff, departments, month_start)


def dept_weekly_summary(days: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and ISO week: employees present, day rows, working time and median arrival.

    The weekly counterpart of ``dept_monthly_summary`` for weekly department reviews;
    ``period`` is the ISO week label (2017-W01).
    """
    out = _dept_period_summary(days, staff, departments, week_start)
    return out.select(
        "dept_code", "dept_name", "period_start", week_label(F.col("period_start")).alias("period"),
        *[c for c in out.columns if c not in ("dept_code", "dept_name", "period_start")],
    )


def dept_absence_trend(days: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and month: average absence per employee-day beside the previous month's.

    Day rows are matched to staff by exact emp_id (unmatched rows left out, a null
    department is its own group). ``previous_avg_absent_ms`` and ``change_ms`` are null
    when the department has no day rows in the previous calendar month. The per
    (department, month) table is bounded by departments x months, so its self-join is
    small; the day rows are reduced by one aggregation, combined map-side.
    """
    roster = staff.select("emp_id", normalized_dept(F.col("dept_code")).alias("dept_code"))
    monthly = (
        days.join(roster, "emp_id")
        .groupBy("dept_code", month_start(F.col("work_date")).alias("period_start"))
        .agg(F.count(F.lit(1)).alias("day_rows"), F.sum("absent_ms").alias("total_absent_ms"))
        .withColumn("avg_absent_ms", F.col("total_absent_ms") / F.col("day_rows"))
    )
    previous = monthly.select(
        F.col("dept_code").alias("__prev_dept"),
        F.add_months(F.col("period_start"), 1).alias("__prev_start"),
        F.col("avg_absent_ms").alias("previous_avg_absent_ms"),
    )
    same = monthly["dept_code"].eqNullSafe(previous["__prev_dept"]) & (
        monthly["period_start"] == previous["__prev_start"]
    )
    names = departments.select("dept_code", "dept_name").dropDuplicates(["dept_code"])
    trend = monthly.join(previous, same, "left")
    return _null_safe_join(trend, names, ["dept_code"]).select(
        "dept_code",
        "dept_name",
        "period_start",
        month_label(F.col("period_start")).alias("period"),
        "day_rows",
        "total_absent_ms",
        "avg_absent_ms",
        "previous_avg_absent_ms",
        (F.col("avg_absent_ms") - F.col("previous_avg_absent_ms")).alias("change_ms"),
    )


def approx_arrival_quantiles(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival time-of-day quantiles per month from a bounded-size sketch.

    ``percentile_approx`` returns values of the data whose rank is within n / accuracy of
    the requested rank; the day-row count per month is exact.
    """
    monthly = days.withColumn("period_start", month_start(F.col("work_date")))
    q = monthly.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.percentile_approx("arrival_tod_ms", list(QUANTILES), accuracy).alias("__q"),
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return q.select("period_start", "day_rows", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
