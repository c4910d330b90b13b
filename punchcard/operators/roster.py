"""Attendance measured against the staff roster: headcounts, rates, no-shows, streaks, unknown ids.

The reporting range R runs from the earliest to the latest work date of any valid
session. A staff row is rostered on date d when hired_on <= d and (left_on is null or
d <= left_on). Business days are Monday to Friday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import business_day_index, date_bounds
from punchcard.operators.org import normalized_dept


def session_range(sessions: DataFrame) -> tuple[Column, Column]:
    """(first, last) work date of the sessions, resolved once as literals."""
    return date_bounds(sessions)


def employment_in_range(staff: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Staff rows with the part of their employment that falls inside [lo, hi] (may be empty)."""
    return staff.select(
        "emp_id",
        normalized_dept(F.col("dept_code")).alias("dept_code"),
        F.greatest(F.col("hired_on"), lo).alias("emp_from"),
        F.least(F.coalesce(F.col("left_on"), hi), hi).alias("emp_to"),
    )


def present_days(sessions: DataFrame) -> DataFrame:
    """Distinct (emp_id, work_date) pairs with a valid session."""
    return sessions.select("emp_id", "work_date").distinct()


def dept_daily_headcount(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Per department and date of R: staff rows rostered that day and how many were present.

    Rostered counts come from +1/-1 employment events and a running sum over each
    department's calendar (one row per date), instead of expanding every staff row over
    every date.
    """
    lo, hi = session_range(sessions)
    emp = employment_in_range(staff, lo, hi).where(F.col("emp_from") <= F.col("emp_to"))
    events = emp.select("dept_code", F.col("emp_from").alias("day"), F.lit(1).alias("delta")).unionByName(
        emp.select("dept_code", F.date_add(F.col("emp_to"), 1).alias("day"), F.lit(-1).alias("delta"))
    )
    deltas = events.groupBy("dept_code", "day").agg(F.sum("delta").alias("delta"))
    calendar = (
        emp.select("dept_code").distinct()
        .select("dept_code", F.explode(F.sequence(lo, hi)).alias("day"))
    )
    cond = calendar["dept_code"].eqNullSafe(deltas["dept_code"]) & (calendar["day"] == deltas["day"])
    running = Window.partitionBy("dept_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rostered = (
        calendar.join(deltas, cond, "left")
        .select(calendar["dept_code"], calendar["day"], F.coalesce(deltas["delta"], F.lit(0)).alias("delta"))
        .withColumn("rostered", F.sum("delta").over(running).cast("bigint"))
        .where(F.col("rostered") > 0)
    )
    present = (
        present_days(sessions)
        .join(emp, "emp_id")
        .where(F.col("work_date").between(F.col("emp_from"), F.col("emp_to")))
        .groupBy("dept_code", "work_date")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    cond2 = rostered["dept_code"].eqNullSafe(present["dept_code"]) & (rostered["day"] == present["work_date"])
    return rostered.join(present, cond2, "left").select(
        rostered["dept_code"],
        rostered["day"].alias("work_date"),
        "rostered",
        F.coalesce(present["present"], F.lit(0).cast("bigint")).alias("present"),
    )


def _business_days_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday dates in [first, last]; 0 when first is after last."""
    n = business_day_index(F.date_add(last, 1)) - business_day_index(first)
    return F.when(first <= last, n).otherwise(F.lit(0).cast("bigint"))


def attendance_rate(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff row: employed business days in R, days present among them, and the share."""
    lo, hi = session_range(sessions)
    emp = employment_in_range(staff, lo, hi).withColumn(
        "employed_days", _business_days_between(F.col("emp_from"), F.col("emp_to"))
    )
    present = (
        present_days(sessions)
        .where(F.weekday(F.col("work_date")) < 5)
        .join(emp.select("emp_id", "emp_from", "emp_to"), "emp_id")
        .where(F.col("work_date").between(F.col("emp_from"), F.col("emp_to")))
        .groupBy("emp_id")
        .agg(F.count(F.lit(1)).alias("present_days"))
    )
    return emp.join(present, "emp_id", "left").select(
        "emp_id",
        "employed_days",
        F.coalesce(F.col("present_days"), F.lit(0).cast("bigint")).alias("present_days"),
        F.when(
            F.col("employed_days") > 0,
            F.coalesce(F.col("present_days"), F.lit(0)) / F.col("employed_days"),
        ).alias("rate"),
    )


def no_show_days(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Each staff member's business days within employment and R without a valid session."""
    lo, hi = session_range(sessions)
    emp = employment_in_range(staff, lo, hi).where(F.col("emp_from") <= F.col("emp_to"))
    expected = (
        emp.select("emp_id", F.explode(F.sequence(F.col("emp_from"), F.col("emp_to"))).alias("work_date"))
        .where(F.weekday(F.col("work_date")) < 5)
    )
    return expected.join(present_days(sessions), ["emp_id", "work_date"], "left_anti").distinct()


def attendance_streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive business days with a day row; weekends neither break nor extend a run."""
    weekdays = days.where(F.weekday(F.col("work_date")) < 5).select("emp_id", "work_date")
    run_key = business_day_index(F.col("work_date")) - F.row_number().over(
        Window.partitionBy("emp_id").orderBy("work_date")
    )
    return (
        weekdays.withColumn("__run", run_key)
        .groupBy("emp_id", "__run")
        .agg(
            F.min("work_date").alias("streak_start"),
            F.max("work_date").alias("streak_end"),
            F.count(F.lit(1)).alias("business_days"),
        )
        .drop("__run")
    )


def loose_badge_key(emp_id: Column) -> Column:
    """An id with surrounding white space (no-break space included) removed and lower-cased."""
    return F.lower(F.regexp_replace(emp_id, r"^[\s ]+|[\s ]+$", ""))


def unknown_badge_ids(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Badge ids of valid sessions that match no staff emp_id exactly, with the id they likely mean."""
    seen = sessions.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("work_date").alias("first_work_date"),
        F.max("work_date").alias("last_work_date"),
    )
    unknown = seen.join(staff.select("emp_id").distinct(), "emp_id", "left_anti")
    likely = staff.groupBy(loose_badge_key(F.col("emp_id")).alias("__k")).agg(F.min("emp_id").alias("likely_emp_id"))
    return (
        unknown.withColumn("__k", loose_badge_key(F.col("emp_id")))
        .join(likely, "__k", "left")
        .select("emp_id", "sessions", "first_work_date", "last_work_date", "likely_emp_id")
    )


def roster_activity_span(days: DataFrame, staff: DataFrame) -> DataFrame:
    """Each rostered employee's first and last work date beside their employment dates.

    Day rows are matched to staff by exact emp_id. ``days_outside_employment`` counts
    work dates before ``hired_on`` or after ``left_on`` (a null ``left_on`` means still
    employed); staff without any day row get zero counts and null dates. For roster
    clean-up: leavers still badging in, hires badging before their start, dormant rows.
    Day rows are aggregated per employee before the join back to the roster, and an
    employee has at most one day row per date, so no group outgrows the calendar.
    """
    employment = staff.select("emp_id", "hired_on", "left_on")
    outside = (F.col("work_date") < F.col("hired_on")) | (
        F.col("left_on").isNotNull() & (F.col("work_date") > F.col("left_on"))
    )
    activity = (
        days.select("emp_id", "work_date")
        .join(employment, "emp_id")
        .groupBy("emp_id")
        .agg(
            F.min("work_date").alias("first_work_date"),
            F.max("work_date").alias("last_work_date"),
            F.count(F.lit(1)).alias("days_present"),
            F.count(F.when(outside, F.lit(1))).alias("days_outside_employment"),
        )
    )
    return employment.join(activity, "emp_id", "left").select(
        "emp_id",
        "hired_on",
        "left_on",
        "first_work_date",
        "last_work_date",
        F.coalesce(F.col("days_present"), F.lit(0)).cast("bigint").alias("days_present"),
        F.coalesce(F.col("days_outside_employment"), F.lit(0)).cast("bigint").alias("days_outside_employment"),
    )
