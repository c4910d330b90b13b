"""As-of reports over trailing horizons and rolling windows.

Horizon N covers the work dates as_of - (N - 1) through as_of. Averages divide by the
days present unless stated otherwise; days without sessions add nothing. When no as-of
date is given, the latest work date of the day rows is fetched once by a one-row
aggregate and then used as a literal, so every horizon filter is a constant range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import business_day_index, date_literal, latest_date, median_floor
from punchcard.functions.quantiles import with_trailing_medians

EMPLOYEE_HORIZONS = (7, 30, 60, 90)
ARRIVAL_HORIZONS = (30, 60, 90)
ORG_HORIZONS = (7, 30)
TOP_WINDOW_DAYS = 30
TOP_N = 10
ALERT_HORIZON_DAYS = 30
# Default alert threshold: an average absence of more than one hour a day.
ALERT_THRESHOLD_MS = 3_600_000


def as_of_column(days: DataFrame, as_of: str | dt.date | None) -> Column:
    """The as-of date as a column: a literal, or the latest work date of ``days``."""
    if as_of is None:
        return latest_date(days)
    return date_literal(as_of)


def horizon_rows(days: DataFrame, as_of: Column, horizons: Sequence[int]) -> DataFrame:
    """Day rows repeated once per horizon they fall into, tagged ``horizon_days``.

    The widest horizon is applied as a plain range filter first, so only recent rows are
    expanded and a date-partitioned source is pruned.
    """
    widest = max(horizons)
    recent = days.where(
        (F.col("work_date") <= as_of) & (F.col("work_date") >= F.date_sub(as_of, widest - 1))
    )
    return recent.withColumn(
        "horizon_days", F.explode(F.array(*[F.lit(int(n)) for n in sorted(horizons)]))
    ).where(F.datediff(as_of, F.col("work_date")) < F.col("horizon_days"))


def trailing_by_employee(days: DataFrame, as_of=None, horizons: Sequence[int] = EMPLOYEE_HORIZONS) -> DataFrame:
    """Per employee and horizon: days present, totals, averages and median arrival."""
    rows = horizon_rows(days, as_of_column(days, as_of), horizons)
    return rows.groupBy("emp_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("days_present"),
        F.sum("working_ms").alias("total_working_ms"),
        F.sum("absent_ms").alias("total_absent_ms"),
        median_floor(F.col("arrival_tod_ms")).alias("expected_arrival_tod_ms"),
    )


def trailing_avg_working(days: DataFrame, as_of=None) -> DataFrame:
    t = trailing_by_employee(days, as_of)
    return t.select(
        "emp_id", "horizon_days", "days_present", "total_working_ms",
        (F.col("total_working_ms") / F.col("days_present")).alias("avg_working_ms"),
    )


def trailing_avg_absent(days: DataFrame, as_of=None) -> DataFrame:
    t = trailing_by_employee(days, as_of)
    return t.select(
        "emp_id", "horizon_days", "days_present", "total_absent_ms",
        (F.col("total_absent_ms") / F.col("days_present")).alias("avg_absent_ms"),
    )


def expected_arrival(days: DataFrame, as_of=None) -> DataFrame:
    t = trailing_by_employee(days, as_of, ARRIVAL_HORIZONS)
    return t.select("emp_id", "horizon_days", "days_present", "expected_arrival_tod_ms")


def trailing_employee_report(days: DataFrame, as_of=None) -> DataFrame:
    """One report row per employee and horizon; expected arrival only for 30 days and more."""
    t = trailing_by_employee(days, as_of)
    return t.select(
        "emp_id",
        "horizon_days",
        "days_present",
        (F.col("total_working_ms") / F.col("days_present")).alias("avg_working_ms"),
        (F.col("total_absent_ms") / F.col("days_present")).alias("avg_absent_ms"),
        F.when(F.col("horizon_days") >= min(ARRIVAL_HORIZONS), F.col("expected_arrival_tod_ms"))
        .cast("bigint")
        .alias("expected_arrival_tod_ms"),
    )


def absence_alerts(
    days: DataFrame, as_of=None, horizon_days: int = ALERT_HORIZON_DAYS, threshold_ms: int = ALERT_THRESHOLD_MS
) -> DataFrame:
    """Employees whose average daily absence over the trailing horizon exceeds ``threshold_ms``.

    The average divides by the days present, as in the trailing reports; the employee's
    expected arrival (median arrival time of day over the same horizon) is given so a
    manager can follow up. Strictly greater than the threshold raises an alert.
    """
    t = trailing_by_employee(days, as_of, [horizon_days])
    avg_absent = F.col("total_absent_ms") / F.col("days_present")
    return t.where(avg_absent > F.lit(threshold_ms)).select(
        "emp_id",
        "horizon_days",
        "days_present",
        avg_absent.alias("avg_absent_ms"),
        (F.col("total_working_ms") / F.col("days_present")).alias("avg_working_ms"),
        F.col("expected_arrival_tod_ms").cast("bigint").alias("expected_arrival_tod_ms"),
    )


def trailing_fixed_divisor(days: DataFrame, as_of=None, horizons: Sequence[int] = EMPLOYEE_HORIZONS) -> DataFrame:
    """Trailing totals divided by the calendar days, and by the business days, of the horizon."""
    as_of_col = as_of_column(days, as_of)
    rows = horizon_rows(days, as_of_col, horizons)
    totals = rows.groupBy("emp_id", "horizon_days").agg(
        F.sum("working_ms").alias("total_working_ms"),
        F.sum("absent_ms").alias("total_absent_ms"),
    )
    first_day = F.date_sub(as_of_col, F.col("horizon_days") - F.lit(1))
    business = business_day_index(F.date_add(as_of_col, 1)) - business_day_index(first_day)
    with_bd = totals.withColumn("business_days", business)

    def per_bd(c: str) -> Column:
        return F.when(F.col("business_days") > 0, F.col(c) / F.col("business_days"))

    return with_bd.select(
        "emp_id",
        "horizon_days",
        "total_working_ms",
        "total_absent_ms",
        "business_days",
        (F.col("total_working_ms") / F.col("horizon_days")).alias("avg_working_per_calendar_day"),
        (F.col("total_absent_ms") / F.col("horizon_days")).alias("avg_absent_per_calendar_day"),
        per_bd("total_working_ms").alias("avg_working_per_business_day"),
        per_bd("total_absent_ms").alias("avg_absent_per_business_day"),
    )


def org_trailing(days: DataFrame, as_of=None, horizons: Sequence[int] = ORG_HORIZONS) -> DataFrame:
    """Organisation-wide totals per horizon, with averages per attended date and per employee-day."""
    rows = horizon_rows(days, as_of_column(days, as_of), horizons)
    t = rows.groupBy("horizon_days").agg(
        F.count_distinct("work_date").alias("dates_present"),
        F.count_distinct("emp_id").alias("employees"),
        F.count(F.lit(1)).alias("employee_days"),
        F.sum("working_ms").alias("total_working_ms"),
        F.sum("absent_ms").alias("total_absent_ms"),
    )
    return t.select(
        "horizon_days",
        "dates_present",
        "employees",
        "employee_days",
        "total_working_ms",
        "total_absent_ms",
        (F.col("total_working_ms") / F.col("dates_present")).alias("avg_working_per_date"),
        (F.col("total_absent_ms") / F.col("dates_present")).alias("avg_absent_per_date"),
        (F.col("total_working_ms") / F.col("employee_days")).alias("avg_working_per_employee_day"),
        (F.col("total_absent_ms") / F.col("employee_days")).alias("avg_absent_per_employee_day"),
    )


def org_avg_working(days: DataFrame, as_of=None) -> DataFrame:
    return org_trailing(days, as_of).select(
        "horizon_days", "dates_present", "employee_days", "total_working_ms",
        "avg_working_per_date", "avg_working_per_employee_day",
    )


def org_avg_absent(days: DataFrame, as_of=None) -> DataFrame:
    return org_trailing(days, as_of).select(
        "horizon_days", "dates_present", "employee_days", "total_absent_ms",
        "avg_absent_per_date", "avg_absent_per_employee_day",
    )


def rolling_trailing_averages(days: DataFrame, horizons: Sequence[int] = EMPLOYEE_HORIZONS) -> DataFrame:
    """For every day row, the trailing averages and median arrival of the horizons ending that day.

    The frames are date ranges (``rangeBetween`` over the day number), so missing days
    shorten nothing. All horizons share one sort of each employee's days; a partition
    holds at most one row per date.
    """
    ordered = Window.partitionBy("emp_id").orderBy(F.unix_date(F.col("work_date")))
    frames = {n: ordered.rangeBetween(-(int(n) - 1), 0) for n in sorted(horizons)}
    sums = {}
    for n, frame in frames.items():
        sums |= {f"__n{n}": F.count(F.lit(1)).over(frame), f"__w{n}": F.sum("working_ms").over(frame), f"__a{n}": F.sum("absent_ms").over(frame)}
    windowed = with_trailing_medians(days.withColumns(sums), "arrival_tod_ms", {f"__m{n}": frame for n, frame in frames.items()})
    stats = [
        F.struct(
            F.lit(int(n)).alias("horizon_days"),
            F.col(f"__n{n}").alias("days_present"),
            (F.col(f"__w{n}") / F.col(f"__n{n}")).alias("avg_working_ms"),
            (F.col(f"__a{n}") / F.col(f"__n{n}")).alias("avg_absent_ms"),
            F.col(f"__m{n}").alias("median_arrival_tod_ms"),
        )
        for n in frames
    ]
    return windowed.select("emp_id", "work_date", F.inline(F.array(*stats)))


def top_working_employees(days: DataFrame, as_of=None, n: int = TOP_N, window_days: int = TOP_WINDOW_DAYS) -> DataFrame:
    """The employees with the most working time over the trailing window.

    Ties go to the smaller emp_id (binary order). ``orderBy(...).limit(n)`` plans as a
    distributed top-k: each partition keeps its best n rows before one small merge.
    """
    rows = horizon_rows(days, as_of_column(days, as_of), [window_days])
    totals = rows.groupBy("emp_id").agg(
        F.sum("working_ms").alias("total_working_ms"),
        F.count(F.lit(1)).alias("days_present"),
    )
    top = totals.orderBy(F.col("total_working_ms").desc(), F.col("emp_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_working_ms").desc(), F.col("emp_id").asc()))
    return top.select(rank.alias("rank"), "emp_id", "total_working_ms", "days_present")


def running_totals(days: DataFrame) -> DataFrame:
    """Each employee's totals from their first day on: emp_id, work_date, days_so_far, working_so_far, absent_so_far, next_date.

    The totals hold from ``work_date`` until the day before ``next_date`` (null after the last day). Stored once, they
    answer reports for any date and horizon: a period's totals are the difference of two rows.
    """
    in_order = Window.partitionBy("emp_id").orderBy("work_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "emp_id",
        "work_date",
        F.count(F.lit(1)).over(so_far).alias("days_so_far"),
        F.sum("working_ms").over(so_far).alias("working_so_far"),
        F.sum("absent_ms").over(so_far).alias("absent_so_far"),
        F.lead("work_date").over(in_order).alias("next_date"),
    )


def averages_as_of(totals: DataFrame, dates: Sequence[dt.date], horizons: Sequence[int] = (7, 30, 60, 90)) -> DataFrame:
    """Trailing averages for many as-of dates at once: as_of, emp_id, horizon_days, days_present, avg_working_ms, avg_absent_ms.

    ``totals`` are running totals, read once however many dates are asked for. A horizon of N days covers the N days up to
    the as-of date; employees without a day in it have no row.
    """
    # A period ends with the totals of its last date (+1) and begins after those of the date before it (-1).
    ends = [(as_of, as_of, n, 1) for as_of in dates for n in horizons]
    begins = [(as_of - dt.timedelta(n), as_of, n, -1) for as_of in dates for n in horizons]
    wanted = totals.sparkSession.createDataFrame(ends + begins, "at date, as_of date, horizon_days int, sign int")
    last = F.coalesce(F.date_sub("next_date", 1), date_literal(max(dates, default=None)))
    held = totals.where(F.col("work_date") <= last).withColumn("at", F.explode(F.sequence("work_date", last)))
    uses = held.join(F.broadcast(wanted), "at")  # two rows for each date and horizon asked for
    total = lambda name: F.sum(F.col(name) * F.col("sign"))
    sums = uses.groupBy("as_of", "emp_id", "horizon_days").agg(
        total("days_so_far").alias("days_present"), total("working_so_far").alias("working_ms"), total("absent_so_far").alias("absent_ms")
    )
    return sums.where("days_present > 0").select(
        "as_of", "emp_id", "horizon_days", "days_present",
        (F.col("working_ms") / F.col("days_present")).alias("avg_working_ms"), (F.col("absent_ms") / F.col("days_present")).alias("avg_absent_ms"),
    )
