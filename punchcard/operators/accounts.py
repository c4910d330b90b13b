"""Time accounts of rostered employees, and how well past arrivals predict the next one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import day_number_literal, month_start
from punchcard.functions.quantiles import grouped_median_floor, with_trailing_medians
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.archive import file_date
from punchcard.workspace import staged


def time_account(days: DataFrame, staff: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per staff row and month: time owed, time worked, their difference and its running sum.

    Workdays are the Monday-to-Friday dates on which anyone was present. Each is owed by everyone
    employed on it, present or not. ``days`` holds day rows and is read twice.
    """
    weekdays = days.where(F.weekday("work_date") < 5).select(F.unix_date("work_date")).distinct().collect()
    workdays = F.array(*[day_number_literal(r[0]) for r in sorted(weekdays)]).cast("array<date>")
    employed = F.filter(workdays, lambda d: (d >= F.col("hired_on")) & (F.col("left_on").isNull() | (d <= F.col("left_on"))))
    owed = staff.select("emp_no", "emp_id", F.explode(employed).alias("work_date"), F.lit(policy.expected_ms).cast("bigint").alias("owed_ms"), F.lit(0).cast("bigint").alias("worked_ms"))
    worked = staff.select("emp_no", "emp_id").join(days.where(F.col("work_date").isNotNull()), "emp_id").select("emp_no", "emp_id", "work_date", F.lit(0).cast("bigint").alias("owed_ms"), F.col("working_ms").alias("worked_ms"))
    months = (
        owed.unionByName(worked)
        .groupBy("emp_no", "emp_id", month_start(F.col("work_date")).cast("date").alias("period_start"))
        .agg(F.sum("owed_ms").alias("owed_ms"), F.sum("worked_ms").alias("worked_ms"))
        .withColumn("balance_ms", F.col("worked_ms") - F.col("owed_ms"))
    )
    so_far = Window.partitionBy("emp_no").orderBy("period_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("carried_ms", F.sum("balance_ms").over(so_far))


def expected_arrival_backtest(days: DataFrame, horizons: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Per month and horizon: how far arrivals were from the median of the days before.

    Only days with another one of the employee within the shortest horizon before them are judged, so
    all horizons face the same days.
    """
    ordered = Window.partitionBy("emp_id").orderBy(F.unix_date("work_date"))
    before = {f"median_{n}": ordered.rangeBetween(-n, -1) for n in sorted(horizons)}
    judged = with_trailing_medians(days, "arrival_tod_ms", before).select(
        month_start(F.col("work_date")).cast("date").alias("period_start"), "arrival_tod_ms", *before
    ).where(F.col(f"median_{min(horizons)}").isNotNull())
    errors = F.array(*[F.struct(F.lit(n).alias("horizon_days"), F.abs(F.col("arrival_tod_ms") - F.col(f"median_{n}")).alias("error_ms")) for n in horizons])
    each = staged(judged.select("period_start", F.inline(errors)), "arrival-errors")
    keys = ["period_start", "horizon_days"]
    means = each.groupBy(*keys).agg(F.count("*").alias("predictions"), F.avg("error_ms").alias("mean_error_ms"))
    return means.join(grouped_median_floor(each, keys, "error_ms", "median_error_ms"), keys)


def payroll_months(sessions: DataFrame) -> DataFrame:
    """Working time to pay per employee and payroll month: emp_id, pay_month, current_ms, late_ms, late_days.

    A session is paid in the month of its work date or of the first file that delivered it, whichever is later, and
    only once, however often it was delivered. ``late_ms`` and ``late_days`` are those of earlier months' sessions.
    """
    once = sessions.groupBy("emp_id", "login_ms", "logout_ms", "work_date").agg(F.min(file_date(F.col("source_file"))).alias("delivered"))
    paid = once.withColumn("pay_month", month_start(F.greatest("delivered", "work_date")))
    days = paid.groupBy("emp_id", "pay_month", "work_date").agg(F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working_ms"))
    current = F.coalesce(month_start(F.col("work_date")) == F.col("pay_month"), F.lit(False))
    total = lambda some: F.coalesce(F.sum(F.when(some, F.col("working_ms"))), F.lit(0))
    return days.groupBy("emp_id", "pay_month").agg(
        total(current).alias("current_ms"), total(~current).alias("late_ms"), F.count(F.when(~current, F.col("work_date"))).alias("late_days")
    )
