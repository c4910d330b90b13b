"""Day and month summaries by the calendar and clock of any time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import day_label, median_floor, month_label, month_start, time_of_day, utc_date
from punchcard.policy import DAY_MS, DEFAULT_POLICY, Policy

#: The calendar repeats every 400 years, and so do the rules for summer time.
_CYCLE_MS = 146_097 * DAY_MS
#: Long before any zone had a standard time.
_EARLY_MS = -_CYCLE_MS


def zone_offset(ms: Column, zone: str | Column) -> Column:
    """How far the zone's clock is ahead of UTC at an instant, in ms.

    Instants beyond Spark's timestamps take the offset of the same moment in another
    400-year cycle. The session's own time zone has no influence.
    """
    near = (
        F.when(ms >= 2 * _CYCLE_MS, F.pmod(ms, F.lit(_CYCLE_MS)) + F.lit(_CYCLE_MS))
        .when(ms < _EARLY_MS, F.lit(_EARLY_MS))
        .otherwise(ms)
    )
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(near), zone)) - near


def local_date(ms: Column, zone: str | Column) -> Column:
    """Calendar date in the zone; null where no date can hold it."""
    return utc_date(F.try_add(ms, zone_offset(ms, zone)))


def local_time_of_day(ms: Column, zone: str | Column) -> Column:
    """What the zone's clock shows, in ms after 00:00."""
    return time_of_day(time_of_day(ms) + zone_offset(ms, zone))


def local_day_rows(sessions: DataFrame, zone: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and local date of the login: working, absent and arrival time."""
    days = sessions.groupBy("emp_id", local_date(F.col("login_ms"), zone).alias("period_start")).agg(
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working_ms"), F.min("login_ms").alias("arrival_ms")
    )
    return days.select(
        "emp_id",
        "period_start",
        "working_ms",
        (F.lit(policy.expected_ms).cast("bigint") - F.col("working_ms")).alias("absent_ms"),
        "arrival_ms",
        local_time_of_day(F.col("arrival_ms"), zone).alias("arrival_tod_ms"),
    )


def day_and_month_rows(days: DataFrame) -> DataFrame:
    """Day rows and the month rows over them: sums, and floored medians of the arrivals.

    Every day row goes once to its own group and once to its month's, in one shuffle.
    """
    starts = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start(F.col("period_start")).cast("date").alias("period_start")),
    )
    measures = ["working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms"]
    rows = days.select("emp_id", *measures, F.inline(starts)).groupBy("emp_id", "grain", "period_start").agg(
        F.sum("working_ms").alias("working_ms"),
        F.sum("absent_ms").alias("absent_ms"),
        median_floor(F.col("arrival_ms")).alias("arrival_ms"),
        median_floor(F.col("arrival_tod_ms")).alias("arrival_tod_ms"),
    )
    start = F.col("period_start")
    label = F.when(F.col("grain") == "day", day_label(start)).otherwise(month_label(start))
    return rows.select("emp_id", "grain", "period_start", label.alias("period"), *measures)
