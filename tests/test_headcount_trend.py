"""Monthly headcount trend and roster activity spans on hand-built day rows."""

from __future__ import annotations

import datetime as dt

from punchcard.operators import org, roster
from tests.helpers import as_set

D = dt.date


def _days(spark, rows):
    return spark.createDataFrame(rows, "emp_id string, work_date date")


def test_trend_compares_with_the_previous_calendar_month(spark):
    # March is missing: April has no previous count; a repeated day counts one employee.
    days = _days(spark, [
        ("a", D(2017, 1, 3)), ("a", D(2017, 1, 4)), ("b", D(2017, 1, 4)),
        ("a", D(2017, 2, 1)),
        ("a", D(2017, 4, 3)), ("b", D(2017, 4, 3)), ("c", D(2017, 4, 5)),
    ])
    got = as_set(org.monthly_headcount_trend(days), "period", "employees", "previous_employees", "change")
    assert got == {("2017-1", 2, None, None), ("2017-2", 1, 2, -1), ("2017-4", 3, None, None)}


def test_activity_span_against_employment_dates(spark):
    staff = spark.createDataFrame(
        [("a", D(2016, 12, 1), None), ("b", D(2017, 1, 5), D(2017, 1, 31)), ("c", D(2010, 1, 1), None)],
        "emp_id string, hired_on date, left_on date",
    )
    # "b" badges before the hire date and after leaving; "c" never badges; "x" is not rostered.
    days = _days(spark, [
        ("a", D(2017, 1, 3)), ("a", D(2017, 1, 9)),
        ("b", D(2017, 1, 4)), ("b", D(2017, 1, 10)), ("b", D(2017, 2, 1)),
        ("x", D(2017, 1, 3)),
    ])
    got = as_set(roster.roster_activity_span(days, staff),
                 "emp_id", "first_work_date", "last_work_date", "days_present", "days_outside_employment")
    assert got == {
        ("a", D(2017, 1, 3), D(2017, 1, 9), 2, 0),
        ("b", D(2017, 1, 4), D(2017, 2, 1), 3, 2),
        ("c", None, None, 0, 0),
    }


def test_absence_alert_is_strictly_above_the_threshold(spark):
    from punchcard.operators import trailing

    # Absence 1 h exactly (no alert), 1 h + 1 ms (alert), and a day outside the 30-day horizon.
    days = spark.createDataFrame(
        [
            ("a", D(2017, 1, 31), 27_000_000, 3_600_000, 32_400_000),
            ("b", D(2017, 1, 31), 26_999_999, 3_600_001, 36_000_000),
            ("b", D(2016, 12, 1), 0, 30_600_000, 36_000_000),
        ],
        "emp_id string, work_date date, working_ms bigint, absent_ms bigint, arrival_tod_ms bigint",
    )
    got = as_set(trailing.absence_alerts(days, as_of="2017-01-31"), "emp_id", "days_present", "avg_absent_ms")
    assert got == {("b", 1, 3_600_001.0)}
