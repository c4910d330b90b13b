"""The separate steps of a day load, on a hand-built store and batch."""

from __future__ import annotations

import datetime as dt

import pytest

from punchcard.operators import load_steps
from punchcard.plans.store import scan_summary
from punchcard.sources.lines import classify_lines
from punchcard.sources.tables import read_table
from tests.helpers import as_set, lines

FIVE = "empid string, workingtime bigint, absenttime bigint, arrivaltime bigint, period string"

# A stale January month row for e1, day rows without a month row (e2, e5 with null
# measures), a padded month label (2017-02), a month without days (e3) and a label that
# is neither a day nor a month.
STORE = [
    ("e1", 100, 30599900, 1000, "2017-01-02"),
    ("e1", 200, 30599800, 3000, "2017-01-03"),
    ("e1", 300, 61199700, 2000, "2017-1"),
    ("e2", 50, 30599950, 5000, "2017-01-02"),
    ("e2", 7, 7, 7, "2017-02"),
    ("e3", 10, 10, 10, "2016-12"),
    ("e5", None, None, None, "2017-01-09"),
    ("e1", 1, 1, 1, "junk"),
]

# A reload of a stored day (e1), two new days in a month e2 has no month row for, a day
# in a month stored under a padded label, and a new employee (e4).
BATCH = [
    ("e1", 400, 30599600, 4000, "2017-01-03"),
    ("e2", 60, 30599940, 6000, "2017-01-05"),
    ("e2", 80, 30599920, 9000, "2017-01-06"),
    ("e2", 90, 30599910, 8000, "2017-02-01"),
    ("e4", 5, 30599995, 123, "2017-01-04"),
]


@pytest.fixture()
def scanned(spark):
    return scan_summary(spark.createDataFrame(STORE, FIVE))


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame(BATCH, FIVE)


def test_rows_of_grain_and_period(scanned):
    assert as_set(load_steps.rows_of_grain(scanned, "day"), "empid", "period") == {
        ("e1", "2017-01-02"), ("e1", "2017-01-03"), ("e2", "2017-01-02"), ("e5", "2017-01-09"),
    }
    jan = load_steps.rows_of_period(scanned, "month", dt.date(2017, 1, 1))
    assert as_set(jan, "empid", "period", "workingtime") == {("e1", "2017-1", 300)}
    feb = load_steps.rows_of_period(scanned, "month", "2017-02-01")
    assert as_set(feb, "empid", "period") == {("e2", "2017-02")}
    assert load_steps.rows_of_period(scanned, "month", None).count() == 0


def test_summaries_of_batch_employees(scanned, batch):
    got = as_set(load_steps.summaries_of_employees(scanned, batch), "empid", "period")
    assert got == {("e1", "2017-01-02"), ("e1", "2017-01-03"), ("e1", "2017-1"), ("e2", "2017-01-02"), ("e2", "2017-02")}


def test_day_to_month(scanned, batch):
    got = as_set(load_steps.day_to_month(batch, scanned), "empid", "period", "month_period", "month_workingtime")
    assert got == {
        ("e1", "2017-01-03", "2017-1", 300),
        ("e2", "2017-01-05", None, None),
        ("e2", "2017-01-06", None, None),
        ("e2", "2017-02-01", "2017-02", 7),
        ("e4", "2017-01-04", None, None),
    }


def test_month_seeds(scanned, batch):
    got = as_set(load_steps.month_seeds(batch, scanned))
    assert got == {
        ("e2", 140, 61199860, 7500, "2017-1"),
        ("e4", 5, 30599995, 123, "2017-1"),
    }


def test_history_median_applies_the_batch(scanned, batch):
    got = as_set(load_steps.with_history_median(batch, scanned), "empid", "period", "history_days", "median_arrival")
    assert got == {
        ("e1", "2017-01-03", 2, 2500),
        ("e2", "2017-01-05", 4, 7000),
        ("e2", "2017-01-06", 4, 7000),
        ("e2", "2017-02-01", 4, 7000),
        ("e4", "2017-01-04", 1, 123),
    }


def test_period_presence(scanned, batch):
    got = as_set(load_steps.period_presence(batch, scanned), "grain", "period", "loaded", "stored_rows")
    assert got == {
        ("day", "2017-01-03", True, 1),
        ("day", "2017-01-04", False, 0),
        ("day", "2017-01-05", False, 0),
        ("day", "2017-01-06", False, 0),
        ("day", "2017-02-01", False, 0),
        ("month", "2017-1", True, 1),
        ("month", "2017-2", True, 1),
    }


def test_well_formed_lines_drop_the_rest(spark):
    # Made-up incoming lines: one good, one truncated, one with a text time.
    rows = [
        ("2017-01-05_eventsData.json", 1, '{"empId":"e1","loginTime":"1483606800000","logoutTime":"1483610400000"}'),
        ("2017-01-05_eventsData.json", 2, '{"empId":"e1","loginTime":"14836'),
        ("2017-01-05_eventsData.json", 3, '{"empId":"e2","loginTime":"nine","logoutTime":"1483610400000"}'),
    ]
    kept = load_steps.well_formed_lines(classify_lines(lines(spark, rows)))
    assert as_set(kept, "line_no") == {(1,)}


def test_file_backlog_counts_stored_and_new_days(spark, scanned):
    accepted = spark.createDataFrame(
        [
            ("f1", "e1", dt.date(2017, 1, 3)), ("f1", "e1", dt.date(2017, 1, 3)), ("f1", "e4", dt.date(2017, 1, 4)),
            ("f2", "e2", dt.date(2017, 1, 2)), ("f2", "e5", dt.date(2017, 1, 9)), ("f2", "e1", dt.date(2017, 1, 3)),
        ],
        "source_file string, emp_id string, work_date date",
    )
    got = as_set(load_steps.file_backlog(accepted, scanned))
    assert got == {("f1", 3, 2, 1, 1), ("f2", 3, 3, 3, 0)}


def test_jobs_take_dates(spark, sf0001):
    from punchcard.jobs import reports, store

    assert reports.business_days(spark, sf0001, "2017-01-01", "2017-01-31").count() == 22
    assert reports.calendar_days(spark, sf0001, "2017-01-31", "2017-01-01").count() == 0
    assert reports.trailing_avg_working(spark, sf0001, "1999-12-31").count() == 0
    unchanged = store.load_day(spark, sf0001, "1999-12-31").exceptAll(
        read_table(spark, sf0001, "summary_store").select("empid", "workingtime", "absenttime", "arrivaltime", "period")
    )
    assert unchanged.count() == 0


def test_period_filter_reaches_the_scan(spark, sf0001):
    from punchcard.jobs import store

    plan = store.filter_period(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(period, [" in plan
