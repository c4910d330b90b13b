"""Hand-checked sessions of two employees across a year boundary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punchcard.operators import daily, rollup, trailing
from tests.helpers import sessions

# Nine sessions: several per day, unordered input, an overlap counted twice, a
# median that must be floored, and a new year with an unpadded month label.
GOLDEN = [
    ("emp_31801", 1483003800000, 1483007400000),
    ("emp_31801", 1483011000000, 1483032600000),
    ("emp_31802", 1483002000000, 1483034400000),
    ("emp_31801", 1483092000001, 1483120800000),
    ("emp_31802", 1483102800000, 1483117200000),
    ("emp_31802", 1483088400000, 1483099200000),
    ("emp_31801", 1483347600000, 1483378200000),
    ("emp_31801", 1483441200000, 1483455600000),
    ("emp_31801", 1483452000000, 1483459200000),
]

DAYS = {
    ("emp_31801", "2016-12-29", 25200000, 5400000, 1483003800000, 34200000),
    ("emp_31801", "2016-12-30", 28799999, 1800001, 1483092000001, 36000001),
    ("emp_31801", "2017-01-02", 30600000, 0, 1483347600000, 32400000),
    ("emp_31801", "2017-01-03", 21600000, 9000000, 1483441200000, 39600000),
    ("emp_31802", "2016-12-29", 32400000, -1800000, 1483002000000, 32400000),
    ("emp_31802", "2016-12-30", 25200000, 5400000, 1483088400000, 32400000),
}

WEEKS = {
    ("emp_31801", "2016-W52", 53999999, 7200001, 1483047900000, 35100000),
    ("emp_31801", "2017-W01", 52200000, 9000000, 1483394400000, 36000000),
    ("emp_31802", "2016-W52", 57600000, 3600000, 1483045200000, 32400000),
}

MONTHS = {
    ("emp_31801", "2016-12", 53999999, 7200001, 1483047900000, 35100000),
    ("emp_31801", "2017-1", 52200000, 9000000, 1483394400000, 36000000),
    ("emp_31802", "2016-12", 57600000, 3600000, 1483045200000, 32400000),
}


@pytest.fixture(scope="module")
def days(spark):
    return daily.day_rows(sessions(spark, GOLDEN)).cache()


def _rows(df):
    return {tuple(r) for r in df.select("emp_id", "period", "working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms").collect()}


def test_day_rows(days):
    assert _rows(days) == DAYS


def test_week_rows(days):
    assert _rows(rollup.weekly_summary(days)) == WEEKS


def test_month_rows(days):
    assert _rows(rollup.monthly_summary(days)) == MONTHS


def test_whole_history_median_is_an_instant(days):
    got = {r.emp_id: r.median_arrival_ms for r in rollup.median_arrival(days).collect()}
    assert got["emp_31801"] == 1483219800000


def test_seven_day_averages(days):
    rows = trailing.trailing_employee_report(days, "2017-01-03").where(F.col("horizon_days") == 7).collect()
    got = {r.emp_id: (r.days_present, r.avg_working_ms, r.avg_absent_ms) for r in rows}
    assert got["emp_31801"] == (4, pytest.approx(26549999.75), pytest.approx(4050000.25))
    assert got["emp_31802"] == (2, pytest.approx(28800000.0), pytest.approx(1800000.0))
    arrival = {r.emp_id: r.expected_arrival_tod_ms for r in rows}
    assert arrival == {"emp_31801": None, "emp_31802": None}
    org = trailing.org_trailing(days, "2017-01-03").where(F.col("horizon_days") == 7).first()
    assert org.dates_present == 4
    assert org.avg_working_per_date == pytest.approx(40949999.75)
    assert org.avg_absent_per_date == pytest.approx(4950000.25)


def test_thirty_day_expected_arrival(days):
    rows = trailing.expected_arrival(days, "2017-01-03").where(F.col("horizon_days") == 30).collect()
    assert {r.emp_id: r.expected_arrival_tod_ms for r in rows} == {"emp_31801": 35100000, "emp_31802": 32400000}


@pytest.mark.parametrize(
    "as_of, expected",
    [("2017-01-04", 28800000.0), ("2017-01-05", 25200000.0), ("2017-01-06", None)],
)
def test_window_edge(days, as_of, expected):
    rows = trailing.trailing_avg_working(days, as_of).where(
        (F.col("horizon_days") == 7) & (F.col("emp_id") == "emp_31802")
    ).collect()
    if expected is None:
        assert rows == []
    else:
        assert rows[0].avg_working_ms == pytest.approx(expected)


def test_rolling_matches_as_of(days):
    rolling = trailing.rolling_trailing_averages(days).where(
        (F.col("work_date") == dt.date(2017, 1, 3)) & (F.col("horizon_days") == 7)
    ).collect()
    assert len(rolling) == 1
    assert rolling[0].avg_working_ms == pytest.approx(26549999.75)
    assert rolling[0].median_arrival_tod_ms == 35100000
