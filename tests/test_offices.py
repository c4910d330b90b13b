"""Boards, reports by office time and headcount forecasts on small rosters."""

from __future__ import annotations

import datetime as dt

from punchcard.jobs import reports
from punchcard.operators import offices
from punchcard.policy import HOUR_MS
from punchcard.sources.tables import DEPARTMENTS, STAFF
from tests.helpers import as_set, sessions

MONDAY = dt.date(2017, 1, 16)


def at(day: dt.date, hour: float) -> int:
    return (day - dt.date(1970, 1, 1)).days * 24 * HOUR_MS + int(hour * HOUR_MS)


def roster(spark, rows):
    """Staff from (emp_id, dept_code, hired_on, left_on)."""
    return spark.createDataFrame([(i, e, "", d, h, x) for i, (e, d, h, x) in enumerate(rows)], STAFF)


def test_board_statuses(spark):
    early, friday = dt.date(2010, 1, 1), dt.date(2017, 1, 13)
    staff = roster(spark, [(e, None, early, None) for e in ("in", "gone", "late", "due", "new")] + [("former", None, early, friday)])
    visits = [("in", at(MONDAY, 9), at(MONDAY, 17)), ("gone", at(MONDAY, 8), at(MONDAY, 10)), ("guest", at(friday, 9), at(MONDAY, 11))]
    visits += [("late", at(friday, 9), at(friday, 17)), ("due", at(friday, 10.5), at(friday, 17)), ("due", at(MONDAY, 10.5), at(MONDAY, 17))]
    usual = {"late": 9, "due": 10.5, "guest": 9}
    board = offices.attendance_board(sessions(spark, visits), staff)
    want = {("in", "on_site", at(MONDAY, 9)), ("gone", "left", at(MONDAY, 10)), ("guest", "on_site", at(friday, 9)), ("late", "overdue", None), ("due", "expected", None), ("new", "unknown", None)}
    assert as_set(board) == {(*row, int(usual[row[0]] * HOUR_MS) if row[0] in usual else None) for row in want}
    sunday = offices.attendance_board(sessions(spark, visits), staff, at(dt.date(2017, 1, 15), 12))
    assert as_set(sunday, "emp_id", "status") == {("guest", "on_site")}
    assert offices.attendance_board(sessions(spark, []), staff).count() == 0


def test_each_office_has_its_own_midnight(spark):
    """22:00 UTC is the next day in Kolkata, and still the afternoon in New York."""
    staff = roster(spark, [("east", " a", MONDAY, None), ("west", "B", MONDAY, None)])
    departments = spark.createDataFrame([("A", "", "East"), ("B", "", "West")], DEPARTMENTS)
    visits = sessions(spark, [(e, at(MONDAY, 22), at(MONDAY, 23)) for e in ("east", "west", "nobody")])
    report = offices.office_time_report(visits, staff, departments, {"East": "Asia/Kolkata", "West": "America/New_York"}).where("horizon_days = 30")
    assert as_set(report, "emp_id", "zone", "days_present", "avg_working_ms", "expected_arrival_tod_ms") == {
        ("east", "Asia/Kolkata", 1, 1.0 * HOUR_MS, int(3.5 * HOUR_MS)), ("west", "America/New_York", 1, 1.0 * HOUR_MS, 17 * HOUR_MS), ("nobody", "UTC", 1, 1.0 * HOUR_MS, 22 * HOUR_MS)}
    assert offices.office_time_report(visits, staff, departments, {}).where("zone <> 'UTC'").count() == 0


def test_forecast_follows_the_roster(spark):
    """Half of the staff comes on Mondays; a joiner and a leaver change the number from their dates on."""
    old, next_week = dt.date(2010, 1, 1), MONDAY + dt.timedelta(7)
    people = [("a", "A", old, None), ("b", "A", old, None), ("c", "A", old, None), ("d", "A", old, next_week), ("e", "A", next_week, None), ("x", None, old, None)]
    departments = spark.createDataFrame([("A", "", "East")], DEPARTMENTS)
    mondays = [MONDAY - dt.timedelta(7 * k) for k in range(8)]
    visits = sessions(spark, [(e, at(day, 9), at(day, 17)) for day in mondays for e in ("a", "b")])
    rows = {(r.site, r.work_date): r.forecast for r in offices.forecast_headcount(visits, roster(spark, people), departments).collect()}
    assert set(rows) == {(s, MONDAY + dt.timedelta(k)) for s in ("East", None) for k in range(1, 15)}
    assert {k: v for k, v in rows.items() if v} == {("East", next_week): 2.5, ("East", next_week + dt.timedelta(7)): 2.0}


def rows_written_out(plan) -> int:
    """Rows that leave the plan's generators, such as one row for each date."""
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName().startswith("Generate") else 0
    return own + sum(rows_written_out(plan.children().apply(i)) for i in range(plan.children().size()))


def test_forecast_writes_out_dates_by_site_not_by_employee(spark):
    people = [(f"e{i}", "A", dt.date(2010, 1, 1), None) for i in range(300)]
    departments = spark.createDataFrame([("A", "", "East")], DEPARTMENTS)
    visits = sessions(spark, [("e1", at(MONDAY, 9), at(MONDAY, 17))])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        forecast = offices.forecast_headcount(visits, roster(spark, people), departments)
        assert len(forecast.collect()) == 14
        assert 70 <= rows_written_out(forecast._jdf.queryExecution().executedPlan()) < 300
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_forecast_beats_repeating_last_week(spark, sf001):
    rows = reports.site_headcount_forecast(spark, sf001).collect()
    past = reports.sessions_of(spark, sf001)
    sites = offices.employee_sites(reports.read_table(spark, sf001, "staff"), reports.read_table(spark, sf001, "departments"))
    seen = {(r.site, r.work_date): r.present for r in offices.site_headcounts(past, sites).collect()}
    latest = max(day for _, day in seen)
    last_week = lambda day: day - dt.timedelta(7 * -(-(day - latest).days // 7))
    error = lambda guess: sum(abs(guess(r) - r.present) for r in rows)
    assert len(rows) == 14 * len({r.site for r in rows}) and min(r.forecast for r in rows) >= 0
    assert error(lambda r: r.forecast) < error(lambda r: seen.get((r.site, last_week(r.work_date)), 0))
