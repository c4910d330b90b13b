"""Reports over the archived sessions (badge_sessions) and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions import calendar as cal
from punchcard.functions.columns import day_label, month_label, month_start
from punchcard.operators import accounts, compliance, daily, intervals, local_time, offices, org, presence, quality, rollup, roster, trailing
from punchcard.plans.store import scan_summary
from punchcard.sources.archive import session_durations as _durations
from punchcard.sources.archive import valid_sessions
from punchcard.sources.lines import scan_lines
from punchcard.sources.tables import read_table
from punchcard.workspace import staged

#: Time zones of the sites outside UTC.
OFFICE_ZONES = {"Harbour Office": "Asia/Kolkata", "Riverside": "America/New_York"}


def sessions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sessions(read_table(spark, tables_dir, "badge_sessions"))


def days_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.day_rows(sessions_of(spark, tables_dir))


def staged_days_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day rows written once, for reports whose plan reads them in several branches."""
    return staged(days_of(spark, tables_dir), "day-rows")


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid archived session with typed instants, work date and signed duration."""
    return _durations(read_table(spark, tables_dir, "badge_sessions"))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and work date: working time, absence against the 8.5-hour day, first arrival."""
    return daily.daily_summary(sessions_of(spark, tables_dir))


def local_time_summary(spark: SparkSession, tables_dir: str, zone: str = "Australia/Sydney") -> DataFrame:
    """Day and month summaries by the calendar and clock of an IANA time zone."""
    return local_time.day_and_month_rows(local_time.local_day_rows(sessions_of(spark, tables_dir), zone))


def daily_working_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and work date: the sum of session durations."""
    return days_of(spark, tables_dir).select("emp_id", "work_date", "working_ms")


def daily_absent_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and work date: contracted time minus working time (negative on overtime)."""
    return days_of(spark, tables_dir).select("emp_id", "work_date", "absent_ms")


def daily_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and work date: the first login, as an instant and as a time of day."""
    return days_of(spark, tables_dir).select("emp_id", "work_date", "arrival_ms", "arrival_tod_ms")


def assign_work_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid session's login with its UTC work date and day label."""
    return sessions_of(spark, tables_dir).select(
        "emp_id", "login_ms", "work_date", day_label(F.col("work_date")).alias("period")
    )


def assign_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day row's month: first day of the month and the unpadded yyyy-M label."""
    return days_of(spark, tables_dir).select(
        "emp_id",
        "work_date",
        month_start(F.col("work_date")).alias("month_start"),
        month_label(F.col("work_date")).alias("month"),
    )


def daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees present per work date."""
    return daily.daily_headcount(sessions_of(spark, tables_dir))


def approx_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of employees present per work date."""
    return daily.approx_daily_headcount(sessions_of(spark, tables_dir))


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and ISO week: sums and median arrival over the days present."""
    return rollup.weekly_summary(days_of(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and calendar month: sums and median arrival over the days present."""
    return rollup.monthly_summary(days_of(spark, tables_dir))


def median_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's whole-history median arrival, as instant and time of day."""
    return rollup.median_arrival(days_of(spark, tables_dir))


def arrival_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's days in ascending arrival order, with position and count."""
    return rollup.arrival_history(days_of(spark, tables_dir))


def summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and month summaries in the legacy five-column store format."""
    return rollup.summary_export(staged_days_of(spark, tables_dir))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly working time beside the preceding ISO week's, with the change."""
    return rollup.week_over_week_change(days_of(spark, tables_dir))


def trailing_avg_working(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Average daily working time over the last 7, 30, 60 and 90 days."""
    return trailing.trailing_avg_working(days_of(spark, tables_dir), as_of)


def trailing_avg_absent(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Average daily absent time over the last 7, 30, 60 and 90 days."""
    return trailing.trailing_avg_absent(days_of(spark, tables_dir), as_of)


def expected_arrival(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Median arrival time of day over the last 30, 60 and 90 days."""
    return trailing.expected_arrival(days_of(spark, tables_dir), as_of)


def trailing_employee_report(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per employee and horizon: averages and expected arrival as of the latest date."""
    return trailing.trailing_employee_report(days_of(spark, tables_dir), as_of)


def trailing_avg_fixed_divisor(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Trailing totals divided by calendar days and by business days of each horizon."""
    return trailing.trailing_fixed_divisor(days_of(spark, tables_dir), as_of)


def org_avg_working(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """All employees' working time per attended date and per employee-day, 7 and 30 days."""
    return trailing.org_avg_working(days_of(spark, tables_dir), as_of)


def org_avg_absent(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """All employees' absent time per attended date and per employee-day, 7 and 30 days."""
    return trailing.org_avg_absent(days_of(spark, tables_dir), as_of)


def org_trailing_report(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Organisation-wide as-of report for the last 7 and 30 days."""
    return trailing.org_trailing(days_of(spark, tables_dir), as_of)


def rolling_trailing_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing averages and median arrival ending at every attended day."""
    return trailing.rolling_trailing_averages(days_of(spark, tables_dir))


def top_working_employees(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The ten employees with the most working time over the last 30 days."""
    return trailing.top_working_employees(days_of(spark, tables_dir), as_of)


def shift_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day row: early or late arrival and departure after closing time."""
    return compliance.shift_compliance(days_of(spark, tables_dir))


def punctuality_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: early arrivals, late arrivals and late departures."""
    return compliance.punctuality_monthly(days_of(spark, tables_dir))


def overtime_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: days beyond the contracted day and total overtime."""
    return compliance.overtime_days(days_of(spark, tables_dir))


def weekend_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and month: weekend days worked and their working time."""
    return compliance.weekend_work(days_of(spark, tables_dir))


def arrival_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of arrival times of day in 15-minute buckets per month."""
    return compliance.arrival_distribution(days_of(spark, tables_dir))


def org_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work date, organisation-wide totals, averages and median arrival."""
    return org.org_daily_summary(staged_days_of(spark, tables_dir))


def org_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, organisation-wide totals, averages and median arrival."""
    return org.org_monthly_summary(staged_days_of(spark, tables_dir))


def dept_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and month: employees, day rows, working time and median arrival."""
    return org.dept_monthly_summary(
        staged_days_of(spark, tables_dir), read_table(spark, tables_dir, "staff"), read_table(spark, tables_dir, "departments")
    )


def monthly_headcount_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees present per month beside the previous month's count."""
    return org.monthly_headcount_trend(days_of(spark, tables_dir))


def roster_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rostered employee's first and last work date beside hire and leave dates."""
    return roster.roster_activity_span(days_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def dept_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and ISO week: employees present, day rows, working time, median arrival."""
    return org.dept_weekly_summary(
        staged_days_of(spark, tables_dir), read_table(spark, tables_dir, "staff"), read_table(spark, tables_dir, "departments")
    )


def dept_absence_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and month: average absence per employee-day beside the previous month's."""
    return org.dept_absence_trend(
        days_of(spark, tables_dir), read_table(spark, tables_dir, "staff"), read_table(spark, tables_dir, "departments")
    )


def absence_alerts(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Employees averaging more than an hour of absence a day over the last 30 days."""
    return trailing.absence_alerts(days_of(spark, tables_dir), as_of)


def approx_arrival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival time-of-day quantiles per month."""
    return org.approx_arrival_quantiles(days_of(spark, tables_dir))


def dept_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and date: staff rostered and staff present."""
    return roster.dept_daily_headcount(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def attendance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff member: share of employed business days with a valid session."""
    return roster.attendance_rate(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def no_show_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff business days within employment without a valid session."""
    return roster.no_show_days(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def attendance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive business days with attendance."""
    return roster.attendance_streaks(days_of(spark, tables_dir))


def unknown_badge_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge ids that match no staff member, with the id they probably mean."""
    return roster.unknown_badge_ids(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def session_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day: overlapping session pairs and most sessions open at once."""
    return intervals.session_overlaps(sessions_of(spark, tables_dir))


def presence_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day: time covered by sessions without double counting, and breaks."""
    return intervals.presence_time(sessions_of(spark, tables_dir))


def session_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per archived file."""
    return quality.session_quality_by_file(read_table(spark, tables_dir, "badge_sessions"))


def late_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per number of days between work date and delivering file."""
    return quality.late_arrival_lag(sessions_of(spark, tables_dir))


def reconcile_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored day rows that differ from day rows recomputed from the archive."""
    return quality.reconcile_day_rows(days_of(spark, tables_dir), read_table(spark, tables_dir, "summary_store"))


def store_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(employee, month) pairs with stored day rows but no month row, or the reverse."""
    return quality.store_coverage(scan_summary(read_table(spark, tables_dir, "summary_store")))


def stale_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored month rows whose sums disagree with the store's own day rows."""
    return quality.stale_month_rows(read_table(spark, tables_dir, "summary_store"))


def calendar_days(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Every date from the first to the last work date of the archive."""
    return cal.calendar_for(spark, sessions_of(spark, tables_dir), start, end)


def calendar_columns(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """The archive's calendar with weekday, business-day flag, shift boundaries and labels."""
    return cal.calendar_columns(cal.calendar_for(spark, sessions_of(spark, tables_dir), start, end))


def business_days(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """The Monday-to-Friday dates of the archive's calendar."""
    return cal.business_days(cal.calendar_for(spark, sessions_of(spark, tables_dir), start, end))


def site_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office site and date: employees present, and the most at one moment."""
    return intervals.site_occupancy(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"), read_table(spark, tables_dir, "departments"))


def time_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rostered employee and month: time owed against time worked, with the balance carried forward."""
    return accounts.time_account(staged_days_of(spark, tables_dir), read_table(spark, tables_dir, "staff"))


def expected_arrival_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: how well the median arrival of the last 30, 60 or 90 days predicts the next arrival."""
    return accounts.expected_arrival_backtest(days_of(spark, tables_dir))


def legacy_month_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy store after loading every archived file in order and reloading the last week,
    beside the stored summary rows."""
    from punchcard.operators import legacy

    # The per-file rows feed the load series and every branch of the replay; written once,
    # the archive is read a single time.
    per_file = staged(legacy.file_day_rows(sessions_of(spark, tables_dir)), "legacy-file-days")
    replayed = legacy.replay_file_days(per_file, legacy.load_series(per_file, reload_last=7))
    return legacy.compare_with_store(replayed, read_table(spark, tables_dir, "summary_store"))


def trailing_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees present in the 7, 30, 60 and 90 days up to each date."""
    days = staged(sessions_of(spark, tables_dir).select("emp_id", "work_date").distinct(), "days-present")
    return presence.trailing_headcount(staged(presence.daily_bitmaps(days, presence.number_employees(days)), "bitmaps"))


def payroll_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working time to pay per employee and payroll month, late deliveries apart."""
    return accounts.payroll_months(sessions_of(spark, tables_dir))


def trailing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's trailing averages as of every Sunday of the archive, from running totals stored once."""
    totals = staged(trailing.running_totals(days_of(spark, tables_dir)), "running-totals")
    sundays = totals.select("work_date").distinct().agg(F.min("work_date"), F.max("work_date")).select(
        F.explode(F.sequence("min(work_date)", "max(work_date)")).alias("day")).where("weekday(day) = 6")
    return trailing.averages_as_of(totals, [r.day for r in sundays.collect()])


def attendance_board(spark: SparkSession, tables_dir: str, at_ms: int | None = None) -> DataFrame:
    """Who is on site, has left, is expected or overdue at a moment; by default 10:00 on the latest work date."""
    return offices.attendance_board(sessions_of(spark, tables_dir), read_table(spark, tables_dir, "staff"), at_ms)


def office_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing averages and expected arrival by the calendar and clock of each employee's own office."""
    roster = [read_table(spark, tables_dir, name) for name in ("staff", "departments")]
    return offices.office_time_report(sessions_of(spark, tables_dir), *roster, OFFICE_ZONES)


def site_headcount_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees expected at each site on the 14 dates after the archive, beside those in the incoming lines."""
    roster = [read_table(spark, tables_dir, name) for name in ("staff", "departments")]
    forecast = offices.forecast_headcount(sessions_of(spark, tables_dir), *roster)
    return offices.judge_forecast(forecast, scan_lines(read_table(spark, tables_dir, "badge_lines")), *roster)
