"""Reports by office site: who is in at a moment, averages by each office's own clock, and coming headcounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import day_start_ms, is_business_day, latest_date, median_floor, time_of_day, utc_date
from punchcard.operators.local_time import local_date, local_time_of_day
from punchcard.operators.org import normalized_dept
from punchcard.operators.trailing import EMPLOYEE_HORIZONS, trailing_employee_report
from punchcard.policy import DAY_MS, DEFAULT_POLICY, HOUR_MS, Policy
from punchcard.workspace import staged

#: Days before the moment of a board that tell when an employee usually arrives.
USUAL_DAYS = 30
#: Dates a headcount forecast covers, and the weeks before them that it learns from.
FORECAST_DAYS, FORECAST_WEEKS = 14, 8


def employee_sites(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """The office site of every rostered employee (emp_id, site); null where the department is unknown."""
    codes = departments.select(normalized_dept(F.col("dept_code")).alias("dept_code"), "site")
    rostered = staff.select("emp_id", normalized_dept(F.col("dept_code")).alias("dept_code"))
    return rostered.join(codes, "dept_code", "left").groupBy("emp_id").agg(F.max("site").alias("site"))


def attendance_board(sessions: DataFrame, staff: DataFrame, at_ms: int | None = None) -> DataFrame:
    """Who is where at a moment: emp_id, status, since_ms, usual_arrival_tod_ms.

    ``on_site`` since the earliest login still open, or ``left`` after a login of the same UTC date. On weekdays
    the other employees on the roster are ``expected``, ``overdue`` once their usual arrival has passed, or ``unknown``
    without one. The usual arrival is the median of the 30 days before. The default moment is 10:00 on the latest work
    date. Only sessions of those days, or still open, are shuffled.
    """
    at = day_start_ms(latest_date(sessions)) + F.lit(10 * HOUR_MS) if at_ms is None else F.lit(at_ms).cast("bigint")
    today, is_open = utc_date(at), F.col("logout_ms") > at
    recent = F.col("work_date") >= F.date_sub(today, USUAL_DAYS)
    days = sessions.where((F.col("login_ms") <= at) & (is_open | recent)).groupBy("emp_id", "work_date").agg(
        F.min("login_ms").alias("arrival_ms"), F.min(F.when(is_open, F.col("login_ms"))).alias("open_ms"), F.max("logout_ms").alias("left_ms"))
    people = days.groupBy("emp_id").agg(
        F.min("open_ms").alias("open_ms"),
        F.max(F.when(F.col("work_date") == today, F.col("left_ms"))).alias("left_ms"),
        median_floor(F.when(recent & (F.col("work_date") < today), time_of_day(F.col("arrival_ms")))).alias("usual_arrival_tod_ms"))
    employed = (F.col("hired_on") <= today) & (F.col("left_on").isNull() | (F.col("left_on") >= today))
    due = staff.where(is_business_day(today) & employed).select("emp_id", F.lit(True).alias("due")).distinct()
    usual = F.col("usual_arrival_tod_ms")
    status = F.when(F.col("open_ms").isNotNull(), "on_site").when(F.col("left_ms").isNotNull(), "left").when(
        F.col("due"), F.when(usual.isNull(), "unknown").when(usual <= time_of_day(at), "overdue").otherwise("expected"))
    board = people.join(due, "emp_id", "full").withColumn("status", status).where(F.col("status").isNotNull())
    return board.select("emp_id", "status", F.coalesce("open_ms", "left_ms").alias("since_ms"), "usual_arrival_tod_ms")


def office_time_report(
    sessions: DataFrame, staff: DataFrame, departments: DataFrame, zones: Mapping[str, str], as_of=None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The trailing report by the calendar and clock of each employee's office.

    ``zones`` names the time zone of a site; other employees count by UTC. Returns emp_id, horizon_days, zone,
    days_present, avg_working_ms, avg_absent_ms and expected_arrival_tod_ms (for 30 days and more). Without an
    as-of date, only the sessions that can fall into the widest horizon are joined and grouped.
    """
    known = F.create_map(*[F.lit(x) for pair in zones.items() for x in pair]) if zones else F.lit(None).cast("map<string,string>")
    elsewhere = employee_sites(staff, departments).select("emp_id", known[F.col("site")].alias("zone")).where(F.col("zone").isNotNull())
    latest = latest_date(sessions) if as_of is None else F.lit(str(as_of)).cast("date")
    # Clocks differ by a little more than a day at most, so two days on either side are enough.
    dated = F.datediff(latest, F.col("work_date")).between(-2, max(EMPLOYEE_HORIZONS) + 2)
    placed = sessions.where(dated).join(elsewhere, "emp_id", "left").withColumn("zone", F.coalesce("zone", F.lit("UTC")))
    zone = F.col("zone")
    days = placed.groupBy("emp_id", "zone", local_date(F.col("login_ms"), zone).alias("work_date")).agg(
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working_ms"), F.min("login_ms").alias("arrival_ms"))
    rows = staged(days.select(
        "emp_id", "zone", "work_date", "working_ms", (F.lit(policy.expected_ms).cast("bigint") - F.col("working_ms")).alias("absent_ms"),
        local_time_of_day(F.col("arrival_ms"), zone).alias("arrival_tod_ms")), "office-days")
    report = trailing_employee_report(rows, as_of).join(elsewhere, "emp_id", "left")
    return report.select(
        "emp_id", "horizon_days", F.coalesce("zone", F.lit("UTC")).alias("zone"), "days_present", "avg_working_ms", "avg_absent_ms", "expected_arrival_tod_ms")


def site_headcounts(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct employees with a login per site and date: site, work_date, present."""
    visits = sessions.select("emp_id", "work_date").distinct().join(sites, "emp_id")
    return visits.groupBy("site", "work_date").agg(F.count("*").alias("present"))


def forecast_headcount(sessions: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees expected at each site on the 14 dates after the latest work date: site, work_date, forecast.

    The share of a site's employees who came on the same weekday of the last 8 weeks, times those the roster has
    employed on the date. Thus joiners and leavers count from their first and last day. A site that had no one
    employed in those weeks keeps its average headcount.
    """
    latest, sites = latest_date(sessions), employee_sites(staff, departments)
    first = F.date_sub(latest, 7 * FORECAST_WEEKS - 1)
    last = F.date_add(latest, FORECAST_DAYS)
    # Employees are counted by site and time of employment before any date is written out. Every site has a row for
    # every date, also where nobody is employed.
    start = F.when(F.col("hired_on").isNotNull(), F.least(F.greatest("hired_on", first), F.date_add(last, 1)))
    end = F.greatest(F.least("left_on", last), F.date_sub(first, 1))
    tenures = staff.select("emp_id", start.alias("start"), end.alias("end")).join(sites, "emp_id").groupBy("site", "start", "end").agg(F.count("*").alias("people"))
    employed = lambda d: F.when(d.between(F.col("start"), F.col("end")), F.col("people")).otherwise(0)
    each = F.transform(F.sequence(first, last), lambda d: F.struct(d.alias("work_date"), employed(d).alias("employed")))
    roster = tenures.select("site", F.inline(each)).groupBy("site", "work_date").agg(F.sum("employed").alias("employed"))
    came = site_headcounts(sessions.where(F.col("work_date") >= first), sites).select(F.col("site").alias("at"), F.col("work_date").alias("on"), "present")
    counted = roster.join(came, F.col("site").eqNullSafe(F.col("at")) & (F.col("work_date") == F.col("on")), "left").drop("at", "on")
    past = F.col("work_date") <= latest
    coming = F.collect_list(F.when(~past, F.struct("work_date", "employed")))  # two dates of each weekday
    learnt = counted.groupBy("site", F.weekday("work_date")).agg(
        F.sum(F.when(past, F.coalesce("present", F.lit(0)))).alias("present"), F.sum(F.when(past, F.col("employed"))).alias("held"), coming.alias("coming"))
    expected = F.when(F.col("held") > 0, F.col("employed") * F.col("present") / F.col("held")).otherwise(F.col("present") / F.lit(FORECAST_WEEKS))
    return learnt.select("site", "present", "held", F.inline("coming")).select("site", "work_date", expected.alias("forecast"))


def judge_forecast(forecast: DataFrame, arrived: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """A forecast beside the headcounts of the sessions that came in since: site, work_date, forecast, present."""
    actual = site_headcounts(arrived, employee_sites(staff, departments)).select(F.col("site").alias("at"), F.col("work_date").alias("on"), "present")
    same = F.col("site").eqNullSafe(F.col("at")) & (F.col("work_date") == F.col("on"))
    return forecast.join(actual, same, "left").select("site", "work_date", "forecast", F.coalesce("present", F.lit(0)).alias("present"))
