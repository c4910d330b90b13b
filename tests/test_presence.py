"""Headcounts from merged bitmaps equal distinct counts, for any dates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from punchcard.operators import accounts, presence
from punchcard.sources.archive import valid_sessions
from tests.helpers import archive, as_set, sessions

DAY = 86_400_000


def test_any_period(spark):
    draw = random.Random(3)
    visits = {(f"e{draw.randint(0, 300)}", draw.choice((0, 1, 2, 5, 9, 40))) for _ in range(900)}
    rows = sessions(spark, [(e, d * DAY + 5, d * DAY + 9) for e, d in visits for _ in range(2)])
    bitmaps = presence.daily_bitmaps(rows, presence.number_employees(rows))
    date = lambda day: dt.date(1970, 1, 1) + dt.timedelta(day)
    for first, last in ((0, 0), (0, 2), (3, 4), (2, 9), (0, 40)):
        assert presence.headcount_between(bitmaps, date(first), date(last)) == len({e for e, d in visits if first <= d <= last})
    found = {(r.work_date, r.horizon_days): r.headcount for r in presence.trailing_headcount(bitmaps, (1, 7)).collect()}
    assert found == {(date(day), n): len({e for e, d in visits if day - n < d <= day}) for day in range(41) for n in (1, 7)}


def test_more_employees_than_a_bitmap_holds(spark):
    rows = spark.range(100_000).select(F.concat(F.lit("e"), "id").alias("emp_id"), F.expr("date '2017-01-01' + cast(id % 3 as int)").alias("work_date"))
    bitmaps = presence.daily_bitmaps(rows, presence.number_employees(rows))
    assert presence.headcount_between(bitmaps, dt.date(2017, 1, 1), dt.date(2017, 1, 2)) == 66_667


def test_no_sessions(spark):
    rows = sessions(spark, [])
    assert presence.trailing_headcount(presence.daily_bitmaps(rows, presence.number_employees(rows))).count() == 0


def test_late_sessions_are_paid_once_and_later(spark):
    """Delivered in January: one session of its own, one of December twice."""
    session = lambda day, length, file: ("e1", str(day * DAY), str(day * DAY + length), "door", f"{file}_eventsData.json")
    rows = [session(0, 5, "1970-01-01"), session(-1, 7, "1970-01-02"), session(-1, 7, "1970-02-01"), session(-20, 9, "1969-12-20")]
    paid = accounts.payroll_months(valid_sessions(archive(spark, rows)))
    assert as_set(paid) == {("e1", dt.date(1970, 1, 1), 5, 7, 1), ("e1", dt.date(1969, 12, 1), 9, 0, 0)}
