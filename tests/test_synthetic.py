"""Seeded synthetic roster, attendance and sessions."""

from __future__ import annotations

from pyspark.sql import functions as F

from punchcard.sources.synthetic import max_sessions, synthetic_attendance, synthetic_roster, synthetic_sessions
from tests.helpers import as_set



def bounds():
    return F.lit("2016-10-14").cast("date"), F.lit("2016-10-17").cast("date")


def test_roster_ids_and_range(spark):
    start, end = bounds()
    roster = synthetic_roster(spark, 3, start, end)
    assert roster.count() == 12
    assert {r.emp_id for r in roster.collect()} == {"emp_31801", "emp_31802", "emp_31803"}
    assert synthetic_roster(spark, 0, start, end).count() == 0
    assert synthetic_roster(spark, 3, end, start).count() == 0


def test_attendance_bounds(spark):
    start, end = bounds()
    n = 25
    present = synthetic_attendance(synthetic_roster(spark, n, start, end), n, seed=7)
    per_day = {r.work_date: r.k for r in present.groupBy("work_date").agg(F.count("*").alias("k")).collect()}
    assert len(per_day) == 4
    assert all(n % 10 <= k <= n for k in per_day.values())
    first_k = present.groupBy("work_date").agg(F.max("emp_no").alias("m"), F.count("*").alias("k")).collect()
    assert all(r.m == r.k for r in first_k)
    small = synthetic_attendance(synthetic_roster(spark, 5, start, end), 5, seed=7)
    assert small.count() == 20


def test_sessions_follow_the_rule(spark):
    start, end = bounds()
    present = synthetic_roster(spark, 40, start, end)
    rows = synthetic_sessions(present, seed=11).collect()
    day_ms = 86_400_000
    chains = {}
    for r in rows:
        chains.setdefault((r.emp_id, r.work_date), []).append(r)
    assert len(chains) == 160
    for chain in chains.values():
        chain.sort(key=lambda r: r.session_no)
        assert [r.session_no for r in chain] == list(range(1, len(chain) + 1))
        assert 1 <= len(chain) <= max_sessions() == 4
        base = chain[0].login_ms - chain[0].login_ms % day_ms
        lo, hi, close = base + 9 * 3_600_000, base + 11 * 3_600_000, base + 18 * 3_600_000
        for r in chain:
            assert lo <= r.login_ms <= hi <= r.logout_ms <= close
            lo, hi = r.logout_ms, r.logout_ms + 7_200_000
        assert hi + 1000 >= close


def test_same_seed_same_rows_under_any_partitioning(spark):
    start, end = bounds()
    a = synthetic_sessions(synthetic_roster(spark, 30, start, end).repartition(7), seed=3)
    b = synthetic_sessions(synthetic_roster(spark, 30, start, end).coalesce(1), seed=3)
    c = synthetic_sessions(synthetic_roster(spark, 30, start, end), seed=4)
    assert as_set(a) == as_set(b)
    assert as_set(a) != as_set(c)
