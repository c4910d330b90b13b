"""Summary-store upserts: idempotent, order-independent and safe to restart."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punchcard.plans import loads
from punchcard.plans import store as st
from punchcard.sources.lines import accepted_sessions, classify_lines
from punchcard.sources.tables import read_table


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="store-test-")


def fresh_store(spark, tables, workdir, name="store"):
    path = os.path.join(workdir, name)
    st.import_store(read_table(spark, tables, "summary_store"), path)
    return path


def rows(spark, path):
    return Counter(tuple(r) for r in st.store_rows(spark, path).collect())


def accepted_dates(spark, tables):
    acc = accepted_sessions(classify_lines(read_table(spark, tables, "badge_lines")))
    return sorted(r.work_date for r in acc.select("work_date").distinct().collect())


def test_import_keeps_every_key_once(spark, sf0001, workdir):
    path = fresh_store(spark, sf0001, workdir)
    stored = st.store_rows(spark, path)
    source = read_table(spark, sf0001, "summary_store")
    assert stored.count() == source.select("empid", "period").distinct().count()
    assert {r.grain for r in st.read_store(spark, path).select("grain").distinct().collect()} <= {"day", "month", "other"}


def test_upsert_twice_changes_nothing(spark, sf0001, workdir):
    path = fresh_store(spark, sf0001, workdir)
    lines = read_table(spark, sf0001, "badge_lines")
    new_days = st.day_rows_for_store(accepted_sessions(classify_lines(lines)), 30_600_000)
    st.upsert_days(spark, path, new_days, os.path.join(workdir, "u1"), refresh_months=False)
    once = rows(spark, path)
    st.upsert_days(spark, path, new_days, os.path.join(workdir, "u2"), refresh_months=False)
    assert rows(spark, path) == once
    untouched = read_table(spark, sf0001, "summary_store").where(F.length("period") < 10)
    assert set(tuple(r) for r in untouched.select(*st.STORE_COLUMNS).collect()) <= set(once)


def test_load_day_twice_changes_nothing(spark, sf0001, workdir):
    path = fresh_store(spark, sf0001, workdir)
    lines = read_table(spark, sf0001, "badge_lines")
    day = accepted_dates(spark, sf0001)[-1]
    loads.load_day(spark, lines, path, day, os.path.join(workdir, "d1"))
    once = rows(spark, path)
    loads.load_day(spark, lines, path, day, os.path.join(workdir, "d2"))
    assert rows(spark, path) == once


def test_backfill_equals_daily_loads_in_order(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "badge_lines")
    dates = accepted_dates(spark, sf0001)
    one_pass = fresh_store(spark, sf0001, workdir, "one")
    loads.backfill_range(spark, lines, one_pass, dates[0], dates[-1], os.path.join(workdir, "b"))
    daily = fresh_store(spark, sf0001, workdir, "daily")
    for i, d in enumerate(dates):
        loads.load_day(spark, lines, daily, d, os.path.join(workdir, f"l{i}"))
    assert rows(spark, one_pass) == rows(spark, daily)


def test_interrupted_upsert_is_finished_by_a_rerun(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "badge_lines")
    dates = accepted_dates(spark, sf0001)
    reference = fresh_store(spark, sf0001, workdir, "ref")
    loads.backfill_range(spark, lines, reference, dates[0], dates[-1], os.path.join(workdir, "r"))

    path = fresh_store(spark, sf0001, workdir, "crash")
    staging = os.path.join(workdir, "s")
    lo, hi = F.lit(str(dates[0])).cast("date"), F.lit(str(dates[-1])).cast("date")
    acc = accepted_sessions(classify_lines(lines)).where(F.col("work_date").between(lo, hi))
    new_days = st.day_rows_for_store(acc, 30_600_000)
    st.stage_day_upsert(spark, path, new_days, staging)
    # Simulate a stop in the middle of the partition swap: one touched partition is gone.
    victim = os.path.join(path, "grain=day", f"period={dates[-1]}")
    if os.path.isdir(victim):
        shutil.rmtree(victim)
    st.upsert_days(spark, path, new_days, staging)
    assert rows(spark, path) == rows(spark, reference)


def test_backfill_in_runs_survives_a_stop(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "badge_lines")
    dates = accepted_dates(spark, sf0001)
    reference = fresh_store(spark, sf0001, workdir, "ref")
    loads.backfill_range(spark, lines, reference, dates[0], dates[-1], os.path.join(workdir, "r"))

    path = fresh_store(spark, sf0001, workdir, "runs")
    state = os.path.join(workdir, "state")
    finished = loads.backfill_in_runs(spark, lines, path, dates[0], dates[-1], state, dates_per_run=3)
    assert not finished
    done = {n for n in os.listdir(os.path.join(state, "done")) if not n.startswith(".")}
    assert len(done) == 3
    result = loads.resume_backfill(spark, lines, path, dates[0], dates[-1], state, dates_per_run=5)
    assert Counter(tuple(r) for r in result.collect()) == rows(spark, reference)
    assert loads.backfill_in_runs(spark, lines, path, dates[0], dates[-1], state, dates_per_run=5)


def test_refresh_months_twice_equals_once(spark, sf0001, workdir):
    path = fresh_store(spark, sf0001, workdir)
    st.refresh_all_months(spark, path, os.path.join(workdir, "m1"))
    once = rows(spark, path)
    st.refresh_all_months(spark, path, os.path.join(workdir, "m2"))
    assert rows(spark, path) == once
