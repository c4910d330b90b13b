"""Cleaning, erasing and merging the archive, event files, local time, and interrupted table updates.

All badge records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from punchcard.operators import local_time, roster_ids
from punchcard.plans import merge, partitions
from punchcard.plans import store as st
from punchcard.plans.loads import summarize_event_files
from punchcard.sources.lines import classify_lines
from punchcard.sources.tables import STAFF, SUMMARY_STORE
from tests.helpers import archive, as_set, lines, sessions

HOUR = 3_600_000
MONDAY = 1_484_524_800_000  # 2017-01-16 00:00 UTC
NBSP = " "


@pytest.fixture()
def run():
    return tempfile.mkdtemp(prefix="archive-test-")


def staff(spark, *rows):
    return spark.createDataFrame([(no, emp, "N", None, dt.date(2010, 1, 1), left) for no, emp, left in rows], STAFF)


def line(emp, login, logout):
    return f'{{"empId":"{emp}","loginTime":{login},"logoutTime":"{logout}"}}'


def test_clean_sessions_and_reasons(spark):
    rows = [
        (None, "x", "2", "d", "f1"),
        ("emp_1", "1.5", "2", "d", "f1"),
        ("emp_1", "99999999999999999999", "2", "d", "f1"),
        ("emp_9", "1", "2", "d", "f1"),
        ("emp_1", "5", "4", "d", "f1"),
        (f" EMP_1{NBSP}", "1", "2", "d", "f2"),
        ("emp_1", "1", "2", None, "f1"),
        ("Emp_2", "1", "1", "d", "f1"),
        ("EMP_2", "1", "1", "d", "f1"),
    ]
    checked = roster_ids.check_sessions(archive(spark, rows), staff(spark, (1, "emp_1", None), (2, "emp_2", None), (3, "Emp_2", None)))
    reasons = [r.reason for r in checked.where("reason is not null").collect()]
    assert sorted(reasons) == ["bad_time", "bad_time", "no_employee", "reversed", "unknown_employee"]
    clean = roster_ids.clean_sessions(checked)
    # Emp_2 exists as written; EMP_2 goes to the least id that is read alike, also Emp_2.
    assert as_set(clean, "emp_id", "login_ms", "copies", "first_file") == {("emp_1", 1, 2, "f1"), ("Emp_2", 1, 2, "f1")}
    assert clean.agg(F.sum("copies")).first()[0] + len(reasons) == len(rows)


def test_erase_keeps_shared_ids_and_null_ids(spark):
    long_ago, recent = dt.date(2016, 1, 1), dt.date(2017, 1, 1)
    people = staff(spark, (1, "a", long_ago), (2, "b", recent), (3, "C", long_ago), (4, "c ", None), (5, "d", long_ago))
    rows = [("A ", "x", "y", None, "f"), ("a", "1", "2", None, "f"), ("b", "1", "2", None, "f"), ("c", "1", "2", None, "f"),
            (None, "1", "2", None, "f"), (None, "1", "2", None, "f")]
    records = archive(spark, rows)
    summaries = spark.createDataFrame([("a", 1, 1, 1, "2016-1")], SUMMARY_STORE)
    due = roster_ids.due_staff(people, F.lit("2017-01-31").cast("date"), 90)
    counts = as_set(roster_ids.erasure_counts(due, records, summaries), "emp_no", "sessions_erased", "summaries_erased")
    assert counts == {(1, 2, 1), (3, 0, 0), (5, 0, 0)}
    left = roster_ids.without_staff(records, "emp_id", due)
    assert sorted(str(r.emp_id) for r in left.collect()) == ["None", "None", "b", "c"]
    again = roster_ids.erasure_counts(due, left, roster_ids.without_staff(summaries, "empid", due))
    assert again.agg(F.sum("sessions_erased") + F.sum("summaries_erased")).first()[0] == 0


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney", "America/St_Johns", "Asia/Kathmandu"])
def test_local_clock_agrees_with_the_zone_database(spark, zone):
    # Around changes of summer time, before standard time, and far in the future.
    instants = [MONDAY, 1_475_337_599_999, 1_475_337_600_000, 1_459_612_800_000, -3_000_000_000_000, -1, 16_725_225_600_000]
    df = sessions(spark, [("e", ms, ms + 1) for ms in instants])
    got = as_set(df.select("login_ms", local_time.local_date(F.col("login_ms"), zone), local_time.local_time_of_day(F.col("login_ms"), zone)))
    want = set()
    for ms in instants:
        shown = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)).astimezone(ZoneInfo(zone))
        clock = shown.replace(tzinfo=None) - dt.datetime.combine(shown.date(), dt.time())
        want.add((ms, shown.date(), clock // dt.timedelta(milliseconds=1)))
    assert got == want


def test_local_summary_of_extreme_instants_and_no_sessions(spark):
    top, low = 2**63 - 1, -(2**63)
    df = sessions(spark, [("far", top, top), ("past", low, low), ("micros", MONDAY * 1000, MONDAY * 1000 + 5)])
    rows = local_time.day_and_month_rows(local_time.local_day_rows(df, "Australia/Sydney"))
    assert rows.groupBy("grain").agg(F.sum("working_ms").alias("w")).where("w = 5").count() == 2
    assert local_time.day_and_month_rows(local_time.local_day_rows(df.limit(0), "UTC")).count() == 0


def test_merge_adds_late_sessions_once(spark, run):
    old = archive(spark, [("e", str(MONDAY + 9 * HOUR), str(MONDAY + 12 * HOUR), None, "old"), ("x", "1", "2", None, "old")])
    incoming = lines(spark, [
        ("new", 1, line("e", MONDAY + 8 * HOUR, MONDAY + 9 * HOUR)),
        ("new", 2, "not json"),
        ("old", 1, line("e", MONDAY, MONDAY + HOUR)),
    ])
    first = merge.merge_incoming_files(spark, incoming, old, f"{run}/out", f"{run}/m1")
    written = as_set(first)
    changed = as_set(first, "emp_id", "grain", "period_start", "working_ms", "arrival_ms", "days_present")
    day, month = dt.date(2017, 1, 16), dt.date(2017, 1, 1)
    assert changed == {("e", g, d, 4 * HOUR, MONDAY + 8 * HOUR, 1) for g, d in [("day", day), ("week", day), ("month", month)]}
    # The same merge repeated, as after a stop, and the same files delivered again.
    merge.merge_incoming_files(spark, incoming, old, f"{run}/out", f"{run}/m1")
    assert merge.merge_incoming_files(spark, incoming, old, f"{run}/out", f"{run}/m2").count() == 0
    assert as_set(merge.read_summaries(spark, f"{run}/out"), *first.columns) == written
    assert spark.read.parquet(f"{run}/out/sessions").count() == 1
    assert [r.reason for r in spark.read.parquet(f"{run}/m1/quarantine").collect()] == ["malformed"]


def test_event_files_of_a_range(spark, run):
    folder = f"{run}/files"
    os.mkdir(folder)
    start = {"2017-01-16": MONDAY, "2017-01-17": MONDAY + 24 * HOUR, "2017-01-19": MONDAY + 72 * HOUR}
    for day, ms in start.items():
        with open(f"{folder}/{day}_eventsData.json", "w", newline="") as f:
            f.write(line("e", ms, ms + HOUR) + "\r\n" + line("e", ms, ms + HOUR) + "\rbroken\n")
    for name in ("notes.txt", "2017-01-17_eventsData.json.bak", "2017-02-30_eventsData.json"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(line("other", MONDAY, MONDAY + 1))
    rows = summarize_event_files(spark, folder, f"{run}/store", f"{run}/w", f"{run}/q", "2017-01-17", "2017-01-31")
    assert as_set(rows, "empid", "workingtime", "period") == {
        ("e", 2 * HOUR, "2017-01-17"), ("e", 2 * HOUR, "2017-01-19"), ("e", 4 * HOUR, "2017-1")}
    rejected = spark.read.parquet(f"{run}/q")
    assert as_set(rejected, "source_file", "line", "reason") == {
        (f"{d}_eventsData.json", "broken", "malformed") for d in ("2017-01-17", "2017-01-19")}
    nothing = summarize_event_files(spark, folder, f"{run}/none", f"{run}/w2", f"{run}/q2", "2018-01-01")
    assert nothing.count() == 0


def test_readers_and_later_upserts_see_an_interrupted_update(spark, run):
    """A stop after a partition's old folder was deleted: readers still see every row."""
    store = f"{run}/store"
    st.import_store(spark.createDataFrame([("a", 1, 1, 1, "2017-01-16"), ("b", 1, 1, 1, "2017-01-17")], SUMMARY_STORE), store)
    st.upsert_days(spark, store, spark.createDataFrame([("c", 2, 2, 2, "2017-01-16")], SUMMARY_STORE), f"{run}/u1")
    whole = as_set(st.store_rows(spark, store))
    os.rename(f"{store}/grain=day/period=2017-01-16", f"{run}/removed")
    partitions.write_note(spark, f"{store}/_PENDING", f"{run}/u1/partitions")
    assert as_set(st.store_rows(spark, store)) == whole
    st.upsert_days(spark, store, spark.createDataFrame([("d", 3, 3, 3, "2017-01-16")], SUMMARY_STORE), f"{run}/u2", refresh_months=False)
    assert as_set(st.store_rows(spark, store)) == whole | {("d", 3, 3, 3, "2017-01-16")}


def test_objects_that_repeat_a_key(spark):
    texts = {
        '{"empId":"a","door":1,"door":2,"loginTime":1,"logoutTime":"2"}': None,
        '{"empId":"a","x":{"k":1,"k":2},"loginTime":1,"logoutTime":2}': None,
        '{"empId":"a","door":1,"door":2,"loginTime":1': "malformed",
        '{"door":1,"door":2} {}': "malformed",
        '{"door":1,"door":2}': "missing_emp",
        '{"empId":"a","door":1,"door":2,"loginTime":1.5,"logoutTime":2}': "bad_time",
        '[{"door":1,"door":2}]': "not_object",
    }
    got = classify_lines(lines(spark, [("f", i, t) for i, t in enumerate(texts)]))
    assert {r.line: r.reason for r in got.collect()} == texts
