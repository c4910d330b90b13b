"""Streams over landed line files: restarts and replayed micro-batches change nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punchcard.operators.daily import daily_headcount
from punchcard.plans import loads
from punchcard.plans import store as st
from punchcard.sources.lines import accepted_sessions, classify_lines
from punchcard.streaming import daily as sdaily
from punchcard.streaming import ingest as singest
from punchcard.streaming import store as sstore
from tests.helpers import lines

DAY = 1484697600000  # 2017-01-18 00:00 UTC

# Made up for the test: three incoming files; the last carries a late line for the first day.
FILES = {
    "2017-01-18_eventsData.json": [
        '{"empId":"emp_1","loginTime":"%d","logoutTime":"%d"}' % (DAY + 32_400_000, DAY + 40_000_000),
        '{"empId":"emp_2","loginTime":%d,"logoutTime":%d}' % (DAY + 33_000_000, DAY + 60_000_000),
        "not json",
    ],
    "2017-01-19_eventsData.json": [
        '{"empId":"emp_1","loginTime":"%d","logoutTime":"%d"}' % (DAY + 86_400_000 + 36_000_000, DAY + 86_400_000 + 50_000_000),
        '{"empId":"emp_1","loginTime":"%d","logoutTime":"%d"}' % (DAY + 86_400_000 + 36_000_000, DAY + 86_400_000 + 50_000_000),
        '{"loginTime":"1","logoutTime":"2"}',
    ],
    "2017-01-20_eventsData.json": [
        '{"empId":"emp_3","loginTime":"%d","logoutTime":"%d"}' % (DAY + 2 * 86_400_000 + 30_000_000, DAY + 2 * 86_400_000 + 70_000_000),
        '{"empId":"emp_1","loginTime":"%d","logoutTime":"%d"}' % (DAY + 50_000_000, DAY + 55_000_000),
    ],
}


def land(spark, landing, names):
    for name in names:
        rows = [(name, i + 1, text) for i, text in enumerate(FILES[name])]
        lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def all_lines(spark):
    return lines(spark, [(n, i + 1, t) for n, ts in FILES.items() for i, t in enumerate(ts)])


def forget_last_batch(checkpoint):
    """Drop the newest commit entry, so the next start replays that micro-batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


@pytest.fixture()
def run():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_ingest_restart_and_replay(spark, run):
    names = sorted(FILES)
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    land(spark, landing, names[:2])
    singest.ingest_stream(spark, landing, out, ckpt)
    land(spark, landing, names[2:])
    singest.ingest_stream(spark, landing, out, ckpt)
    forget_last_batch(ckpt)
    singest.ingest_stream(spark, landing, out, ckpt)
    got = Counter(tuple(r) for r in singest.ingested_sessions(spark, out).collect())
    want = Counter(tuple(r) for r in accepted_sessions(classify_lines(all_lines(spark))).collect())
    assert got == want
    rejected = {(r.source_file, r.line_no, r.reason) for r in singest.quarantined_lines(spark, out).collect()}
    assert rejected == {("2017-01-18_eventsData.json", 3, "malformed"), ("2017-01-19_eventsData.json", 3, "missing_emp")}


def test_day_rows_and_headcount_with_late_line(spark, run):
    names = sorted(FILES)
    landing = f"{run}/landing"
    land(spark, landing, names[:2])
    sdaily.stream_day_rows(spark, landing, f"{run}/days", f"{run}/ck1")
    sdaily.stream_headcount(spark, landing, f"{run}/hc", f"{run}/ck2")
    land(spark, landing, names[2:])
    sdaily.stream_day_rows(spark, landing, f"{run}/days", f"{run}/ck1")
    forget_last_batch(f"{run}/ck1")
    sdaily.stream_day_rows(spark, landing, f"{run}/days", f"{run}/ck1")
    sdaily.stream_headcount(spark, landing, f"{run}/hc", f"{run}/ck2")
    days = {(r.emp_id, str(r.work_date)): (r.working_ms, r.arrival_ms) for r in sdaily.read_day_table(spark, f"{run}/days").collect()}
    assert days[("emp_1", "2017-01-18")] == (7_600_000 + 5_000_000, DAY + 32_400_000)
    assert days[("emp_1", "2017-01-19")] == (28_000_000, DAY + 86_400_000 + 36_000_000)
    accepted = accepted_sessions(classify_lines(all_lines(spark)))
    want = {(str(r.work_date), r.headcount) for r in daily_headcount(accepted).collect()}
    got = {(str(r.work_date), r.headcount) for r in sdaily.read_headcount_table(spark, f"{run}/hc").collect()}
    assert got == want


def test_store_stream_equals_backfill(spark, run):
    names = sorted(FILES)
    empty = spark.createDataFrame([], st.STORE_SCHEMA).select(*st.STORE_COLUMNS)
    seed = spark.createDataFrame([("emp_1", 5, 6, 7, "2017-01-05"), ("emp_9", 1, 2, 3, "2017-1")], "empid string, workingtime bigint, absenttime bigint, arrivaltime bigint, period string")
    st.import_store(empty.unionByName(seed), f"{run}/store")
    st.import_store(empty.unionByName(seed), f"{run}/ref")
    landing = f"{run}/landing"
    land(spark, landing, names[:1])
    sstore.stream_upsert_store(spark, landing, f"{run}/store", f"{run}/work", f"{run}/ckpt")
    land(spark, landing, names[1:])
    sstore.stream_upsert_store(spark, landing, f"{run}/store", f"{run}/work", f"{run}/ckpt")
    forget_last_batch(f"{run}/ckpt")
    sstore.stream_upsert_store(spark, landing, f"{run}/store", f"{run}/work", f"{run}/ckpt")
    loads.backfill_range(spark, all_lines(spark), f"{run}/ref", "2017-01-18", "2017-01-20", f"{run}/staging")
    got = Counter(tuple(r) for r in st.store_rows(spark, f"{run}/store").collect())
    want = Counter(tuple(r) for r in st.store_rows(spark, f"{run}/ref").collect())
    assert got == want
    months = {r.empid: r.workingtime for r in st.store_rows(spark, f"{run}/store").where(F.col("period") == "2017-1").collect()}
    assert months["emp_1"] == 5 + 12_600_000 + 28_000_000


def test_batch_size_does_not_change_results(spark, run):
    """One file per micro-batch and all files in one micro-batch give the same tables."""
    landing = f"{run}/landing"
    land(spark, landing, sorted(FILES))
    tables = {}
    for name, budget in {"small": 1, "large": 1 << 30}.items():
        sdaily.stream_day_rows(spark, landing, f"{run}/days-{name}", f"{run}/ck-{name}", batch_bytes=budget)
        commits = [n for n in os.listdir(f"{run}/ck-{name}/commits") if n.isdigit()]
        tables[name] = (len(commits), Counter(tuple(r) for r in sdaily.read_day_table(spark, f"{run}/days-{name}").collect()))
    assert tables["small"][0] == len(FILES)
    assert tables["large"][0] == 1
    assert tables["small"][1] == tables["large"][1]


def test_day_rows_survive_a_stop_between_partitions(spark, run):
    landing, table, checkpoint = f"{run}/landing", f"{run}/days", f"{run}/checkpoint"
    land(spark, landing, list(FILES)[:2])
    sdaily.stream_day_rows(spark, landing, table, checkpoint)
    land(spark, landing, list(FILES)[2:])
    sdaily.stream_day_rows(spark, landing, table, checkpoint)
    before = sorted(map(tuple, sdaily.read_day_table(spark, table).collect()))
    # As if the last merge had stopped after it removed a date: emp_2 of that date wasn't in the last batch.
    forget_last_batch(checkpoint)
    os.rename(f"{table}/work_date=2017-01-18", f"{run}/removed")
    sdaily.stream_day_rows(spark, landing, table, checkpoint)
    assert sorted(map(tuple, sdaily.read_day_table(spark, table).collect())) == before


def test_tables_without_accepted_lines(spark, run):
    lines(spark, [("2017-01-18_eventsData.json", 1, "not json")]).write.parquet(f"{run}/landing")
    sdaily.stream_day_rows(spark, f"{run}/landing", f"{run}/days", f"{run}/c1")
    sdaily.stream_headcount(spark, f"{run}/landing", f"{run}/headcount", f"{run}/c2")
    assert sdaily.read_day_table(spark, f"{run}/days").count() == 0
    assert sdaily.read_headcount_table(spark, f"{run}/headcount").count() == 0
