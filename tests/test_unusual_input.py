"""Loads over unusual but valid input: extreme instants, and batches that are all good, all bad or empty."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from punchcard.functions.columns import utc_date
from punchcard.jobs import store
from punchcard.operators import trailing
from punchcard.operators.daily import day_rows
from punchcard.sources.lines import scan_lines
from punchcard.sources.tables import BADGE_LINES, SUMMARY_STORE
from tests.helpers import lines, sessions

GOOD = json.dumps({"empId": "emp_1", "loginTime": "1484733600000", "logoutTime": "1484762400000"})
# Made-up instants in microseconds, in nanoseconds and at the end of the 64-bit range.
EXTREME = [1484733600000000, 1484733600000000000, -(2**63)]


@pytest.fixture
def tables(spark, tmp_path):
    def build(texts):
        rows = [("2017-01-18_eventsData.json", i, t) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, BADGE_LINES).write.parquet(f"{tmp_path}/badge_lines.parquet")
        spark.createDataFrame([("emp_2", 1, 2, 3, "2017-01-17")], SUMMARY_STORE).write.parquet(f"{tmp_path}/summary_store.parquet")
        return str(tmp_path)

    return build


@pytest.mark.parametrize(("texts", "rejected", "stored"), [([GOOD], 0, 3), (["broken"], 1, 1), ([], 0, 1)])
def test_good_bad_and_no_lines(spark, tables, texts, rejected, stored):
    folder = tables(texts)
    assert store.reject_lines(spark, folder).count() == rejected
    assert store.load_day(spark, folder).count() == stored
    assert store.filter_period(spark, folder).count() == 0


def test_extreme_instants_do_not_stop_loads(spark, tables):
    texts = [json.dumps({"empId": "emp_1", "loginTime": t, "logoutTime": t}) for t in EXTREME]
    folder = tables([GOOD, *texts])
    assert store.backfill_range(spark, folder).filter("empid = 'emp_1' and period = '2017-01-18'").count() == 1
    assert store.load_day(spark, folder).count() >= 1


def test_extreme_instants_in_reports(spark):
    days = day_rows(sessions(spark, [("emp_1", t, t) for t in [1484733600000, *EXTREME]]))
    assert trailing.trailing_employee_report(days).count() > 0


def test_dates_before_1970(spark):
    found = spark.createDataFrame([(-1,), (0,), (-86_400_000,), (-86_400_001,)], "ms long").select(F.unix_date(utc_date(F.col("ms")))).collect()
    assert [r[0] for r in found] == [-1, 0, -1, -2]


def test_filtering_sessions_parses_each_line_once(spark):
    plan = scan_lines(lines(spark, [("f", 1, GOOD)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") <= 1
