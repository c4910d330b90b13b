"""JSON-lines exports and appends are write-once per work date."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from punchcard.sources.files import append_missing_days, read_session_files, write_session_files
from tests.helpers import archive, as_set, sessions

DAY = 1483228800000  # 2017-01-01 00:00 UTC


def test_round_trip_and_write_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    rows = [("emp_1", DAY + 1000, DAY + 5000), ("emp_1", DAY + 1000, DAY + 5000), ("emp_2", DAY + 86_400_000, DAY + 86_500_000)]
    df = sessions(spark, rows)
    assert write_session_files(spark, df, target) == []
    back = read_session_files(spark, target)
    assert sorted(tuple(r) for r in back.select("emp_id", "login_time", "logout_time").collect()) == sorted(
        (e, str(a), str(b)) for e, a, b in rows
    )
    later = sessions(spark, [("emp_3", DAY + 2000, DAY + 3000), ("emp_4", DAY + 2 * 86_400_000, DAY + 2 * 86_400_000 + 10)])
    skipped = write_session_files(spark, later, target)
    assert skipped == ["2017-01-01", "2017-01-02"]
    after = read_session_files(spark, target)
    assert after.count() == 4
    assert after.where(F.col("emp_id") == "emp_3").count() == 0


def test_append_missing_days(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="append-"), "archive")
    stored = archive(spark, [("emp_1", "1", "2", None, "2017-01-01_eventsData.json")])
    incoming = sessions(spark, [("emp_9", DAY + 10, DAY + 20), ("emp_9", DAY + 86_400_000, DAY + 86_400_100)])
    first = append_missing_days(spark, incoming, stored, target)
    assert as_set(first, "emp_id", "login_ms") == {("emp_9", DAY + 86_400_000)}
    second = append_missing_days(spark, incoming, stored, target)
    assert second.count() == 0
