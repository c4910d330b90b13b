"""Files delivered again replace their earlier version and only the summaries that this changes."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from punchcard.plans import corrections
from punchcard.plans.corrections import file_checksums, read_summaries, replace_event_files
from tests.helpers import archive, as_set

DAY = 86_400_000
FIRST, SECOND = "1970-01-01_eventsData.json", "1970-01-02_eventsData.json"


def row(emp, day, start, length, file):
    return (emp, str(day * DAY + start), str(day * DAY + start + length), None, file)


def day(n, grain="day"):
    return grain, dt.date(1970, 1, 1) + dt.timedelta(n)


#: Made up for the test: the second file holds a late session of the first day, and one that can't be read.
OLD = [row("a", 0, 10, 5, FIRST), row("b", 0, 20, 5, FIRST), row("a", 1, 30, 7, SECOND), row("a", 0, 1, 2, SECOND), ("a", "soon", "1", None, SECOND)]
NEW = [row("a", 1, 30, 7, SECOND), row("c", 1, 40, 1, SECOND)]


def test_corrections(spark, tmp_path):
    out = f"{tmp_path}/out"
    added = replace_event_files(spark, archive(spark, OLD), out, f"{tmp_path}/1")
    assert added.where("old_working_ms is null").count() == added.count() == 5
    assert replace_event_files(spark, archive(spark, OLD[::-1]), out, f"{tmp_path}/2").count() == 0
    changes = replace_event_files(spark, archive(spark, NEW), out, f"{tmp_path}/3")
    assert as_set(changes) == {
        ("a", *day(0), 7, 5, 1, 10),
        ("a", *day(0, "month"), 14, 12, (1 + DAY + 30) // 2, (10 + DAY + 30) // 2),
        ("c", *day(1), None, 1, None, DAY + 40),
        ("c", *day(0, "month"), None, 1, None, DAY + 40),
    }
    gone = replace_event_files(spark, archive(spark, [row("a", 0, 10, 5, FIRST)]), out, f"{tmp_path}/4")
    assert as_set(gone) == {("b", *day(0), 5, None, 20, None), ("b", *day(0, "month"), 5, None, 20, None)}
    assert as_set(read_summaries(spark, out)) == {
        ("a", *day(0), 5, 10), ("a", *day(1), 7, DAY + 30), ("a", *day(0, "month"), 12, (10 + DAY + 30) // 2),
        ("c", *day(1), 1, DAY + 40), ("c", *day(0, "month"), 1, DAY + 40),
    }
    stored = spark.read.schema(corrections.ARCHIVE_SCHEMA).parquet(f"{out}/sessions")
    assert stored.count() == 3


@pytest.mark.parametrize("step", range(5))
def test_a_stopped_update_is_finished(spark, tmp_path, monkeypatch, step):
    out, calls = f"{tmp_path}/out", []
    replace_event_files(spark, archive(spark, OLD), out, f"{tmp_path}/1")

    def stopping(original):
        def call(*args):
            calls.append(1)
            if len(calls) > step:
                raise RuntimeError("stopped by the test")
            return original(*args)
        return call

    with monkeypatch.context() as patch:
        for name in ("merge_by_key", "replace_partitions", "write_marker"):
            patch.setattr(corrections, name, stopping(getattr(corrections, name)))
        with pytest.raises(RuntimeError, match="stopped by the test"):
            replace_event_files(spark, archive(spark, NEW), out, f"{tmp_path}/2")
    assert replace_event_files(spark, archive(spark, NEW), out, f"{tmp_path}/2").count() == 4
    assert read_summaries(spark, out).agg(F.sum("working_ms")).first()[0] == 2 * (5 + 5 + 7 + 1)
    assert replace_event_files(spark, archive(spark, NEW), out, f"{tmp_path}/3").count() == 0


def test_checksums_ignore_order_and_count_repeats(spark):
    sums = lambda rows: as_set(file_checksums(archive(spark, rows)), "rows", "checksum")
    a, b = ("a", None, "1", None, FIRST), ("a", "1", None, None, FIRST)
    assert sums([a, b]) == sums([b, a])
    assert len(sums([a, a]) | sums([b, b]) | sums([a, b]) | sums([a]) | sums([a, a, a])) == 5


def test_sessions_and_summaries_are_written_twice(spark, tmp_path):
    """Once to the copy that readers use during the update, once to the table."""
    changes = replace_event_files(spark, archive(spark, OLD), f"{tmp_path}/out", f"{tmp_path}/1")
    written = [pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet") if "files" not in str(f.relative_to(tmp_path).parent).split("_eventsData")[0]]
    assert sum(written) == 2 * (len(OLD) + changes.count())


def test_the_archive_keeps_texts_as_delivered(spark, tmp_path):
    # Made up for the test: times that are numbers, but not as a number is written, and others that can't be read.
    odd = [("a", time, other, door, FIRST) for time, other, door in
           [("007", "9", None), ("-0", "+5", "A"), (" 5", "5 ", ""), ("1e3", "5.0", "B"), (None, "", "C"), ("9" * 19, "-" + "9" * 18, "D")]]
    replace_event_files(spark, archive(spark, odd), f"{tmp_path}/out", f"{tmp_path}/1")
    stored = spark.read.schema(corrections.ARCHIVE_SCHEMA).parquet(f"{tmp_path}/out/sessions")
    assert as_set(stored) == set(odd)


def test_a_corrected_file_without_valid_sessions_takes_its_days_back(spark, tmp_path):
    out = f"{tmp_path}/out"
    replace_event_files(spark, archive(spark, OLD), out, f"{tmp_path}/1")
    # Made up for the test: the corrected file holds nothing that can be read.
    gone = replace_event_files(spark, archive(spark, [(None, "soon", "1", None, SECOND)]), out, f"{tmp_path}/2")
    assert as_set(gone) == {
        ("a", *day(0), 7, 5, 1, 10), ("a", *day(1), 7, None, DAY + 30, None), ("a", *day(0, "month"), 14, 5, (1 + DAY + 30) // 2, 10),
    }
