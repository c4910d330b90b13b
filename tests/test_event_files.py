"""Text files of events: as a stream that adds to the store, and with the true numbers of their lines."""

from __future__ import annotations

import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from punchcard.plans.store import store_rows
from punchcard.sources.files import read_event_files
from punchcard.streaming import event_files
from punchcard.streaming.ingest import ingest_stream, ingested_sessions
from punchcard.streaming.sources import event_file_stream, run_available

DAY = 86_400_000


def session(emp: str, day: int, start: int, length: int) -> str:
    login = day * DAY + start
    return json.dumps({"empId": emp, "loginTime": str(login), "logoutTime": str(login + length)})


def made_up_files() -> dict[str, list[str]]:
    """A year of daily files made up for the test. Some lines are hundreds of days late, repeated or broken."""
    draw, files = random.Random(4), {}
    for day in range(0, 360, 40):
        late = [session("e1", draw.randint(0, day), draw.randint(0, DAY - 1), 1000) for _ in range(5)]
        lines = [session(f"e{draw.randint(1, 4)}", day, draw.randint(0, DAY - 1), 500) for _ in range(20)] + late + late[:1]
        lines += ["", "not json", '{"empId": "e1"}', json.dumps({"empId": "e9", "loginTime": str(10**17), "logoutTime": "0"})]
        files[f"{1970 + day // 365}-{1 + day // 31:02d}-{1 + day % 28:02d}_eventsData.json"] = lines
    return files


def deliver(folder, name: str, lines: list[str], old: bool = False) -> None:
    part = folder.parent / name
    part.write_text("\r\n".join(lines))
    if old:
        os.utime(part, (time.time() - 300 * 86_400,) * 2)
    part.rename(folder / name)


def expected_days(files: dict[str, list[str]]) -> dict:
    days = {}
    for line in (x for lines in files.values() for x in lines if "logoutTime" in x and "e9" not in x):
        record = json.loads(line)
        login, logout = int(record["loginTime"]), int(record["logoutTime"])
        worked, arrival = days.get((record["empId"], login // DAY), (0, login))
        days[record["empId"], login // DAY] = worked + logout - login, min(arrival, login)
    return days


def stored_days(spark, store: str) -> dict:
    rows = store_rows(spark, store).where(F.length("period") == 10).withColumn("day", F.unix_date(F.to_date("period")))
    assert rows.where("absenttime != 30600000 - workingtime").isEmpty()
    return {(r.empid, r.day): (r.workingtime, r.arrivaltime) for r in rows.collect()}


def test_stream_adds_late_files_and_survives_a_stop(spark, tmp_path, monkeypatch):
    files, folder, store, work = made_up_files(), tmp_path / "in", f"{tmp_path}/store", f"{tmp_path}/work"
    folder.mkdir()
    names = list(files)
    random.Random(1).shuffle(names)
    stream = lambda: event_files.event_file_summaries(spark, str(folder), store, work)
    for name in names[:4]:
        deliver(folder, name, files[name])
    run_available(stream())
    for i, name in enumerate(names[4:]):
        deliver(folder, name, files[name], old=i % 2 == 0)

    def stops(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:  # once after the batch was added, before Spark recorded it
        patch.setattr(event_files, "remove_own_folder", stops)
        with pytest.raises(Exception, match="stopped by the test"):
            run_available(stream())
    run_available(stream())
    assert stored_days(spark, store) == expected_days(files)
    months = store_rows(spark, store).where(F.length("period") < 10)
    assert months.agg(F.sum("workingtime")).first()[0] == sum(w for w, _ in expected_days(files).values())
    reasons = {r.reason: r["count"] for r in event_files.quarantined(spark, work).groupBy("reason").count().collect()}
    assert reasons == {"malformed": 2 * len(files), "bad_time": len(files), "no_date": len(files)}


def test_other_streams_read_text_files_too(spark, tmp_path):
    files, folder = made_up_files(), tmp_path / "in"
    folder.mkdir()
    for name, lines in files.items():
        deliver(folder, name, lines)
    (folder / "notes.txt").write_text(session("e1", 1, 1, 1))
    ingest_stream(spark, str(folder), f"{tmp_path}/out", f"{tmp_path}/checkpoint", source=event_file_stream)
    assert ingested_sessions(spark, f"{tmp_path}/out").count() == sum("logoutTime" in x for lines in files.values() for x in lines)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_line_numbers_of_files_read_by_many_tasks(spark, tmp_path, end):
    draw = random.Random(7)
    texts = {f"2017-01-{d:02d}_eventsData.json": ["x" * draw.choice((0, 0, 3, 40, 400)) for _ in range(draw.randint(1, 400))] for d in range(1, 6)}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes(end.join([*lines, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997b")
    try:
        lines = read_event_files(spark, str(tmp_path), numbered=True)
        found = {(r.source_file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
