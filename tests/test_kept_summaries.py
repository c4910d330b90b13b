"""What is stored so that reports needn't read the history again: arrival summaries, running totals, bucketed rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from punchcard.operators import load_steps, trailing
from punchcard.plans import arrivals, buckets
from punchcard.plans.store import import_store, scan_summary
from tests.test_plans import plan_text


def test_medians_follow_loads(spark, tmp_path):
    """Later loads replace days; an employee whose days all go keeps nobody else's bucket from being written."""
    draw, days = random.Random(2), {}
    rows = lambda some: spark.createDataFrame([(e, t) for (e, _), t in some.items()], "emp_id string, arrival_tod_ms bigint")
    for load in range(4):
        new = {(f"e{draw.randint(0, 9)}", draw.randint(0, 20)): draw.choice((None, 5, 6, 9, draw.randint(0, 99))) for _ in range(60)}
        old = {k: days[k] for k in new if k in days}
        for _ in range(2):  # a repeat changes nothing
            arrivals.update_arrivals(spark, f"{tmp_path}/kept", rows(old), rows(new), f"{tmp_path}/load-{load}")
        days |= new
    expected = {}
    for (emp, _), value in days.items():
        if value is not None:
            expected.setdefault(emp, []).append(value)
    found = {r.emp_id: (r.days_present, r.median_arrival_tod_ms) for r in arrivals.read_medians(spark, f"{tmp_path}/kept").collect()}
    assert found == {e: (len(v), int(statistics.median(v) // 1)) for e, v in expected.items()}


def test_averages_of_many_dates_read_the_totals_once(spark):
    draw, start = random.Random(8), dt.date(2017, 1, 1)
    days = {(f"e{draw.randint(0, 4)}", start + dt.timedelta(draw.randint(0, 50))): draw.randint(0, 99) for _ in range(90)}
    table = spark.createDataFrame([(e, d, w, 100 - w) for (e, d), w in days.items()], "emp_id string, work_date date, working_ms bigint, absent_ms bigint")
    asked = [start + dt.timedelta(n) for n in (-3, 0, 7, 30, 50, 55, 99)]
    report = trailing.averages_as_of(trailing.running_totals(table), asked, (1, 7, 60))
    assert plan_text(report).count("Window [count") == 1
    expected = {}
    for as_of in asked:
        for emp in {e for e, _ in days}:
            for n in (1, 7, 60):
                inside = [w for (e, d), w in days.items() if e == emp and as_of - dt.timedelta(n) < d <= as_of]
                if inside:
                    expected[as_of, emp, n] = len(inside), round(statistics.mean(inside), 6), round(100 - statistics.mean(inside), 6)
    assert {(r.as_of, r.emp_id, r.horizon_days): (r.days_present, round(r.avg_working_ms, 6), round(r.avg_absent_ms, 6)) for r in report.collect()} == expected
    assert trailing.averages_as_of(trailing.running_totals(table), []).count() == 0


def test_joins_leave_bucketed_rows_where_they_are(spark, tmp_path):
    days = [(f"e{i % 50}", 1, 2, 3, f"2017-01-{1 + i % 28:02d}") for i in range(300)]
    import_store(spark.createDataFrame(days, "empid string, workingtime bigint, absenttime bigint, arrivaltime bigint, period string"), f"{tmp_path}/store")
    written = buckets.write_bucketed(spark, f"{tmp_path}/store", "kept_rows", f"{tmp_path}/bucketed", 16)
    batch = spark.createDataFrame([("e1",), ("e7",), ("other",)], "empid string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in (written, buckets.open_bucketed(spark, "reopened_rows", f"{tmp_path}/bucketed", 16)):
            found = load_steps.summaries_of_employees(scan_summary(table), batch)
            text = plan_text(found)
            assert 0 < text.index("Bucketed: true") < text.index("Exchange")  # the table is read first; only the batch moves
            assert found.count() == len({d for d in days if d[0] in ("e1", "e7")})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP TABLE kept_rows")
        spark.sql("DROP TABLE IF EXISTS reopened_rows")
    assert spark.read.parquet(f"{tmp_path}/bucketed").agg(F.count("*")).first()[0] == len(set(days))
