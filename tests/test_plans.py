"""Physical plans: JVM-only expressions, pushed filters, pruned columns and partitions."""

from __future__ import annotations

import os
import tempfile

import pytest

from punchcard.jobs import reports
from punchcard.plans import store as st
from punchcard.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_summary", "monthly_summary", "rolling_trailing_averages", "session_overlaps",
                                  "org_daily_summary", "dept_daily_headcount", "session_quality_by_file"])
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_archive_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(reports.daily_summary(spark, sf0001))
    assert "PushedFilters: [IsNotNull(emp_id)]" in text
    assert "ReadSchema: struct<emp_id:string,login_time:string,logout_time:string>" in text


def test_day_rows_aggregate_partially_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.daily_summary(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("HashAggregate") >= 2
    assert "partial_sum" in text and "partial_min" in text


@pytest.fixture
def fixed_plans(spark):
    """Plans that are fixed before the query runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name, most", [("presence_time", 1), ("session_overlaps", 1), ("site_occupancy", 2)])
def test_sweeps_shuffle_sessions_once(spark, sf0001, fixed_plans, name, most):
    """Once by employee and day; occupancy also brings the days of a site together."""
    assert plan_text(getattr(reports, name)(spark, sf0001)).count("Exchange hashpartitioning") == most


def test_file_quality_deals_rows_out_before_grouping(spark, sf0001, fixed_plans):
    """Below the last shuffle there is only the scan, so no task groups a whole part of the archive."""
    below = plan_text(reports.session_quality_by_file(spark, sf0001)).rsplit("Exchange hashpartitioning", 1)[1]
    assert "FileScan" in below and "HashAggregate" not in below


def test_store_lookups_prune_partitions(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-"), "store")
    st.import_store(read_table(spark, sf0001, "summary_store"), path)
    from pyspark.sql import functions as F

    lookup = st.read_store(spark, path).where((F.col("grain") == "day") & F.col("period").isin(["2017-01-05"]))
    text = plan_text(lookup)
    assert "PartitionFilters: [isnotnull(grain" in text and "2017-01-05" in text
    assert lookup._jdf.queryExecution().executedPlan().collectLeaves().head().toString().count("PartitionFilters") == 1


def table_scans(df, table: str) -> int:
    """Number of Parquet scans of ``table`` in the executed plan."""
    import re

    df.write.format("noop").mode("overwrite").save()
    return len(re.findall(rf"Location: InMemoryFileIndex[^\n]*?/{table}\.parquet", plan_text(df)))


@pytest.mark.parametrize("name, table, most", [
    ("session_overlaps", "badge_sessions", 2),
    ("presence_time", "badge_sessions", 2),
    ("legacy_month_replay", "badge_sessions", 0),
    ("org_monthly_summary", "badge_sessions", 0),
    ("dept_weekly_summary", "badge_sessions", 0),
    ("summary_export", "badge_sessions", 0),
    ("store_coverage", "summary_store", 1),
])
def test_large_tables_are_read_few_times(spark, sf0001, name, table, most):
    """Reports that need day rows in several branches read the written copy, not the archive."""
    assert table_scans(getattr(reports, name)(spark, sf0001), table) <= most


@pytest.mark.parametrize("name", ["attach_median_arrival", "period_exists", "join_day_to_month", "month_seed"])
def test_load_steps_parse_the_lines_once(spark, sf0001, name):
    from punchcard.jobs import store

    assert table_scans(getattr(store, name)(spark, sf0001), "badge_lines") == 1
