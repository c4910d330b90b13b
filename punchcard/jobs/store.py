"""Jobs over the incoming lines (badge_lines) and the summary store (summary_store).

Each load job imports the given summary table into a new partitioned store under the
run folder, performs its load there and returns the whole store afterwards. The load-step
jobs at the end only read: they show what a load of the incoming lines would touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.columns import latest_date, month_start
from punchcard.operators import load_steps
from punchcard.operators.daily import day_rows
from punchcard.plans import loads
from punchcard.plans import store as st
from punchcard.plans.ingest import stage_classified
from punchcard.plans.rebuild import rebuild_summary as _rebuild
from punchcard.policy import DEFAULT_POLICY
from punchcard.sources.archive import valid_sessions
from punchcard.sources.lines import accepted_sessions, classify_lines, rejected_lines
from punchcard.sources.tables import read_table
from punchcard.workspace import copies_removed, run_folder, staged


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badge_lines")


def _new_store(spark: SparkSession, tables_dir: str, run: str) -> str:
    path = f"{run}/store"
    st.import_store(read_table(spark, tables_dir, "summary_store"), path)
    return path


def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sessions from the accepted incoming lines."""
    return accepted_sessions(classify_lines(_lines(spark, tables_dir)))


def reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming lines that cannot become sessions, with the first reason, written as a quarantine table."""
    path = f"{run_folder(spark, 'quarantine')}/rejects"
    loads.write_quarantine(rejected_lines(classify_lines(_lines(spark, tables_dir))), path)
    return spark.read.schema("source_file string, line_no int, line string, reason string").parquet(path)


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table with each row's grain and period start decoded from its label."""
    return st.scan_summary(read_table(spark, tables_dir, "summary_store"))


def upsert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert or replace the day rows of all incoming lines in the store; month rows untouched."""
    run = run_folder(spark, "upsert")
    path = _new_store(spark, tables_dir, run)
    accepted = accepted_sessions(stage_classified(spark, _lines(spark, tables_dir), f"{run}/classified"))
    st.upsert_days(spark, path, st.day_rows_for_store(accepted, 30_600_000), f"{run}/staging", refresh_months=False)
    return st.store_rows(spark, path)


def load_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Load one work date of the incoming lines (by default the latest), then refresh its month rows."""
    run = run_folder(spark, "load-day")
    path = _new_store(spark, tables_dir, run)
    return loads.load_day(spark, _lines(spark, tables_dir), path, day, f"{run}/work", quarantine=f"{run}/quarantine")


def backfill_range(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Backfill the work dates of the incoming lines from start to end (by default all) in one pass."""
    run = run_folder(spark, "backfill")
    path = _new_store(spark, tables_dir, run)
    return loads.backfill_range(
        spark, _lines(spark, tables_dir), path, start, end, f"{run}/work", quarantine=f"{run}/quarantine"
    )


def resume_backfill(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Backfill the work dates from start to end (by default all) in bounded, restartable runs."""
    run = run_folder(spark, "resume-backfill")
    path = _new_store(spark, tables_dir, run)
    return loads.resume_backfill(spark, _lines(spark, tables_dir), path, start, end, f"{run}/state")


def refresh_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair every month row from the store's own day rows."""
    run = run_folder(spark, "refresh-months")
    path = _new_store(spark, tables_dir, run)
    st.refresh_all_months(spark, path, f"{run}/staging")
    return st.store_rows(spark, path)


def rebuild_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute day, week and month summaries from the archive into one partitioned table."""
    run = run_folder(spark, "rebuild")
    with copies_removed(spark):
        days = staged(day_rows(valid_sessions(read_table(spark, tables_dir, "badge_sessions"))), "rebuild-days")
        return _rebuild(spark, days, f"{run}/summary")


# The steps of a day load, each on its own, with every accepted incoming line as the
# batch: what the load would look up, join, seed and compute in the store.


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-column day rows of every accepted incoming line."""
    accepted = accepted_sessions(classify_lines(_lines(spark, tables_dir)))
    return st.day_rows_for_store(accepted, DEFAULT_POLICY.expected_ms)


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.scan_summary(read_table(spark, tables_dir, "summary_store"))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming lines that become sessions, unchanged; every other line is dropped."""
    return load_steps.well_formed_lines(classify_lines(_lines(spark, tables_dir)))


def filter_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored day rows."""
    return load_steps.rows_of_grain(_scanned(spark, tables_dir), "day")


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored month rows of the month a load of the latest incoming work date updates."""
    latest = latest_date(accepted_sessions(classify_lines(_lines(spark, tables_dir))))
    return load_steps.rows_of_period(_scanned(spark, tables_dir), "month", month_start(latest).cast("date"))


def lookup_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, of every grain, of the employees with accepted incoming lines."""
    return load_steps.summaries_of_employees(_scanned(spark, tables_dir), _batch(spark, tables_dir))


def join_day_to_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming day row beside its employee's stored month row."""
    return load_steps.day_to_month(_batch(spark, tables_dir), _scanned(spark, tables_dir))


def month_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month rows a load would create because the store has none for that employee and month."""
    return load_steps.month_seeds(_batch(spark, tables_dir), _scanned(spark, tables_dir))


def attach_median_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming day row with its employee's median arrival over the updated day history."""
    return load_steps.with_history_median(_batch(spark, tables_dir), _scanned(spark, tables_dir))


def period_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day and month of the incoming lines: whether the store holds it already."""
    return load_steps.period_presence(_batch(spark, tables_dir), _scanned(spark, tables_dir))


def late_line_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming file: lines on days already stored, and stored and new day rows a load would touch."""
    accepted = accepted_sessions(classify_lines(_lines(spark, tables_dir)))
    return load_steps.file_backlog(accepted, _scanned(spark, tables_dir))
