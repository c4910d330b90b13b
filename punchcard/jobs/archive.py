"""Jobs that clean, extend or cut down the session archive. Their input tables stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.columns import date_literal, latest_date
from punchcard.operators import roster_ids
from punchcard.plans import merge
from punchcard.plans.loads import write_quarantine
from punchcard.sources.archive import valid_sessions
from punchcard.sources.tables import read_table
from punchcard.workspace import run_folder, staged


def clean_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived session once, under its roster id; unusable rows go to a quarantine table."""
    out = run_folder(spark, "clean-sessions")
    archive, staff = read_table(spark, tables_dir, "badge_sessions"), read_table(spark, tables_dir, "staff")
    checked = roster_ids.check_sessions(archive, staff)
    write_quarantine(checked.where("reason is not null").select(*archive.columns, "reason"), f"{out}/quarantine")
    clean = roster_ids.clean_sessions(checked)
    clean.write.parquet(f"{out}/sessions")
    return spark.read.schema(clean.schema).parquet(f"{out}/sessions")


def erase_former_employees(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, keep_days: int = 90
) -> DataFrame:
    """Write archive and store without people who left over ``keep_days`` before ``as_of``; count what goes.

    ``as_of`` defaults to the latest work date, ``keep_days`` to the longest horizon of the trailing reports.
    """
    out = run_folder(spark, "erase-former")
    sessions, summaries = read_table(spark, tables_dir, "badge_sessions"), read_table(spark, tables_dir, "summary_store")
    day = latest_date(valid_sessions(sessions)) if as_of is None else date_literal(as_of)
    due = staged(roster_ids.due_staff(read_table(spark, tables_dir, "staff"), day, keep_days), "due-staff")
    roster_ids.without_staff(sessions, "emp_id", due).write.parquet(f"{out}/badge_sessions.parquet")
    roster_ids.without_staff(summaries, "empid", due).write.parquet(f"{out}/summary_store.parquet")
    return roster_ids.erasure_counts(due, sessions, summaries)


def merge_incoming_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add incoming files that the archive lacks; returns the day, week and month summaries this changes."""
    out = run_folder(spark, "merge-files")
    lines, archive = read_table(spark, tables_dir, "badge_lines"), read_table(spark, tables_dir, "badge_sessions")
    return merge.merge_incoming_files(spark, lines, archive, out, f"{out}/merges/1")
