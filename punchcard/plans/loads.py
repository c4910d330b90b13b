"""Incremental loads of incoming JSON lines into the summary store.

* ``load_day``: one work date. Accepted lines from any file whose UTC login falls on the
  date become day rows; they replace or add store rows, then the month rows of those
  employees are recomputed from the month's stored day rows.
* ``backfill_range``: every date of an inclusive range in one pass: one parse, one
  aggregation and one staged upsert for all dates, no loop over days. Because month
  rows are recomputed from final day rows, the result equals loading each day in order.
* ``backfill_in_runs``: the same backfill split into bounded runs with recorded
  progress, so a stopped backfill can be restarted and finishes with the same store.

Rejected lines go to a quarantine table with the reason they failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import date_literal, latest_date
from punchcard.plans.ingest import stage_classified
from punchcard.plans.partitions import create_table
from punchcard.plans.store import (
    PARTITIONED_BY,
    STORE_SCHEMA,
    apply_staged,
    day_rows_for_store,
    store_rows,
    upsert_days,
)
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.files import read_event_files
from punchcard.sources.lines import accepted_sessions, classify_lines, rejected_lines
from punchcard.workspace import list_names, list_subfolders, path_exists, write_marker


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected lines (source_file, line_no, line, reason) as a Parquet table, by reason."""
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)


def _classified_once(spark: SparkSession, lines: DataFrame, work: str, quarantine: str | None) -> DataFrame:
    """Accepted sessions of the lines, classified once into ``work``; rejects quarantined."""
    classified = stage_classified(spark, lines, f"{work}/classified")
    if quarantine is not None:
        write_quarantine(rejected_lines(classified), quarantine)
    return accepted_sessions(classified)


def _in_range(start, end):
    """Work dates from start to end inclusive; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("work_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col("work_date") <= F.lit(str(end)).cast("date"))
    return cond


def load_day(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    day: str | dt.date | None,
    work: str,
    quarantine: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load one work date (default: the latest in the lines) and refresh its month rows; returns the store.

    ``work`` is a folder reserved for this load: it keeps the classified lines and the
    staged upsert, so a rerun after a failure resumes instead of starting over.
    """
    accepted = _classified_once(spark, lines, work, quarantine)
    loaded = latest_date(accepted) if day is None else date_literal(day)
    todo = accepted.where(F.col("work_date") == loaded)
    upsert_days(spark, store_path, day_rows_for_store(todo, policy.expected_ms), f"{work}/upsert")
    return store_rows(spark, store_path)


def backfill_range(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    start: str | dt.date | None,
    end: str | dt.date | None,
    work: str,
    quarantine: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load every date from start to end inclusive in one pass; returns the store.

    Missing bounds default to the first and last work date of the accepted lines.
    """
    accepted = _classified_once(spark, lines, work, quarantine)
    todo = accepted.where(_in_range(start, end))
    upsert_days(spark, store_path, day_rows_for_store(todo, policy.expected_ms), f"{work}/upsert")
    return store_rows(spark, store_path)


def summarize_event_files(
    spark: SparkSession,
    folder: str,
    store_path: str,
    work: str,
    quarantine: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarise the daily event files of a date range into a store, from files to day and month rows.

    ``folder`` holds text files named ``<date>_eventsData.json``. The dates choose files,
    not sessions: a file's sessions count on the day of their login. The store is created
    if there is none; returns it.
    """
    create_table(spark, store_path, STORE_SCHEMA, PARTITIONED_BY)
    lines = read_event_files(spark, folder, start, end)
    return backfill_range(spark, lines, store_path, None, None, work, quarantine, policy)


def _finish_open_runs(spark: SparkSession, store_path: str, state: str) -> None:
    """Re-apply any run that staged its partitions but did not finish replacing them."""
    for name in sorted(list_subfolders(spark, f"{state}/runs")):
        run = f"{state}/runs/{name}"
        if path_exists(spark, f"{run}/_STAGED") and not path_exists(spark, f"{run}/_DONE"):
            apply_staged(spark, store_path, run)
        if path_exists(spark, f"{run}/_DONE"):
            for d in list_subfolders(spark, f"{run}/dates"):
                write_marker(spark, f"{state}/done/{d}")


def backfill_in_runs(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    start: str | dt.date | None,
    end: str | dt.date | None,
    state: str,
    dates_per_run: int,
    policy: Policy = DEFAULT_POLICY,
) -> bool:
    """Process the next ``dates_per_run`` pending dates of a backfill; True when all are done.

    ``state`` is a folder kept across restarts. It records completed dates
    (``done/<date>``) and each run's staged partitions, so a restart first finishes a
    run that stopped mid-write, then skips every completed date. Month rows of the
    employees in each run are recomputed from day rows after that run, so any split of
    the range gives the same final store as one backfill.
    """
    _finish_open_runs(spark, store_path, state)
    accepted = _parsed_once(spark, lines, start, end, state)
    all_dates = sorted(str(r.work_date) for r in accepted.select("work_date").distinct().collect())
    done = set(list_names(spark, f"{state}/done"))
    pending = [d for d in all_dates if d not in done]
    if not pending:
        return True
    chunk = pending[:dates_per_run]
    run = f"{state}/runs/{chunk[0]}_{chunk[-1]}"
    for d in chunk:
        write_marker(spark, f"{run}/dates/{d}/_")
    todo = accepted.where(F.col("work_date").isin([dt.date.fromisoformat(d) for d in chunk]))
    upsert_days(spark, store_path, day_rows_for_store(todo, policy.expected_ms), run)
    for d in chunk:
        write_marker(spark, f"{state}/done/{d}")
    return len(pending) <= dates_per_run


ACCEPTED_SCHEMA = "source_file string, line_no int, emp_id string, login_ms bigint, logout_ms bigint, work_date date"


def _parsed_once(spark: SparkSession, lines: DataFrame, start, end, state: str) -> DataFrame:
    """The accepted sessions of the range, parsed on the first run and kept in ``state``.

    Later runs and restarts read this copy (pruned by work date) instead of parsing the
    incoming lines again; the ``_PARSED`` marker makes a half-written copy redo itself.
    Missing bounds default to the first and last accepted work date.
    """
    path = f"{state}/accepted"
    if not path_exists(spark, f"{state}/_PARSED"):
        accepted = accepted_sessions(classify_lines(lines)).where(_in_range(start, end))
        accepted.write.mode("overwrite").partitionBy("work_date").parquet(path)
        write_marker(spark, f"{state}/_PARSED")
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(path)


def resume_backfill(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    start: str | dt.date | None,
    end: str | dt.date | None,
    state: str,
    dates_per_run: int = 7,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run (or restart) a backfill in bounded runs until every date is done; returns the store."""
    while not backfill_in_runs(spark, lines, store_path, start, end, state, dates_per_run, policy):
        pass
    return store_rows(spark, store_path)
