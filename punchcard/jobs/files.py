"""Jobs that write files: session exports, appends of missing days, ingestion, synthetic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.calendar import work_date_bounds
from punchcard.plans.ingest import ingest_lines
from punchcard.sources import files, synthetic
from punchcard.sources.archive import valid_sessions
from punchcard.sources.lines import accepted_sessions, classify_lines
from punchcard.sources.tables import read_table
from punchcard.workspace import run_folder

SEED = 20161205


def export_session_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the valid archived sessions as JSON lines, one folder per work date; read them back."""
    target = f"{run_folder(spark, 'export')}/sessions"
    files.write_session_files(spark, valid_sessions(read_table(spark, tables_dir, "badge_sessions")), target)
    return files.read_session_files(spark, target)


def append_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted incoming sessions of dates the archive does not hold yet."""
    target = f"{run_folder(spark, 'append')}/archive"
    accepted = accepted_sessions(classify_lines(read_table(spark, tables_dir, "badge_lines")))
    archive = read_table(spark, tables_dir, "badge_sessions")
    return files.append_missing_days(spark, accepted, archive, target)


def ingest_badge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all incoming files into sessions and quarantine; report per file."""
    out = run_folder(spark, "ingest")
    return ingest_lines(spark, read_table(spark, tables_dir, "badge_lines"), out)


def _load_test_shape(spark: SparkSession, tables_dir: str):
    """Size of a load test that mirrors the tables: staff count and the archive's date range."""
    n = read_table(spark, tables_dir, "staff").count()
    lo, hi = work_date_bounds(valid_sessions(read_table(spark, tables_dir, "badge_sessions")))
    return n, lo, hi


def synthetic_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per synthetic employee (as many as staff rows) and date of the archive's range."""
    n, lo, hi = _load_test_shape(spark, tables_dir)
    return synthetic.synthetic_roster(spark, n, lo, hi).select("emp_id", "work_date")


def synthetic_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The synthetic roster thinned to a seeded daily headcount."""
    n, lo, hi = _load_test_shape(spark, tables_dir)
    roster = synthetic.synthetic_roster(spark, n, lo, hi)
    return synthetic.synthetic_attendance(roster, n, SEED).select("emp_id", "work_date")


def synthetic_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded session chains for the synthetic attendance."""
    n, lo, hi = _load_test_shape(spark, tables_dir)
    present = synthetic.synthetic_attendance(synthetic.synthetic_roster(spark, n, lo, hi), n, SEED)
    return synthetic.synthetic_sessions(present, SEED)


def generate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate seeded sessions and write them as JSON-lines files per day (write-once); read back."""
    target = f"{run_folder(spark, 'generate')}/sessions"
    sessions = synthetic_sessions(spark, tables_dir)
    files.write_session_files(spark, sessions, target)
    return files.read_session_files(spark, target).select(
        "emp_id",
        F.col("login_time").cast("bigint").alias("login_ms"),
        F.col("logout_time").cast("bigint").alias("logout_ms"),
        "work_date",
    )
