"""Batch ingestion of incoming JSON-lines files: sessions, quarantine and a per-file report.

Lines are classified once and the verdicts written to a staging table; the session
table (partitioned by work date), the quarantine table and the report are all read
from that copy. The lineage is cut after the expensive parse, a lost executor never
forces a re-parse of the whole input, and every accepted line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.sources.archive import file_date
from punchcard.sources.lines import classify_lines
from punchcard.workspace import path_exists, write_marker

CLASSIFIED_SCHEMA = (
    "source_file string, line_no int, line string, reason string, emp_id string, "
    "login_ms bigint, logout_ms bigint, work_date date"
)


def stage_classified(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Classify lines once into a Parquet table at ``path`` and return that table.

    A ``_CLASSIFIED`` marker records a complete copy, so a rerun with the same folder
    reads it instead of parsing again.
    """
    if not path_exists(spark, f"{path}/_CLASSIFIED"):
        classify_lines(lines).write.mode("overwrite").parquet(f"{path}/rows")
        write_marker(spark, f"{path}/_CLASSIFIED")
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(f"{path}/rows")


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write ``out/sessions`` and ``out/quarantine``; return the per-file report.

    Report columns: source_file, lines, accepted, rejected, late_sessions (accepted lines
    whose work date is before the date in the file name) and employees (distinct
    accepted empId values). Repeated lines count each time.
    """
    staged = stage_classified(spark, lines, f"{out}/classified")
    accepted = staged.where(F.col("reason").isNull())
    (
        accepted.select("source_file", "line_no", "emp_id", "login_ms", "logout_ms", "work_date")
        .hint("rebalance", "work_date")
        .write.mode("overwrite")
        .partitionBy("work_date")
        .parquet(f"{out}/sessions")
    )
    (
        staged.where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
        .write.mode("overwrite")
        .partitionBy("reason")
        .parquet(f"{out}/quarantine")
    )
    ok = F.col("reason").isNull()
    return staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count(F.when(ok & (F.col("work_date") < file_date(F.col("source_file"))), F.lit(1))).alias("late_sessions"),
        F.count_distinct(F.when(ok, F.col("emp_id"))).alias("employees"),
    )
