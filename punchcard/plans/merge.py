"""Nightly merge of incoming files into the session archive and the summaries they touch.

Files already in the archive are left out, so delivering them again changes nothing. Late
sessions add to their day: every summary is computed from all archived sessions of its
employee and period, not from the incoming ones alone.

``staging`` is a folder reserved for one merge. The new sessions are fixed there first; a
merge that stops is repeated with the same folder and gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import date_bounds, median_floor, month_start, week_start
from punchcard.operators.daily import day_rows
from punchcard.plans.ingest import stage_classified
from punchcard.plans.loads import write_quarantine
from punchcard.plans.partitions import create_table, merge_by_key, read_partitions
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.archive import valid_sessions
from punchcard.sources.lines import rejected_lines
from punchcard.workspace import path_exists, write_marker

ADDED_SCHEMA = "emp_id string, login_time string, logout_time string, door string, source_file string, batch string"
SUMMARY_SCHEMA = (
    "emp_id string, grain string, working_ms bigint, absent_ms bigint, arrival_ms bigint, "
    "arrival_tod_ms bigint, days_present bigint, period_start date"
)
SUMMARY_COLUMNS = [
    "emp_id", "grain", "period_start", "working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms", "days_present"
]


def _period_starts(day: Column) -> Column:
    """The day, week and month of a date, as an array of (grain, period_start)."""
    starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    return F.array(*[
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in starts.items()
    ])


def touched_summaries(sessions: DataFrame, new: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Day, week and month rows, over ``sessions``, of the employees and periods that occur in ``new``.

    Only dates from the first to the last touched month or week are aggregated, once.
    """
    first, last = date_bounds(new)
    near = F.col("work_date").between(
        F.least(week_start(first), month_start(first)), F.greatest(F.date_add(week_start(last), 6), F.last_day(last))
    )
    touched = new.select("emp_id", F.inline(_period_starts(F.col("work_date")))).distinct()
    days = day_rows(sessions.where(near), policy).select(
        "emp_id", "working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms", F.inline(_period_starts(F.col("work_date")))
    )
    keys = ["emp_id", "grain", "period_start"]
    return days.join(touched, keys, "left_semi").groupBy(*keys).agg(
        F.sum("working_ms").alias("working_ms"),
        F.sum("absent_ms").alias("absent_ms"),
        median_floor(F.col("arrival_ms")).alias("arrival_ms"),
        median_floor(F.col("arrival_tod_ms")).alias("arrival_tod_ms"),
        F.count(F.lit(1)).alias("days_present"),
    )


def merge_incoming_files(
    spark: SparkSession, lines: DataFrame, archive: DataFrame, out: str, staging: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the files that neither ``archive`` nor ``out/sessions`` holds; returns the summaries this changed.

    New sessions go to ``out/sessions`` in the archive's columns, one partition a merge,
    rejected lines with their reason to ``staging/quarantine``, and summaries replace
    those of the same employee and period in ``out/summaries``.
    """
    batch = staging.rstrip("/").rsplit("/", 1)[-1]
    create_table(spark, f"{out}/sessions", ADDED_SCHEMA, ["batch"])
    create_table(spark, f"{out}/summaries", SUMMARY_SCHEMA, ["period_start"])
    added = spark.read.schema(ADDED_SCHEMA).parquet(f"{out}/sessions").where(F.col("batch") != batch)
    before = archive.unionByName(added.drop("batch"))

    if not path_exists(spark, f"{staging}/_NEW"):
        classified = stage_classified(spark, lines, f"{staging}/classified")
        write_quarantine(rejected_lines(classified), f"{staging}/quarantine")
        accepted = classified.where(F.col("reason").isNull()).select(
            "emp_id",
            F.col("login_ms").cast("string").alias("login_time"),
            F.col("logout_ms").cast("string").alias("logout_time"),
            F.get_json_object("line", "$.door").alias("door"),
            "source_file",
            F.lit(batch).alias("batch"),
        )
        loaded = before.select("source_file").distinct()
        accepted.join(loaded, "source_file", "left_anti").write.mode("overwrite").parquet(f"{staging}/new")
        write_marker(spark, f"{staging}/_NEW")

    new = spark.read.schema(ADDED_SCHEMA).parquet(f"{staging}/new")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{out}/sessions"
    )
    dated = F.col("work_date").isNotNull()
    incoming = valid_sessions(new).where(dated)
    sessions = valid_sessions(before.unionByName(new.drop("batch"))).where(dated)
    changed = touched_summaries(sessions, incoming, policy)
    keys = ["emp_id", "grain", "period_start"]
    merge_by_key(spark, changed, f"{out}/summaries", keys, SUMMARY_SCHEMA, "period_start", f"{staging}/summaries")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{staging}/summaries/updates").select(*SUMMARY_COLUMNS)


def read_summaries(spark: SparkSession, out: str) -> DataFrame:
    """All summaries written by merges so far."""
    return read_partitions(spark, f"{out}/summaries", SUMMARY_SCHEMA, ["period_start"]).select(*SUMMARY_COLUMNS)
