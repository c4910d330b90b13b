"""Day rows and headcounts kept current from the line stream.

The stream keeps no state, which would grow with every day that passes. What is known lies in tables partitioned by
work date: each micro-batch reads the rows of the employees and dates it touches, adds its sessions and replaces them.
So a line arriving any number of days late still updates its day. The new rows are fixed in a staging folder before a
table changes, and a micro-batch replayed after a failure applies that copy again instead of adding twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import time_of_day
from punchcard.plans.partitions import create_table, merge_by_key, read_partitions
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.lines import accepted_sessions, classify_lines
from punchcard.streaming.sources import BATCH_BYTES, LineSource, line_stream, run_available

DAY_TABLE_SCHEMA = (
    "emp_id string, working_ms bigint, absent_ms bigint, arrival_ms bigint, arrival_tod_ms bigint, work_date date"
)
HEADCOUNT_SCHEMA = "headcount bigint, work_date date"
PRESENT_SCHEMA = "emp_id string, work_date date"


def _batch_days(batch: DataFrame, staging: str) -> DataFrame:
    """The sessions of one micro-batch per employee and date, stored: emp_id, work_date, working_ms, arrival_ms."""
    days = accepted_sessions(classify_lines(batch)).where(F.col("work_date").isNotNull()).groupBy("emp_id", "work_date").agg(
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working_ms"),
        F.min("login_ms").alias("arrival_ms"),
    )
    days.write.mode("overwrite").parquet(f"{staging}/days")
    return batch.sparkSession.read.schema(days.schema).parquet(f"{staging}/days")


def _on_dates_of(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows whose work date occurs in ``days``; only those partitions are read."""
    dates = [r[0] for r in days.select(F.unix_date("work_date")).distinct().collect()]
    return rows.where(F.unix_date("work_date").isin(dates))


def stream_day_rows(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    batch_bytes: int = BATCH_BYTES,
    source: LineSource = line_stream,
) -> None:
    """Keep ``table`` (emp_id, work_date, working_ms, absent_ms, arrival_ms, arrival_tod_ms) current."""
    create_table(spark, table, DAY_TABLE_SCHEMA, ["work_date"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = f"{checkpoint}/_staging/{batch_id}"
        new = _batch_days(batch, staging)
        stored = _on_dates_of(read_partitions(batch.sparkSession, table, DAY_TABLE_SCHEMA, ["work_date"]), new)
        known = stored.join(new.select("emp_id", "work_date"), ["emp_id", "work_date"], "left_semi")
        totals = known.select(*new.columns).unionByName(new).groupBy("emp_id", "work_date").agg(
            F.sum("working_ms").alias("working_ms"), F.min("arrival_ms").alias("arrival_ms")
        )
        updates = totals.select(
            "emp_id",
            "working_ms",
            (F.lit(policy.expected_ms).cast("bigint") - F.col("working_ms")).alias("absent_ms"),
            "arrival_ms",
            time_of_day(F.col("arrival_ms")).alias("arrival_tod_ms"),
            "work_date",
        )
        merge_by_key(batch.sparkSession, updates, table, ["emp_id", "work_date"], DAY_TABLE_SCHEMA, "work_date", staging)

    run_available(source(spark, landing, batch_bytes).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_day_table(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table, DAY_TABLE_SCHEMA, ["work_date"]).select(
        "emp_id", "work_date", "working_ms", "absent_ms", "arrival_ms", "arrival_tod_ms"
    )


def stream_headcount(
    spark: SparkSession, landing: str, table: str, checkpoint: str, batch_bytes: int = BATCH_BYTES, source: LineSource = line_stream
) -> None:
    """Keep ``table`` (work_date, headcount) current: distinct employees per date, late lines included.

    Who was present on each date is kept beside the checkpoint.
    """
    present = f"{checkpoint}/_present"
    create_table(spark, table, HEADCOUNT_SCHEMA, ["work_date"])
    create_table(spark, present, PRESENT_SCHEMA, ["work_date"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, staging = batch.sparkSession, f"{checkpoint}/_staging/{batch_id}"
        new = _batch_days(batch, staging).select("emp_id", "work_date")
        merge_by_key(session, new, present, ["emp_id", "work_date"], PRESENT_SCHEMA, "work_date", f"{staging}/present")
        known = _on_dates_of(read_partitions(session, present, PRESENT_SCHEMA, ["work_date"]), new)
        counts = known.groupBy("work_date").agg(F.count(F.lit(1)).alias("headcount")).select("headcount", "work_date")
        merge_by_key(session, counts, table, ["work_date"], HEADCOUNT_SCHEMA, "work_date", f"{staging}/headcount")

    run_available(source(spark, landing, batch_bytes).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_headcount_table(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table, HEADCOUNT_SCHEMA, ["work_date"]).select("work_date", "headcount")
