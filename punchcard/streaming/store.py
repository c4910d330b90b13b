"""Summary-store upserts driven by the line stream.

For each micro-batch (the oldest landed files, up to a byte budget): classify the lines, append accepted sessions
to an archive partitioned by work date and batch, quarantine the rejects, then recompute
the day rows of every (employee, work date) the batch touched from all archived
sessions of those keys, upsert them into the store and refresh those employees' month
rows. The store upsert is staged and marked per batch id, so a replayed batch finishes
an interrupted upsert or does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.plans.store import day_rows_for_store, upsert_days
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.streaming.ingest import SESSIONS_SCHEMA, write_batch
from punchcard.streaming.sources import BATCH_BYTES, LineSource, line_stream, run_available


def upsert_batch(
    batch: DataFrame, batch_id: int, store_path: str, work: str, policy: Policy = DEFAULT_POLICY
) -> None:
    spark = batch.sparkSession
    write_batch(batch, batch_id, work)
    sessions = spark.read.schema(SESSIONS_SCHEMA).parquet(f"{work}/sessions")
    touched = sessions.where(F.col("batch_id") == batch_id).select("emp_id", "work_date").distinct()
    dates = [r[0] for r in touched.where("work_date is not null").select(F.unix_date("work_date")).distinct().collect()]
    if not dates:
        return
    history = sessions.where(F.unix_date("work_date").isin(dates)).join(touched, ["emp_id", "work_date"], "left_semi")
    upsert_days(spark, store_path, day_rows_for_store(history, policy.expected_ms), f"{work}/_upserts/{batch_id}")


def stream_upsert_store(
    spark: SparkSession, landing: str, store_path: str, work: str, checkpoint: str, batch_bytes: int = BATCH_BYTES,
    source: LineSource = line_stream,
) -> None:
    """Apply every landed file not yet in the checkpoint to the store, in byte-bounded micro-batches."""
    writer = (
        source(spark, landing, batch_bytes)
        .writeStream.foreachBatch(lambda df, i: upsert_batch(df, i, store_path, work))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
