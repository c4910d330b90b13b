"""Continuous ingestion: sessions and quarantine, written idempotently per micro-batch.

Each micro-batch is classified once (kept in memory for its two writes; a lost block is
recomputed from the batch's files); accepted sessions go to ``out/sessions`` and
rejected lines to ``out/quarantine``, both under a ``batch_id`` partition replaced by
dynamic partition overwrite. If a batch is replayed after a crash, its partitions are
rewritten with the same rows, so nothing is lost or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.sources.lines import classify_lines
from punchcard.streaming.sources import BATCH_BYTES, LineSource, line_stream, run_available

SESSIONS_SCHEMA = (
    "source_file string, line_no int, emp_id string, login_ms bigint, logout_ms bigint, "
    "batch_id bigint, work_date date"
)
QUARANTINE_SCHEMA = "source_file string, line_no int, line string, batch_id bigint, reason string"


def _overwrite_batch(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Classify one micro-batch and write its sessions and rejects under its batch id."""
    staged = classify_lines(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    _overwrite_batch(
        staged.where(F.col("reason").isNull()).select(
            "source_file", "line_no", "emp_id", "login_ms", "logout_ms", "batch_id", "work_date"
        ),
        f"{out}/sessions",
        "batch_id",
        "work_date",
    )
    _overwrite_batch(
        staged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "batch_id", "reason"),
        f"{out}/quarantine",
        "batch_id",
        "reason",
    )
    staged.unpersist()


def ingest_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, batch_bytes: int = BATCH_BYTES, source: LineSource = line_stream
) -> None:
    """Process every landed file not yet in the checkpoint, in byte-bounded micro-batches.

    ``source`` is ``event_file_stream`` for text files and ``line_stream`` for Parquet files of lines.
    """
    writer = (
        source(spark, landing, batch_bytes)
        .writeStream.foreachBatch(lambda df, i: write_batch(df, i, out))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)


def ingested_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions ingested so far: source_file, line_no, emp_id, login_ms, logout_ms, work_date."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(f"{out}/sessions").select(
        "source_file", "line_no", "emp_id", "login_ms", "logout_ms", "work_date"
    )


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """All rejected lines so far, with their reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine").select(
        "source_file", "line_no", "line", "reason"
    )
