"""Day and month summaries kept current from a folder in which daily event files arrive.

The stream itself keeps no state: running totals are the day rows of the summary store. Each
micro-batch adds its sessions' times to the stored rows of their employees and days, and refreshes
those employees' month rows. So a line may arrive any number of days late, and what the stream
remembers doesn't grow with the days that pass.

Every batch has a staging folder of its own that records how far it got. After a stop, Spark repeats
the batch under the same number, and what was added already is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from punchcard.plans.ingest import stage_classified
from punchcard.plans.partitions import create_table
from punchcard.plans.store import PARTITIONED_BY, STORE_SCHEMA, add_to_days, day_rows_for_store
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.lines import accepted_sessions
from punchcard.streaming.sources import BATCH_BYTES, event_file_stream
from punchcard.workspace import remove_own_folder

QUARANTINE_SCHEMA = "source_file string, line string, reason string, batch_id bigint"

#: Reason of lines that are sessions, but whose login has no date in the years 1 to 9999.
NO_DATE = "no_date"


def add_batch(batch: DataFrame, batch_id: int, store_path: str, work: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Add one batch of lines to the store, and its unusable lines to the quarantine."""
    spark, staging = batch.sparkSession, f"{work}/batches/{batch_id}"
    classified = stage_classified(spark, batch, f"{staging}/classified")
    dated = F.coalesce(F.year("work_date").between(1, 9999), F.lit(False))
    reason = F.coalesce("reason", F.when(~dated, F.lit(NO_DATE)))
    (
        classified.select("source_file", "line", reason.alias("reason"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        .where(F.col("reason").isNotNull())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{work}/quarantine")
    )
    days = day_rows_for_store(accepted_sessions(classified).where(dated), policy.expected_ms)
    days.write.mode("overwrite").parquet(f"{staging}/days")
    add_to_days(spark, store_path, spark.read.schema(days.schema).parquet(f"{staging}/days"), f"{staging}/upsert", policy.expected_ms)
    # The copies were made by this batch; its markers stay, should Spark repeat it.
    for copy in ("classified", "days", "upsert/partitions"):
        remove_own_folder(spark, f"{staging}/{copy}")


def event_file_summaries(
    spark: SparkSession, folder: str, store_path: str, work: str, policy: Policy = DEFAULT_POLICY, batch_bytes: int = BATCH_BYTES
) -> DataStreamWriter:
    """A stream that adds every file that arrives in ``folder`` to the summary store.

    Call ``start()`` to keep it running, or ``sources.run_available`` to work off what is there and stop. ``work``
    belongs to this stream and holds its progress and the quarantine. The store is created if there is none.
    """
    create_table(spark, store_path, STORE_SCHEMA, PARTITIONED_BY)
    create_table(spark, f"{work}/quarantine", QUARANTINE_SCHEMA, ["batch_id"])
    return (
        event_file_stream(spark, folder, batch_bytes)
        .writeStream.foreachBatch(lambda batch, i: add_batch(batch, i, store_path, work, policy))
        .option("checkpointLocation", f"{work}/checkpoint")
    )


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    """Lines that gave no day row, with their file and reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine").select("source_file", "line", "reason")
