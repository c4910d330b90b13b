"""The incoming-lines stream and the trigger helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punchcard.sources.tables import BADGE_LINES


# Input bytes per micro-batch: large enough to amortise the fixed cost of a batch (state
# commit, staged merges), small enough that one batch's shuffle fits the executors.
BATCH_BYTES = 1 << 30


def line_stream(spark: SparkSession, landing: str, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the landed line files with the declared line schema (nothing is inferred).

    Each micro-batch takes the oldest unprocessed files up to ``max_bytes_per_batch``
    bytes (always at least one file).
    """
    return (
        spark.readStream.schema(BADGE_LINES)
        .option("maxBytesPerTrigger", str(int(max_bytes_per_batch)))
        .parquet(landing)
    )


def event_file_stream(spark: SparkSession, folder: str, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the lines (source_file, line_no, line) of text files named ``<date>_eventsData.json``.

    Files must appear in the folder whole, as by a move. Unlike Spark's default, a file with an old
    time stamp counts as new, unless it is over ten years older than the newest one. Large files are
    split between tasks, so ``line_no`` is null.
    """
    lines = (
        spark.readStream.option("maxBytesPerTrigger", str(int(max_bytes_per_batch)))
        .option("maxFileAge", "3650d")
        .option("pathGlobFilter", "????-??-??_eventsData.json")
        .text(folder)
    )
    return lines.select(
        F.col("_metadata.file_name").alias("source_file"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )


#: A function of (spark, folder, bytes per batch) that streams source_file, line_no and line.
LineSource = Callable[[SparkSession, str, int], DataFrame]


def run_available(writer) -> StreamingQuery:
    """Start a stream that processes every file available now, then stops; wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
