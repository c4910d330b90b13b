"""Updates of partitioned tables that readers and restarts always see whole.

Spark replaces partitions one after another: it deletes the old folder, then moves the new
one into place. A job that stops in between leaves partitions missing. Therefore the new
content is first written elsewhere, and a ``_PENDING`` file in the table names that copy
until every partition is in place. Readers take the partitions concerned from the copy
while it is pending; the next update, or a repeat of this one, finishes the work first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.workspace import path_exists, read_note, write_marker, write_note

#: Every row of an update is written more than once, so its files are packed tighter than by default.
COMPRESSION = "zstd"


def _pending(spark: SparkSession, table: str) -> str:
    return read_note(spark, f"{table}/_PENDING")


def read_partitions(spark: SparkSession, table: str, schema, by: list[str]) -> DataFrame:
    """The table's rows, with partitions that are being replaced taken from their new copy."""
    rows = spark.read.schema(schema).parquet(table)
    pending = _pending(spark, table)
    if not pending:
        return rows
    new = spark.read.schema(schema).parquet(pending)
    return rows.join(new.select(*by).distinct(), by, "left_anti").select(rows.columns).unionByName(new)


def replace_partitions(spark: SparkSession, table: str, copy: str, schema, by: list[str], grouped: bool = False) -> None:
    """Replace the partitions of ``table`` that occur in the rows written at ``copy``.

    Does nothing if a later update has already finished this replacement. The rows are shuffled by partition, unless
    they lie ``grouped`` by it in the copy.
    """
    if path_exists(spark, f"{copy}/_APPLIED"):
        return
    write_note(spark, f"{table}/_PENDING", copy)
    rows = spark.read.schema(schema).parquet(copy)
    (
        (rows if grouped else rows.hint("rebalance", *by))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(table)
    )
    write_note(spark, f"{table}/_PENDING", "")


def finish_pending(spark: SparkSession, table: str, schema, by: list[str]) -> None:
    """Complete a replacement that stopped half-way."""
    pending = _pending(spark, table)
    if pending:
        replace_partitions(spark, table, pending, schema, by)
        write_marker(spark, f"{pending}/_APPLIED")


def create_table(spark: SparkSession, table: str, schema, by: list[str]) -> None:
    """Create an empty table where there is none, so that it can be read before the first update."""
    if not path_exists(spark, table):
        spark.createDataFrame([], schema).write.partitionBy(*by).parquet(table)


def merge_by_key(
    spark: SparkSession, updates: DataFrame, table: str, keys: list[str], schema: str, day: str, staging: str
) -> None:
    """Replace the rows of ``table`` whose keys appear in ``updates`` (partitioned by the date column ``day``).

    Only the dates present in ``updates`` are read and rewritten. ``staging`` is a folder
    reserved for this merge; a repeat with the same folder applies the same rows again.
    Rows without a date are left out.
    """
    # Written on a repeat too: a stream's state needs the whole batch to be read.
    updates.where(F.col(day).isNotNull()).write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{staging}/updates")
    if not path_exists(spark, f"{staging}/_STAGED"):
        finish_pending(spark, table, schema, [day])
        updates = spark.read.schema(schema).parquet(f"{staging}/updates")
        # Day numbers, as dates beyond the year 9999 don't fit Python's.
        dates = [r[0] for r in updates.select(F.unix_date(day)).distinct().collect()]
        old = spark.read.schema(schema).parquet(table).where(F.unix_date(day).isin(dates))
        kept = old.join(updates.select(*keys), keys, "left_anti")
        kept.unionByName(updates).write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{staging}/merged")
        write_marker(spark, f"{staging}/_STAGED")
    replace_partitions(spark, table, f"{staging}/merged", schema, [day])
