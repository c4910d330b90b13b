"""JSON-lines session files: reading the delivered ones, writing one folder per work date.

Records are written the way the badge readers deliver them: one object per line with
``empId``, ``loginTime`` and ``logoutTime``, every value a JSON string and the times in
plain decimal. A date that already has a folder in the target is never rewritten, so
exporting the same sessions twice writes nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.columns import date_literal
from punchcard.workspace import list_subfolders

# What a session file holds, read back with a declared schema.
SESSION_FILE_RECORD = T.StructType([
    T.StructField("empId", T.StringType()),
    T.StructField("loginTime", T.StringType()),
    T.StructField("logoutTime", T.StringType()),
    T.StructField("work_date", T.DateType()),
])

EVENT_FILE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_eventsData\.json\z"


def read_event_files(spark: SparkSession, folder: str, start=None, end=None, numbered: bool = False) -> DataFrame:
    """Lines (source_file, line_no, line) of the files ``<date>_eventsData.json`` from start to end inclusive.

    Missing dates are skipped; a missing bound leaves that side open. Spark leaves out the
    other files by their names, without reading them. Large files are split between tasks,
    so lines carry no number (``line_no`` is null) unless they are ``numbered``, which reads the
    files twice.
    """
    name = F.col("_metadata.file_name")
    day = F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd")
    wanted = name.rlike(EVENT_FILE) & day.isNotNull()
    if start is not None:
        wanted = wanted & (day >= date_literal(start))
    if end is not None:
        wanted = wanted & (day <= date_literal(end))
    files = spark.read.text(folder).where(wanted)
    if numbered:
        return _numbered(files).select("source_file", "line_no", "line")
    return files.select(name.alias("source_file"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def _numbered(files: DataFrame) -> DataFrame:
    """Text lines with their numbers in their files, counted from 1.

    Spark splits a file into blocks. The lines of a block lie in one task, in order, so each knows its place in
    the block; the lines of the file's earlier blocks are added. There is a row for each block, not for each line,
    in the join.
    """
    placed = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("at"),
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        "path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("offset")
    )
    return placed.join(blocks, ["path", "block"]).withColumn("line_no", F.col("at") + F.col("offset"))


_PARTITION_PREFIX = "work_date="


def exported_dates(spark: SparkSession, target: str) -> list[str]:
    """Work dates that already have a folder under ``target`` (folder names only)."""
    names = list_subfolders(spark, target)
    return sorted(n[len(_PARTITION_PREFIX):] for n in names if n.startswith(_PARTITION_PREFIX))


def write_session_files(spark: SparkSession, sessions: DataFrame, target: str) -> list[str]:
    """Append sessions as JSON lines under ``target/work_date=<date>/``, skipping dates already there.

    ``sessions`` needs emp_id, login_ms, logout_ms and work_date. The write is rebalanced
    by work date (adaptive execution splits a very large date and merges small ones)
    instead of forcing one task per date. Returns the dates that were skipped.
    """
    skipped = exported_dates(spark, target)
    todo = sessions.where(~F.col("work_date").cast("string").isin(skipped)) if skipped else sessions
    records = todo.select(
        F.col("emp_id").alias("empId"),
        F.col("login_ms").cast("string").alias("loginTime"),
        F.col("logout_ms").cast("string").alias("logoutTime"),
        "work_date",
    )
    records.hint("rebalance", "work_date").write.mode("append").partitionBy("work_date").json(target)
    return skipped


def read_session_files(spark: SparkSession, target: str) -> DataFrame:
    """Every record under ``target`` with its work date (emp_id, login_time, logout_time, work_date)."""
    return spark.read.schema(SESSION_FILE_RECORD).json(target).select(
        F.col("empId").alias("emp_id"),
        F.col("loginTime").alias("login_time"),
        F.col("logoutTime").alias("logout_time"),
        "work_date",
    )


def stored_file_dates(archive: DataFrame) -> DataFrame:
    """Dates D for which the archive holds a file named D_eventsData.json (column work_date)."""
    name = F.col("source_file")
    return (
        archive.select(name)
        .distinct()
        .where(name.rlike(EVENT_FILE))
        .select(F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd").alias("work_date"))
        .where(F.col("work_date").isNotNull())
        .distinct()
    )


def append_missing_days(
    spark: SparkSession, accepted: DataFrame, archive: DataFrame, target: str
) -> DataFrame:
    """Append accepted sessions whose work date the archive does not hold yet.

    Sessions of stored dates are dropped, even if new; stored dates are write-once. The
    new rows are appended to ``target`` as Parquet partitioned by work date, again
    skipping dates that already have a folder there. Returns the rows written by this
    call (emp_id, login_ms, logout_ms, work_date).
    """
    fresh = accepted.join(stored_file_dates(archive), "work_date", "left_anti").select(
        "emp_id", "login_ms", "logout_ms", "work_date"
    )
    present = exported_dates(spark, target)
    if present:
        fresh = fresh.where(~F.col("work_date").cast("string").isin(present))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    fresh.withColumn("batch", F.lit(stamp)).hint("rebalance", "work_date").write.mode("append").partitionBy(
        "work_date", "batch"
    ).parquet(target)
    schema = "emp_id string, login_ms bigint, logout_ms bigint, work_date date, batch string"
    written = spark.read.schema(schema).parquet(target).where(F.col("batch") == stamp)
    return written.select("emp_id", "login_ms", "logout_ms", "work_date")
