"""Event files delivered again: only what their corrections change is worked out anew.

The archive keeps, with the session rows of a file, what the file adds to each employee's days: the first session of an
employee's day in a file carries the day's working time in that file. Comparing those of a corrected file with the earlier ones
gives the employees and days it changes. A day is the sum over its files. Two tables lie beside the archive:

* ``files``: the number of rows and a checksum of every file. The checksum adds up hashes of the rows, so it doesn't
  depend on their order. A file delivered unchanged is recognised by it and left alone.
* ``summaries``: day and month rows. Those that change are replaced. Rows that no longer exist stay with a null time until
  they are written again, so that every update replaces rows by key.

A delivery's sessions are shuffled once, by file and employee; that serves the archive's layout and the working times.

``staging`` is a folder reserved for one delivery: after a stop, the same call with the same folder finishes the update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import epoch_ms, median_floor, month_start, utc_date
from punchcard.plans.partitions import COMPRESSION, create_table, merge_by_key, read_partitions, replace_partitions
from punchcard.sources.archive import file_date
from punchcard.workspace import path_exists, write_marker

ROWS = ["emp_id", "login_time", "logout_time", "door"]
ARCHIVE_SCHEMA = "emp_id string, login_time string, logout_time string, door string, source_file string"
FILES_SCHEMA = "source_file string, rows bigint, checksum decimal(38,0), file_date date"
#: The archive with the working time that each file adds to an employee's day, in the first session of that day.
STORED_SCHEMA = "emp_id string, login_time string, logout_time string, door string, working_ms bigint, source_file string"
SUMMARY_SCHEMA = "emp_id string, grain string, working_ms bigint, arrival_ms bigint, period_start date"

#: Stands for the date of a file whose name has none.
_UNDATED = "1970-01-01"


def file_checksums(rows: DataFrame) -> DataFrame:
    """source_file, rows, checksum and file_date of every file; the order of its rows doesn't matter."""
    # A null leaves a hash as it was, so each value comes with a mark that tells whether it is null.
    row = F.xxhash64(*[part for c in ROWS for part in (F.col(c).isNull(), F.col(c))])
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum")).withColumn(
        "file_date", F.coalesce(file_date(F.col("source_file")), F.lit(_UNDATED).cast("date"))
    )


def _together(sessions: DataFrame) -> DataFrame:
    """The same rows, each file's and in it each employee's in one place.

    Times travel as numbers where these give back the same text, which takes less room.
    """
    times = ["login_time", "logout_time"]
    number = lambda c: F.col(c).try_cast("bigint")
    exact = lambda c: number(c).cast("string").eqNullSafe(F.col(c))
    slim = sessions.select("source_file", "emp_id", "door", *[part for c in times for part in (
        F.when(exact(c), number(c)).alias(f"{c}_number"), F.when(~exact(c), F.col(c)).alias(c))])
    text = lambda c: F.coalesce(F.col(f"{c}_number").cast("string"), F.col(c)).alias(c)
    return slim.repartitionByRange("source_file", "emp_id").select("source_file", "emp_id", "door", *map(text, times))


def _with_working_times(sessions: DataFrame) -> DataFrame:
    """Session rows in the columns of STORED_SCHEMA."""
    login, logout = epoch_ms(F.col("login_time")), epoch_ms(F.col("logout_time"))
    valid = F.col("emp_id").isNotNull() & logout.isNotNull()
    rows = _together(sessions).withColumn("login_ms", login).withColumn("day", F.when(valid, utc_date(F.col("login_ms")))).withColumn(
        "length", F.when(F.col("day").isNotNull(), logout - F.col("login_ms")))
    of_day = Window.partitionBy("source_file", "emp_id", "day").orderBy("login_ms")
    first = F.col("day").isNotNull() & (F.col("place") == 1)
    return rows.withColumn("place", F.row_number().over(of_day)).withColumn(
        "total", F.sum("length").over(of_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).select(*ROWS, F.when(first, F.col("total")).alias("working_ms"), "source_file")


def _contributions(stored: DataFrame) -> DataFrame:
    """What each file adds to each employee's days."""
    return stored.where("working_ms is not null").select(
        "source_file", "emp_id", "working_ms", epoch_ms(F.col("login_time")).alias("arrival_ms")
    ).withColumn("work_date", utc_date(F.col("arrival_ms")))


def _touched(old: DataFrame, new: DataFrame) -> DataFrame:
    """Employees and days to which a file adds something else than before."""
    sides = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    # Each side has one row at most for a file, employee and day.
    changed = (F.sum("sign") != 0) | (F.min("working_ms") != F.max("working_ms")) | (F.min("arrival_ms") != F.max("arrival_ms"))
    return sides.groupBy("source_file", "emp_id", "work_date").agg(changed.alias("changed")).where("changed").select("emp_id", "work_date")


def _changes(contributions: DataFrame, summaries: DataFrame, touched: DataFrame) -> DataFrame:
    """Day and month rows that differ from ``summaries``, of the months of touched days; working_ms and arrival_ms are the new times.

    ``contributions`` has a column ``touched`` too. All rows of an employee's month are brought together once.
    """
    columns = ["emp_id", "grain", "period_start", "working_ms", "arrival_ms", "is_new", "touched"]
    day = contributions.withColumnRenamed("work_date", "period_start").withColumns({"grain": F.lit("day"), "is_new": F.lit(True)})
    mark = touched.select("emp_id", F.lit("day").alias("grain"), F.col("work_date").alias("period_start"), F.lit(None).cast("bigint").alias("working_ms"),
                          F.lit(None).cast("bigint").alias("arrival_ms"), F.lit(True).alias("is_new"), F.lit(True).alias("touched"))
    before = summaries.where("working_ms is not null").withColumns({"is_new": F.lit(False), "touched": F.lit(False)})
    with_month = lambda rows: rows.select(*columns, month_start(F.col("period_start")).alias("month"))
    day, mark, before = map(with_month, (day, mark, before))
    # There are few months, so rows of others needn't be moved to be left out.
    months = day.where("touched").select("month").unionByName(mark.select("month")).distinct()
    rows = day.unionByName(before).join(F.broadcast(months), "month", "left_semi").unionByName(mark)
    side = lambda of, name, new: of(F.when(F.col("is_new") == new, F.col(name)))
    periods = rows.repartition("emp_id", "month").groupBy("emp_id", "month", "grain", "period_start").agg(
        side(F.sum, "working_ms", True).alias("working_ms"), side(F.min, "arrival_ms", True).alias("arrival_ms"),
        side(F.max, "working_ms", False).alias("old_working_ms"), side(F.max, "arrival_ms", False).alias("old_arrival_ms"),
        F.max("touched").alias("touched"))
    times = ["working_ms", "arrival_ms", "old_working_ms", "old_arrival_ms"]
    is_month = F.col("grain") == "month"
    months = periods.groupBy("emp_id", "month").agg(
        F.collect_list(F.when(~is_month, F.struct("grain", "period_start", *times))).alias("days"),
        F.sum("working_ms").alias("working_ms"), median_floor(F.col("arrival_ms")).alias("arrival_ms"),
        *[F.max(F.when(is_month, F.col(c))).alias(c) for c in times[2:]], F.max("touched").alias("touched")).where("touched")
    month = F.struct(F.lit("month").alias("grain"), F.col("month").alias("period_start"), *times)
    same = F.col("old_working_ms").eqNullSafe(F.col("working_ms")) & F.col("old_arrival_ms").eqNullSafe(F.col("arrival_ms"))
    return months.select("emp_id", F.inline(F.concat("days", F.array(month)))).where(~same)


def replace_event_files(spark: SparkSession, delivery: DataFrame, out: str, staging: str) -> DataFrame:
    """Take over delivered files, replacing their earlier versions; returns the summaries that this changes.

    ``delivery`` holds all rows of each of its files, in the archive's columns. The result has a row for every day and
    month row added, removed or changed, with the times before and after (null where there is none). Only valid sessions
    with a work date count. Delivering the same files again returns nothing.
    """
    tables = {"sessions": (STORED_SCHEMA, "source_file"), "files": (FILES_SCHEMA, "file_date"), "summaries": (SUMMARY_SCHEMA, "period_start")}
    for name, (schema, by) in tables.items():
        create_table(spark, f"{out}/{name}", schema, [by])
    table = lambda name: read_partitions(spark, f"{out}/{name}", tables[name][0], [tables[name][1]])
    merge = lambda name, rows, keys: merge_by_key(spark, rows, f"{out}/{name}", keys, tables[name][0], tables[name][1], f"{staging}/{name}")
    write = lambda rows, name: rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{staging}/{name}")
    files = lambda name: spark.read.schema(FILES_SCHEMA).parquet(f"{staging}/{name}")

    if not path_exists(spark, f"{staging}/_NEW"):
        write(file_checksums(delivery).join(table("files"), ["source_file", "rows", "checksum"], "left_anti"), "new-files")
        changed = files("new-files").select("source_file")
        write(changed.join(table("files"), "source_file", "left_anti"), "first-files")
        write(_with_working_times(delivery.select(*ROWS, "source_file").join(changed, "source_file", "left_semi")), "new-sessions")
        # All days of a file that comes for the first time are touched; there is nothing to compare.
        again = changed.join(files("first-files"), "source_file", "left_anti")
        new = _contributions(spark.read.schema(STORED_SCHEMA).parquet(f"{staging}/new-sessions"))
        old = _contributions(table("sessions"))
        write(_touched(*[side.join(again, "source_file", "left_semi") for side in (old, new)]), "touched")
        write_marker(spark, f"{staging}/_NEW")
    replace_partitions(spark, f"{out}/sessions", f"{staging}/new-sessions", STORED_SCHEMA, ["source_file"], True)

    if not path_exists(spark, f"{staging}/_CHANGES"):
        touched = spark.read.schema("emp_id string, work_date date").parquet(f"{staging}/touched")
        first = files("first-files").select("source_file", F.lit(True).alias("first"))
        contributions = _contributions(table("sessions")).join(first, "source_file", "left").withColumn("touched", F.col("first").isNotNull())
        sides = [contributions, table("summaries")]
        if files("first-files").isEmpty():
            # Corrections alone touch few employees.
            sides = [side.join(touched.select("emp_id").distinct(), "emp_id", "left_semi") for side in sides]
        write(_changes(*sides, touched), "changes")
        write_marker(spark, f"{staging}/_CHANGES")
    changes = spark.read.schema(f"{SUMMARY_SCHEMA}, old_working_ms bigint, old_arrival_ms bigint").parquet(f"{staging}/changes")
    if table("summaries").isEmpty():
        replace_partitions(spark, f"{out}/summaries", f"{staging}/changes", SUMMARY_SCHEMA, ["period_start"])
    else:
        merge("summaries", changes.select("emp_id", "grain", "working_ms", "arrival_ms", "period_start"), ["emp_id", "grain", "period_start"])
    merge("files", files("new-files"), ["source_file"])
    return changes.select("emp_id", "grain", "period_start", "old_working_ms", F.col("working_ms").alias("new_working_ms"),
                          "old_arrival_ms", F.col("arrival_ms").alias("new_arrival_ms"))


def read_summaries(spark: SparkSession, out: str) -> DataFrame:
    """All current day and month rows: emp_id, grain, period_start, working_ms, arrival_ms."""
    rows = read_partitions(spark, f"{out}/summaries", SUMMARY_SCHEMA, ["period_start"])
    return rows.where("working_ms is not null").select("emp_id", "grain", "period_start", "working_ms", "arrival_ms")
