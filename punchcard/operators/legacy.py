"""Replay of the legacy summary store, for migration checks.

The legacy loader processed one daily file at a time and kept state only in its table:

* a load of file D groups the file's valid rows by employee alone and stores (working,
  absent, first arrival) under the date of the arrival, replacing what that date had;
* if the month of D has no stored row at all, the day rows are copied as month rows,
  each under the month of its own date;
* otherwise each employee's month row is incremented by the day's sums, so reloading a
  file counts it again, and its arrival becomes the median of all of that employee's
  stored day rows, across every month.

Replaying loads one by one would reread the whole table per day. The final state has a
closed form instead: a month row holds the sums of all loads since it was last copied,
and the median of the day rows as stored at its last load. Files must first be loaded in
order of their dates, as the legacy schedule did, and hold no logins of later months;
reloads may follow in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import day_label, median_of_values, month_label, utc_date
from punchcard.policy import DEFAULT_POLICY, Policy
from punchcard.sources.archive import file_date


def file_day_rows(sessions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What one legacy load computes per employee: (emp_id, work_date, working, arrival, absent, login_date).

    ``sessions`` are valid archived sessions with source_file. ``work_date`` is the file's
    date and ``login_date`` that of the first arrival, under which the row is stored. This
    is the only step that reads the sessions; callers that replay several series may write
    it once.
    """
    return (
        sessions.withColumn("work_date", file_date(F.col("source_file")))
        .groupBy("emp_id", "work_date")
        .agg(
            F.sum(F.col("logout_ms") - F.col("login_ms")).alias("working"),
            F.min("login_ms").alias("arrival"),
        )
        .withColumn("absent", F.lit(policy.expected_ms).cast("bigint") - F.col("working"))
        .withColumn("login_date", utc_date(F.col("arrival")))
        .where(F.col("login_date").isNotNull())
    )


def load_series(per_file: DataFrame, reload_last: int = 0) -> DataFrame:
    """Loads (seq, work_date): every file date of ``file_day_rows`` once in order, then the last ``reload_last`` again."""
    dates = per_file.select("work_date").where(F.col("work_date").isNotNull()).distinct()
    ordered = Window.orderBy("work_date")
    first = dates.select("work_date", F.row_number().over(ordered).alias("seq"))
    if reload_last <= 0:
        return first
    newest = Window.orderBy(F.col("work_date").desc())
    total = F.lit(first.agg(F.max("seq")).first()[0])
    again = (
        first.withColumn("__r", F.row_number().over(newest))
        .where(F.col("__r") <= reload_last)
        .select("work_date", (total + F.row_number().over(ordered)).alias("seq"))
    )
    return first.unionByName(again)


def legacy_replay(sessions: DataFrame, loads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The legacy store (empid, workingtime, absenttime, arrivaltime, period) after ``loads``.

    ``sessions`` are valid archived sessions with source_file; ``loads`` holds (seq,
    work_date), the order in which files were loaded (a date may repeat).
    """
    return replay_file_days(file_day_rows(sessions, policy), loads)


def replay_file_days(per_file: DataFrame, loads: DataFrame) -> DataFrame:
    """``legacy_replay`` from the output of ``file_day_rows``."""
    batches = per_file.join(loads, "work_date").withColumn("file_month", month_label(F.col("work_date")))
    # Loads copy their day rows until one of them leaves a row for the file's own month.
    own_month = month_label(F.col("login_date")) == F.col("file_month")
    month_first = batches.where(own_month).groupBy("file_month").agg(F.min("seq").alias("first_seq"))
    batches = batches.join(month_first, "file_month", "left")

    # Each stored day row, and the load that replaced it.
    same_day = Window.partitionBy("emp_id", "login_date").orderBy("seq")
    stored = batches.withColumn("replaced_by", F.lead("seq").over(same_day))

    creates = F.col("first_seq").isNull() | (F.col("seq") <= F.col("first_seq"))
    changes = batches.select(
        "emp_id", "seq", "working", "absent", "arrival",
        F.when(creates, month_label(F.col("login_date"))).otherwise(F.col("file_month")).alias("month"),
        F.when(creates, F.col("seq")).alias("copied"),
    )
    months = (
        changes.withColumn("since", F.max("copied").over(Window.partitionBy("emp_id", "month")))
        .where(F.col("since").isNull() | (F.col("seq") >= F.col("since")))
        .groupBy("emp_id", "month", "since")
        .agg(
            F.sum("working").alias("working"),
            F.sum("absent").alias("absent"),
            F.max("seq").alias("last_seq"),
            F.max_by("arrival", "seq").alias("last_arrival"),
        )
    )
    # One array an employee, bounded by the days loaded; a median only for each month row.
    histories = stored.groupBy("emp_id").agg(F.collect_list(F.struct("seq", "replaced_by", "arrival")).alias("days"))

    def is_stored(day):
        return (day["seq"] <= F.col("last_seq")) & (day["replaced_by"].isNull() | (day["replaced_by"] > F.col("last_seq")))

    arrivals = F.transform(F.filter("days", is_stored), lambda day: day["arrival"])
    month_rows = months.join(histories, "emp_id").select(
        F.col("emp_id").alias("empid"),
        F.col("working").alias("workingtime"),
        F.col("absent").alias("absenttime"),
        F.when(F.col("last_seq") == F.col("since"), F.col("last_arrival"))
        .otherwise(median_of_values(arrivals))
        .alias("arrivaltime"),
        F.col("month").alias("period"),
    )
    day_rows = stored.where(F.col("replaced_by").isNull()).select(
        F.col("emp_id").alias("empid"),
        F.col("working").alias("workingtime"),
        F.col("absent").alias("absenttime"),
        F.col("arrival").alias("arrivaltime"),
        day_label(F.col("login_date")).alias("period"),
    )
    return day_rows.unionByName(month_rows)


def compare_with_store(replayed: DataFrame, store: DataFrame) -> DataFrame:
    """Replayed legacy rows beside the stored ones: status same, different or missing_in_store."""
    stored = store.dropDuplicates(["empid", "period"]).select(
        "empid",
        "period",
        F.col("workingtime").alias("stored_workingtime"),
        F.col("absenttime").alias("stored_absenttime"),
        F.col("arrivaltime").alias("stored_arrivaltime"),
    )
    joined = replayed.join(stored, ["empid", "period"], "left")
    same = (
        F.col("workingtime").eqNullSafe(F.col("stored_workingtime"))
        & F.col("absenttime").eqNullSafe(F.col("stored_absenttime"))
        & F.col("arrivaltime").eqNullSafe(F.col("stored_arrivaltime"))
    )
    status = (
        F.when(F.col("stored_workingtime").isNull() & F.col("stored_arrivaltime").isNull() & F.col("stored_absenttime").isNull(), F.lit("missing_in_store"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.withColumn("status", status)
