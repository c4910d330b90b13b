"""The summary store: day and month rows keyed by (empid, period).

Layout: Parquet partitioned by ``grain`` ('day', 'month' or 'other') and ``period``
(the label itself, 2017-01-05 or 2017-1), so each label is one folder and every upsert
rewrites only the folders it touches, by dynamic partition overwrite.

Crash safety: an upsert first writes the complete new content of every touched
partition to a staging folder and drops a ``_STAGED`` marker there; only then are the
store's partitions replaced from that copy, followed by a ``_DONE`` marker. Readers take
partitions that are being replaced from the copy (``plans.partitions``). A run that
stops before ``_STAGED`` left the store untouched and simply starts over; a run that stops
after it re-applies the staged copy. Either way no row is lost or counted twice, and
re-running a finished upsert changes nothing.
"""

from __future__ import annotations

import calendar as pycal
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.columns import median_floor
from punchcard.plans.partitions import finish_pending, read_partitions, replace_partitions
from punchcard.workspace import path_exists, write_marker

STORE_COLUMNS = ["empid", "workingtime", "absenttime", "arrivaltime", "period"]

STORE_SCHEMA = T.StructType([
    T.StructField("empid", T.StringType()),
    T.StructField("workingtime", T.LongType()),
    T.StructField("absenttime", T.LongType()),
    T.StructField("arrivaltime", T.LongType()),
    T.StructField("grain", T.StringType()),
    T.StructField("period", T.StringType()),
])

PARTITIONED_BY = ["grain", "period"]

# Labels: a padded date; a month as yyyy-M (the store's own form) or yyyy-MM.
DAY_LABEL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_LABEL = r"^[0-9]{4}-(?:0?[1-9]|1[0-2])\z"


def label_day(period: Column) -> Column:
    """The date of a day label, null unless it is a real padded date."""
    return F.when(period.rlike(DAY_LABEL), F.try_to_date(period, "yyyy-MM-dd"))


def label_month(period: Column) -> Column:
    """The first day of the month of a month label, or null."""
    year = F.substring_index(period, "-", 1).try_cast("int")
    month = F.substring_index(period, "-", -1).try_cast("int")
    return F.when(period.rlike(MONTH_LABEL), F.make_date(year, month, F.lit(1)))


def grain_of(period: Column) -> Column:
    return (
        F.when(label_day(period).isNotNull(), F.lit("day"))
        .when(label_month(period).isNotNull(), F.lit("month"))
        .otherwise(F.lit("other"))
    )


def scan_summary(store: DataFrame) -> DataFrame:
    """Store rows with a day or month label, with grain and period start decoded.

    Rows with any other label are left out. Equal (empid, period) rows are copies, so
    one is kept.
    """
    p = F.col("period")
    return (
        store.dropDuplicates(["empid", "period"])
        .withColumn("grain", grain_of(p))
        .where(F.col("grain") != "other")
        .select(
            "empid",
            "period",
            "grain",
            F.coalesce(label_day(p), label_month(p)).alias("period_start"),
            "workingtime",
            "absenttime",
            "arrivaltime",
        )
    )


def import_store(legacy: DataFrame, path: str) -> None:
    """Write a five-column legacy summary table as a partitioned store (replacing ``path``).

    Rows that repeat an (empid, period) key are copies; one is kept. The write is
    rebalanced by label: small labels share a task, a very large one is split.
    """
    rows = legacy.select(*STORE_COLUMNS).dropDuplicates(["empid", "period"]).withColumn("grain", grain_of(F.col("period")))
    (
        rows.hint("rebalance", "grain", "period")
        .write.mode("overwrite")
        .partitionBy("grain", "period")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All store rows, with the partition columns grain and period (read as text)."""
    return read_partitions(spark, path, STORE_SCHEMA, PARTITIONED_BY)


def store_rows(spark: SparkSession, path: str) -> DataFrame:
    """The store in the five-column legacy format."""
    return read_store(spark, path).select(*STORE_COLUMNS)


def _month_label_of(day: Column) -> Column:
    return F.date_format(day, "yyyy-M")


def _days_of_months(months: Iterable[tuple[str, str]]) -> list[str]:
    """Day labels of months given as the year and month parts of such labels; years may exceed 9999."""
    labels = []
    for year, month in months:
        last = pycal.monthrange(abs(int(year)), int(month))[1]
        labels += [f"{year}-{month}-{day:02d}" for day in range(1, last + 1)]
    return labels


def month_rows_from_days(days: DataFrame) -> DataFrame:
    """Month rows (five columns) from store day rows: sums and floored median arrival, nulls skipped.

    An employee's month holds at most 31 day rows, so the median buffer is bounded.
    """
    return (
        days.withColumn("__d", F.to_date(F.col("period")))
        .groupBy("empid", _month_label_of(F.col("__d")).alias("period"))
        .agg(
            F.sum("workingtime").alias("workingtime"),
            F.sum("absenttime").alias("absenttime"),
            median_floor(F.col("arrivaltime")).alias("arrivaltime"),
        )
        .select(*STORE_COLUMNS)
    )


def _replace_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows whose (empid, period) is not in ``new``, plus all of ``new``."""
    kept = old.select(*STORE_COLUMNS).join(new.select("empid", "period"), ["empid", "period"], "left_anti")
    return kept.unionByName(new.select(*STORE_COLUMNS))


def stage_day_upsert(
    spark: SparkSession, store_path: str, new_days: DataFrame, staging: str, refresh_months: bool = True
) -> None:
    """Compute the new content of every partition an upsert of ``new_days`` touches.

    ``new_days`` holds five-column day rows. Each replaces the stored row of its
    (empid, period) or is added. With ``refresh_months``, the month rows of the
    employees concerned are recomputed from the day rows of their month as they will be
    after the upsert. Writes the staged partitions and the ``_STAGED`` marker.
    """
    finish_pending(spark, store_path, STORE_SCHEMA, PARTITIONED_BY)
    new_days = new_days.select(*STORE_COLUMNS)
    touched = sorted(r.period for r in new_days.select("period").distinct().collect())
    store = read_store(spark, store_path)
    old_days = store.where((F.col("grain") == "day") & F.col("period").isin(touched))
    merged_days = _replace_keys(old_days, new_days).withColumn("grain", F.lit("day"))
    staged = merged_days
    if refresh_months and touched:
        months = sorted({tuple(p.rsplit("-", 2)[:2]) for p in touched})
        month_labels = [f"{year}-{int(month)}" for year, month in months]
        untouched_days = store.where(
            (F.col("grain") == "day")
            & F.col("period").isin(_days_of_months(months))
            & ~F.col("period").isin(touched)
        ).select(*STORE_COLUMNS)
        concerned = new_days.select("empid", _month_label_of(F.to_date(F.col("period"))).alias("__m")).distinct()
        month_days = (
            untouched_days.unionByName(merged_days.select(*STORE_COLUMNS))
            .withColumn("__m", _month_label_of(F.to_date(F.col("period"))))
            .join(concerned, ["empid", "__m"], "left_semi")
            .drop("__m")
        )
        new_months = month_rows_from_days(month_days)
        old_months = store.where((F.col("grain") == "month") & F.col("period").isin(month_labels))
        merged_months = _replace_keys(old_months, new_months).withColumn("grain", F.lit("month"))
        staged = staged.unionByName(merged_months)
    staged.hint("rebalance", "grain", "period").write.mode("overwrite").partitionBy("grain", "period").parquet(
        f"{staging}/partitions"
    )
    write_marker(spark, f"{staging}/_STAGED")


def apply_staged(spark: SparkSession, store_path: str, staging: str) -> None:
    """Replace the store partitions present in the staging copy, then mark the upsert done."""
    replace_partitions(spark, store_path, f"{staging}/partitions", STORE_SCHEMA, PARTITIONED_BY)
    write_marker(spark, f"{staging}/_DONE")


def upsert_days(
    spark: SparkSession, store_path: str, new_days: DataFrame, staging: str, refresh_months: bool = True
) -> None:
    """Insert or replace day rows (and refresh their month rows), resumable via ``staging``.

    ``staging`` must be a folder reserved for this one upsert; calling again with the same
    folder finishes an interrupted upsert or does nothing if it completed.
    """
    if path_exists(spark, f"{staging}/_DONE"):
        return
    if not path_exists(spark, f"{staging}/_STAGED"):
        stage_day_upsert(spark, store_path, new_days, staging, refresh_months)
    apply_staged(spark, store_path, staging)


def refresh_all_months(spark: SparkSession, store_path: str, staging: str) -> None:
    """Recompute every month row that has day rows from the store's own day rows.

    Month rows of months without day rows, and all day rows, stay as they are.
    """
    if path_exists(spark, f"{staging}/_DONE"):
        return
    if not path_exists(spark, f"{staging}/_STAGED"):
        finish_pending(spark, store_path, STORE_SCHEMA, PARTITIONED_BY)
        store = read_store(spark, store_path)
        days = store.where(F.col("grain") == "day").select(*STORE_COLUMNS)
        new_months = month_rows_from_days(days)
        labels = sorted(r.period for r in new_months.select("period").distinct().collect())
        old_months = store.where((F.col("grain") == "month") & F.col("period").isin(labels))
        merged = _replace_keys(old_months, new_months).withColumn("grain", F.lit("month"))
        merged.hint("rebalance", "grain", "period").write.mode("overwrite").partitionBy("grain", "period").parquet(
            f"{staging}/partitions"
        )
        write_marker(spark, f"{staging}/_STAGED")
    apply_staged(spark, store_path, staging)


def day_rows_for_store(accepted: DataFrame, expected_ms: int) -> DataFrame:
    """Five-column day rows from accepted sessions (emp_id, login_ms, logout_ms, work_date).

    Sessions whose login lies beyond all dates have no work date and give no row.
    """
    return accepted.where(F.col("work_date").isNotNull()).groupBy("emp_id", "work_date").agg(
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("workingtime"),
        F.min("login_ms").alias("arrivaltime"),
    ).select(
        F.col("emp_id").alias("empid"),
        "workingtime",
        (F.lit(expected_ms).cast("bigint") - F.col("workingtime")).alias("absenttime"),
        "arrivaltime",
        F.date_format(F.col("work_date"), "yyyy-MM-dd").alias("period"),
    )


def add_to_days(spark: SparkSession, store_path: str, more: DataFrame, staging: str, expected_ms: int) -> None:
    """Add the times of day rows to those stored for the same employee and day, and refresh their month rows.

    Working times add up, and the earlier arrival stays. ``more`` holds five-column day rows, one for an employee and
    day, and should be a stored table. ``staging`` is reserved for this one addition: calling again with the same
    folder adds nothing twice.
    """
    if path_exists(spark, f"{staging}/_DONE"):
        return
    finish_pending(spark, store_path, STORE_SCHEMA, PARTITIONED_BY)
    periods = [r.period for r in more.select("period").distinct().collect()]
    stored = read_store(spark, store_path).where((F.col("grain") == "day") & F.col("period").isin(periods))
    known = stored.select(*STORE_COLUMNS).join(more.select("empid", "period"), ["empid", "period"], "left_semi")
    totals = known.select(*STORE_COLUMNS).unionByName(more.select(*STORE_COLUMNS)).groupBy("empid", "period").agg(
        F.sum("workingtime").alias("workingtime"), F.min("arrivaltime").alias("arrivaltime")
    )
    absent = F.lit(expected_ms).cast("bigint") - F.col("workingtime")
    upsert_days(spark, store_path, totals.withColumn("absenttime", absent), staging)
