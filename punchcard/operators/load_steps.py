"""The steps a day load performs against the summary store, as separate operators.

A load takes a batch of five-column day rows (empid, workingtime, absenttime,
arrivaltime, period) and the scanned store (``plans.store.scan_summary``: empid,
period, grain, period_start and the three measures). Each step below is one relational
operation of that load, exposed on its own so a data team can inspect what a load is
about to touch before running it: which stored rows it looks up, which month rows it
joins to, which months it would seed, and each batch row's history median.

Every step is a join keyed by employee (and month), a left-semi/anti join or a
grouping bounded by the calendar, so no group grows with the number of employees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import (
    date_literal,
    day_label,
    median_floor,
    median_of_values,
    month_label,
    month_start,
)

MEASURES = ["workingtime", "absenttime", "arrivaltime"]
SCANNED = ["empid", "period", "grain", "period_start", *MEASURES]


def _batch_dates(batch: DataFrame) -> DataFrame:
    """Batch day rows with their date and first day of month."""
    return batch.withColumn("work_date", F.to_date(F.col("period"))).withColumn(
        "month_start", month_start(F.col("work_date"))
    )


def well_formed_lines(classified: DataFrame) -> DataFrame:
    """Incoming lines that become sessions, unchanged; malformed lines are dropped.

    ``classified`` is the output of ``sources.lines.classify_lines``; the dropped lines
    are exactly those of ``rejected_lines``.
    """
    return classified.where(F.col("reason").isNull()).select("source_file", "line_no", "line")


def rows_of_grain(scanned: DataFrame, grain: str) -> DataFrame:
    """Stored rows of one grain ('day' or 'month')."""
    return scanned.where(F.col("grain") == F.lit(grain)).select(*SCANNED)


def rows_of_period(scanned: DataFrame, grain: str, period_start) -> DataFrame:
    """Stored rows of one period, matched on grain and period start.

    Matching on the decoded start rather than the label text treats 2017-1 and 2017-01
    as the same month; a filter on both labels also reaches the scan. ``period_start`` is a
    date, its text or a column; None selects nothing.
    """
    start = period_start if isinstance(period_start, Column) else date_literal(period_start)
    labels = [day_label(start)] if grain == "day" else [month_label(start), F.date_format(start, "yyyy-MM")]
    chosen = F.col("period").isin(labels) & (F.col("grain") == F.lit(grain)) & (F.col("period_start") == start)
    return scanned.where(chosen).select(*SCANNED)


def summaries_of_employees(scanned: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows, of every grain, of the employees that appear in the batch.

    A left-semi join: each stored row appears once however many batch rows its
    employee has. The batch's ids are deduplicated first, which combines map-side, so
    an employee with many batch rows sends one id per map task through the shuffle.
    """
    return scanned.join(batch.select("empid").distinct(), "empid", "left_semi").select(*SCANNED)


def day_to_month(batch: DataFrame, scanned: DataFrame) -> DataFrame:
    """Each batch day row beside its employee's stored row for the month of that day.

    A left join on (employee, month start): a day whose month is not stored keeps null
    month columns.
    """
    months = rows_of_grain(scanned, "month").select(
        "empid",
        F.col("period_start").alias("month_start"),
        F.col("period").alias("month_period"),
        F.col("workingtime").alias("month_workingtime"),
        F.col("absenttime").alias("month_absenttime"),
        F.col("arrivaltime").alias("month_arrivaltime"),
    )
    return _batch_dates(batch).join(months, ["empid", "month_start"], "left").select(
        "empid", "period", *MEASURES,
        "month_period", "month_workingtime", "month_absenttime", "month_arrivaltime",
    )


def month_seeds(batch: DataFrame, scanned: DataFrame) -> DataFrame:
    """Month rows to create for (employee, month) pairs the store has no month row for.

    The batch day rows of such a month are summed and their arrival median taken (one
    day row is copied under the month label). Five-column rows, month labels as yyyy-M.
    An employee's month holds at most 31 day rows, which bounds the median buffer.
    """
    stored = rows_of_grain(scanned, "month").select("empid", F.col("period_start").alias("month_start"))
    missing = _batch_dates(batch).join(stored, ["empid", "month_start"], "left_anti")
    return missing.groupBy("empid", "month_start").agg(
        F.sum("workingtime").alias("workingtime"),
        F.sum("absenttime").alias("absenttime"),
        median_floor(F.col("arrivaltime")).alias("arrivaltime"),
    ).select("empid", *MEASURES, month_label(F.col("month_start")).alias("period"))


def with_history_median(batch: DataFrame, scanned: DataFrame) -> DataFrame:
    """Each batch day row with its employee's median arrival over the whole day history.

    The history is the stored day rows with the batch applied: a batch row replaces the
    stored row of its (employee, day). An employee has at most one day row per date, so
    the history is bounded by the calendar.

    Stored and batch days are unioned and partitioned by employee once; the choice of
    row per (employee, day) and the medians then need no other shuffle, and the batch is
    read a single time. Each employee's arrivals are gathered and sorted once.
    """
    batch_days = _batch_dates(batch).select(
        "empid", "work_date", "period", "arrivaltime", F.lit(1).alias("from_batch")
    )
    stored_days = rows_of_grain(scanned, "day").select(
        "empid",
        F.col("period_start").alias("work_date"),
        F.col("period"),
        "arrivaltime",
        F.lit(0).alias("from_batch"),
    )
    # One row per (employee, day); a batch row wins over the stored one.
    history = (
        batch_days.unionByName(stored_days)
        .repartition("empid")
        .groupBy("empid", "work_date")
        .agg(F.max_by(F.struct("period", "arrivaltime", "from_batch"), F.col("from_batch")).alias("h"))
        .select("empid", "h.*")
    )
    employees = history.groupBy("empid").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.collect_list("arrivaltime").alias("arrivals"),
        F.collect_list(F.when(F.col("from_batch") == 1, F.struct("period", "arrivaltime"))).alias("loaded"),
    )
    medians = employees.where(F.size("loaded") > 0).select(
        "empid", "history_days", median_of_values(F.col("arrivals")).alias("median_arrival"), "loaded"
    )
    return medians.select("empid", "history_days", "median_arrival", F.inline("loaded")).select(
        "empid", "period", "arrivaltime", "history_days", "median_arrival"
    )


def period_presence(batch: DataFrame, scanned: DataFrame) -> DataFrame:
    """For each day and month the batch touches: whether the store holds it, and how many rows.

    The labels come from the batch (bounded by the calendar); the stored counts are one
    aggregate over the store, combined map-side.
    """
    both = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("work_date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.col("month_start").alias("period_start")),
    )
    labels = _batch_dates(batch).select(F.inline(both)).distinct()
    counts = scanned.groupBy("grain", "period_start").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = labels.join(counts, ["grain", "period_start"], "left")
    label = F.when(F.col("grain") == "day", day_label(F.col("period_start"))).otherwise(
        month_label(F.col("period_start"))
    )
    rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    return out.select("grain", "period_start", label.alias("period"), (rows > 0).alias("loaded"), rows.alias("stored_rows"))


def file_backlog(accepted: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per incoming file: how much of it lands on days the store already holds.

    ``accepted`` holds accepted sessions (source_file, emp_id, work_date, ...). For each
    file: accepted lines, lines whose (employee, work date) already has a stored day row,
    the number of such stored day rows a load of the file would rewrite, and the number
    of new day rows it would add. Sizes a reload before running it. Lines are first
    reduced to (file, employee, day) counts, combined map-side, before the one join.
    """
    pairs = accepted.groupBy("source_file", "emp_id", "work_date").agg(F.count(F.lit(1)).alias("lines"))
    stored = rows_of_grain(scanned, "day").select(
        F.col("empid").alias("emp_id"), F.col("period_start").alias("work_date"), F.lit(True).alias("stored")
    )
    on_stored = F.col("stored").isNotNull()
    return (
        pairs.join(stored, ["emp_id", "work_date"], "left")
        .groupBy("source_file")
        .agg(
            F.sum("lines").alias("accepted_lines"),
            F.coalesce(F.sum(F.when(on_stored, F.col("lines"))), F.lit(0)).alias("lines_on_stored_days"),
            F.count(F.when(on_stored, F.lit(1))).alias("stored_days_changed"),
            F.count(F.when(~on_stored, F.lit(1))).alias("new_days"),
        )
        .select(
            "source_file",
            F.col("accepted_lines").cast("bigint").alias("accepted_lines"),
            F.col("lines_on_stored_days").cast("bigint").alias("lines_on_stored_days"),
            "stored_days_changed",
            "new_days",
        )
    )
