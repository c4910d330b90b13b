"""Exact headcounts of any period from daily bitmaps, without reading the sessions again.

Daily headcounts can't be added up, as people come on several days. Therefore employees are numbered, and
each date keeps a bitmap of the numbers present. The bitmaps of any dates merge by OR, and the bits of the result
are the employees present on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import date_bounds
from punchcard.workspace import staged

HORIZONS = (7, 30, 60, 90)


def number_employees(sessions: DataFrame) -> DataFrame:
    """A place for every employee: emp_id, part, number (from 1 in each part).

    Each part is numbered by a task of its own, so no task sees all employees.
    """
    ids = staged(sessions.select("emp_id").distinct().withColumn("part", F.spark_partition_id()), "employee-parts")
    return ids.withColumn("number", F.row_number().over(Window.partitionBy("part").orderBy("emp_id")).cast("long"))


def daily_bitmaps(sessions: DataFrame, numbers: DataFrame) -> DataFrame:
    """Who was present on each date: work_date, part, bucket, present (a bitmap of up to 32,768 employees).

    ``numbers`` holds the places of all employees of ``sessions``; bitmaps made with the same places can be merged.
    """
    days = sessions.where(F.col("work_date").isNotNull()).select("emp_id", "work_date").distinct().join(numbers, "emp_id")
    return days.groupBy("work_date", "part", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("present")
    )


def headcount_between(bitmaps: DataFrame, start, end) -> int:
    """Employees present on any date from start to end inclusive."""
    between = bitmaps.where(F.col("work_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    merged = between.groupBy("part", "bucket").agg(F.bitmap_or_agg("present").alias("present"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("present")), F.lit(0))).first()[0]


def trailing_headcount(bitmaps: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Employees present in the days up to each date: work_date, horizon_days, headcount.

    There is a row for every date from the first to the last and every horizon. ``bitmaps`` should be a stored table.
    The work grows with dates and blocks of employees, not with sessions.
    """
    dates = F.explode(F.sequence(*date_bounds(bitmaps))).alias("work_date")
    every = bitmaps.select("part", "bucket").distinct().select("part", "bucket", dates)
    days = every.join(bitmaps, ["part", "bucket", "work_date"], "left").withColumn("day", F.unix_date("work_date"))
    up_to = Window.partitionBy("part", "bucket").orderBy("day")
    counted = days.select("work_date", *[
        F.bitmap_count(F.bitmap_or_agg("present").over(up_to.rangeBetween(1 - n, 0))).alias(f"d{n}") for n in horizons
    ])
    totals = counted.groupBy("work_date").agg(*[F.coalesce(F.sum(f"d{n}"), F.lit(0)).alias(f"d{n}") for n in horizons])
    rows = F.array(*[F.struct(F.lit(n).alias("horizon_days"), F.col(f"d{n}").alias("headcount")) for n in horizons])
    return totals.select("work_date", F.inline(rows))
