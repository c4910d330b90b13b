"""Full recomputation of day, ISO-week and month summaries as one partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.operators.rollup import period_rows

SUMMARY_SCHEMA = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("working_ms", T.LongType()),
    T.StructField("absent_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("arrival_tod_ms", T.LongType()),
    T.StructField("days_present", T.LongType()),
    T.StructField("grain", T.StringType()),
    T.StructField("period_start", T.DateType()),
])

COLUMNS = [
    "emp_id", "grain", "period_start", "period", "working_ms", "absent_ms",
    "arrival_ms", "arrival_tod_ms", "days_present",
]


def summary_rows(days: DataFrame) -> DataFrame:
    """Day, week and month rows of every employee in one frame, tagged by ``grain``."""
    day_part = days.select(
        "emp_id",
        F.lit("day").alias("grain"),
        F.col("work_date").alias("period_start"),
        "period",
        "working_ms",
        "absent_ms",
        "arrival_ms",
        "arrival_tod_ms",
        F.lit(1).cast("bigint").alias("days_present"),
    )
    parts = [day_part]
    for grain in ("week", "month"):
        parts.append(period_rows(days, grain).select(
            "emp_id", F.lit(grain).alias("grain"), "period_start", "period", "working_ms",
            "absent_ms", "arrival_ms", "arrival_tod_ms", "days_present",
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rebuild_summary(spark: SparkSession, days: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with all summaries, partitioned by grain and period_start.

    Rows are rebalanced by (grain, period_start) before writing, so partitions get few
    files without any single task taking a very large one; the whole table is
    overwritten, never appended to.
    """
    rows = summary_rows(days)
    (
        rows.hint("rebalance", "grain", "period_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("grain", "period_start")
        .parquet(path)
    )
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*COLUMNS)
