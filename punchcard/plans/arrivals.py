"""Each employee's median arrival kept up to date without reading their history again.

A median can't be updated from the old median alone. So the store keeps an exact summary per employee: every
arrival time of day with the number of days on which it occurred. Summaries merge by adding counts, and a day that a
load replaces is taken out again with a count of -1. A load therefore reads its own day rows, the rows they replace,
and the summaries of their employees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.plans.partitions import create_table, finish_pending, read_partitions, replace_partitions
from punchcard.workspace import path_exists, write_marker

SUMMARY_SCHEMA = "emp_id string, arrivals array<struct<value:bigint,days:bigint>>, bucket int"
#: Parts of the table; a load rewrites those of its employees.
BUCKETS = 64


def summarize(days: DataFrame, value: str = "arrival_tod_ms") -> DataFrame:
    """emp_id and arrivals: the distinct values in order, each with its number of day rows. Nulls don't count."""
    return merged(days.where(F.col(value).isNotNull()).select("emp_id", F.array(F.struct(F.col(value).alias("value"), F.lit(1).cast("bigint").alias("days"))).alias("arrivals")))


def merged(*summaries: DataFrame) -> DataFrame:
    """One summary per employee with the counts of all; what adds up to nothing is left out."""
    rows = reduce(DataFrame.unionByName, [s.select("emp_id", F.inline("arrivals")) for s in summaries])
    counts = rows.groupBy("emp_id", "value").agg(F.sum("days").alias("days")).where("days != 0")
    return counts.groupBy("emp_id").agg(F.sort_array(F.collect_list(F.struct("value", "days"))).alias("arrivals"))


def without(summary: DataFrame) -> DataFrame:
    """The summary with all counts negated: merging it takes these days out."""
    return summary.withColumn("arrivals", F.transform("arrivals", lambda a: F.struct(a["value"].alias("value"), (-a["days"]).alias("days"))))


def median_of(arrivals: Column) -> Column:
    """The floored exact median of a summary."""
    total = F.aggregate(arrivals, F.lit(0).cast("bigint"), lambda n, a: n + a["days"])
    none = F.lit(None).cast("bigint")

    def step(state: Column, a: Column) -> Column:
        """The lower middle value is the first that reaches half of all days, the upper one the first beyond it."""
        seen = state["seen"] + a["days"]
        return F.struct(
            seen.alias("seen"),
            F.coalesce(state["low"], F.when(2 * seen >= state["total"], a["value"])).alias("low"),
            F.coalesce(state["high"], F.when(2 * seen > state["total"], a["value"])).alias("high"),
            state["total"].alias("total"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("seen"), none.alias("low"), none.alias("high"), total.alias("total"))
    return F.aggregate(arrivals, start, step, lambda s: s["low"] + F.shiftright(s["high"] - s["low"], 1))


def update_arrivals(spark: SparkSession, path: str, replaced: DataFrame, days: DataFrame, staging: str) -> None:
    """Bring the stored summaries up to date with a load of ``days`` that replaces the day rows ``replaced``.

    Both hold emp_id and arrival_tod_ms. ``staging`` is reserved for this one load: calling again with the same folder
    finishes it, and counts nothing twice.
    """
    create_table(spark, path, SUMMARY_SCHEMA, ["bucket"])
    if not path_exists(spark, f"{staging}/_STAGED"):
        finish_pending(spark, path, SUMMARY_SCHEMA, ["bucket"])
        change = merged(summarize(days), without(summarize(replaced))).withColumn("bucket", bucket_of(F.col("emp_id")))
        touched = [r.bucket for r in change.select("bucket").distinct().collect()]
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path).where(F.col("bucket").isin(touched))
        new = merged(stored, change).withColumn("bucket", bucket_of(F.col("emp_id")))
        new.write.mode("overwrite").parquet(f"{staging}/summaries")
        write_marker(spark, f"{staging}/_STAGED")
    replace_partitions(spark, path, f"{staging}/summaries", SUMMARY_SCHEMA, ["bucket"])


def bucket_of(emp_id: Column) -> Column:
    return F.pmod(F.hash(emp_id), F.lit(BUCKETS))


def read_medians(spark: SparkSession, path: str) -> DataFrame:
    """emp_id, days_present and median_arrival_tod_ms of every employee, from the stored summaries alone."""
    rows = read_partitions(spark, path, SUMMARY_SCHEMA, ["bucket"])
    days = F.aggregate("arrivals", F.lit(0).cast("bigint"), lambda n, a: n + a["days"])
    return rows.select("emp_id", days.alias("days_present"), median_of(F.col("arrivals")).alias("median_arrival_tod_ms"))
