"""Exact and approximate order statistics for groups of any size.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which is
fine for one employee's days but not for organisation-wide groups whose size grows with
the data. ``grouped_median_floor`` finds the exact median through two histogram levels
instead: value counts are aggregated map-side, a coarse histogram locates the bucket(s)
holding the middle rank(s), and only those buckets are scanned value by value. No task
ever holds more than one coarse histogram of a group or one bucket's distinct values.

``with_trailing_medians`` is for windows that slide over one employee's days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from punchcard.functions.columns import median_of_sorted


def grouped_median_floor(
    df: DataFrame, keys: Sequence[str], value: str, out: str, bucket_bits: int = 20
) -> DataFrame:
    """Per group of ``keys``: the floor of the exact median of ``value`` (nulls skipped).

    For an even count the median is the mean of the two middle values; its floor is
    computed in integer arithmetic. Groups without a non-null value get no row.
    Returns ``keys`` and ``out``.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
        .withColumn("__b", F.shiftright(F.col(value), bucket_bits))
    )
    per_group = Window.partitionBy(*keys)
    running = per_group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (
        counts.groupBy(*keys, "__b")
        .agg(F.sum("__c").alias("__bc"))
        .withColumn("__hi", F.sum("__bc").over(running))
        .withColumn("__n", F.sum("__bc").over(per_group))
        .withColumn("__lo", F.col("__hi") - F.col("__bc"))
        # 1-based ranks of the lower and upper middle values (equal for odd counts).
        .withColumn("__k1", F.call_function("div", F.col("__n") + F.lit(1), F.lit(2)))
        .withColumn("__k2", F.call_function("div", F.col("__n"), F.lit(2)) + F.lit(1))
        .where(
            ((F.col("__lo") < F.col("__k1")) & (F.col("__k1") <= F.col("__hi")))
            | ((F.col("__lo") < F.col("__k2")) & (F.col("__k2") <= F.col("__hi")))
        )
        .select(*keys, "__b", "__lo", "__k1", "__k2")
    )
    in_bucket = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Null-safe on the group keys: a null key is a group of its own.
    located = coarse.select(
        *[F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)],
        F.col("__b").alias("__gb"), "__lo", "__k1", "__k2",
    )
    cond = F.col("__b") == F.col("__gb")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__g{i}"))
    fine = (
        counts.join(located, cond)
        .withColumn("__cum", F.col("__lo") + F.sum("__c").over(in_bucket))
        .withColumn("__prev", F.col("__cum") - F.col("__c"))
    )

    def holds(rank: str):
        return (F.col("__prev") < F.col(rank)) & (F.col(rank) <= F.col("__cum"))

    picks = fine.groupBy(*keys).agg(
        F.min(F.when(holds("__k1"), F.col(value))).alias("__m1"),
        F.min(F.when(holds("__k2"), F.col(value))).alias("__m2"),
    )
    half_gap = F.call_function("div", F.col("__m2") - F.col("__m1"), F.lit(2))
    return picks.select(*keys, (F.col("__m1") + half_gap).cast("bigint").alias(out))


def with_trailing_medians(df: DataFrame, value: str, frames: Mapping[str, WindowSpec]) -> DataFrame:
    """Add the floor of the exact median of ``value`` over each frame, under the frame's name.

    The frames go from narrow to wide, and all end at the same row of the same order. So the widest frame's values
    are gathered once for each row, and a narrower frame holds the last of them. Frames without a value give null.
    """
    *_, widest = frames.values()
    counts = {f"__count_{name}": F.count(value).over(frame) for name, frame in frames.items()}
    gathered = df.withColumns({"__values": F.collect_list(value).over(widest), **counts})
    last = lambda n: F.slice("__values", F.size("__values") - n + 1, n)
    # Sorted in a step of its own, as the median uses the sorted values several times.
    ordered = {f"__sorted_{name}": F.sort_array(last(F.col(f"__count_{name}").cast("int"))) for name in frames}
    medians = {name: median_of_sorted(F.col(f"__sorted_{name}")) for name in frames}
    return gathered.withColumns(ordered).withColumns(medians).drop("__values", *counts, *ordered)
