"""Running totals within groups of any size, computed by many tasks for one group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, on average.
ROWS_PER_SLOT = 10_000


def running_before(rows: DataFrame, group: str, value: str, draw: str, ties: list[Column], total_rows: int) -> DataFrame:
    """Add `before`: the sum of `value` over the rows of the same group that precede the row.

    Rows are ordered by `draw`, a column of random 64-bit numbers, then by `ties`. The range of `draw`
    is cut into equal slots; each slot of a group is sorted on its own, and the totals of the slots
    before it are added. So a group that holds most rows is spread over as many tasks as the others.
    `group` must not be null. `value` must not be negative or null.
    """
    bits = max(0, (total_rows // ROWS_PER_SLOT).bit_length())
    slotted = rows.withColumn("slot", F.shiftrightunsigned(F.col(draw), 64 - bits) if bits else F.lit(0).cast("long"))
    slots = slotted.groupBy(group, "slot").agg(F.sum(value).alias("slot_total"))
    earlier = Window.partitionBy(group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.select(group, "slot", F.coalesce(F.sum("slot_total").over(earlier), F.lit(0)).alias("slot_before"))
    inside = Window.partitionBy(group, "slot").orderBy(draw, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = slotted.withColumn("before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, [group, "slot"]).withColumn("before", F.col("before") + F.col("slot_before")).drop("slot", "slot_before")
