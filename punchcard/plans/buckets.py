"""A copy of the summary store in which each employee's rows lie together, for joins that don't move it.

The store's own layout suits loads, which replace whole days and months. Lookups and joins by employee shuffle it
each time. A bucketed table is dealt by employee once, when it is written: joins then move only the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.plans.store import STORE_COLUMNS, read_store

#: Buckets of the table, each read by one task. With fewer than `spark.sql.shuffle.partitions`, Spark may move the table
#: after all, to have more tasks.
BUCKETS = 256


def write_bucketed(spark: SparkSession, store_path: str, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the day and month rows of a store as a table bucketed by employee at ``path``; returns the table.

    ``table`` is its name in Spark's catalog, and must be new.
    """
    rows = read_store(spark, store_path).select(*STORE_COLUMNS, "grain")
    rows.repartition(buckets, "empid").write.bucketBy(buckets, "empid").sortBy("empid").option("path", path).saveAsTable(table)
    return spark.table(table)


def open_bucketed(spark: SparkSession, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """The table written at ``path``, also in a session whose catalog doesn't know it yet."""
    columns = "empid string, workingtime bigint, absenttime bigint, arrivaltime bigint, period string, grain string"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY (empid) SORTED BY (empid) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)
