"""Ready-to-run jobs: each reads the attendance tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet file per
table (badge_sessions, badge_lines, summary_store, staff, departments). Jobs that write
(stores, quarantines, exports, stream sinks) do so under a new run folder beneath the
session's ``spark.checkpoint.dir``.
"""
