"""Valid sessions from the archived session records.

A record is a valid session when it names an employee and both instants are plain
base-10 integers within 64 bits. The employee id is kept exactly as written: case,
spaces and non-ASCII letters all distinguish ids. Repeated and overlapping records are
kept; the jobs that consume them decide how they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import epoch_ms, utc_date


def valid_sessions(archive: DataFrame) -> DataFrame:
    """(emp_id, login_ms, logout_ms, source_file, work_date) for every valid record.

    ``work_date`` is the UTC date of the login. The null check on ``emp_id`` is pushed
    into the Parquet scan; only the four used columns are read.
    """
    return (
        archive.where(F.col("emp_id").isNotNull())
        .select(
            "emp_id",
            epoch_ms(F.col("login_time")).alias("login_ms"),
            epoch_ms(F.col("logout_time")).alias("logout_ms"),
            "source_file",
        )
        .where(F.col("login_ms").isNotNull() & F.col("logout_ms").isNotNull())
        .withColumn("work_date", utc_date(F.col("login_ms")))
    )


def session_durations(archive: DataFrame) -> DataFrame:
    """Each valid session with its typed instants, work date and signed duration."""
    return valid_sessions(archive).select(
        "emp_id",
        "login_ms",
        "logout_ms",
        (F.col("logout_ms") - F.col("login_ms")).alias("duration_ms"),
        "work_date",
        "source_file",
    )


def file_date(source_file) -> F.Column:
    """The yyyy-MM-dd date at the start of a file name such as 2016-08-01_eventsData.json."""
    return F.try_to_date(F.substring(source_file, 1, 10), "yyyy-MM-dd")
