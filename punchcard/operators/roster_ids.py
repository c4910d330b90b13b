"""Records joined to the roster by a tolerant reading of badge ids: cleaning and erasure.

Badge readers and older tools wrote ids with stray spaces or in another case. Both jobs
here treat two ids as the same if they are equal without surrounding white space and
with A-Z lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.columns import epoch_ms, utc_date


def badge_key(emp_id: Column) -> Column:
    """An id without surrounding white space (no-break space included), A-Z lower-cased."""
    trimmed = F.regexp_replace(emp_id, r"^[\s\x{00A0}]+|[\s\x{00A0}]+$", "")
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def check_sessions(archive: DataFrame, staff: DataFrame) -> DataFrame:
    """Archive rows with their roster id and typed times, or the first reason they are unusable.

    Adds roster_id, login_ms, logout_ms and reason: ``no_employee``, ``bad_time``,
    ``unknown_employee``, ``reversed`` or null. An exact roster id wins over others that
    are read alike; among those the least does.
    """
    ids = staff.where(F.col("emp_id").isNotNull()).select("emp_id")
    exact = ids.distinct().withColumn("__exact", F.col("emp_id"))
    alike = ids.groupBy(badge_key(F.col("emp_id")).alias("__key")).agg(F.min("emp_id").alias("__alike"))
    typed = archive.withColumns({
        "login_ms": epoch_ms(F.col("login_time")),
        "logout_ms": epoch_ms(F.col("logout_time")),
        "__key": badge_key(F.col("emp_id")),
    })
    matched = typed.join(exact, "emp_id", "left").join(alike, "__key", "left")
    reason = (
        F.when(F.col("emp_id").isNull(), F.lit("no_employee"))
        .when(F.col("login_ms").isNull() | F.col("logout_ms").isNull(), F.lit("bad_time"))
        .when(F.col("__alike").isNull(), F.lit("unknown_employee"))
        .when(F.col("logout_ms") < F.col("login_ms"), F.lit("reversed"))
    )
    return matched.select(
        *archive.columns,
        F.coalesce("__exact", "__alike").alias("roster_id"),
        "login_ms",
        "logout_ms",
        reason.alias("reason"),
    )


def clean_sessions(checked: DataFrame) -> DataFrame:
    """Each usable session once: copies counted, whatever door or file they came from.

    Copies meet map-side, so a session delivered many times sends one row per map task.
    """
    usable = checked.where(F.col("reason").isNull())
    return (
        usable.groupBy(F.col("roster_id").alias("emp_id"), "login_ms", "logout_ms")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("first_file"))
        .select("emp_id", "login_ms", "logout_ms", utc_date(F.col("login_ms")).alias("work_date"), "copies", "first_file")
    )


def due_staff(staff: DataFrame, as_of: Column, keep_days: int) -> DataFrame:
    """Staff who left more than ``keep_days`` before ``as_of``, with their key and whether it is theirs alone.

    ``erasable`` is false where someone who isn't due has an id that is read alike.
    """
    is_due = F.coalesce(F.col("left_on") < F.date_sub(as_of, keep_days), F.lit(False))
    marked = staff.select("emp_no", "emp_id", "left_on", badge_key(F.col("emp_id")).alias("key"), is_due.alias("due"))
    staying = marked.where(~F.col("due")).select("key", F.lit(True).alias("stays")).distinct()
    return (
        marked.where("due")
        .join(staying, "key", "left")
        .select("emp_no", "emp_id", "left_on", "key", F.col("stays").isNull().alias("erasable"))
    )


def without_staff(records: DataFrame, id_column: str, due: DataFrame) -> DataFrame:
    """Records of everyone but the erasable staff; rows without an id stay."""
    keys = due.where("erasable").select(F.col("key").alias("__key")).distinct()
    keyed = records.withColumn("__key", badge_key(F.col(id_column)))
    return keyed.join(keys, "__key", "left_anti").select(records.columns)


def erasure_counts(due: DataFrame, sessions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per due employee, how many sessions (emp_id) and summary rows (empid) an erasure removes."""

    def count(records: DataFrame, id_column: str, name: str) -> DataFrame:
        return records.groupBy(badge_key(F.col(id_column)).alias("key")).agg(F.count(F.lit(1)).alias(name))

    def erased(name: str) -> Column:
        return F.when(F.col("erasable"), F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(name)

    return (
        due.join(count(sessions, "emp_id", "sessions_erased"), "key", "left")
        .join(count(summaries, "empid", "summaries_erased"), "key", "left")
        .select("emp_no", "emp_id", "left_on", erased("sessions_erased"), erased("summaries_erased"))
    )
