"""Overlaps and covered time of an employee's sessions within a day.

Both are sweeps over login (+1) and logout (-1) events in time order. Sessions are
shuffled once, by employee and day, and each day is sorted and swept where it lies; the
sort spills, so a busy account's day needs no more memory than others.

For accounts whose single day is too long for one task, the sweep can be cut into time
buckets: a per-bucket table gives the number of sessions open when each bucket begins,
and each bucket is then swept on its own. The result is the same, but everything is
shuffled several times.

Only sessions with logout after login count, as half-open intervals [login, logout).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.columns import day_start_ms
from punchcard.operators.org import normalized_dept
from punchcard.policy import DAY_MS

_KEYS = ["emp_id", "work_date"]


def _positive_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("logout_ms") > F.col("login_ms")).select(*_KEYS, "login_ms", "logout_ms")


def sweep_events(sessions: DataFrame, starts_first: bool, bucket_ms: int | None = None) -> DataFrame:
    """Login and logout events with the number of open sessions just before and after each.

    At equal instants logouts are taken first when ``starts_first`` is false (touching
    sessions do not overlap), and logins first when it is true (touching sessions form
    one covered piece). Also returns ``next_t``, the instant of the following event.
    Sessions without a work date are left out. ``bucket_ms`` cuts days into buckets of that length.
    """
    both = F.array(
        F.struct(F.col("login_ms").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("logout_ms").alias("t"), F.lit(-1).alias("delta")),
    )
    tie = -F.col("delta") if starts_first else F.col("delta")
    dated = _positive_sessions(sessions).where(F.col("work_date").isNotNull())
    if bucket_ms is None:
        # Shuffled before each session becomes two events.
        in_order = Window.partitionBy(*_KEYS).orderBy("t", tie)
        return (
            dated.repartition(*_KEYS).select(*_KEYS, F.inline(both))
            .withColumn("open_after", F.sum("delta").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next_t", F.lead("t").over(in_order))
            .withColumn("open_before", F.col("open_after") - F.col("delta"))
        )
    events = dated.select(*_KEYS, F.inline(both)).withColumn(
        "b", F.call_function("div", F.col("t") - F.pmod(F.col("t"), F.lit(bucket_ms)), F.lit(bucket_ms))
    )
    by_bucket = Window.partitionBy(*_KEYS).orderBy("b")
    buckets = (
        events.groupBy(*_KEYS, "b")
        .agg(F.sum("delta").alias("net"), F.min("t").alias("first_t"))
        .select(
            *_KEYS,
            "b",
            F.coalesce(
                F.sum("net").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("open_at_start"),
            F.lead("first_t").over(by_bucket).alias("next_bucket_t"),
        )
    )
    within = Window.partitionBy(*_KEYS, "b").orderBy(F.col("t"), tie)
    return (
        events.join(buckets, [*_KEYS, "b"])
        .withColumn(
            "open_after",
            F.col("open_at_start") + F.sum("delta").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("open_before", F.col("open_after") - F.col("delta"))
        .withColumn("next_t", F.coalesce(F.lead("t").over(within), F.col("next_bucket_t")))
    )


def session_overlaps(sessions: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Per employee-day with overlapping sessions: overlapping pairs and most sessions open at once.

    Each login overlaps exactly the sessions already open when it happens, so the pair
    count is the sum of ``open_before`` over logins, with no pairs ever materialised.
    """
    ev = sweep_events(sessions, starts_first=False, bucket_ms=bucket_ms).where(F.col("delta") == 1)
    return (
        ev.groupBy(*_KEYS)
        .agg(
            F.sum(F.col("open_before").cast("bigint")).alias("overlap_pairs"),
            F.max(F.col("open_after").cast("bigint")).alias("max_concurrent"),
        )
        .where(F.col("overlap_pairs") > 0)
    )


def presence_time(sessions: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Per employee-day: time covered by the union of sessions and the breaks between pieces.

    Session count, first login and last logout come from the same aggregation over the
    sweep's events (each session gives exactly one login and one logout event).
    """
    ev = sweep_events(sessions, starts_first=True, bucket_ms=bucket_ms)
    login = F.col("delta") == 1
    covered = ev.groupBy(*_KEYS).agg(
        F.count(F.when(login, F.lit(1))).alias("sessions"),
        F.min(F.when(login, F.col("t"))).alias("first_login"),
        F.max(F.when(~login, F.col("t"))).alias("last_logout"),
        F.coalesce(
            F.sum(F.when(F.col("open_after") > 0, F.col("next_t") - F.col("t"))), F.lit(0).cast("bigint")
        ).alias("covered_ms"),
        F.sum(F.when((F.col("delta") == 1) & (F.col("open_before") == 0), F.lit(1)).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("pieces"),
    )
    return covered.select(
        *_KEYS,
        "sessions",
        "first_login",
        "last_logout",
        "covered_ms",
        (F.col("last_logout") - F.col("first_login") - F.col("covered_ms")).alias("break_ms"),
        (F.col("pieces") - F.lit(1)).alias("breaks"),
    )


def site_occupancy(sessions: DataFrame, staff: DataFrame, departments: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Per office site and date: employees present, the most at one moment, and when that was first reached.

    Sessions end with their work date at the latest. An employee's sessions are first joined into
    pieces of presence, so several open at once count once. Employees off the roster are left out;
    those whose department is unknown make up the site null.
    """
    day_end = day_start_ms(F.col("work_date")) + DAY_MS
    inside = sessions.where("logout_ms > login_ms").withColumn("logout_ms", F.least("logout_ms", day_end))
    events = sweep_events(inside, starts_first=True, bucket_ms=bucket_ms)
    comes = (F.col("delta") == 1) & (F.col("open_before") == 0)
    leaves = (F.col("delta") == -1) & (F.col("open_after") == 0)
    edges = events.where(comes | leaves).select(*_KEYS, "t", "delta").withColumn(
        "first", (F.row_number().over(Window.partitionBy(*_KEYS).orderBy("t")) == 1).cast("int"))
    sites = staff.select("emp_id", normalized_dept(F.col("dept_code")).alias("dept_code")).join(
        departments.select("dept_code", "site"), "dept_code", "left").select("emp_id", "site")
    keys = ["site", "work_date"]
    # The range up to a moment takes in all that happens at it, so people who come and go at once cancel out.
    so_far = Window.partitionBy(*keys).orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("present", (-F.col("t")).alias("order")))
    return (
        edges.join(sites, "emp_id").withColumn("present", F.sum("delta").over(so_far))
        .groupBy(*keys).agg(F.sum("first").alias("employees"), peak.alias("peak"))
        .select(*keys, "employees", F.col("peak.present").alias("peak_employees"), (-F.col("peak.order")).alias("peak_start_ms"))
    )
