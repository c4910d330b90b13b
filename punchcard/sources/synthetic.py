"""Seeded synthetic attendance for load tests, generated on the executors.

* roster: N employees (emp_31801 upwards) times every date of a range;
* attendance: per date, keep the first k employees, k drawn between N mod 10 and N
  (or everyone when ``all_present``);
* sessions: per roster row a chain of sessions. The first login falls between 09:00
  and 11:00 and each logout between the current upper bound and 18:00; the next login
  falls between that logout and two hours later. The chain stops once the upper bound
  plus one second reaches 18:00, which allows at most four sessions a day.

Every draw hashes (seed, employee, date, step, purpose) with xxHash64, so the output is
the same for any partitioning, retry or executor loss; there is no random state.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.columns import day_start_ms
from punchcard.policy import DEFAULT_POLICY, HOUR_MS, Policy

FIRST_EMPLOYEE = 31800  # employee i (from 1) is emp_<31800 + i>
BREAK_MS = 2 * HOUR_MS
STOP_MARGIN_MS = 1_000


def _draw(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def synthetic_roster(spark: SparkSession, n: int, start: Column, end: Column) -> DataFrame:
    """One row per employee 1..n and date of [start, end]: emp_no, emp_id, work_date."""
    dates = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return spark.range(1, n + 1).select(
        F.col("id").alias("emp_no"),
        F.concat(F.lit("emp_"), (F.col("id") + F.lit(FIRST_EMPLOYEE)).cast("string")).alias("emp_id"),
        F.explode(dates).alias("work_date"),
    )


def synthetic_attendance(roster: DataFrame, n: int, seed: int, all_present: bool = False) -> DataFrame:
    """Keep the first k employees of each date; k is drawn per (seed, date) in [n mod 10, n]."""
    if all_present:
        return roster
    low = n % 10
    k = F.lit(low) + F.pmod(_draw(seed, F.col("work_date"), F.lit("headcount")), F.lit(n - low + 1))
    return roster.where(F.col("emp_no") <= k)


def max_sessions(policy: Policy = DEFAULT_POLICY) -> int:
    """Upper bound on the chain length: the upper bound moves by at least the break length per step."""
    room = policy.leave_by_ms - STOP_MARGIN_MS - policy.arrive_to_ms
    return max(0, math.ceil(room / BREAK_MS))


def synthetic_sessions(attendance: DataFrame, seed: int, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A chain of sessions per (emp_id, work_date): emp_id, work_date, session_no, login_ms, logout_ms.

    The chain is unrolled to ``max_sessions`` steps of plain column arithmetic, so it runs
    in generated code with no Python per row.
    """
    base = day_start_ms(F.col("work_date"))
    close = base + F.lit(policy.leave_by_ms)
    lo = base + F.lit(policy.arrive_from_ms)
    hi = base + F.lit(policy.arrive_to_ms)
    active = F.lit(True)
    steps = []
    frame = attendance.select("emp_id", "work_date")
    for k in range(1, max_sessions(policy) + 1):
        # Draws are evaluated only for steps that happen, so a spent chain never
        # divides by an empty range.
        frame = frame.withColumn(f"__a{k}", F.coalesce(active & (hi + F.lit(STOP_MARGIN_MS) < close), F.lit(False)))
        live = F.col(f"__a{k}")
        login = lo + F.pmod(_draw(seed, F.col("emp_id"), F.col("work_date"), F.lit(k), F.lit("in")), hi - lo + F.lit(1))
        logout = hi + F.pmod(_draw(seed, F.col("emp_id"), F.col("work_date"), F.lit(k), F.lit("out")), close - hi + F.lit(1))
        frame = frame.withColumn(f"__i{k}", F.when(live, login)).withColumn(f"__o{k}", F.when(live, logout))
        steps.append(
            F.struct(
                F.lit(k).alias("session_no"),
                live.alias("active"),
                F.col(f"__i{k}").alias("login_ms"),
                F.col(f"__o{k}").alias("logout_ms"),
            )
        )
        active = live
        lo = F.col(f"__o{k}")
        hi = F.col(f"__o{k}") + F.lit(BREAK_MS)
    return (
        frame.select("emp_id", "work_date", F.inline(F.array(*steps)))
        .where(F.col("active"))
        .select("emp_id", "work_date", "session_no", "login_ms", "logout_ms")
    )
