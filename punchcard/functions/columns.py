"""Column expressions used by every attendance job.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punchcard.policy import DAY_MS

# A base-10 integer written as text: an optional minus sign and ASCII digits, nothing
# else (no spaces, plus sign, exponent or fraction). \z anchors at the very end, so a
# trailing line break does not slip through.
INTEGER_TEXT = r"^-?[0-9]+\z"


def epoch_ms(text: Column) -> Column:
    """Epoch milliseconds from decimal text, or null unless it is a plain 64-bit integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def time_of_day(ms: Column) -> Column:
    """Milliseconds after UTC midnight of an epoch-millisecond instant (never negative)."""
    return F.pmod(ms, F.lit(DAY_MS))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant.

    Computed arithmetically (floor division by the length of a day), so the result does
    not depend on the session time zone. Instants outside the representable date range
    give null.
    """
    # Division truncates towards zero; a started day before 1970 counts down to the next one.
    started = F.when((ms < 0) & (time_of_day(ms) > 0), F.lit(1)).otherwise(F.lit(0))
    days = F.call_function("div", ms, F.lit(DAY_MS)) - started
    return F.date_from_unix_date(days.try_cast("int"))


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC of a date."""
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MS)


def day_label(day: Column) -> Column:
    """Padded day label, 2017-01-05."""
    return F.date_format(day, "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """Month label with the month not padded, 2017-1 or 2016-12."""
    return F.date_format(day, "yyyy-M")


def week_start(day: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(day, "week")


def week_label(day: Column) -> Column:
    """ISO week label: ISO week-year, '-W' and the two-digit week (2016-W52, 2017-W01)."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), day).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(day).cast("string"), 2, "0"),
    )


def iso_weekday(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + F.lit(1)


def is_business_day(day: Column) -> Column:
    """True from Monday to Friday."""
    return F.weekday(day) < F.lit(5)


def business_day_index(day: Column) -> Column:
    """Consecutive number of Monday-to-Friday dates, counted from Monday 1970-01-05.

    Consecutive business days get consecutive numbers (a Friday and the next Monday
    differ by one). Saturdays and Sundays get the number of the following Monday.
    """
    since_monday = F.unix_date(day) - F.lit(4)
    weeks = F.floor(since_monday / F.lit(7))
    within = F.least(F.pmod(since_monday, F.lit(7)), F.lit(5))
    return (weeks * F.lit(5) + within).cast("bigint")


def median_of_sorted(ordered: Column) -> Column:
    """Floor of the exact median of an array of integers in ascending order (null for an empty array).

    The middle value, or for an even count the floored mean of the two middle values,
    computed in integer arithmetic so that it is exact for every 64-bit value.
    """
    n = F.size(ordered)
    lower = F.element_at(ordered, F.call_function("div", n + F.lit(1), F.lit(2)).cast("int"))
    upper = F.element_at(ordered, (F.call_function("div", n, F.lit(2)) + F.lit(1)).cast("int"))
    return F.when(n > 0, lower + F.call_function("div", upper - lower, F.lit(2))).cast("bigint")


def median_of_values(values: Column) -> Column:
    """Floor of the exact median of an array of integers in any order (null for an empty array)."""
    return median_of_sorted(F.sort_array(values))


def median_floor(value: Column) -> Column:
    """Aggregate: floor of the exact median of a group's non-null values.

    The group's values are gathered into one sorted array, so use it only where the
    group size is bounded by the calendar, such as one employee's days of a month or of
    a trailing horizon. Organisation-wide groups use ``grouped_median_floor``.
    """
    return median_of_values(F.collect_list(value))


def date_literal(value) -> Column:
    """A date literal (null when ``value`` is None)."""
    return F.lit(None if value is None else str(value)).cast("date")


def day_number_literal(days: int | None) -> Column:
    """A date literal from days since 1970; unlike Python's dates it can lie beyond the year 9999."""
    return F.date_from_unix_date(F.lit(days).cast("int"))


def latest_date(df, column: str = "work_date") -> Column:
    """Greatest value of a date column, fetched once and returned as a literal."""
    return day_number_literal(df.agg(F.unix_date(F.max(column))).first()[0])


def date_bounds(df, column: str = "work_date") -> tuple[Column, Column]:
    """Least and greatest value of a date column, fetched once and returned as literals.

    One small aggregate job resolves both bounds; using them as literals lets every
    filter that depends on them be planned (and pushed down) as a constant.
    """
    row = df.agg(F.unix_date(F.min(column)).alias("lo"), F.unix_date(F.max(column)).alias("hi")).first()
    return day_number_literal(row["lo"]), day_number_literal(row["hi"])
