"""Strict parsing of incoming JSON-lines files.

A line becomes a session only if, apart from surrounding JSON white space, it is exactly
one JSON object whose ``empId`` is a JSON string and whose ``loginTime`` and
``logoutTime`` are each a JSON integer or a string holding a base-10 integer, all
within 64 bits. Other fields are ignored. Every other line is rejected with the first
reason that applies, in this order:

* ``malformed``   - not exactly one JSON value (empty, cut off, plain text, trailing text)
* ``not_object``  - one JSON value, but an array, null, number or string
* ``missing_emp`` - ``empId`` absent, null or not a string
* ``bad_time``    - a time absent, null, or not an integer / integer string in 64 bits

Parsing runs entirely in the JVM: ``try_parse_json`` builds a Variant, the Variant's
value types decide the reasons (an object with a repeated key is read a second way, its
last value counting), and two regular expressions plus a bracket-depth scan
confirm that nothing follows the first JSON value (the parser alone stops after it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.columns import epoch_ms, utc_date

# The record every accepted line is read into: declared, never inferred.
SESSION_RECORD = T.StructType([
    T.StructField("empId", T.StringType()),
    T.StructField("loginTime", T.LongType()),
    T.StructField("logoutTime", T.LongType()),
])

REASONS = ("malformed", "not_object", "missing_emp", "bad_time")

# JSON white space is exactly space, tab, line feed and carriage return.
_EDGE_WHITESPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
# A complete JSON string literal, escapes included. Written as an unrolled loop with
# possessive quantifiers so that long strings do not make the regex engine recurse.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# One JSON scalar once string literals have been blanked to "".
_SCALAR = r'^(?:""|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)\z'


def _first_close(brackets: Column) -> Column:
    """Index of the bracket that brings the nesting depth back to zero for the first time."""
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("pos"), F.lit(-1).alias("closed_at"))

    def step(acc: Column, c: Column) -> Column:
        depth = acc["depth"] + F.when(c.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
        closed = F.when((acc["closed_at"] < 0) & (depth == 0), acc["pos"]).otherwise(acc["closed_at"])
        return F.struct(depth.alias("depth"), (acc["pos"] + 1).alias("pos"), closed.alias("closed_at"))

    return F.aggregate(F.split(brackets, ""), init, step)["closed_at"]


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _time_value(v: Column, name: str) -> Column:
    kind = _field_type(v, name)
    return (
        F.when(kind == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint"))
        .when(kind == "STRING", epoch_ms(F.try_variant_get(v, f"$.{name}", "string")))
    )


def _parse(text: Column) -> Column:
    """The line's JSON value as a Variant, or null if it isn't JSON.

    A Variant can't hold an object that repeats a key, so of such an object only the
    fields of a session are read, and of an array that holds one nothing. A field whose
    own value is such an object is null, as no object names an employee or a time.
    """
    names = ("empId", "loginTime", "logoutTime")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}
    alone = {name: F.from_json(text, f"{name} variant, broken string", strict) for name in names}
    session = F.struct(*[F.when(field["broken"].isNull(), field[name]).alias(name) for name, field in alone.items()])
    as_text = F.from_json(text, ", ".join(f"{name} string" for name in names) + ", broken string", strict)
    readable = F.startswith(text, F.lit("{")) & as_text["broken"].isNull()
    is_array = F.startswith(text, F.lit("[")) & F.from_json(text, "array<string>", strict).isNotNull()
    return F.coalesce(
        F.try_parse_json(text),
        F.when(readable, F.to_variant_object(session)).when(is_array, F.parse_json(F.lit("[]"))),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its verdict.

    Returns source_file, line_no, line, reason (null when accepted), emp_id, login_ms,
    logout_ms and work_date (the UTC date of the login; null for rejected lines).
    """
    text = F.regexp_replace(F.col("line"), _EDGE_WHITESPACE, "")
    staged = lines.select("source_file", "line_no", "line", text.alias("__text"))
    v = _parse(F.col("__text"))
    first = F.substring(F.col("__text"), 1, 1)
    last = F.substring(F.col("__text"), -1, 1)
    skeleton = F.regexp_replace(F.col("__text"), _STRING_LITERAL, '""')
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    # A flat object or array has exactly two brackets and needs no depth scan.
    single_value = (
        F.when(first.isin("{", "[") & brackets.isin("{}", "[]"), last.isin("}", "]"))
        .when(first.isin("{", "["), last.isin("}", "]") & (_first_close(brackets) == F.length(brackets) - 1))
        .otherwise(skeleton.rlike(_SCALAR))
    )
    parsed = staged.select("source_file", "line_no", "line", "__text", v.alias("__v"))
    vv = F.col("__v")
    emp_kind = _field_type(vv, "empId")
    login = _time_value(vv, "loginTime")
    logout = _time_value(vv, "logoutTime")
    # A generated row is computed once; a filter on it can't make Spark parse the line again.
    verdict = F.struct(
        F.when(vv.isNull() | ~single_value, F.lit("malformed"))
        .when(first != "{", F.lit("not_object"))
        .when(F.coalesce(emp_kind, F.lit("")) != "STRING", F.lit("missing_emp"))
        .when(login.isNull() | logout.isNull(), F.lit("bad_time"))
        .alias("reason"),
        F.try_variant_get(vv, "$.empId", "string").alias("emp_id"),
        login.alias("login_ms"),
        logout.alias("logout_ms"),
    )
    typed = parsed.select("source_file", "line_no", "line", F.inline(F.array(verdict)))
    accepted = F.col("reason").isNull()
    return typed.select(
        "source_file",
        "line_no",
        "line",
        "reason",
        F.when(accepted, F.col("emp_id")).alias("emp_id"),
        F.when(accepted, F.col("login_ms")).alias("login_ms"),
        F.when(accepted, F.col("logout_ms")).alias("logout_ms"),
        F.when(accepted, utc_date(F.col("login_ms"))).alias("work_date"),
    )


def accepted_sessions(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed sessions: source_file, line_no, emp_id, login_ms, logout_ms, work_date."""
    return classified.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "emp_id", "login_ms", "logout_ms", "work_date"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed session rows; rejected lines give no row."""
    return accepted_sessions(classify_lines(lines))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Every raw line that cannot become a session, with its reason."""
    return rejected_lines(classify_lines(lines))
