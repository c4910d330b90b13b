"""punchcard: attendance analytics on Apache Spark.

Badge sessions (one login/logout pair per row) are reduced to per-employee day rows
(working time, absence against the contracted day, first arrival) and rolled up into
weeks, months, trailing horizons and organisation-wide reports. Incoming JSON-lines
files are parsed strictly, bad lines are quarantined, and a summary store keyed by
(employee, period) is maintained with idempotent, partition-scoped upserts.

Every job is a DataFrame plan built from built-in Spark SQL expressions, so Catalyst
pushes filters and projections into the scans and Tungsten runs it in generated code.
"""

from punchcard.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
