"""Column expressions and small derived tables (calendars, medians)."""
