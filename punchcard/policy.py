"""Shift policy shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


@dataclass(frozen=True)
class Policy:
    """Working-day rules, in milliseconds.

    The office expects an arrival between 09:00 and 11:00 UTC, a departure by 18:00 UTC,
    and 30,600,000 ms (8.5 h) of work per day present. Absence is the contracted time
    minus the time worked and goes negative on overtime; it is never clamped.
    """

    expected_ms: int = 30_600_000
    arrive_from_ms: int = 9 * HOUR_MS
    arrive_to_ms: int = 11 * HOUR_MS
    leave_by_ms: int = 18 * HOUR_MS


DEFAULT_POLICY = Policy()
