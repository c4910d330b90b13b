"""The closed-form legacy replay equals a load-by-load simulation of the legacy loader."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from punchcard.operators.legacy import legacy_replay
from tests.helpers import archive
from punchcard.sources.archive import valid_sessions

DAY = 86_400_000
EPOCH_2016_12_28 = 1482883200000


def utc_day(ms: int) -> str:
    return str(dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date())


def month_of(date: str) -> str:
    return f"{int(date[:4])}-{int(date[5:7])}"


def simulate(files: dict[str, list[tuple]], order: list[str], expected_ms: int = 30_600_000):
    """Apply loads one at a time, the way the legacy loader did."""
    store = {}
    for date in order:
        by_emp = {}
        for emp, a, b in files[date]:
            by_emp.setdefault(emp, []).append((a, b))
        batch = {e: (sum(b - a for a, b in s), min(a for a, _ in s)) for e, s in by_emp.items()}
        for e, (w, arr) in batch.items():
            store[(e, utc_day(arr))] = (w, expected_ms - w, arr)
        month = month_of(date)
        if not any(p == month for (_, p) in store):
            for e, (w, arr) in batch.items():
                store[(e, month_of(utc_day(arr)))] = (w, expected_ms - w, arr)
            continue
        for e, (w, arr) in batch.items():
            old = store.get((e, month), (0, 0, None))
            history = sorted(v[2] for (emp, p), v in store.items() if emp == e and len(p) == 10)
            n = len(history)
            lo, hi = history[(n - 1) // 2], history[n // 2]
            store[(e, month)] = (old[0] + w, old[1] + expected_ms - w, lo + (hi - lo) // 2)
    return {(e, p, *v) for (e, p), v in store.items()}


@pytest.mark.parametrize("late_days", [0, 1, 3])
def test_replay_matches_simulation(spark, late_days):
    """With ``late_days``, files also hold logins of earlier days, even of the month before."""
    rnd = random.Random(5)
    dates = [f"2016-12-{d}" for d in (28, 29, 30, 31)] + ["2017-01-01", "2017-01-02"]
    files = {}
    for i, date in enumerate(dates):
        files[date] = []
        for _ in range(rnd.randint(1, 5)):
            base = EPOCH_2016_12_28 + (i - rnd.randint(0, late_days)) * DAY
            files[date].append(
                (f"emp_{rnd.randint(1, 3)}", base + rnd.randint(0, 40_000_000), base + rnd.randint(40_000_000, 80_000_000))
            )
    order = dates + ["2016-12-30", "2017-01-02"]
    rows = [(e, str(a), str(b), None, f"{d}_eventsData.json") for d, fs in files.items() for e, a, b in fs]
    sess = valid_sessions(archive(spark, rows))
    loads = spark.createDataFrame([(i + 1, d) for i, d in enumerate(order)], "seq int, d string").selectExpr(
        "seq", "cast(d as date) as work_date"
    )
    got = {tuple(r) for r in legacy_replay(sess, loads).select("empid", "period", "workingtime", "absenttime", "arrivaltime").collect()}
    assert got == simulate(files, order)
