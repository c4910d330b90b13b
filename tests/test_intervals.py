"""Session overlaps and covered time against a brute-force pairwise computation."""

from __future__ import annotations

import random

import pytest

from punchcard.operators.intervals import presence_time, session_overlaps, site_occupancy
from punchcard.sources.tables import DEPARTMENTS, STAFF
from tests.helpers import sessions

DAY = 1483228800000  # 2017-01-01 00:00 UTC


def brute_force(rows):
    by_key = {}
    for emp, a, b in rows:
        if b > a:
            by_key.setdefault(emp, []).append((a, b))
    overlaps, presence = {}, {}
    for emp, iv in by_key.items():
        pairs = sum(
            1 for i in range(len(iv)) for j in range(i + 1, len(iv))
            if iv[i][0] < iv[j][1] and iv[j][0] < iv[i][1]
        )
        conc = max(sum(1 for a, b in iv if a <= t < b) for t, _ in iv)
        if pairs:
            overlaps[emp] = (pairs, conc)
        merged = []
        for a, b in sorted(iv):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        covered = sum(b - a for a, b in merged)
        first, last = min(a for a, _ in iv), max(b for _, b in iv)
        presence[emp] = (len(iv), first, last, covered, last - first - covered, len(merged) - 1)
    return overlaps, presence


# Made up for the test: touching, identical, nested, zero-length and reversed sessions.
EDGE_CASES = [
    ("touch", DAY + 1000, DAY + 2000), ("touch", DAY + 2000, DAY + 3000),
    ("same", DAY + 5000, DAY + 9000), ("same", DAY + 5000, DAY + 9000),
    ("nest", DAY + 100, DAY + 90000), ("nest", DAY + 200, DAY + 300), ("nest", DAY + 59990, DAY + 60010),
    ("zero", DAY + 100, DAY + 100), ("zero", DAY + 50, DAY + 150),
    ("back", DAY + 500, DAY + 400), ("back", DAY + 450, DAY + 460),
]


def random_day(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        emp = f"e{rnd.randint(1, 4)}"
        a = DAY + rnd.randint(0, 80_000_000)
        rows.append((emp, a, a + rnd.randint(-1000, 6_000_000)))
    return rows


@pytest.mark.parametrize("rows", [EDGE_CASES, random_day(1, 60), random_day(2, 200)])
@pytest.mark.parametrize("bucket_ms", [None, 60_000, 7, 10_000_000])
def test_against_brute_force(spark, rows, bucket_ms):
    df = sessions(spark, rows)
    want_overlaps, want_presence = brute_force(rows)
    got_overlaps = {r.emp_id: (r.overlap_pairs, r.max_concurrent) for r in session_overlaps(df, bucket_ms).collect()}
    assert got_overlaps == want_overlaps
    got_presence = {
        r.emp_id: (r.sessions, r.first_login, r.last_logout, r.covered_ms, r.break_ms, r.breaks)
        for r in presence_time(df, bucket_ms).collect()
    }
    assert got_presence == want_presence


def test_who_comes_as_another_leaves_does_not_raise_the_peak(spark):
    staff = spark.createDataFrame([(i, e, "", "A", None, None) for i, e in enumerate("abc")], STAFF)
    departments = spark.createDataFrame([("A", "", "East")], DEPARTMENTS)
    rows = [("a", DAY + 10, DAY + 20), ("b", DAY + 20, DAY + 40), ("b", DAY + 25, DAY + 30), ("c", DAY + 30, DAY + 50), ("a", DAY + 40, DAY + 60)]
    (peak,) = site_occupancy(sessions(spark, rows), staff, departments).collect()
    assert (peak.site, peak.employees, peak.peak_employees, peak.peak_start_ms) == ("East", 3, 2, DAY + 30)
