"""Exact grouped medians against numpy, across bucket sizes and with a null group key."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window

from punchcard.functions.quantiles import grouped_median_floor, with_trailing_medians


def expected(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        lo, hi = vs[(n - 1) // 2], vs[n // 2]
        out[g] = lo + (hi - lo) // 2 if hi >= lo else math.floor((lo + hi) / 2)
    return out


@pytest.mark.parametrize("bucket_bits", [0, 3, 20])
def test_matches_sorting(spark, bucket_bits):
    rnd = random.Random(bucket_bits)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.choice([None, rnd.randint(-50, 5000)])) for _ in range(400)]
    rows += [("single", 7), ("pair", 3), ("pair", 4), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.m for r in grouped_median_floor(df, ["g"], "v", "m", bucket_bits).collect()}
    assert got == expected(rows)


def test_trailing_medians_are_exact_beyond_doubles(spark):
    """Neighbouring values of this size are the same number as doubles."""
    rnd, big = random.Random(1), 1 << 60
    rows = sorted(rnd.sample(range(200), 80))
    values = {d: rnd.choice([None, big + rnd.randint(0, 9)]) for d in rows}
    order = Window.partitionBy().orderBy("d")
    frames = {"near": order.rangeBetween(-5, -1), "far": order.rangeBetween(-40, -1)}
    got = with_trailing_medians(spark.createDataFrame(list(values.items()), "d int, v bigint"), "v", frames).collect()
    median = lambda d, n: expected([(0, v) for day, v in values.items() if d - n <= day < d]).get(0)
    assert {r.d: (r.near, r.far) for r in got} == {d: (median(d, 5), median(d, 40)) for d in rows}
