"""Fingerprints: anchors against a plain version, and what edits leave of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from punchcard.llm.fingerprints import WIDTH, _anchors, add_fingerprints, as_text, fingerprint, likeness


def likenesses(spark, pairs: list[tuple]) -> list:
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    return [r.near for r in rows.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).orderBy("i").collect()]


def test_anchors_have_their_least_pair_at_an_edge(spark):
    draw = random.Random(1)
    rows = [[draw.randint(0, 40) for _ in range(draw.randint(0, 60))] for _ in range(200)]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, pairs array<int>").select("i", _anchors(F.col("pairs")).alias("at")).orderBy("i")
    for pairs, row in zip(rows, found.collect(), strict=True):
        runs = [pairs[i : i + WIDTH - 1] for i in range(len(pairs) - WIDTH + 2)]
        assert [a["at"] for a in row["at"]] == [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]


def test_likeness_follows_what_is_shared(spark):
    draw = random.Random(2)
    words = [f"w{draw.randint(0, 999)}" for _ in range(900)]
    text = " ".join(words)
    moved, half = " ".join(words[450:] + words[:450]), " ".join(words[:450] + [f"x{i}" for i in range(450)])
    near = likenesses(spark, [(text, text), (text, moved), (text, half), (text, " ".join(f"x{i}" for i in range(900))), (text, text.replace(" ", "\n\n"))])
    assert near[0] == near[4] == 1
    assert near[1] > 0.95
    assert 0.25 < near[2] < 0.42
    assert near[3] == 0


def test_odd_texts(spark, docs_of, odd_texts):
    assert likenesses(spark, [(None, ""), (" ", "a"), ("a", "a"), ("a b", "a c")]) == [1, 0, 1, 0]
    rows = add_fingerprints(docs_of([*odd_texts, *odd_texts]).withColumnRenamed("lang", "fingerprint"))
    assert rows.columns == ["doc_id", "text", "fingerprint", "source", "n_chars"]
    by_text = {}
    for r in rows.withColumn("digits", as_text(F.col("fingerprint"))).collect():
        assert len(r.digits) == 8 * len(r.fingerprint)
        assert by_text.setdefault(r.text, r.digits) == r.digits
    assert add_fingerprints(docs_of([])).count() == 0
