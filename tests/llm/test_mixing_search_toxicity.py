"""Source mixes, vector search and toxicity against small models of what they compute."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punchcard.llm import running, search
from punchcard.llm.mixing import mix_plan, mix_sources
from punchcard.llm.search import top_matches
from punchcard.llm.toxicity import forward_backward, score_toxicity, train


def shared_out(sizes: dict, weights, share, most):
    """Give the sources their parts by weight, again and again, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while open_:
        part = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= part * weight[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else part * weight[s]
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


def test_search_of_repeated_rows_and_large_components(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(200, 16)) * 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b], strict=True))
    expected = sorted((q, rank + 1, i, -s) for q in range(0, 200, 20) for rank, (s, i) in enumerate(sorted((-score(q, i), i) for i in range(200) if i != q)[:5]))
    queries = table.filter("vec_id % 20 = 0")
    assert sorted(map(tuple, top_matches(table, queries.union(queries), 5).collect())) == expected
    twice = top_matches(table.union(table), queries, 4).filter("query_id = 20").orderBy("rank").collect()
    assert [r.vec_id for r in twice] == [i for q, rank, i, _ in expected if q == 20 and rank < 3 for _ in (0, 1)]


def test_mix_takes_each_budget(docs_of, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SLOT", 20)
    draw = random.Random(5)
    rows = [(i, None if i % 50 == 0 else "w " * draw.randint(0, 40), draw.choice(["b", "b", "b", "b", "ä", "B", "", None])) for i in range(600)]
    plan = mix_plan(docs_of(rows)).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    totals = {s: sum(size[i] for i in size if source[i] == s) for s in set(source.values())}
    targets, taken = shared_out(totals, (3, 1, 2), 1.5, 2), dict.fromkeys(totals, 0)
    assert len(plan) == len(rows)
    for r in plan:
        assert (r["size"], r.source_size) == (size[r.doc_id], totals[source[r.doc_id]])
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.51 for s in totals)
    assert sorted(mix_plan(docs_of(rows).repartition(7)).collect()) == sorted(plan)
    mixed = mix_sources(docs_of(rows))
    assert mixed.columns == docs_of(rows).columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in plan)


def test_mixed_sources_reach_their_budgets(docs_of):
    """Also with ids that repeat or are null."""
    draw = random.Random(6)
    rows = [(draw.choice([None, i, i // 5]), "w " * draw.randint(0, 9), draw.choice("aab")) for i in range(300)]
    plan = mix_plan(docs_of(rows)).groupBy("source_size", "target").count().collect()
    mixed = Counter()
    for r in mix_sources(docs_of(rows)).collect():
        mixed[r.source] += len(r.text.split())
    assert all(abs(a - b) < 6 for a, b in zip(sorted(mixed.values()), sorted(r.target for r in plan), strict=True))


def test_mix_of_odd_tables(docs_of):
    assert mix_plan(docs_of([])).count() == 0
    assert [r.taken for r in mix_plan(docs_of([None, ""])).collect()] == [0, 0]


def test_mix_keeps_rows_with_null_and_repeated_ids(docs_of):
    rows = [(None, f"n{i} b c", "a") for i in range(20)] + [(7, "d e f g", "a")] * 6 + [(8, f"r{i} h", "b") for i in range(9)] + [(None, "i j", None)] * 3
    docs = docs_of(rows)
    mixed = mix_sources(docs, share=2.0).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in mixed) == Counter(rows + rows)
    plan, mixed = mix_plan(docs).collect(), mix_sources(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in plan)
    assert all(n <= 2 * Counter(rows)[row] for row, n in Counter((r.doc_id, r.text, r.source) for r in mixed if (r.doc_id, r.text, r.source) in rows).items())


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_ROWS", 8)
    monkeypatch.setattr(search, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(6)
    vectors = [draw.normal(size=12).astype("float32").tolist() for _ in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[20], vectors[30] = None, [float("nan"), *vectors[8][1:]], [None, *vectors[9][1:]], vectors[21], []
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(np.array(v, float)).all()}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, top_matches(table, table.filter("vec_id % 10 = 0"), 4).collect())) == sorted(expected)
    assert top_matches(table, table.filter("vec_id < 0"), 4).count() == 0


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(3)
    score, moves, start, first = draw.normal(size=300), draw.normal(size=(2, 2)), draw.normal(size=2), np.array([0, 5, 6, 14])
    found, _ = forward_backward(score, first, moves, start)
    for a, b in ((0, 5), (5, 6), (6, 14)):
        total, ones = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(start[tags[0]] + score[a:b] @ tags + sum(moves[i, j] for i, j in itertools.pairwise(tags)))
            total, ones = total + weight, ones + weight * np.array(tags)
        assert np.allclose(ones / total, found[a:b])


@pytest.fixture(scope="module")
def labelled(docs_of, spark):
    """Made-up texts; those labelled toxic hold one of two invented insults, some with endings."""
    draw = random.Random(1)
    common = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(1200):
        text = draw.choices(common, k=draw.randint(5, 60))
        toxic = i % 5 == 0
        for _ in range(draw.randint(1, 3) if toxic else 0):
            text.insert(draw.randint(0, len(text)), draw.choice(["Zorkelig", "zorkelige", "wumpfen", "wumpfen."]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return docs_of(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(labelled):
    from punchcard.llm.toxicity import held_out

    docs, labels = labelled
    scored = score_toxicity(docs, train(docs, labels)).join(labels, "doc_id").filter(held_out("doc_id")).collect()
    assert len(scored) > 200
    assert sum((r.toxicity >= 0.3) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    for r in scored:
        assert all("zork" in r.text[s.start : s.end].lower() or "wump" in r.text[s.start : s.end] for s in r.toxic_spans)


def test_scores_of_odd_tables(labelled, docs_of, odd_texts):
    docs, labels = labelled
    model = train(docs, labels)
    rows = score_toxicity(docs_of([*odd_texts, "é 東京 wumpfen"]), model).orderBy("doc_id").collect()
    assert all(0 <= r.toxicity <= 1 for r in rows)
    assert [tuple(s) for s in rows[-1].toxic_spans] == [(5, 12)]
    assert score_toxicity(docs_of([]), model).count() == 0
    unlabelled = train(docs, labels.filter(F.lit(False)))
    assert {round(r.toxicity, 3) for r in score_toxicity(docs_of(odd_texts), unlabelled).collect()} == {0.0}
