"""Periodic runs against a comparison of all words at all distances."""

from __future__ import annotations

import random

import numpy as np
import pytest

from punchcard.llm import runs
from punchcard.llm.runs import PRIME, collapse_runs, inverse_ntt, most_repeated, ntt


def runs_of(words: list) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def left(words: list) -> str:
    gone = {i for start, period, length in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts() -> list[str]:
    """Made up for the test: few different words, so that chance repeats abound, and phrases repeated 2.5 to 6 times."""
    draw, texts = random.Random(5), []
    for _ in range(300):
        words = draw.choices("abcdefgh"[: draw.choice((1, 2, 3, 8))], k=draw.randint(0, 120))
        for _ in range(draw.randint(0, 3)):
            phrase, at = draw.choices("abcd", k=draw.randint(1, 60)), draw.randint(0, len(words))
            words[at:at] = (phrase * 7)[: int(len(phrase) * draw.uniform(2.5, 6))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("room", [1 << 15, 64])
def test_runs(docs_of, odd_texts, monkeypatch, room):
    monkeypatch.setattr(runs, "ROOM", room)
    texts = periodic_texts() + [t for t in odd_texts if len(t or "") < 50_000]
    rows = collapse_runs(docs_of(texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        assert [(r.start, r.period, r.length) for r in row.runs] == runs_of(words)
        assert row.collapsed == left(words)


def test_very_long_runs(docs_of):
    row = collapse_runs(docs_of(["a " * 100_000 + "b " + "a " * 50_000])).first()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1), (100_001, 50_000, 1)]
    assert row.collapsed == "a b a"


def test_most_repeated(docs_of):
    rows = collapse_runs(docs_of([" ".join(["a b"] * 20 + ["x"] + ["c"] * 40 + ["y"] + ["d"] * 40), "a b"]))
    assert [r.top and tuple(r.top) for r in rows.orderBy("doc_id").select(most_repeated(rows["runs"]).alias("top")).collect()] == [(41, 40, 1), None]


def test_columns_stay(docs_of):
    rows = collapse_runs(docs_of([(None, "a"), (1, None), (1, None)]).withColumnRenamed("lang", "runs"))
    assert rows.columns == ["doc_id", "text", "source", "n_chars", "runs", "collapsed"]
    assert rows.count() == 3
    assert collapse_runs(docs_of([])).count() == 0


def test_transform_gives_cyclic_convolutions():
    draw = np.random.default_rng(2)
    one, other = draw.integers(0, PRIME, (2, 16, 3)).astype(np.uint64)
    wanted = [[sum(int(one[i, c]) * int(other[(k - i) % 16, c]) for i in range(16)) * 16 % PRIME for c in range(3)] for k in range(16)]
    ntt(one)
    ntt(other)
    product = one * other % np.uint64(PRIME)
    inverse_ntt(product)
    assert product.tolist() == wanted
