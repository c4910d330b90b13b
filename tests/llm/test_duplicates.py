"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punchcard.llm import near_dedup
from punchcard.llm import words as word_hashes
from punchcard.llm.exact_dedup import directory, drop_exact_duplicates, exact_duplicates
from punchcard.llm.near_dedup import drop_near_duplicates, near_duplicates
from punchcard.llm.passages import COVERS, remove_repeated_passages
from punchcard.llm.words import mix, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return (text or "").translate(LOWER).encode().split()


def varied(count: int, seed: int) -> list[str]:
    """Texts made up for the tests: edited copies of a few bases, parts of them, and unrelated ones."""
    draw = random.Random(seed)
    bases = [[f"w{draw.randint(0, 400)}" for _ in range(90)] for _ in range(4)]
    texts = []
    for _ in range(count):
        text = list(draw.choice(bases)) if draw.random() < 0.8 else [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(0, 90))]
        for _ in range(draw.choice((0, 0, 1, 2, 3, 5, 8))):
            if text:
                text[draw.randrange(len(text))] = f"w{draw.randint(0, 400)}"
        texts.append(" ".join(text[draw.choice((0, 0, 3, 50)) :]))
    return texts


def test_exact_duplicates(docs_of, odd_texts):
    texts = odd_texts + ["copy"] * 30 + ["É", "é"]
    rows = {r.doc_id: r for r in exact_duplicates(docs_of(texts), capacity=4).collect()}
    folded = [(t or "").translate(LOWER) for t in texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(folded):
        same = [j for j, other in enumerate(folded) if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert drop_exact_duplicates(docs_of(texts)).count() == len(set(folded))
    assert exact_duplicates(docs_of([])).count() == 0


def test_one_row_of_each_text_stays(docs_of):
    rows = [(5, "a b")] * 3 + [(4, "A b"), (None, "a b"), (5, "c")] + [(None, "d")] * 3 + [(None, "D"), (None, "e"), (6, None), (None, ""), (None, "c")]
    kept = drop_exact_duplicates(docs_of(rows))
    assert kept.columns == docs_of(rows).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "d"), (0, "e"), (5, "a b"), (5, "c"), (6, "")]


def test_directory_splits_until_buckets_fit(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key")).union(spark.createDataFrame([(7,)] * 300, "key long"))
    slots = directory(keys, 100)
    held = keys.join(slots, F.shiftrightunsigned("key", 48) == F.col("slot")).groupBy("bucket").agg(F.count("*").alias("n"), F.max("depth").alias("depth"))
    assert held.filter("n > 100 and depth < 16").count() == 0
    assert held.agg(F.sum("n")).first()[0] == 4300


def components_of(texts: list, width: int) -> dict:
    sets = []
    for w in map(words, texts):
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [2000, 12])
def test_near_duplicates(docs_of, odd_texts, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    texts = odd_texts + varied(220, 1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs_of(texts), 4).collect()}
    assert found == components_of(texts, 4)


def test_near_duplicates_of_odd_tables(docs_of):
    rows = near_duplicates(docs_of([(None, "a b c"), (5, "a b c"), (5, "a b c"), (6, "A B C")]), 5).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (5, 5, True), (5, 5, True), (6, 5, False)]
    assert near_duplicates(docs_of([])).count() == 0
    kept = [r.doc_id for r in drop_near_duplicates(docs_of(["a b", "a b", None, ""])).orderBy("doc_id").collect()]
    assert kept in ([0, 2, 3], [1, 2, 3])


def test_texts_that_share_an_id_are_judged_on_their_own(docs_of):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long), (5, long + " more"), (5, "unrelated text of its own"), (None, long + " too"), (None, "another one"), (7, "twice"), (7, "twice"), (8, None), (8, None)]
    kept = [r.text for r in drop_near_duplicates(docs_of(rows)).collect()]
    assert sorted(t or "" for t in kept if not (t or "").startswith("w0")) == ["", "another one", "twice", "unrelated text of its own"]
    assert len(kept) == 5


def without_repeats(texts: list, window: int) -> list:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "letters"), [(3, 9), (8, 2), (20, 3), (35, 60)])
def test_repeated_passages(docs_of, odd_texts, window, letters):
    draw = random.Random(window)
    passages = [draw.choices(range(letters), k=70) for _ in range(4)]
    texts = list(odd_texts)
    for _ in range(100):
        text = draw.choices(range(letters * 3), k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            start, at = draw.randint(0, 40), draw.randint(0, len(text))
            text[at:at] = draw.choice(passages)[start : start + draw.randint(1, 60)]
        texts.append(" ".join(map(str, text)))
    rows = remove_repeated_passages(docs_of(texts).repartition(5), window).orderBy("doc_id").collect()
    expected = without_repeats(texts, window)
    assert [(r.n_words, r.n_removed, r.kept_text) for r in rows] == expected
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for *_, t in expected]


def test_repeated_passages_of_odd_tables(docs_of):
    assert remove_repeated_passages(docs_of([])).count() == 0
    rows = remove_repeated_passages(docs_of([(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (1, "x y z")]), 3).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in rows) == [(0, "e f g h"), (1, ""), (1, ""), (1, "x y z")]


def test_passages_with_similar_context_hashes_stay(docs_of):
    """Of many texts around one run of words, take two whose hashes of the words around it start with the same 32 bits."""
    texts = [f"w{i} w{i} w{i} a b c d e f w{i} w{i}" for i in range(300_000)]
    found = words_of(pa.array(texts))
    around = found.whole(found.first[:-1] + 1, found.first[:-1] + 11) + mix(np.array([2 * 8 + 2], np.uint64))
    order = np.argsort(around)
    alike = np.flatnonzero(np.diff(around[order] >> np.uint64(32)) == 0)[0]
    one, other = (docs_of([(int(i), texts[i])]) for i in order[alike : alike + 2])
    assert [r.n_removed for r in remove_repeated_passages(one.union(other), 8).collect()] == [0, 0]


def test_covers_hold_every_difference():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


def test_blank_texts_have_no_windows(monkeypatch):
    """Also when they are the first texts that a process hashes."""
    monkeypatch.setattr(word_hashes, "_POWERS", {})
    assert len(words_of(pa.array([" ", None])).windows(5)) == 0
