"""Texts rearranged for filling in a middle: against a plain version, and back again."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from punchcard.llm.infilling import MARKERS, rearrange, rearranged, restore, restored


def expected(text: str, draws: list[int]) -> tuple:
    n = len(text)
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= 90:
        return "plain", None, None, text
    if draws[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_against_plain_version():
    """Short texts made up of marker characters and characters of one to four bytes, so that edges meet often."""
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab<PSM> é東😀", k=draw.randint(0, 12))) for _ in range(3000)]
    draws = np.random.default_rng(1).integers(0, 1 << 32, (len(texts), 4))
    chars, *new = rearranged(pa.array(texts), draws, 10, 20)
    assert chars.to_pylist() == list(map(len, texts))
    assert list(zip(*(c.to_pylist() for c in new), strict=True)) == [expected(t, d) for t, d in zip(texts, draws.tolist(), strict=True)]
    assert restored(new[3], new[0]).to_pylist() == texts


def test_odd_tables(spark, docs_of, odd_texts):
    docs = docs_of([*odd_texts, (3, "again"), (3, "again"), (None, "no id")]).withColumnRenamed("lang", "form").withColumnRenamed("source", "0")
    rows = restore(rearrange(docs))
    assert rows.columns == ["doc_id", "text", "0", "n_chars", "form", "prefix_chars", "middle_chars", "rearranged", "restored"]
    found = rows.collect()
    assert len(found) == len(odd_texts) + 3
    assert all(r.restored == (r.text or "") and r.n_chars == len(r.text or "") for r in found)
    assert restore(rearrange(docs_of([]))).count() == 0


def test_foreign_text_is_refused():
    with pytest.raises(ValueError, match="marker"):
        restored(pa.array(["<P>a<S>b"]), pa.array(["psm"]))
