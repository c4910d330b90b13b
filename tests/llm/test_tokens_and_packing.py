"""Token counts and packed pieces against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from punchcard.llm.packing import fill, pack_documents, pack_lengths
from punchcard.llm.tokens import count_tokens


def test_counts_equal_the_library(docs_of, odd_texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    newer = [chr(0x11DE0) + "a1", "it's 12 o'clock  \n\n !?", "a<|endoftext|>  b"]
    docs = docs_of(odd_texts + newer).withColumnRenamed("lang", "n_tokens")
    for row in count_tokens(docs, tokenizer, limit=3).collect():
        expected = len(library.encode(row.text or "", add_special_tokens=False))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len((row.text or "").encode()), expected > 3)


def test_empty_table(docs_of, tokenizer):
    assert count_tokens(docs_of([]), tokenizer).count() == 0
    assert pack_documents(docs_of([]), tokenizer).count() == 0


def test_packed_pieces_restore_every_document(docs_of, odd_texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = odd_texts + ["some words " * n for n in range(60)]
    pieces = pack_documents(docs_of(texts), tokenizer, capacity=64).collect()
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(sequences) == list(range(len(sequences)))


def test_fill_comes_closest():
    draw = random.Random(4)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(draw.randint(0, 6))}
        room = draw.randint(0, 60)
        sums = {0}
        for length, count in counts.items():
            sums |= {s + length * k for s in sums for k in range(count + 1)}
        picked = fill(counts, room)
        assert all(k <= counts[n] for n, k in picked.items())
        assert sum(n * k for n, k in picked.items()) == max(s for s in sums if s <= room)


def test_every_length_is_placed_once():
    counts = {n: 997 % n + 1 for n in range(1, 65)}
    runs = pack_lengths(counts, 64)
    for length, count in counts.items():
        covered = sorted((first, first + pieces) for n, first, *_, pieces in runs if n == length)
        assert covered[0][0] == 0 and covered[-1][1] == count
        assert all(a[1] == b[0] for a, b in zip(covered, covered[1:], strict=False))
