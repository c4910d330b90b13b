"""Small tables of documents with odd rows, and the tokenizer files."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build documents from texts, or from (doc_id, text) or (doc_id, text, source)."""

    def build(rows):
        full = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else "a", None) for r in full], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: null, empty, blank, very long, repeated and non-ASCII texts."""
    return [None, "", " \t\n", "one", "x" * 30_000, "word " * 20_000, "Ärger über naïve ßtrings 東京 😀", "a\u0085b\x1cc", "one", "ONE", "<|endoftext|>", "nul\x00 \x01 marks"]
