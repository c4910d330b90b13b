"""Token counts of whole texts by a byte-level BPE tokenizer, without any shuffle.

The tokenizer cuts a text into pre-tokens and encodes each on its own, so a text's count is the
sum over its pre-tokens. Two tiers know their lengths: a table of the frequent pre-tokens, built
once and broadcast, and a cache in each Python worker that encodes what the table lacks.
The frequent pre-tokens are those the vocabulary itself holds (a BPE vocabulary is its training
corpus' list of frequent strings), with and without their leading space; so the table is as
large as the vocabulary at most, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits text before encoding.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker's cache starts anew beyond so many pre-tokens, and never holds longer ones.
CACHED_PIECES = 400_000
CACHED_LENGTH = 64


def frequent_lengths(model: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are whole pre-tokens, and of their twins without a space."""
    tokenizer = Tokenizer.from_str(model)
    whole = regex.compile(PRE_TOKENS)
    words = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(False))}
    words |= {w[1:] for w in words if w[:1] == " "}
    words = sorted(w for w in words if w and "�" not in w and whole.fullmatch(w))
    return dict(zip(words, map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False)), strict=True))


class TokenCounter(dict):
    """Counts tokens; as a dict it maps pre-tokens to their lengths and encodes missing ones."""

    def __init__(self, model: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(model)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(PRE_TOKENS)
        self.unassigned = regex.compile(r"\p{Cn}")
        self.unsure = False

    def __missing__(self, piece: str) -> int:
        if not piece.isascii() and self.unassigned.search(piece):
            self.unsure = True  # the library may know a newer Unicode, and split here in another way
            return 0
        n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(piece) <= CACHED_LENGTH:
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > len(self.frequent) + CACHED_PIECES:
            self.clear()
            self.update(self.frequent)
        parts = self.special.split(text)
        total = len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)
        if self.unsure:
            self.unsure = False
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return total


_COUNTERS: dict[str, TokenCounter] = {}


def worker_counter(model: str, frequent: dict[str, int]) -> TokenCounter:
    """This worker's counter; it outlives tasks, so later tasks find the cache filled."""
    if model not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[model] = TokenCounter(model, frequent)
    return _COUNTERS[model]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to every row.

    `tokenizer` is the path of a byte-level BPE file of the `tokenizers` library. Counts are those
    of its `encode` without added special tokens; special strings inside a text count as it counts
    them. A null text counts as empty. Rows keep their other columns; columns that already have one
    of the three names are replaced. Repeated rows each get their count.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": lengths(F.col(text))})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
