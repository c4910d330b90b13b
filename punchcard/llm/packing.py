"""Pack tokenised documents into training sequences of fixed capacity with little padding.

Documents longer than a sequence are cut; only the remainders need packing. Packing depends on lengths
alone, and there are fewer lengths than tokens in a sequence. So the driver packs counts of lengths: for
each pattern it starts with the longest remainder left and picks, by subset sums over a bitset, the other
lengths that leave the least slack; the pattern repeats as often as the counts allow. Every remainder is
then numbered among those of its length, which places it in a pattern, without moving any tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from punchcard.llm.running import running_before
from punchcard.llm.tokens import PRE_TOKENS
from punchcard.llm.words import slices
from punchcard.workspace import staged

#: Texts with a longer run of characters than this are encoded by the slower library, which has no limit on runs.
LONGEST_RUN = 50_000


@lru_cache(maxsize=1)
def _encoder(model: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE file; ids follow the order of its merges."""
    tokenizer = Tokenizer.from_str(model)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The file writes each byte as a printable character; characters beyond Latin-1 stand for the other bytes in order.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    plain = {c: ord(c) for c in alphabet if ord(c) < 256}
    rest = zip((c for c in alphabet if ord(c) >= 256), (b for b in range(256) if b not in plain.values()), strict=True)
    to_byte = plain | dict(rest)
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    return tiktoken.Encoding("bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> Tokenizer:
    return Tokenizer.from_str(model)


def token_ids(model: str, text: str) -> np.ndarray:
    """Token ids of a text, without added special tokens; strings of special tokens inside it get their ids."""
    if len(text) > LONGEST_RUN and max(map(len, text.split(" "))) > LONGEST_RUN or len(text) > 20 * LONGEST_RUN:
        return np.array(_tokenizer(model).encode(text, add_special_tokens=False).ids, np.uint32)
    return _encoder(model).encode_to_numpy(text, allowed_special="all").astype(np.uint32)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's tokens into pieces: doc_id, start, length, doc_tokens, ids.

    A document is its text's token ids followed by `end_id`; null counts as empty, so every row has one
    token at least. All pieces but the last have `capacity` tokens. `ids` holds them as little-endian
    unsigned 32-bit integers. `tokenizer` is the path of a byte-level BPE file of the `tokenizers` library.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows: list[tuple] = []
            for doc, body in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(token_ids(shared.value, body or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc, at, len(part := ids[at : at + capacity]), len(ids), part.tobytes()) for at in range(0, len(ids), capacity)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the given lengths, each at most as often as counted, whose sum comes closest to `room`.

    Bit s of the bitset says that some choice among the lengths seen so far sums to s. Lengths enter by
    doubling multiples, and the bitsets before each entry lead back to the choice.
    """
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((reach, length, times))
            reach |= reach << length * times & within
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    total, picked = reach.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            picked[length] = picked.get(length, 0) + times
            total -= length * times
    return picked


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack so many pieces of each length; returns runs of pieces that one pattern places.

    A run is (length, first, sequence, per_sequence, offset, pieces): the pieces numbered from `first` among
    those of their length go to the sequences from `sequence` on, `per_sequence` each, from `offset` on.
    Every pattern uses up some length or leaves less of it than it takes, so there are few patterns,
    however many pieces.
    """
    left, used, sequence, runs = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fill(left, capacity - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in pattern.items()), 0
        for n, k in sorted(pattern.items(), reverse=True):
            runs.append((n, used[n], sequence, k, offset, times * k))
            used[n] += times * k
            left[n] -= times * k
            offset += n * k
        left = {n: c for n, c in left.items() if c}
        sequence += times
    return runs


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns doc_id, start, length; other columns stay.

    Offsets in a sequence run from 0 without gaps, and no sequence exceeds `capacity`. `pieces` should be
    a stored table, as it is read twice. Lengths lie between 1 and `capacity`.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    runs = np.array(sorted(pack_lengths(counts, capacity)), np.int64).reshape(-1, 6)
    most = 1 << 48

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        n, number = lengths.to_numpy(), numbers.to_numpy()
        run = runs[np.searchsorted(runs[:, 0] * most + runs[:, 1], n * most + number, "right") - 1]
        step = number - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + step // run[:, 3], "offset": run[:, 4] + step % run[:, 3] * n})

    drawn = pieces.withColumns({"draw": F.xxhash64("doc_id", "start"), "one": F.lit(1).cast("long")})
    numbered = running_before(drawn, "length", "one", "draw", [F.col("doc_id"), F.col("start")], sum(counts.values()))
    return numbered.withColumn("place", place("length", "before")).select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their place: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    To get a sequence's tokens, join its pieces' `ids` by offset. Rows that repeat an id are packed as
    documents of their own. An empty table gives no rows.
    """
    return assign_sequences(staged(cut_pieces(docs, tokenizer, capacity, end_id, id, text), "packing-pieces"), capacity)
