"""Remove passages that occur more than once, in whole or part, anywhere in a collection.

A passage counts as repeated if a window of so many words also starts elsewhere. Looking up every window
would move a row per word. Instead, anchors (shorter runs of words) are looked up, and only at positions
whose remainder modulo a period lies in a difference cover: any two equal windows then hold the same anchor
at the same distance from their starts. An anchor found elsewhere is extended: if the words around it agree
with those around another one, all windows over it are repeated. Only windows over other repeated anchors,
at the edges of passages, are looked up themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.words import Words, mix, slices, words_of
from punchcard.workspace import staged

#: Periods with remainders whose differences make every number below the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14)}

#: What is known of a place, as bits: its key is found elsewhere in another context, or in the same context.
OTHER, SAME = 1, 2

#: Stands for a null id.
_NO_ID = -(1 << 63)

#: Bytes of text whose anchors are compared before any is sent on.
PART_BYTES = 1 << 20

_PLACES = "key long, context long, doc long, version int, mark int"


def period_for(window: int) -> int:
    """The longest period that leaves anchors of about a third of a window or more."""
    return max(p for p in COVERS if 3 * p <= 2 * window)


def _places(part: pa.RecordBatch, owner: np.ndarray, at: np.ndarray, keys: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
    """Rows to look up. Keys that repeat within the part are settled here, and sent on once.

    So a passage that very many documents share sends one row from each part to the task that owns its key.
    The other rows go wherever their contexts belong, and those whose contexts repeat too are spread out.
    """
    order = np.lexsort((contexts, keys))
    k, c = keys[order], contexts[order]
    new_key = np.append(True, k[1:] != k[:-1])[: len(k)]
    new_context = new_key | np.append(True, c[1:] != c[:-1])[: len(k)]
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, new_context & ~new_key) > 0
    once = new_context & np.append(new_context[1:], True)[: len(k)]
    known = (several[group] & new_context if len(k) else new_key) * OTHER + ~once * SAME
    both = mix(k ^ mix(c, 3), 4)
    k = np.where(new_key, k, np.where(new_context, both, mix(both + np.arange(len(k), dtype=np.uint64) + owner[order].astype(np.uint64), 5)))
    owner, mark = owner[order], at[order] * 4 + known
    ids, versions = part.column("doc").to_numpy(zero_copy_only=False), part.column("version").to_numpy(zero_copy_only=False)
    columns = (k.view(np.int64), c.view(np.int64), ids[owner], versions[owner], mark.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "context", "doc", "version", "mark"])


def _anchors(window: int):
    period = period_for(window)
    size, covered = window - period + 1, np.isin(np.arange(period), COVERS[period])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", PART_BYTES)):
            words = words_of(part.column("text"))
            counts = np.diff(words.first)
            owner = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(owner)) - words.first[owner]
            chosen = np.flatnonzero((at + size <= counts[owner]) & (counts[owner] >= window) & covered[at % period])
            owner, at = owner[chosen], at[chosen]
            left, right = np.minimum(at, period - 1), np.minimum(counts[owner] - at - size, period - 1)
            around = words.whole(chosen - left, chosen + size + right) + mix((left * window + right).astype(np.uint64))
            yield _places(part, owner, at, words.windows(size)[chosen], around)

    return anchors


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by key and context, those that have an equal neighbour or were settled before.

    The last row of a batch waits for the next batch, so a key may have any number of rows.
    """
    held = None
    for batch in batches:
        rows = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("key", "context", "doc", "version", "mark")]
        rows = [np.append(h, r) for h, r in zip(held, rows, strict=True)] if held else [r.copy() for r in rows]
        key, context, doc, version, mark = rows
        if not len(key):
            continue
        found = np.where(key[1:] != key[:-1], 0, np.where(context[1:] == context[:-1], SAME, OTHER)).astype(np.int32)
        mark = mark | np.append(found, np.int32(0)) | np.append(np.int32(0), found)
        held = [r[-1:] for r in (key, context, doc, version, mark)]
        yield _marked(doc[:-1], version[:-1], mark[:-1])
    if held:
        yield _marked(*held[2:])


def _marked(doc: np.ndarray, version: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
    some = mark % 4 > 0
    return pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(version[some]), pa.array(mark[some])], ["doc", "version", "mark"])


def _look_up(places: DataFrame) -> DataFrame:
    """Marks of the repeated places of each document."""
    ordered = places.repartition("key").sortWithinPartitions("key", "context")
    return ordered.mapInArrow(_repeated, "doc long, version int, mark int").groupBy("doc", "version").agg(F.collect_list("mark").alias("marks"))


def _window_starts(words: Words, marks: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word: whether the window from it on is known to repeat, and whether it must be looked up.

    Some windows are both: they are what a window still in doubt elsewhere may repeat.
    """
    period, total = period_for(window), len(words.hashes)
    sizes = np.diff(marks.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mark = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    first, last = words.first[owner], words.first[owner + 1] - window
    low, high = np.maximum(first, first + mark // 4 - period + 1), np.minimum(last, first + mark // 4)
    covered = lambda some: np.cumsum(np.bincount(low[some], minlength=total + 1) - np.bincount(high[some] + 1, minlength=total + 1))[:total] > 0
    return covered((mark & SAME > 0) & (low <= high)), covered((mark & OTHER > 0) & (low <= high))


def _open_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", PART_BYTES)):
            words = words_of(part.column("text"))
            chosen = np.flatnonzero(_window_starts(words, part.column("marks"), window)[1])
            owner = np.searchsorted(words.first, chosen, "right") - 1
            yield _places(part, owner, chosen - words.first[owner], words.windows(window)[chosen], words.windows(window, 1)[chosen])

    return windows


def _result(part: pa.RecordBatch, words: Words, starts: np.ndarray, window: int, final: np.ndarray, keep_text: bool) -> pa.RecordBatch:
    """What is left of each text after removing the windows at `starts`; texts that are not final go on as they are."""
    gone = np.zeros(len(words.hashes) + 1, np.int64)
    begin = np.flatnonzero(starts)
    np.add.at(gone, begin, 1)
    np.add.at(gone, begin + window, -1)
    kept = np.cumsum(gone)[:-1] == 0
    rows = []
    for i, text in enumerate(part.column("text")):
        if not final[i]:
            rows.append((None, None, None, None))
            continue
        stay = kept[words.first[i] : words.first[i + 1]]
        found = (text.as_py() or "").encode().split()
        left = b" ".join(found if stay.all() else [w for w, s in zip(found, stay.tolist(), strict=True) if s])
        rows.append((len(stay), int(len(stay) - stay.sum()), hashlib.sha256(left).hexdigest(), left.decode() if keep_text else None))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [part.column("doc"), part.column("version"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))],
        ["doc", "version", "n_words", "n_removed", "kept_sha256", "kept_text"])


_RESULT = "doc long, version int, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _first_results(window: int, keep_text: bool):
    """Finish the texts whose windows are all decided; those with windows to look up keep their text and marks."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = words_of(part.column("text"))
            known, asked = _window_starts(words, part.column("marks"), window)
            any_of = lambda some: np.diff(np.append(0, np.cumsum(some))[words.first]) > 0
            out = _result(part, words, known, window, ~any_of(asked & ~known), keep_text)
            asking = pa.array(np.arange(part.num_rows), mask=~any_of(asked))
            yield pa.RecordBatch.from_arrays([*out.columns, part.column("text").take(asking), part.column("marks").take(asking)], [*out.schema.names, "text", "marks"])

    return results


def _last_results(window: int, keep_text: bool):
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = words_of(part.column("text"))
            starts, _ = _window_starts(words, part.column("marks"), window)
            found = part.column("found")
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            mark = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sure = mark & SAME > 0
            starts[words.first[owner[sure]] + mark[sure] // 4] = True
            yield _result(part, words, starts, window, np.ones(part.num_rows, bool), keep_text)

    return results


def remove_repeated_passages(docs: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text (null unless `keep_text`).

    Words are separated by white space of ASCII. Every word goes that lies in a window of `window` words
    whose sequence also starts anywhere else, in another document or the same one; windows are judged on the
    input. The kept words are joined by one space, and kept_sha256 is their digest. Null and empty texts have
    no words. Rows that repeat an id and a text are copies of each other, so their windows all go. Ids are
    integers or null.
    """
    texts = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("doc"), F.hash(text).alias("version"), F.col(text).alias("text"))
    marks = _look_up(texts.mapInArrow(_anchors(window), _PLACES))
    joined = _with(texts, marks, "marks")
    looked = staged(joined.mapInArrow(_first_results(window, keep_text), f"{_RESULT}, text string, marks array<int>"), "passages")
    asking = looked.filter("text is not null").select("doc", "version", "text", "marks")
    found = _look_up(asking.mapInArrow(_open_windows(window), _PLACES)).withColumnRenamed("marks", "found")
    last = _with(looked.filter("n_words is null").select("doc", "version", "text", "marks"), found, "found").mapInArrow(_last_results(window, keep_text), _RESULT)
    result = looked.filter("n_words is not null").drop("text", "marks").union(last)
    return result.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_sha256", "kept_text")


def _with(texts: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """Add each text's marks, none where it has none."""
    other = marks.select(F.col("doc").alias("marked"), F.col("version").alias("marked_version"), name)
    on = (texts["doc"] == other["marked"]) & (texts["version"] == other["marked_version"])
    return texts.join(other, on, "left").select(*texts.columns, F.coalesce(name, F.array().cast("array<int>")).alias(name))
