"""Fingerprints of documents that survive edits, from closed syncmers. DataFrame operations only.

Of all runs of WIDTH words, those are anchors whose least pair of words, by hash, comes first or last in the run.
Whether a run is an anchor depends on its own words alone, so two texts that share a passage choose the same
anchors in it, whatever stands around it. A fingerprint lists each anchor together with the one before it and the
distance between them. Two fingerprints thus match where the same anchors follow each other at the same distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a run. About two in WIDTH - 1 runs are anchors, and of WIDTH - 2 runs in a row at least one is.
WIDTH = 8

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchors(pairs: Column) -> Column:
    """(at, name) of every anchor, given a hash of each word with the next one."""
    last = WIDTH - 2

    def anchor(at: Column) -> Column:
        inner = F.least(*[F.get(pairs, at + i) for i in range(1, last)])
        name = F.hash(*[F.get(pairs, at + i) for i in range(0, last + 1, 2)])
        return F.when(F.least(F.get(pairs, at), F.get(pairs, at + last)) <= inner, F.struct(at.alias("at"), name.alias("name")))

    starts = F.when(F.size(pairs) > last, F.sequence(F.lit(0), F.size(pairs) - last - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(F.transform(starts, anchor), lambda a: a.isNotNull())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of integers, in the order of the text.

    Equal texts have equal fingerprints, and so have texts that differ in white space of ASCII alone. A text without
    anchors, such as one with fewer than WIDTH words, is one anchor as a whole. Null and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")
    paired = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.hash(a, b))
    linked = lambda found: F.transform(found, lambda a, i: F.when(i == 0, F.hash(a["name"], a["at"])).otherwise(
        F.hash(a["name"], F.get(found, i - 1)["name"], a["at"] - F.get(found, i - 1)["at"])))
    whole = lambda w: F.when(F.size(w) > 0, F.array(F.hash(w))).otherwise(F.array().cast("array<int>"))
    return _let(words, lambda w: _let(_let(paired(w), _anchors), lambda found: F.when(F.size(found) > 0, linked(found)).otherwise(whole(w))))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two fingerprints, from 0 to 1. Two empty ones are alike; null where either is null."""
    every = F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / every)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each of its numbers."""
    return F.array_join(F.transform(fingerprint, lambda n: F.substring(F.hex(n.cast("long").bitwiseAND(0xFFFFFFFF) + (1 << 32)), 2, 8)), "")


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `fingerprint` to every row. Rows keep their other columns; an older `fingerprint` is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text)))
