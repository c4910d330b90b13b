"""Secrets in texts: known forms, and strings too random to be words. DataFrame operations only.

Known forms are assignments to names like `password`, cloud access keys and long hexadecimal strings.
Other candidates are long runs of key characters. A window slides over each, and the Shannon entropy of
its characters is kept up to date from counts as one character leaves and one enters. A candidate whose
window gets as random as its character class asks for is reported. Parts that an allow-list knows are left
out of this, so a secret after a path or a placeholder still counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed; the first three are known forms.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Characters a candidate has at least.
SHORTEST = 24
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"

#: Characters in the sliding window.
WINDOW = 20
#: Bits a character that some window must reach, by the characters a candidate consists of.
CLASSES = ((r"^[0-9a-fA-F-]+$", 3.2), (r"^[A-Za-z_-]+$", 4.0), (r"^", 3.8))
#: Parts between slashes and equals signs that are placeholders or numbered names, and paths of three words or more.
#: A word as long as a candidate is none. Nothing here is tried twice, so long texts take linear time.
ALLOWED = (
    r"(?i)(?<![^/=])[^/=]*?(?:example|sample|dummy|placeholder|changeme|your[_-]|test|x{5,}|0{6,}|12345|abcdef)[^/=]*+"
    rf"|(?:/[a-z._-]{{1,{SHORTEST - 1}}}+(?![^/=])){{3,}}+")

_MARK, _STAND_IN = "\x01", "\x02"


def let(value: Column, use) -> Column:
    """use(value), with the value computed once, however often `use` or the lambdas inside it refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged_before(values: Column, merge) -> Column:
    """What `merge` makes of 0 and all elements before each element; blocks keep the work near n * sqrt(n)."""
    block = 128
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda k: F.slice(values, k * block + 1, block))
    before = F.aggregate(
        blocks, F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("total")),
        lambda a, part: F.struct(F.concat(a["starts"], F.array(a["total"])).alias("starts"), F.aggregate(part, a["total"], merge).alias("total")),
        lambda a: a["starts"])
    return F.flatten(F.zip_with(blocks, before, lambda part, start: F.transform(part, lambda _, i: F.aggregate(F.slice(part, 1, i), start, merge))))


def running_starts(lengths: Column) -> Column:
    """Sum of the elements before each element."""
    return merged_before(lengths, lambda a, b: a + b)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for the leftmost non-overlapping matches, in code points, end exclusive.

    Matches are set between marks, and the text is split at these; marks in the text itself are first
    replaced by another control character, which no pattern here accepts either.
    """
    clean = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, _STAND_IN)).otherwise(text)
    split = F.split(F.regexp_replace(clean, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)
    span = lambda part, start: F.struct(start.alias("start"), (start + F.char_length(part)).alias("end"), part.alias("found"))
    placed = let(split, lambda parts: F.zip_with(parts, let(F.transform(parts, F.char_length), running_starts), span))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(placed, lambda _, i: i % 2 == 1)).otherwise(none)


def peak_entropy(candidate: Column) -> Column:
    """The most bits a character in any window of the candidate."""
    gain = F.array(*[F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 2)])

    def peak(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            """Character i enters; the one WINDOW places before it, if any, leaves."""
            enters, leaves, full = F.get(chars, i), F.get(chars, i - WINDOW), i >= WINDOW
            window = F.slice(chars, F.greatest(i - WINDOW, F.lit(0)) + 1, F.least(i, F.lit(WINDOW)))
            held = lambda char: F.size(F.filter(window, lambda c: c == char))
            gone = F.when(full, F.get(gain, held(leaves)) - F.get(gain, held(leaves) - 1)).otherwise(0.0)
            now = held(enters) - F.when(full & (enters == leaves), 1).otherwise(0)
            total = state["total"] - gone + F.get(gain, now + 1) - F.get(gain, now)
            bits = F.when(i >= WINDOW - 1, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
            return F.struct(total.alias("total"), F.greatest(state["peak"], bits).alias("peak"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["peak"])

    return let(F.split(candidate, ""), peak)


def is_random(candidate: Column) -> Column:
    """Whether a candidate is as random as its class asks for; with allowed parts, whether a long rest beside them is."""
    least = lambda rest: F.coalesce(*[F.when(F.regexp_like(rest, F.lit(p)), F.lit(bits)) for p, bits in CLASSES])
    beside = F.transform(F.split(F.regexp_replace(candidate, ALLOWED, _MARK), _MARK), lambda rest: F.btrim(rest, F.lit("/=")))
    rests = F.when(F.regexp_like(candidate, F.lit(ALLOWED)), F.filter(beside, lambda rest: F.char_length(rest) >= SHORTEST)).otherwise(F.array(candidate))
    return F.exists(rests, lambda rest: peak_entropy(rest) >= least(rest))


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `secrets` to every row: an array of (start, kind, end) by start, then kind in the order of KINDS.

    Positions are code points, end exclusive. Kinds are given by their place in KINDS. An assigned value
    has 6 characters or more; a match with a shorter one is dropped, and the search goes on after it.
    Random candidates that share characters with a known form are not listed again. Null and empty texts
    have no spans. Rows keep their other columns; an older `secrets` is replaced.
    """
    whole, random = F.coalesce(F.col(text), F.lit("")), KINDS.index("random")
    tagged = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["found"].alias("found")))
    assigned = F.filter(matches(whole, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 6)
    every = F.array_sort(F.concat(
        tagged(assigned, "assign"), tagged(matches(whole, ACCESS), "access"), tagged(matches(whole, HEX), "hex"), tagged(matches(whole, CANDIDATE), "random")))

    def listed(spans: Column, reached: Column) -> Column:
        """Known forms, and the random candidates that start after all earlier ones end, and end before the next starts."""
        apart = lambda s, i: (F.get(reached, i) <= s["start"]) & F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True))
        return F.filter(spans, lambda s, i: (s["kind"] != random) | (apart(s, i) & is_random(s["found"])))

    known_end = lambda s: F.when(s["kind"] != random, s["end"]).otherwise(0)
    found = let(every, lambda spans: let(merged_before(F.transform(spans, known_end), lambda a, b: F.greatest(a, b)), lambda reached: listed(spans, reached)))
    return docs.withColumn("secrets", F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
