"""Personal data in texts: anchors found by one automaton, then expanded by local parsers.

An Aho-Corasick automaton finds at-signs, plus signs, URL schemes and cue words in one pass. A
parser for each kind expands an anchor to the left and right and validates it. Numbers have no
cheaper anchor than their digits, so runs of digits are read by one linear pattern each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "url", "account", "address")

#: Cue words of account numbers; the number follows within a few characters.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "customer id", "ssn")
#: Cue words that follow a street's name, with a house number before it.
STREET_CUES = (" street", " avenue", " road", " lane", " boulevard", " drive")
SCHEMES = ("http://", "https://", "ftp://", "mailto:")

# Each pattern below is anchored by its caller and can't match in two ways, so it takes linear time.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"']+")
_ACCOUNT = re.compile(r"(?: ?(?:number|no|nr|num))?[.:#]{0,2} {0,2}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9][0-9-]{4,30}[0-9])(?![A-Za-z0-9])", re.I)
_HOUSE = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][A-Za-z'-]{0,30} ){0,3}[A-Z][A-Za-z'-]{0,30}\Z")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("email", "@"), ("phone", "+"), ("url", SCHEMES), ("account", ACCOUNT_CUES), ("address", STREET_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _ascii_lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_private(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by kind in the order of KINDS, then start."""
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, width) in _anchors().iter(_ascii_lower(text)):
        at, end = last - width + 1, last + 1
        if at < done[kind]:
            continue
        span = None
        if kind == "email":
            start = at
            while start > done[kind] and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (m := _DOMAIN.match(text, end)):
                span = (start, m.end())
            else:
                done[kind] = end  # no local part reaches over an at-sign
        elif kind == "phone":
            if m := _PHONE.match(text, at):
                done[kind] = m.end()
                span = m.span() if 9 <= len(_digits(m[0])) <= 15 else None
        elif kind == "url":
            if m := _URL_REST.match(text, end):
                span = (at, m.end())
        elif kind == "account":
            if (not at or not text[at - 1].isalnum()) and (m := _ACCOUNT.match(text, end)) and len(_digits(m[1])) >= 6:
                span = m.span(1)
        elif not text[end : end + 1].isalnum() and (m := _HOUSE.search(text, max(done[kind], at - 140), at)):
            span = (m.start(), end)
        if span:
            spans[kind].append(span)
            done[kind] = span[1]
    spans["ip"] = [m.span() for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    spans["card"] = [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def private_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `private`, an array of (kind, start, end) for every row's text, in code points, end exclusive.

    A null or empty text has no spans. Rows keep their other columns; an older `private` is replaced.
    Within a kind, spans are leftmost and never overlap; spans of different kinds may.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_private(t)] for t in texts], dtype=object)

    return docs.withColumn("private", spans(F.col(text)))
