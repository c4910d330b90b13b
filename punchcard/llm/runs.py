"""Find stretches of text that repeat with a fixed period, such as a phrase written over and over.

A run with a period between B and 2B that repeats three times holds an aligned block of B words, and the same
words again one period later. So for B = 16, 32, 64, ... every block is looked up in the words that follow it, at
all distances from B to 2B - 1 at once: the sum of squared differences of word numbers is 0 where the block occurs,
and its mixed term is a convolution, computed exactly by number-theoretic transforms (NTT). Periods below 16 use
blocks of 8 words. Each block and distance found is then extended to both sides as far as words that far apart agree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import add_columns
from punchcard.llm.words import Words, words_of

#: Words a run has at least, and how often its period fits into it at least. The choice of blocks rests on these.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Words of the smallest blocks; they serve all periods up to twice as many words, less one.
SMALLEST = 8
#: Numbers transformed at a time.
ROOM = 1 << 15

#: All sums are taken modulo this prime; it has roots of unity for transforms of up to 2**30 numbers.
PRIME, GENERATOR = 3 * (1 << 30) + 1, 5
#: Bases of the two checksums that compare stretches of words.
_BASES = (1_779_033_703, 2_130_359_035)

_P = np.uint64(PRIME)


def _times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo PRIME."""
    product = a * b
    return product - product // _P * _P


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base."""
    out = np.ones(max(1, count), np.uint64)
    known = 1
    while known < count:
        more = min(known, count - known)
        out[known : known + more] = _times(out[:more], np.uint64(pow(base, known, PRIME)))
        known += more
    return out


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half)


def _butterfly(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and difference modulo PRIME; the wrong one of two candidates wraps round to a huge number."""
    total, gap = low + high, low - high
    return np.minimum(total, total - _P), np.minimum(gap, gap + _P)


def ntt(columns: np.ndarray) -> None:
    """Transform every column in place; results come in bit-reversed order. Lengths are powers of two."""
    half = len(columns) // 2
    while half:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        pairs[:, 0], gap = _butterfly(pairs[:, 0], pairs[:, 1])
        pairs[:, 1] = _times(gap, _roots(half, False)[:, None])
        half //= 2


def inverse_ntt(columns: np.ndarray) -> None:
    """Undo ntt in place, but for a factor of the columns' length."""
    half = 1
    while half < len(columns):
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        pairs[:, 0], pairs[:, 1] = _butterfly(pairs[:, 0], _times(pairs[:, 1], _roots(half, True)[:, None]))
        half *= 2


def occurrences(codes: np.ndarray, blocks: np.ndarray, size: int, nearest: int, farthest: int) -> np.ndarray:
    """For every distance (row) and block (column): whether the block's `size` codes stand that far behind it too.

    Squared differences are summed modulo PRIME, so a block with other words passes now and then; none is missed.
    `codes` must reach beyond every block by `farthest` + `size`.
    """
    span = farthest - nearest + size
    length = 1 << (span - 1).bit_length()
    block, window = np.zeros((2, length, len(blocks)), np.uint64)
    block[:size] = codes[np.arange(size - 1, -1, -1)[:, None] + blocks]
    window[:span] = codes[np.arange(nearest, nearest + span)[:, None] + blocks]
    sums = np.zeros((span + 1, len(blocks)), np.uint64)
    np.cumsum(_times(window[:span], window[:span]), axis=0, out=sums[1:])
    squares = sums[size:] - sums[:-size] + _times(block, block).sum(0)
    ntt(block)
    ntt(window)
    mixed = _times(block, window)
    inverse_ntt(mixed)
    mixed = _times(mixed[size - 1 : span], np.uint64(2 * pow(length, -1, PRIME) % PRIME))
    return squares - squares // _P * _P == mixed


class _Stretches:
    """Tells whether words a distance apart agree over a whole stretch, by checksums."""

    def __init__(self, codes: np.ndarray):
        self.powers = [_powers(base, len(codes) + 1) for base in _BASES]
        self.sums = [np.append(np.uint64(0), np.cumsum(_times(codes, power[:-1]))) for power in self.powers]

    def agree(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for power, sums in zip(self.powers, self.sums, strict=True):
            here, there = (sums[end] - sums[start]) % _P, (sums[end + distance] - sums[start + distance]) % _P
            same &= _times(here, power[distance]) == there
        return same

    def longest(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from `at` on, or before it, agree with those `distance` behind them; `most` bounds it."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.agree(at, at + middle, distance) if forward else self.agree(at - middle, at, distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _seeds(codes: np.ndarray, first: np.ndarray, size: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances at which they occur again within their text. Of adjacent blocks, only the first is given."""
    least = max(LEAST_WORDS, LEAST_TIMES * nearest)
    blocks = np.arange(0, int(first[-1]), size)
    owner = np.searchsorted(first, blocks, "right") - 1
    ends = first[owner + 1]
    wanted = (ends - first[owner] >= least) & (blocks + nearest + size <= ends)
    blocks, ends = blocks[wanted], ends[wanted]
    if not len(blocks):
        return blocks, blocks
    padded = np.append(codes, np.zeros(farthest + size, np.uint64))
    found = []
    step = max(1, ROOM // (2 * size))
    for at in range(0, len(blocks), step):
        some = blocks[at : at + step]
        hit = occurrences(padded, some, size, nearest, farthest)
        hit &= np.arange(nearest + size, farthest + size + 1)[:, None] + some <= ends[at : at + step]
        again = np.zeros_like(hit)
        again[:, 1:] = hit[:, :-1] & (np.diff(some) == size)
        row, column = np.nonzero(hit & ~again)
        found.append((some[column], row + nearest))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in a batch of texts, by start, then period."""
    first = words.first.astype(np.int64)
    longest = int(np.diff(first).max(initial=0))
    none = np.zeros(0, np.int64)
    if longest < LEAST_WORDS:
        return none, none, none
    codes = np.unique(words.hashes, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
    found, size = [_seeds(codes, first, SMALLEST, 1, 2 * SMALLEST - 1)], 2 * SMALLEST
    while LEAST_TIMES * size <= longest:
        found.append(_seeds(codes, first, size, size, 2 * size - 1))
        size *= 2
    at, distance = map(np.concatenate, zip(*found, strict=True))
    if not len(at):
        return none, none, none
    owner = np.searchsorted(first, at, "right") - 1
    stretches = _Stretches(codes)
    start = at - stretches.longest(at, distance, at - first[owner], False)
    end = at + distance + stretches.longest(at, distance, first[owner + 1] - at - distance, True)
    enough = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * distance)
    start, end, period = start[enough], end[enough], distance[enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's period give the same stretch again.
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapsed(texts: pa.Array) -> list[pa.Array]:
    words = words_of(texts)
    start, end, period = runs_of(words)
    owner = np.searchsorted(words.first, start, "right") - 1
    fields = [pa.array(x, pa.int64()) for x in (start - words.first[owner], end - start, period)]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
    gone = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, end, -1)
    gone = np.cumsum(gone)[:-1] > 0
    left = []
    for i, text in enumerate(texts):
        found = (text.as_py() or "").encode().split()
        if bounds[i] < bounds[i + 1]:
            found = [w for w, drop in zip(found, gone[words.first[i] : words.first[i + 1]].tolist(), strict=True) if not drop]
        left.append(b" ".join(found).decode())
    return [runs, pa.array(left, pa.string())]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `runs` and `collapsed` to every row.

    Words are separated by white space of ASCII and numbered from 0. A run is a stretch of at least 24 words in which
    words one period apart are the same, with room for the period three times or more, that can't be extended.
    `runs` lists (start, length, period) by start, then period; the period is the smallest one. `collapsed` is the text
    with every run cut down to its first period, its words joined by one space. Runs may overlap; a word stays if it
    lies in no run, or in the first period of each run around it. Null and empty texts have no words and no runs.
    Rows keep their other columns; older columns with the new names are replaced.
    """
    return add_columns(docs, "runs array<struct<start:long,length:long,period:long>>, collapsed string", text, _collapsed)


def most_repeated(runs: Column) -> Column:
    """The run whose period fits into it most often; of equals the first. Null without runs."""
    more = lambda new, best: best["period"].isNull() | (new["length"] * best["period"] > best["length"] * new["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, none, lambda best, new: F.when(more(new, best), new).otherwise(best))
