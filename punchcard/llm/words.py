"""Words of whole Arrow batches as numpy arrays: boundaries and 64-bit hashes without a Python loop.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts never share a word, and a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes of text hashed together; bounds the temporary arrays to some megabytes.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20170117).integers(0, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15 | 3
_WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of a base, from a table that grows when more are needed."""
    if base not in _POWERS or len(_POWERS[base]) < size:
        table = np.full(1 << max(10, int(size).bit_length()), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base][:size]


def _sums(codes: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums of code times power, whose differences hash any run of codes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base, len(codes)), out=out[1:])
    return out


def _runs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of codes[start:end] for every pair, the same wherever the run stands."""
    back = _powers(pow(base, -1, 1 << 64), len(sums))
    return (sums[ends] - sums[starts]) * back[starts]


@dataclass
class Words:
    """Words of several texts in a row; the words of text i are first[i]:first[i + 1].

    A word's bytes are starts:ends within the joined texts, where text i begins at texts[i].
    """

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    byte_sums: np.ndarray

    def heads(self, size: int) -> np.ndarray:
        """Hash of each word's first `size` bytes; shorter words hash as a whole."""
        ends = np.minimum(self.ends, self.starts + size)
        return mix(_runs(self.byte_sums, self.starts, ends, _BYTE_BASE) + (ends - self.starts).astype(np.uint64))

    def windows(self, size: int, which: int = 0) -> np.ndarray:
        """Hash of the `size` words from each word on; windows that leave their text mean nothing."""
        base = _WORD_BASES[which]
        sums = _sums(mix(self.hashes, which), base)
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        return mix(_runs(sums, starts, starts + size, base), which)

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words start:end for every pair."""
        return mix(_runs(_sums(mix(self.hashes), _WORD_BASES[0]), starts, ends, _WORD_BASES[0]))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an array of strings; `lower` folds A-Z to a-z first."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], offset_type)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    n = int(bounds[-1] - bounds[0])
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64), none, none, bounds * 0, np.zeros(1, np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    gap = _SPACE[data]
    starts = ~gap
    starts[1:] &= gap[:-1] | edge[1:-1]
    ends = ~gap
    ends[:-1] &= gap[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = _sums(_BYTE_CODES[_LOWER[data] if lower else data], _BYTE_BASE)
    hashes = mix(_runs(sums, starts, ends, _BYTE_BASE) + (ends - starts).astype(np.uint64))
    return Words(np.searchsorted(starts, bounds), hashes, starts, ends, bounds, sums)


def slices(batch: pa.RecordBatch | pa.Array, column: str | None = None, most: int = CHUNK_BYTES) -> Iterator:
    """Cut a batch, or an array of texts, into runs with at most `most` bytes of text, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column) if column else batch), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
