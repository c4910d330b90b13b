"""Rearrange documents for training models to fill in a missing middle.

Every text is cut into prefix, middle and suffix. The suffix moves before the middle, and markers say which
part follows, so a model that predicts the next token learns to write a middle from both sides. Whole batches
of texts are rearranged at once: each part's bytes move by one distance, a difference array holds where the
distance changes, its running sum gives every byte its new place, and one assignment puts all bytes there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import add_columns, text_bytes, texts_from

#: Markers before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: How a text is written: as it was; prefix, suffix, middle; or suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_WIDTH = len(PREFIX)
_MARKER_BYTES = np.array([list(m.encode()) for m in MARKERS], np.uint8)


def _sources(moves: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    """For each of `total` places the place it goes to, when the run from each of `starts` on moves by `moves`.

    Runs are in order and may be empty.
    """
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(moves.ravel(), prepend=0))
    np.cumsum(change, out=change)
    change += np.arange(total + 1)
    return change[:-1]


def _marker_places(data: np.ndarray) -> np.ndarray:
    """Where any marker begins."""
    if len(data) < _WIDTH:
        return np.zeros(0, np.int64)
    hit = (data[:-2] == _MARKER_BYTES[0, 0]) & (data[2:] == _MARKER_BYTES[0, 2])
    return np.flatnonzero(hit & np.isin(data[1:-1], _MARKER_BYTES[:, 1]))


def _marked(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Markers that lie within one text: where they begin, and in which text."""
    places = _marker_places(data)
    owner = np.searchsorted(bounds, places, "right") - 1
    inside = places + _WIDTH <= bounds[owner + 1]
    return places[inside], owner[inside]


def rearranged(texts: pa.Array, draws: np.ndarray, plain: int, suffix_first: int) -> list[pa.Array]:
    """n_chars, form, prefix_chars, middle_chars and the new text for every text; `draws` has four numbers for each."""
    data, bounds = text_bytes(texts)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character begins
    first = np.searchsorted(letters, bounds)
    chars = np.diff(first)
    low, high = np.sort(draws[:, :2] % (chars + 1)[:, None], axis=1).T
    whole = (chars == 0) | (draws[:, 2] % 100 >= 100 - plain)
    whole[_marked(data, bounds)[1]] = True
    turned = draws[:, 3] % 100 < suffix_first

    begin, end = bounds[:-1], bounds[1:]
    cuts = np.stack([begin, letters[first[:-1] + low], letters[first[:-1] + high]], 1)  # of prefix, middle and suffix
    sizes = np.diff(np.append(cuts, end[:, None], 1), axis=1)
    prefix, middle, suffix = sizes.T
    new_bounds = np.append(0, np.cumsum(end - begin + np.where(whole, 0, 3 * _WIDTH)))
    # Where each part goes within its new text, behind its marker.
    places = np.stack([
        np.where(turned, 2 * _WIDTH + suffix, _WIDTH), 3 * _WIDTH + prefix + suffix, np.where(turned, _WIDTH, 2 * _WIDTH + prefix)], 1)
    places = new_bounds[:-1, None] + np.where(whole[:, None], cuts - begin[:, None], places)
    out = np.empty(new_bounds[-1], np.uint8)
    out[_sources(places - cuts, cuts, len(data))] = data
    for part, marker in ((0, 0), (2, 1), (1, 2)):
        out[places[~whole, part][:, None] + np.arange(-_WIDTH, 0)] = _MARKER_BYTES[marker]
    form = np.where(whole, PLAIN, np.where(turned, SPM, PSM)).astype(object)
    counted = [pa.array(n, pa.int64(), mask=whole) for n in (low, high - low)]
    return [pa.array(chars, pa.int64()), pa.array(form, pa.string()), *counted, texts_from(out, new_bounds)]


def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, from rearranged ones and their forms."""
    data, bounds = text_bytes(texts)
    form = forms.to_numpy(zero_copy_only=False)
    cut, turned = form != PLAIN, form == SPM
    places, owner = _marked(data, bounds)
    places = places[cut[owner]]
    if len(places) != 3 * np.count_nonzero(cut):
        raise ValueError("a rearranged text must hold each marker once")
    begin, end = bounds[:-1], bounds[1:]
    # Where the parts lie, in the order in which they are written; plain texts are one part.
    starts, ends = np.stack([begin, end, end], 1), np.stack([end, end, end], 1)
    places = places.reshape(-1, 3)
    starts[cut], ends[cut] = places + _WIDTH, np.stack([places[:, 1], places[:, 2], end[cut]], 1)
    order = np.where(turned[:, None], (1, 2, 0), np.where(cut[:, None], (0, 2, 1), (0, 1, 2)))  # of prefix, middle, suffix
    starts = np.take_along_axis(starts, order, 1)
    sizes = np.take_along_axis(ends, order, 1) - starts
    new_bounds = np.append(0, np.cumsum(sizes.sum(1)))
    targets = np.append(0, np.cumsum(sizes))[:-1].reshape(-1, 3)
    return texts_from(data[_sources(starts - targets, targets, new_bounds[-1])], new_bounds)


def rearrange(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_chars, form, prefix_chars, middle_chars and rearranged to every row.

    Two cuts are drawn from the document's id and the seed, so reruns agree; they may fall anywhere between
    characters (code points), so parts may be empty. `rearranged` is `<P>`prefix`<S>`suffix`<M>`middle (form psm)
    or, for `suffix_first` % of the cut texts, `<S>`suffix`<P>`prefix`<M>`middle (form spm). `plain` % of all texts
    stay as they are (form plain, part lengths null), and so do empty texts and those that hold a marker. Null counts
    as empty. Rows that repeat an id are cut by the same draws. A null id draws as an empty one. Rows keep their
    other columns; older columns with the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])

    def compute(texts: pa.Array, drawn: pa.Array) -> list[pa.Array]:
        return rearranged(texts, drawn.flatten().to_numpy().reshape(-1, 4), plain, suffix_first)

    return add_columns(docs, "n_chars long, form string, prefix_chars long, middle_chars long, rearranged string", text, compute, draws)


def restore(docs: DataFrame, text: str = "rearranged", form: str = "form") -> DataFrame:
    """Add `restored`, the original text, to rows with a rearranged text and its form."""
    return add_columns(docs, "restored string", text, lambda texts, forms: [restored(texts, forms)], F.col(form))
