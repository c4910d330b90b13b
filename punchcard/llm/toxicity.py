"""Toxic words and documents by a linear-chain conditional random field (CRF).

Every word is tagged toxic or not. A tag depends on the word, its first letters, and the tag before it.
Labels are given for documents only, so training first labels words: in toxic documents, those with a
feature that clean documents hardly have. The field is then fitted to these tags. Scoring runs forward and
backward through every text; the marginals tell which words offend, and combine to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.words import Words, slices, words_of

#: Labelled documents to learn from at most, drawn by a hash of their ids; their whole texts are read.
TRAINING_DOCS = 2000
#: Leading bytes that count as features, besides the whole word.
HEADS = (4, 5, 6)
#: A feature needs so many training documents. To label words, it also needs so many toxic documents, so many
#: different words before it there (copies of one document have the same), and to be so many times likelier there.
LEAST_DOCS, LEAST_TOXIC, LEAST_CONTEXTS, ODDS = 3, 3, 6, 25
#: Marginal from which a word is reported.
OFFENDING = 0.5

_STEPS = 128
_SLOT_BITS = 20


def _chain(emission: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Step matrices of all words in a row, as four arrays; at a text's first word the tag before it has no say."""
    gain = np.exp(np.clip(emission, -30, 30))
    out = [np.full(len(emission), np.exp(moves[i, 0])) for i in (0, 1)] + [np.exp(moves[i, 1]) * gain for i in (0, 1)]
    for i in (0, 1):
        out[i][first] = np.exp(start[0])
        out[2 + i][first] = np.exp(start[1]) * gain[first]
    return out[0], out[2], out[1], out[3]  # 00, 01, 10, 11


def _messages(m00, m01, m10, m11) -> np.ndarray:
    """Normalised share of tag 1 in the product of all step matrices up to each word, applied from the left.

    The words are cut into equal stretches that are multiplied side by side, first to get each stretch's
    product, then again from the message that enters it.
    """
    n = len(m00)
    width = -(-n // _STEPS) or 1
    fold = lambda m, fill: np.ascontiguousarray(np.append(m, np.full(width * _STEPS - n, fill)).reshape(width, _STEPS).T)
    a, b, c, d = fold(m00, 1.0), fold(m01, 0.0), fold(m10, 0.0), fold(m11, 1.0)
    p00, p01, p10, p11 = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for k in range(_STEPS):
        p00, p01, p10, p11 = p00 * a[k] + p01 * c[k], p00 * b[k] + p01 * d[k], p10 * a[k] + p11 * c[k], p10 * b[k] + p11 * d[k]
        total = p00 + p01 + p10 + p11
        p00, p01, p10, p11 = p00 / total, p01 / total, p10 / total, p11 / total
    enter, share = np.empty(width), 0.5
    for s, (w, x, y, z) in enumerate(zip(p00.tolist(), p01.tolist(), p10.tolist(), p11.tolist(), strict=True)):
        enter[s] = share
        zero, one = (1 - share) * w + share * y, (1 - share) * x + share * z
        share = one / (zero + one)
    out = np.empty((_STEPS, width))
    for k in range(_STEPS):
        zero, one = (1 - enter) * a[k] + enter * c[k], (1 - enter) * b[k] + enter * d[k]
        out[k] = enter = one / (zero + one)
    return out.T.reshape(-1)[:n]


def forward_backward(emission: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of tag 1 for every word, and the expected number of moves between tags."""
    m00, m01, m10, m11 = _chain(emission, first, moves, start)
    ahead = _messages(m00, m01, m10, m11)
    # Backwards, a word's message comes through the next word's matrix, transposed.
    later = lambda m, fill: np.append(m[1:], fill)[::-1]
    back = _messages(later(m00, 1.0), later(m10, 1.0), later(m01, 1.0), later(m11, 1.0))[::-1]
    one, zero = ahead * back, (1 - ahead) * (1 - back)
    inner = np.ones(len(emission), bool)
    inner[first] = False
    inner = np.flatnonzero(inner)
    before, after = ahead[inner - 1], back[inner]
    pairs = np.array([(1 - before) * m00[inner] * (1 - after), (1 - before) * m01[inner] * after, before * m10[inner] * (1 - after), before * m11[inner] * after])
    return one / (one + zero), (pairs / pairs.sum(0)).sum(1).reshape(2, 2) if len(inner) else np.zeros((2, 2))


def _features(words: Words) -> list[np.ndarray]:
    return [words.hashes, *(words.heads(n) ^ np.uint64(n) for n in HEADS)]


@dataclass
class ToxicityModel:
    """Weights of a fitted field, and how its marginals become a document's score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    start: np.ndarray
    scale: tuple[float, float]

    def emission(self, words: Words) -> np.ndarray:
        if not hasattr(self, "slots"):  # built once in every worker that gets the model
            self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
            order = np.argsort(np.abs(self.weights))  # of features that share a slot, the weightiest stays
            self.slots[(self.features[order] >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)] = order
        total = np.full(len(words.hashes), self.bias)
        for found in _features(words) if len(self.features) else []:
            at = self.slots[(found >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
            total += np.where(self.features[at] == found, self.weights[at], 0)
        return total

    def marginals(self, words: Words) -> np.ndarray:
        first = np.unique(words.first[:-1][np.diff(words.first) > 0])
        return forward_backward(self.emission(words), first, self.moves, self.start)[0]

    def scores(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        """Chance that any word is toxic, calibrated on the training documents."""
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * _any_toxic(words.first, marginals))))


def _any_toxic(first: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """Log-odds, within bounds, that some word of each text is toxic."""
    clean = np.append(0, np.cumsum(np.log1p(-np.minimum(marginals, 1 - 1e-9))))
    clean = np.clip(clean[first[1:]] - clean[first[:-1]], -12, -6e-6)
    return np.log(-np.expm1(clean)) - clean


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 30, rate: float = 2.0) -> ToxicityModel:
    """Fit a field to labelled documents. Without both labels, every score is the share of toxic ones."""
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    counts, rows = [np.zeros(0, np.int64)], []
    for part in slices(texts):  # one part's words at a time; only their hashes stay
        words = words_of(part, lower=True)
        counts.append(np.diff(words.first))
        rows.append(_features(words))
    counts = np.concatenate(counts)
    if share in (0.0, 1.0) or not counts.sum():
        level = np.log((share + 1e-6) / (1 - share + 1e-6))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0, np.zeros((2, 2)), np.zeros(2), (level, 0.0))
    text_starts = np.append(0, np.cumsum(counts))
    first = text_starts[:-1][counts > 0]
    doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    tags, found, known = np.zeros(len(doc), bool), [], 0
    for kind in range(1 + len(HEADS)):
        names, at = np.unique(np.concatenate([r[kind] for r in rows]), return_inverse=True)
        if not kind:
            before = np.append(0, at[:-1])
        telling, common = _telling(at, doc, before, toxic, len(names))
        tags |= telling[at] & (toxic[doc] > 0)
        place = np.full(len(names), -1, np.int32)
        place[common] = known + np.arange(len(common))
        found.append((names[common], place[at]))
        known += len(common)
    del rows
    inner = np.ones(len(tags), bool)
    inner[first] = False
    inner = np.flatnonzero(inner)
    seen = np.bincount(tags[inner - 1] * 2 + tags[inner], minlength=4).reshape(2, 2)
    starts = np.bincount(tags[first].astype(int), minlength=2)
    # The last weight is that of features too rare to have one; it stays 0.
    values = [np.zeros(known + 1), np.zeros((2, 2)), np.zeros(2), np.log((tags.sum() + 0.1) / len(tags)) - 2]
    power = [1e-8 + 0 * v for v in values]
    for _ in range(rounds):
        weights, moves, start, bias = values
        emission = np.full(len(tags), bias)
        for _, at in found:
            emission += weights[at]
        chance, moved = forward_backward(emission, first, moves, start)
        gap = tags - chance
        pull = sum(np.bincount(np.where(at < 0, known, at), gap, known + 1) for _, at in found) - 1e-3 * weights
        pull[-1] = 0
        steps = [pull, seen - moved, starts - np.array([(1 - chance[first]).sum(), chance[first].sum()]), gap.sum()]
        power = [p + s**2 for p, s in zip(power, steps, strict=True)]
        values = [x + rate * s / np.sqrt(p) for x, s, p in zip(values, steps, power, strict=True)]
    weights, moves, start, bias = values
    chance = forward_backward(bias + sum(weights[at] for _, at in found), first, moves, start)[0]
    scale = _calibrated(_any_toxic(text_starts, chance), toxic)
    return ToxicityModel(np.concatenate([names for names, _ in found]), weights[:-1].astype(np.float32), float(bias), moves, start, scale)


def _telling(at: np.ndarray, doc: np.ndarray, before: np.ndarray, toxic: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Which features mark toxic words, and the numbers of those in enough documents to get a weight.

    For each word, `at` is its feature, `doc` its document and `before` the word before it.
    """
    pair = np.unique(at * np.int64(len(toxic)) + doc)
    docs = np.bincount(pair // len(toxic), minlength=features)
    bad = np.bincount(pair // len(toxic), toxic[pair % len(toxic)], features)
    inside = toxic[doc] > 0
    contexts = np.unique(at[inside] * np.int64(len(doc)) + before[inside]) // len(doc)
    varied = np.bincount(contexts, minlength=features) >= LEAST_CONTEXTS
    likelier = (bad + 0.5) / toxic.sum() >= ODDS * (docs - bad + 0.5) / (len(toxic) - toxic.sum())
    return (bad >= LEAST_TOXIC) & varied & likelier, np.flatnonzero(docs >= LEAST_DOCS)


def _calibrated(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the log-odds, slightly held back, by Newton's method."""
    x, w = np.stack([np.ones(len(odds)), odds]), np.array([0.0, 0.5])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        w = w + np.linalg.solve((x * p * (1 - p)) @ x.T + np.diag([0.1, 0.1]), x @ (toxic - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def held_out(id: str):
    """Whether a document's label is kept for evaluation: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model to at most `most` labelled documents that are not held out; rows with a null label don't count."""
    usable = labels.filter(F.col(label).isNotNull() & F.col(id).isNotNull() & ~held_out(id))
    drawn = usable.select(F.col(id).alias("labelled_id"), F.col(label).alias("is_toxic")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    rows = docs.join(F.broadcast(drawn), docs[id] == F.col("labelled_id")).select(F.col(text).alias("text"), (F.col("is_toxic") > 0).cast("double").alias("is_toxic")).toArrow()
    return fit(rows.column("text").combine_chunks().cast(pa.large_string()), rows.column("is_toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_spans` to every row: (start, end) of offending words, in code points.

    Null and empty texts get the score of a text without toxic words. Rows keep their other columns; older
    columns of these names are replaced.
    """
    scored = docs.select(F.struct(*docs.columns).alias("document"), toxicity_of(docs.sparkSession, model, F.col(text)).alias("tagged"))
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    return scored.select(*kept, "tagged.toxicity", "tagged.toxic_spans")


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The struct (toxicity, toxic_spans) of a text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<toxicity:double,toxic_spans:array<struct<start:int,end:int>>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_tagged(part, shared.value) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _TAGGED)

    return tag(text)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TAGGED = pa.struct([("toxicity", pa.float64()), ("toxic_spans", pa.list_(_SPAN))])


def _tagged(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = words_of(texts, lower=True)
    marginals = model.marginals(words) if len(words.hashes) else np.zeros(0)
    spans: list[list] = [[] for _ in range(len(texts))]
    offending = np.flatnonzero(marginals >= OFFENDING)
    owner = np.searchsorted(words.first, offending, "right") - 1
    for i in np.unique(owner).tolist():
        data, done, chars = texts[i].as_py().encode(), 0, 0
        for w in offending[owner == i]:
            start, end = int(words.starts[w] - words.texts[i]), int(words.ends[w] - words.texts[i])
            chars += len(data[done:start].decode())
            stop = chars + len(data[start:end].decode())
            spans[i].append({"start": chars, "end": stop})
            done, chars = end, stop
    return pa.StructArray.from_arrays([pa.array(model.scores(words, marginals)), pa.array(spans, pa.list_(_SPAN))], fields=list(_TAGGED))
