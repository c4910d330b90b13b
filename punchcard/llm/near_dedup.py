"""Near duplicates: MinHash signatures joined under a distance threshold, links confirmed on whole shingle sets.

A signature has SYMBOLS numbers of 16 bits; two documents agree in each with a chance equal to the
similarity of their shingle sets. Signatures are split into chunks. If two differ in fewer places than
twice the number of chunks, then some chunk differs in one place at most (pigeonhole). So each chunk is
listed once for each place with that place left out, and documents that share a listing are candidates:
all pairs under the threshold meet. At a similarity of 0.8, three pairs in a million don't.

Groups of copies may be large, so candidate pairs are never written out. Of each shared listing, the
document with the most candidates leads. Documents gather around their best leader, and each gathering is
compared as a whole, in blocks of bounded size. Only candidates that went to different gatherings, which
are few, are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import components, follow_to_roots
from punchcard.llm.words import Words, mix, slices, words_of
from punchcard.workspace import staged

CHUNKS, PLACES = 12, 6
SYMBOLS = CHUNKS * PLACES
#: A gathering is compared in blocks of about so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 1_000_000

_SEEDS = np.random.default_rng(71).integers(1, 1 << 62, (2, SYMBOLS), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts in a row, and where each text's begin (and the last end).

    A text with fewer words than a shingle has its whole sequence as its only shingle.
    """
    hashes, first, counts = words.windows(width), words.first, np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = dict(zip(short.tolist(), words.whole(first[short], first[short + 1])[:, None], strict=True)) if len(short) else {}
    sets = [whole[i] if i in whole else np.unique(hashes[a : a + max(0, n - width + 1)]) for i, (a, n) in enumerate(zip(first[:-1].tolist(), counts.tolist(), strict=True))]
    return np.concatenate(sets) if sets else hashes[:0], np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SYMBOLS 16-bit numbers for each non-empty set, drawn from its least shingles under as many orders."""
    starts = at[:-1][np.diff(at) > 0]
    out = np.empty((len(starts), SYMBOLS), np.uint16)
    for k in range(SYMBOLS if len(starts) else 0):
        out[:, k] = mix(np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)) >> np.uint64(48)
    return out


def listings(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each chunk and each place in it that may differ."""
    symbols = np.stack([mix(signature[:, k].astype(np.uint64), k) for k in range(SYMBOLS)], 1).reshape(-1, CHUNKS, PLACES)
    left_out = symbols.sum(2, keepdims=True) - symbols
    names = np.arange(SYMBOLS, dtype=np.uint64).reshape(1, CHUNKS, PLACES)
    return mix(left_out + mix(names)).reshape(-1, SYMBOLS)


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            shingles, at = shingle_sets(words_of(part.column("text"), lower=True), width)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), SYMBOLS), np.int64)
            keys[full] = listings(signatures(shingles, at)).view(np.int64)
            prints = np.zeros((2, len(sizes)), np.int64)
            for i in (0, 1) if len(full) else ():
                prints[i, full] = np.add.reduceat(mix(shingles, 10 + i), at[:-1][full]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.where(sizes > 0, SYMBOLS, 0))), pa.int32()), pa.array(keys[full].ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]), lists], ["doc_id", "n_shingles", "print_a", "print_b", "listings"])

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            shingles, at = shingle_sets(words_of(part.column("text"), lower=True), width)
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("gathering"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64)))], ["node", "gathering", "shingles"])

    return sets


def shared_counts(shingles: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """How many shingles each two of `docs` documents share. Rare shingles count pair by pair, common ones as matrices."""
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, np.int64)
    held = np.diff(np.append(starts, len(shingles)))
    shared = np.zeros((docs, docs), np.float32)
    common = 24
    for n in range(2, common):
        members = owner[starts[held == n][:, None] + np.arange(n)]
        for i in range(n):
            np.add.at(shared, (members[:, i][:, None], np.delete(members, i, 1)), 1)
    often = np.flatnonzero(held >= common)
    for some in np.array_split(often, -(-len(often) // 1024)) if len(often) else ():
        has = np.zeros((docs, len(some)), np.float32)
        for column, s in enumerate(some):
            has[owner[starts[s] : starts[s] + held[s]], column] = 1
        shared += has @ has.T
    return shared


def link_block(table: pa.Table, percent: int) -> pa.Table:
    """Links within one block of a gathering: each document to the smallest it reaches through links there."""
    column = table.column("shingles").combine_chunks()
    nodes, sizes = table.column("node").to_numpy(), np.diff(column.offsets.to_numpy())
    owner = np.repeat(np.arange(len(nodes)), sizes)
    shared = shared_counts(column.flatten().to_numpy(), owner, len(nodes))
    linked = np.empty(shared.shape, bool)
    for i, row in enumerate(shared):  # row by row, in exact numbers, without another large matrix
        linked[i] = (100 + percent) * row.astype(np.int64) >= percent * (sizes[i] + sizes)
    del shared
    np.fill_diagonal(linked, True)
    order = np.argsort(nodes)
    linked, nodes = linked[np.ix_(order, order)], nodes[order]
    reach = np.argmax(linked, 1)
    while True:
        lower = np.array([reach[row].min() for row in linked])
        lower = np.minimum(lower, lower[lower])
        if (lower == reach).all():
            break
        reach = lower
    apart = reach != np.arange(len(nodes))
    return pa.table({"a": nodes[apart], "b": nodes[reach[apart]]})


def _gather(members: DataFrame) -> DataFrame:
    """Each candidate's gathering: node, parent. `members` has key, node and how many share the key."""
    known = staged(members.join(members.groupBy("node").agg(F.sum("sharing").alias("candidates")), "node"), "candidates")
    standing = F.struct("candidates", (-F.col("node")).alias("order"))
    leaders = known.groupBy("key").agg(F.max(standing).alias("leader"))
    best = known.join(leaders, "key").groupBy("node").agg(F.max("leader").alias("leader"))
    return follow_to_roots(best.select("node", (-F.col("leader.order")).alias("parent")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are separated by white space of ASCII and A-Z count as a-z. A document's set holds its distinct
    runs of `width` words; fewer words make one run. Two documents are linked where the shared runs are at
    least `percent` % of all runs of both. component_id is the smallest id reached by links; that document is
    `kept`. Null texts and texts without words link with nothing. Rows that repeat an id count as one
    document with the links of all. Rows with a null id take no part and are kept. Ids are integers.
    """
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = staged(texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, print_a long, print_b long, listings array<long>"), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    usable = sketched.filter("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one node, named by the smallest id.
    classes = staged(usable.groupBy(same).agg(F.min("doc_id").alias("node")), "classes")
    nodes = usable.join(classes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same], "left_semi").select(F.col("doc_id").alias("node"), F.explode("listings").alias("key"))
    shared = nodes.groupBy("key").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    members = staged(nodes.join(shared, "key"), "members")
    gathered = staged(_gather(members).select("node", F.col("parent").alias("gathering")), "gatherings")

    wanted = texts.join(gathered, texts["doc_id"] == gathered["node"]).select("node", "gathering", "text")
    sets = staged(wanted.mapInArrow(_sets(width), "node long, gathering long, shingles array<long>"), "sets")
    links = staged(_links_inside(sets, percent).union(_links_across(members, gathered, sets, percent)), "near-links")
    reached = components(links)
    labelled = classes.join(reached, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    result = sketched.drop("listings").join(labelled, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _links_inside(sets: DataFrame, percent: int) -> DataFrame:
    """Compare each gathering as a whole. One of several blocks is compared block by block, each pair of blocks once."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int")
    large = sets.groupBy("gathering").agg(blocks.alias("blocks"), F.count("*").alias("docs")).filter("docs > 1")
    own = sets.join(large, "gathering").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    # With one block there is one pair; else every document goes to the pairs of its block with each other block.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    paired = own.withColumn("other", F.explode(others)).select("gathering", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "shingles")
    return paired.groupBy("gathering", "low", "high").applyInArrow(lambda table: link_block(table, percent), "a long, b long")


def _links_across(members: DataFrame, gathered: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare candidates of different gatherings pair by pair, where a listing's documents went to several."""
    placed = members.select("key", "node").join(gathered, "node")
    mixed = placed.groupBy("key").agg(F.min("gathering").alias("main"), F.max("gathering").alias("last")).filter("main < last")
    some = staged(placed.join(mixed.select("key", "main"), "key"), "mixed-listings")
    strays = some.filter("gathering != main").select("key", F.col("node").alias("a"), F.col("gathering").alias("from"))
    pairs = strays.join(some, "key").filter("from != gathering").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter((100 + percent) * both >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, and all documents without any; columns stay as they are.

    Documents are told apart by id and text together, so texts that share an id, or have none, are judged each on their
    own. Which one of a group stays depends on a hash of both, and reruns agree. Of rows that repeat both, one stays.
    """
    key = F.xxhash64(F.col(id), F.col(text))
    judged = near_duplicates(docs.select(key.alias("doc_id"), F.col(text).alias("text")), width, percent)
    verdicts = judged.groupBy(F.col("doc_id").alias("key")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    special = staged(verdicts.filter("not kept or rows > 1"), "near-verdicts")
    again = special.filter("kept")
    repeated = docs.join(again, F.xxhash64(docs[id], docs[text]) == again["key"], "left_semi").dropDuplicates([id, text])
    return docs.join(special, F.xxhash64(docs[id], docs[text]) == special["key"], "left_anti").union(repeated)
