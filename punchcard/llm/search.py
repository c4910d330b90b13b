"""Exact search for the vectors with the highest inner products, over an impact-ordered index.

Each block of vectors keeps its components as postings in segments of falling impact: first all
components of 256 or more, then those of 128 or more, and so on. Scores are summed segment by segment,
for all queries at once. What is left of a vector after a segment bounds how much its score can still
rise, so a block stops as soon as few vectors can still enter any query's best; those are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and queries sent to all tasks at a time (16 MB for 512 components).
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
#: Least size of the components in each segment, in descending order.
IMPACTS = (256, 128, 64, 32, 0)
#: A block is rescored once at most this part of its pairs can still enter.
FEW = 0.02
SCALE = 1024


def whole_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and integer vectors of a batch, without null vectors and those with null or non-finite components."""
    column = batch.column("vector")
    lists = [None if v is None else np.array(v, np.float64) for v in (column.to_pylist() if column.null_count or column.flatten().null_count else column.to_numpy(zero_copy_only=False))]
    good = [i for i, v in enumerate(lists) if v is not None and len(v) and np.isfinite(v).all()]
    return batch.column("vec_id").to_numpy(zero_copy_only=False)[good], [np.floor(SCALE * lists[i]).astype(np.int64) for i in good]


class Best:
    """The k best (score, id) of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.score, self.id = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        query, score, id = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, query))
        query, score, id = query[order], score[order], id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        self.query, self.score, self.id = query[keep], score[keep], id[keep]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add to `best` every vector of the block that belongs there."""
    wanted, sums = queries.astype(np.float64), np.zeros((len(queries), len(vectors)))
    norms, left = np.sqrt((wanted**2).sum(1)), vectors.astype(np.float64)
    # Sums are floating-point numbers; their error stays below this.
    error = 1 + 2.0**-50 * len(IMPACTS) * queries.shape[1] * norms[:, None] * np.sqrt((left**2).sum(1))[None, :]
    for impact in IMPACTS:
        segment = np.where(np.abs(left) >= impact, left, 0)
        left = left - segment
        sums += wanted @ segment.T
        # Cauchy and Schwarz bound what the remaining segments add.
        possible = sums + norms[:, None] * np.sqrt((left**2).sum(1))[None, :] + error >= best.least[:, None]
        if np.count_nonzero(possible) <= FEW * possible.size:
            break
    query, row = np.nonzero(possible)
    other = query_ids[query] != ids[row]
    query, row = query[other], row[other]
    for at in range(0, len(query), 1 << 18):
        q, r = query[at : at + (1 << 18)], row[at : at + (1 << 18)]
        best.add(q, np.einsum("ij,ij->i", queries[q], vectors[r]), ids[r])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest scores for every query: query_id, rank (from 1), vec_id, score.

    Components x count as floor(1024 * x); a score is the inner product of two such vectors and must fit
    64 bits. Ties go to the smaller id. A query doesn't match rows with its own id. Vectors that are null,
    empty, or hold null or non-finite components take no part, and only vectors of one length meet.
    Queries that repeat an id are searched once, with one of their vectors; of the searched vectors, every row counts.
    Queries are sent to the tasks in blocks of bounded size, each of which searches all vectors.
    """
    named = lambda df: df.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    spark, rows, asked = vectors.sparkSession, named(vectors).filter("vec_id is not null and vector is not null"), named(queries).filter("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // (QUERY_ROWS // 2)) or 1
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)  # about QUERY_ROWS / 2 rows
        found = found.union(_search(rows, part.toArrow(), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Each task's k best of its rows for every query of one block."""
    by_length: dict[int, tuple[list, list]] = {}
    for batch in asked.combine_chunks().to_batches():
        for i, v in zip(*whole_vectors(batch), strict=True):
            by_length.setdefault(len(v), ([], []))[0].append(i)
            by_length[len(v)][1].append(v)
    shared = rows.sparkSession.sparkContext.broadcast({n: (np.array(i), np.array(v)) for n, (i, v) in by_length.items()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: Best(len(i), k) for n, (i, _) in shared.value.items()}
        for batch in (whole.slice(at, BLOCK_ROWS) for whole in batches for at in range(0, whole.num_rows, BLOCK_ROWS)):
            ids, vectors = whole_vectors(batch)
            lengths = np.array([len(v) for v in vectors], np.int64)
            for n, (query_ids, queries) in shared.value.items():
                if len(chosen := np.flatnonzero(lengths == n)):
                    search_block(queries, query_ids, np.array([vectors[i] for i in chosen]), ids[chosen], best[n])
        for n, b in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(shared.value[n][0][b.query], pa.int64()), pa.array(b.id, pa.int64()), pa.array(b.score, pa.int64())], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, "query_id long, vec_id long, score long")
