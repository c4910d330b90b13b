"""Turn raw documents into packed training sequences: filter, remove duplicates, mix sources, pack.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds `documents` (doc_id, text, source, ...) and `labels` (doc_id, toxic) as Parquet tables.
Every stage reads all that the one before it kept, from a table written to the run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import exact_dedup, jobs, mixing, near_dedup, packing, toxicity
from punchcard.workspace import staged_result


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model fitted to the labels doesn't find toxic."""
    model = toxicity.train(docs, jobs.read(spark, tables_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return toxicity.score_toxicity(rows, model).filter(F.col("toxicity") < jobs.TOXIC).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`; returns the pieces of the packed sequences.

    Once a stage's result is written, its own copies and the result before it are deleted.
    """

    def after(stages: list) -> DataFrame:
        if not stages:
            return jobs.read(spark, tables_dir, "documents")
        *before, (name, stage) = stages
        return staged_result(spark, lambda: stage(spark, after(before), tables_dir), name.replace(" ", "-"))

    return STAGES[-1][1](spark, after(STAGES[:-1]), tables_dir)
