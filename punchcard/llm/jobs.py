"""Ready-to-run jobs over the text tables: (spark, tables_dir) -> DataFrame, one row per document or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm import exact_dedup, infilling, mixing, near_dedup, packing, passages, private_data, search, secrets, tokens, toxicity
from punchcard.workspace import staged

TOKENIZER = "byte_bpe_50k.json"
#: Score from which a document counts as toxic.
TOXIC = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _listed(spans: Column, kind) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def _counts(spans: Column, values: dict[str, str | int]) -> list[Column]:
    """A column n_<name> for each name: how many spans have its value as kind."""
    return [F.size(F.filter(spans, lambda s: s["kind"] == value)).cast("long").alias(f"n_{name}") for name, value in values.items()]


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, tokenizer_path()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere too."""
    return passages.remove_repeated_passages(read(spark, tables_dir, "documents"), 35, keep_text=False).drop("kept_text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 80 % of their runs of four words, and which of each group stays."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), 4, 80)


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, all spans, and a digest of those of the base kinds."""
    found, base = F.col("private"), private_data.KINDS[:4]
    return private_data.private_spans(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *_counts(found, dict(zip(base, base, strict=True))),
        F.sha2(_listed(F.filter(found, lambda s: s["kind"].isin(*base)), lambda s: s["kind"]), 256).alias("base_sha256"),
        _listed(found, lambda s: s["kind"]).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes of every document."""
    return mixing.mix_plan(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    vectors = read(spark, tables_dir, "embeddings")
    return search.top_matches(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of those of known forms."""
    found, base = F.col("secrets"), secrets.KINDS[:3]
    name = lambda s: F.element_at(F.array(*map(F.lit, secrets.KINDS)), s["kind"] + 1)
    return secrets.secret_spans(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *_counts(found, {k: i for i, k in enumerate(base)}),
        F.sha2(_listed(F.filter(found, lambda s: s["kind"] < len(base)), name), 256).alias("base_sha256"),
        _listed(found, name).alias("spans"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.cut_pieces(read(spark, tables_dir, "documents"), tokenizer_path())
    checked = staged(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "packing-pieces")
    return packing.assign_sequences(checked)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted to labels that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_spans")


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of the new and the restored text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    done = infilling.restore(infilling.rearrange(docs))
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256).alias(f"{text}_sha256")
    return done.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", digest("rearranged"), digest("restored")).withColumnRenamed("rearranged_sha256", "output_sha256")
