"""Exact duplicates by an extendible-hash index kept in shared files.

Every text hashes to a 64-bit key. A directory maps key prefixes to buckets: it starts with one
bucket and doubles, and every bucket over capacity splits in two at each doubling. A bucket is thus
a range of keys, which one task owns and writes to the index in order: texts with one key are
chained, and told apart by comparing their bytes. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.workspace import staged

#: Rows a bucket may hold before it splits.
BUCKET_ROWS = 10_000
#: Doublings of the directory at most, so that it has 65,536 slots at most.
DEEPEST = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    return F.coalesce(F.translate(text, UPPER, LOWER), F.lit(""))


def slot_of(key: Column) -> Column:
    """The first bits of a key: its slot in a directory of full depth."""
    return F.shiftrightunsigned(key, 64 - DEEPEST)


def directory(keys: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """Which bucket every occupied slot belongs to: slot, depth, bucket.

    A slot's bucket is the largest range of keys around it, halved from the whole range on, that holds
    at most `capacity` keys. A range is not halved beyond the full depth. `keys` has a column key.
    """
    slots = keys.groupBy(slot_of(F.col("key")).alias("slot")).count()
    ranges = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("depth")).withColumn(
        "range", F.expr(f"shiftright(slot, {DEEPEST} - depth)"))
    fitting = ranges.groupBy("depth", "range").agg(F.sum("count").alias("held")).filter((F.col("held") <= capacity) | (F.col("depth") == DEEPEST))
    depths = ranges.join(fitting, ["depth", "range"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return depths.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {DEEPEST} - depth), {DEEPEST} - depth)"))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", capacity: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after folding A-Z; null equals empty. Of equal texts the
    document with the largest id stays (`kept`), and keep_id names it. text_sha256 is the digest of the
    folded text. Rows that repeat a text and an id are each counted and share one verdict. A null id
    stays only where its whole group has null ids. An empty table gives no rows.

    Copies meet in the map tasks first, so a text with very many copies sends one row per map task.
    """
    texts = docs.select(F.col(id).alias("doc_id"), folded(F.col(text)).alias("body")).withColumn("key", F.xxhash64("body"))
    entries = staged(texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")), "dedup-entries")
    buckets = F.broadcast(directory(entries, capacity))  # 65,536 rows at most
    index = staged((
        texts.withColumn("slot", slot_of(F.col("key"))).join(buckets, "slot")
        .groupBy("bucket", "key", "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
        .repartition("bucket").sortWithinPartitions("bucket", "key")
    ), "dedup-index")
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each text: of equal texts the one with the largest id.

    Rows that repeat both text and id, or have no id, are copies too; any one of them stays.
    """
    named = lambda doc_id, digest: F.struct(doc_id.alias("doc_id"), digest.alias("text_sha256")).alias("copy")
    kept = exact_duplicates(docs, id, text).filter("kept").select(named(F.col("doc_id"), F.col("text_sha256"))).distinct()
    rows = docs.select(named(F.col(id), F.sha2(folded(F.col(text)), 256)), F.struct(*docs.columns).alias("document"))
    single = rows.groupBy("copy").agg(F.first("document").alias("document"))
    return single.join(kept, "copy", "left_semi").select("document.*")
