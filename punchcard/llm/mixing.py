"""Mix sources to target weights: every source contributes its exact budget of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.running import running_before
from punchcard.workspace import staged

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space of ASCII; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Per source: its size and target, in words.

    Sources in code point order, null last, take the weights in turn. Together they get `share` times
    all words, each in proportion to its weight but at most `most` times its own size; what a source
    can't take goes to the others by weight. With the sources in order of cap / weight, the level that
    gives the uncapped ones their part is the largest of the levels computed as if the first 0, 1, 2, ...
    sources were capped. There is a row for each source, so these windows are small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(most))})
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - capped) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _drawn(docs: DataFrame, id: str, source: str, text: str, seed: int, *carried: Column) -> DataFrame:
    """What the plan needs of every document, and the `carried` columns. Without an id, the text draws the place."""
    return docs.select(
        F.col(id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id), F.when(F.col(id).isNull(), F.col(text))).alias("draw"), *carried)


def _grouped(rows: DataFrame) -> DataFrame:
    """Replace `source` by `group`, which is never null."""
    return rows.withColumn("group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")


def _taken(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add source_size, target and taken to `sizes`, the stored table of drawn documents."""
    ordered = running_before(_grouped(sizes), "group", "size", "draw", [F.col("doc_id"), F.col("size")], sizes.count())
    targets = _grouped(source_targets(sizes, weights, share, most))
    budget = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    rest = budget - rounds * F.col("source_size") - F.col("before")
    taken = F.col("size") * rounds + F.greatest(F.lit(0), F.least("size", rest))
    return ordered.join(F.broadcast(targets), "group").withColumn("taken", taken.cast("long"))  # a row for each source


def mix_plan(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every document: doc_id, size, source_size, target, taken.

    Each source's documents are put in a random order drawn from their ids, so reruns agree. The mix
    takes the source whole as often as its target allows, and of the last round the documents up to the
    exact word: `taken` sums to the target, rounded. One document may thus be taken in part.
    Null texts have size 0 and are taken 0 times; null is a source of its own. Rows that repeat an id
    count as documents of their own. An empty table gives no rows.
    """
    sizes = staged(_drawn(docs, id, source, text, seed), "mix-sizes")
    return _taken(sizes, weights, share, most).select("doc_id", "size", "source_size", "target", "taken")


def source_cuts(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Where each source's budget ends in its random order: group, rounds, last, rest, tied.

    The mix takes the source whole `rounds` times, then once more the documents drawn before `last`. `rest` words
    are left for those drawn at `last`, which have `tied` words; they are several only if they repeat an id.
    """
    placed = _grouped(sizes).withColumn("draw", _place(F.col("draw")))
    ordered = running_before(placed, "group", "size", "draw", [F.col("doc_id"), F.col("size")], sizes.count())
    targets = _grouped(source_targets(sizes, weights, share, most))
    budget = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    budgets = targets.select("group", rounds.alias("rounds"), (budget - rounds * F.col("source_size")).alias("left"))
    lasts = ordered.join(budgets, "group").filter(F.col("before") + F.col("size") > F.col("left")).groupBy("group", "rounds", "left").agg(F.min("draw").alias("last"))
    total = lambda some: F.coalesce(F.sum(F.when(some, F.col("size"))), F.lit(0))
    return placed.join(staged(lasts, "mix-lasts"), "group").groupBy("group", "rounds", "left", "last").agg(
        total(F.col("draw") < F.col("last")).alias("before"), total(F.col("draw") == F.col("last")).alias("tied")
    ).select("group", "rounds", "last", (F.col("left") - F.col("before")).alias("rest"), "tied")


def _place(draw: Column) -> Column:
    """A draw without its sign, so that slots and numbers have one order."""
    return F.shiftrightunsigned(draw, 1)


def leading_words(text: Column, count: Column) -> Column:
    """The first `count` words, joined by one space."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, count.cast("int")), " ")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0,
) -> DataFrame:
    """The mixed documents: each as often as the mix takes it, with the columns of `docs`.

    A document taken in part contributes its first words. Documents taken 0 times are left out. Options are those of
    mix_plan, and every source contributes as many words as there; of rows that repeat an id where its budget ends, each
    takes a part by size. Ids may be null or repeat. The texts aren't shuffled: the plan is made from small rows,
    and every document is compared with the place where its source's budget ends.
    """
    cuts = staged(source_cuts(staged(_drawn(docs, id, source, text, seed), "mix-sizes"), weights, share, most), "mix-cuts")
    rows = _grouped(_drawn(docs, id, source, text, seed, F.struct(*docs.columns).alias("document"))).withColumn("draw", _place(F.col("draw"))).join(cuts, "group")
    part = F.when(F.col("draw") < F.col("last"), F.col("size")).when(F.col("draw") == F.col("last"), F.expr("rest * size div tied")).otherwise(F.lit(0).cast("long"))
    # A whole document is written as 0 words.
    parts = F.concat(F.array_repeat(F.lit(0).cast("long"), F.col("rounds").cast("int")), F.when(part > 0, F.array(F.when(part < F.col("size"), part).otherwise(F.lit(0)))).otherwise(F.array().cast("array<bigint>")))
    mixed = rows.filter("size > 0").select("document", F.explode(parts).alias("mixed_words"))
    full = F.col("document")[text]
    cut = F.when(F.col("mixed_words") > 0, leading_words(full, F.col("mixed_words"))).otherwise(full)
    return mixed.select(*[(cut if c == text else F.col("document")[c]).alias(c) for c in docs.columns])
