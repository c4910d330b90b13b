"""The corpus pipeline: every stage keeps the columns and the clean documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punchcard.llm import jobs, toxicity
from punchcard.llm.jobs import read


def test_stages(spark, sf0001, tokenizer):
    docs = read(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert kept.count() > 0.7 * docs.count()
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_every_document_that_counts_as_toxic_goes(spark, docs_of, monkeypatch):
    """The scores are made up for the test: 0.0, 0.1 and so on."""
    monkeypatch.setattr(jobs, "read", lambda *_: None)
    monkeypatch.setattr(toxicity, "train", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, _: docs.withColumn("toxicity", F.col("document.doc_id") / 10))
    kept = corpus_pipeline.drop_toxic(spark, docs_of(["text"] * 10), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:4]], ids=lambda s: s.__name__)
def test_other_columns_pass(docs_of, stage):
    """Columns with names that the stages use themselves, and a map, which can't be compared."""
    names = ["tagged", "toxicity", "gone_id", "key", "rows", "size", "group", "copy", "draw", "document"]
    docs = docs_of(["one text", "another text", None, ""]).withColumns({n: F.lit(n) for n in names} | {"tags": F.create_map(F.lit("a"), "doc_id")})
    kept = stage(docs.sparkSession, docs, "")
    assert kept.schema.names == docs.schema.names
    rows = kept.filter("text = 'another text'").collect()
    assert rows
    assert all([r[n] for n in names] == names and r.tags == {"a": 1} for r in rows)


def test_toxicity_stage_keeps_other_columns(spark, sf0001):
    docs = read(spark, sf0001, "documents").withColumns({"toxicity": F.lit("mine"), "tagged": F.lit("too"), "document": F.lit(1)})
    kept = corpus_pipeline.drop_toxic(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select("toxicity", "tagged", "document").distinct().collect()} == {("mine", "too", 1)}
