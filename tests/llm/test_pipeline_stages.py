"""Every stage of the corpus pipeline on rows that the test builds, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

import corpus_pipeline as pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog near the old stone bridge at dawn"
CLEAN = "Rivers carry sand and gravel down from the hills and leave them where the water slows before the sea"
OTHER = "Bakers mix flour with water and salt, wait for the dough to rise, and heat the oven until it is hot enough"
#: Columns named like those that stages add.
CLASHING = {"spans": "s", "n_words": -1, "kept": False, "items": "i", "number": 7, "hit_spans": "h", "doc": "d", "redacted": "r"}
STAGES = dict(pipeline.STAGES)
SCHEMA = "doc_id bigint, text string, n_chars bigint, spans string, n_words int, kept boolean, items string, number int, hit_spans string, doc string, redacted string"


def docs_of(spark, *texts):
    rows = [(at, text, None if text is None else len(text), *CLASHING.values()) for at, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([Row(item_id="q1", text=PASSAGE)]).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def result(spark, folder, stage, docs):
    """(doc_id, text) of what a stage returns, sorted; its other columns must be unchanged."""
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    assert [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    rows = out.collect()
    for row in rows:
        assert {name: row[name] for name in CLASHING} == CLASHING
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=str)


def test_quality_rules_drop_texts_without_words(spark, folder):
    docs = docs_of(spark, (1, CLEAN), (1, CLEAN), (2, None), (3, ""), (None, OTHER))
    assert result(spark, folder, "quality_rules", docs) == [(1, CLEAN), (1, CLEAN), (None, OTHER)]


def test_one_document_of_each_group_stays(spark, folder):
    docs = docs_of(spark, (4, CLEAN), (2, CLEAN), (2, CLEAN), (3, OTHER), (5, None), (6, ""))
    assert result(spark, folder, "near_duplicates", docs) == [(2, CLEAN), (3, OTHER), (5, None)]


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = docs_of(spark, (1, f"{CLEAN} {PASSAGE.upper()} {OTHER}"), (2, CLEAN), (2, CLEAN), (3, None), (4, ""))
    assert result(spark, folder, "decontamination", docs) == [(2, CLEAN), (2, CLEAN), (3, None), (4, "")]


def test_identifiers_are_masked_in_their_own_row(spark, folder):
    # The address is made up for this test.
    docs = docs_of(spark, (1, "write to ann@example.org today"), (1, CLEAN), (2, None), (3, ""))
    assert result(spark, folder, "identifiers", docs) == [
        (1, CLEAN),
        (1, "write to [email] today"),
        (2, None),
        (3, ""),
    ]


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES[:-1]])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert result(spark, folder, stage, docs_of(spark)) == []


def test_packing_takes_every_row(spark, folder):
    packed = STAGES["packing"](spark, docs_of(spark, (1, CLEAN), (1, CLEAN), (2, None), (3, "")), folder)
    assert sorted(row["doc_id"] for row in packed.collect()) == [1, 1, 2, 3]
    assert STAGES["packing"](spark, docs_of(spark), folder).count() == 0
