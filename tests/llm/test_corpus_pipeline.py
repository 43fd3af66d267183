"""The pipeline: each stage's decision shows in its output, and clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from martforge.llm.decontamination import find_items
from martforge.llm.simhash import near_duplicates
from martforge.llm.tables import table, written
from tests.conftest import data_dir


def test_stages_take_effect(spark):
    folder = data_dir("sf0.01")
    docs = first = table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == first.columns and docs.dtypes == first.dtypes
        kept[name] = docs
    counts = [first.count(), *(d.count() for d in kept.values())]
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.5 * counts[0]
    groups = near_duplicates(kept["near-duplicates"])
    assert groups.select("component").distinct().count() == counts[2]
    found = find_items(kept["benchmark decontamination"], table(spark, folder, "benchmark"), "found")
    assert found.where("size(found.spans) > 0").count() == 0
    assert kept["secret scan"].where("text LIKE '%[secret]%'").count() > 0


def test_run_packs_what_is_left(spark):
    folder = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    assert 0 < packed.select("doc_id").distinct().count() < table(spark, folder, "documents").count()


def test_no_documents(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    assert docs.count() == 0
