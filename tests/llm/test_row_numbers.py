"""Rows keep their numbers when the files are split in another way for a later read."""

from __future__ import annotations

import random

import pytest

from martforge.llm.chunk_dedup import drop_repeats
from martforge.llm.secrets import redact
from martforge.llm.simhash import drop_near_duplicates, near_duplicates

SECRET = "q9Zx7LmN2vKp4Rt8"  # made up for the test


def texts():
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(120)) for _ in range(40)]
    return [*prose, *prose[:8], *(f"{t} password = {SECRET}" for t in prose[8:12])]


@pytest.mark.parametrize("change", [drop_near_duplicates, redact, drop_repeats])
def test_files_split_anew_between_reads(spark, tmp_path, change):
    rows = [(i, t) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).selectExpr("doc_id", "text", "'own' AS source")
    whole = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1"}
    changed = change(docs)
    try:
        for key, value in whole.items():
            spark.conf.set(key, value)
        left = [r.text for r in changed.collect()]
    finally:
        for key in whole:
            spark.conf.unset(key)
    if change is drop_near_duplicates:
        assert {t[:100] for t in left} == {t[:100] for _, t in rows}
        assert len(left) == near_duplicates(docs).select("component").distinct().count()
    elif change is redact:
        assert sorted(left) == sorted(t.replace(SECRET, "[secret]") for _, t in rows)
    else:
        assert len(left) == len(rows) and all(any(t in kept for kept in left) for _, t in rows[:40])
