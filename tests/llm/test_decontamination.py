"""Passages of test items in documents, against a scan of every window at every word."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from martforge.llm.decontamination import benchmark_overlap, find_items, remove_items
from martforge.llm.fm_index import FMIndex
from martforge.llm.tables import table
from tests.conftest import data_dir


def scan(text, items, window=10):
    words = [m[0].translate({c: c + 32 for c in range(65, 91)}) for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    hit, found = set(), set()
    for item_id, item in items:
        own = [w for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in item or ""))]
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(40):
        symbols, n = int(rng.integers(1, 5)), int(rng.integers(0, 150))
        text = np.append(rng.integers(0, symbols + 1, n), 0)
        index = FMIndex(text, symbols)
        for size in (1, 2, 3, 7):
            phrases = rng.integers(1, symbols + 1, (12, size))
            for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
                expected = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]
                assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.fixture
def small(spark):
    rng = random.Random(5)
    def words(n):
        return [rng.choice(["a", "B", "été", "d4", "e"]) for _ in range(n)]

    items = [(i, " ".join(words(rng.choice([3, 9, 10, 14, 30])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "..."), (None, "no id but words"), (3, items[3][1]), (15, "Alone")]
    texts = [" ".join(words(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "!?", items[4][1] + ", " + items[5][1], "x " * 3000 + items[9][1], "so no id, but WORDS too", "ALONE alone"]
    texts += [texts[3], texts[3]]
    docs = spark.createDataFrame([(i if i != 7 else None, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, spans int")
    return docs, texts, items, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [4_000_000, 150])
def test_spans_and_items_match_a_scan(small, block_bytes):
    docs, texts, items, item_table = small
    for (row, text) in zip(find_items(docs, item_table, "hits", block_bytes=block_bytes).collect(), texts, strict=True):
        n, hit, ids = scan(text, items)
        got = {w for s in row.hits.spans for w in range(s.first_word, s.last_word + 1)}
        assert (row.hits.n_words, got, row.hits["items"]) == (n, hit, ids), text
        for a, b in zip(row.hits.spans, row.hits.spans[1:]):
            assert a.last_word + 1 < b.first_word


def test_removal_keeps_the_rest(spark, small):
    docs, texts, items, item_table = small
    cut = remove_items(docs, item_table)
    assert cut.schema == docs.schema
    for row, text in zip(cut.collect(), texts, strict=True):
        n, hit, _ = scan(text, items)
        assert scan(row.text, [])[0] == n - len(hit)
        if not hit:
            assert row.text == text


def test_no_rows_and_no_items(spark, small):
    docs, texts, _, item_table = small
    assert find_items(docs.limit(0), item_table, "hits").collect() == []
    assert remove_items(docs, item_table.limit(0)).collect() == docs.collect()


def test_report_on_the_tables(spark):
    folder = data_dir("sf0.001")
    items = [(r.item_id, r.text) for r in table(spark, folder, "benchmark").collect()]
    texts = {r.doc_id: r.text for r in table(spark, folder, "documents").collect()}
    rows = benchmark_overlap(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, ids = scan(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(ids), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
