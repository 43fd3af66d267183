"""Ranked search against a plain evaluation of every item on every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from martforge.llm.shared_ranking import SharedParts, rank_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, score int"
DOCS = "doc_id long, text string, lang string, rank int"


def terms(text):
    return Counter(WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    documents = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counted:
            factor = 75 + 25 * sum(held.values()) * documents // max(total, 1)
            score = 0
            for w, times in terms(text).items():
                if held[w]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                    score += times * weight * (1_000_000_000 * held[w] // (1000 * held[w] + 12 * factor))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def made_up(rng, count, longest):
    """Texts of made-up words; a few words are in most texts."""
    words = [a + b for a in ("ba", "Ço", "du", "fe", "9x") for b in ("la", "MI", "ré", "to", "vu", "ws")]
    weights = [1 / (k + 1) for k in range(len(words))]
    return [rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=rng.randint(1, longest))) for _ in range(count)]


def test_ranking_equals_brute_force(spark):
    """One block of items and several; ties, repeated rows, nulls, and texts without terms."""
    rng = random.Random(4)
    docs = list(enumerate(made_up(rng, 400, 60)))
    docs += [(900, docs[3][1]), (901, docs[3][1]), docs[5], docs[5], (902, None), (903, ""), (904, "--- !"), (None, docs[3][1]), (905, "bala " * 30_000)]
    items = list(enumerate(made_up(rng, 40, 30))) + [(50, None), (51, "?!"), (52, "unheard"), (53, "bala"), (54, " ".join(f"w{k}" for k in range(200)) + " bala dula")]
    docs_df = spark.createDataFrame([(*d, "en", 1) for d in docs], DOCS).repartition(4)
    items_df = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    expected = sorted(brute_force(docs, items, 7))
    for size in (500_000, 900):
        assert sorted(tuple(r) for r in rank_documents(docs_df, items_df, 7, block_bytes=size).collect()) == expected


def test_shared_terms_are_added_once():
    """Parts add up to their items, and three items with the same eight terms share one part."""
    common = {t: 1 for t in range(8)}
    items = [common | {20: 1}, common | {21: 2}, common, {3: 2, 22: 1}]
    parts = SharedParts.mined(items)
    spelled = [Counter({leaf: 1}) for leaf in parts.leaves]
    for a, b in parts.sums:
        spelled.append(spelled[a] + spelled[b])
    for item, own in zip(items, parts.items, strict=True):
        assert sum((spelled[p] for p in own), Counter()) == Counter({leaf: 1 for leaf in item.items()})
    assert len(parts.sums) == 7 and len(parts.items[2]) == 1


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "bala", "en", 1)], DOCS), spark.createDataFrame([(1, "bala", 1)], ITEMS)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
