"""Phrases against plain counts of everything."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martforge.llm import collocations as c
from tests.conftest import data_dir
from martforge.llm.tables import table

DOCS = "doc_id long, text string, lang string, n long, phrase string"


def brute_force(docs, often, listed, inside):
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= often}
        dropped = set()
        for p, f in candidates.items():
            for k in range(2, len(p)):
                dropped |= {q for i in range(len(p) - k + 1) if 100 * f >= inside * own[q := p[i : i + k]]}
        rows = []
        for p in candidates.keys() - dropped:
            score, _, left, right = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -own[p], " ".join(p).encode(), left, right))
        out += [(lang, n, p.decode(), -a, left, right, totals[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(out)


def made_up(rng, count):
    """Texts of made-up words with set phrases of two to four words in them."""
    words = [a + b for a in ("ba", "Ço", "du", "fe", "#") for b in ("la", "MI", "ré", "to", "vu")]
    phrases = [" ".join(rng.sample(words, rng.randint(2, 4))) for _ in range(25)]
    weights = [1 / (k + 1) for k in range(len(words))]
    return [rng.choice([" ", "  ", "\t"]).join(rng.choice(phrases) if rng.random() < 0.3 else rng.choices(words, weights)[0] + rng.choice(["", "", "", ".", ",\n", "!"])
                                               for _ in range(rng.randint(0, 40))) for _ in range(count)]


@pytest.mark.parametrize(("listed", "often"), [(8, 5), (60, 12), (5000, 3)])
def test_phrases_equal_brute_force(spark, monkeypatch, listed, often):
    """Few are listed and the frontier stays small, or all are; batches are flushed midway."""
    monkeypatch.setattr(c, "BATCH_WORDS", 3000)
    rng = random.Random(listed)
    docs = [(t, rng.choice(["aa", "aa", "bb", None])) for t in made_up(rng, 500)]
    docs += [(None, "aa"), ("", None), ("...", "cc"), ("la la la la la la la " * 9, "dd"), docs[0], docs[0], ("du la " * 5000, "bb")]
    df = spark.createDataFrame([(k, *d, 1, "x") for k, d in enumerate(docs)], DOCS).repartition(3)
    got = sorted(tuple(r) for r in c.collocations(df, often=often, listed=listed).collect())
    assert got == brute_force(docs, often, listed, 80)


def test_phrase_mostly_inside_a_longer_one_of_common_words_is_left_out(spark):
    """"because of zorblax" only occurs before "the"; "of zorblax the" binds too loosely to be looked for by itself."""
    docs = [("because of zorblax the", "aa")] * 10 + [("of", "aa"), ("the", "aa")] * 500
    docs += [(f"{pair}. {pair[:2]}. {pair[-2:]}", "aa") for pair in ("ka lo", "mi nu", "pe ra") for _ in range(10)]
    df = spark.createDataFrame([(k, *d, 1, "x") for k, d in enumerate(docs)], DOCS).repartition(2)
    got = sorted(tuple(r) for r in c.collocations(df, often=5, listed=1).collect())
    assert got == brute_force(docs, 5, 1, 80)


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_between_common_words_equal_brute_force(spark, seed):
    """Rare words stand among very common ones, so only some phrases of three reach the level."""
    rng = random.Random(seed)
    common, rare = ["of", "the", "to", "in"], [f"w{k}" for k in range(60)]
    phrases = [" ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randint(3, 5))) for _ in range(60)]
    docs = [(" ".join(rng.choice(phrases) if rng.random() < 0.4 else rng.choice(common) for _ in range(30)), "aa") for _ in range(400)]
    df = spark.createDataFrame([(k, *d, 1, "x") for k, d in enumerate(docs)], DOCS).repartition(2)
    got = sorted(tuple(r) for r in c.collocations(df, often=5, listed=12).collect())
    assert got == brute_force(docs, 5, 12, 80)


def test_scores_are_exact_beyond_64_bits(spark):
    a, other = 9_000_000_000_000_001, 9_000_000_000_000_007
    row = spark.range(1).select(c._ratio(c.F.lit(a), c.F.lit(a + other)).alias("s")).first()
    assert row.s == 2_000_000 * a // (a + other)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_phrases_of_the_document_table(spark):
    docs = table(spark, data_dir("sf0.01"), "documents")
    got = sorted(tuple(r) for r in c.collocations(docs, listed=300).collect())
    assert got == brute_force([(r.text, r.lang) for r in docs.collect()], 30, 300, 80)
