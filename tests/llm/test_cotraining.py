"""The quality classifier: held-out accuracy, and documents it must not trip over."""

from __future__ import annotations

import random

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martforge.llm.cotraining import SLOTS, TOKEN, Linear, TextScores, calibrate, keep_fit, quality_labels, score, text_view, tokens, train, vectors
from martforge.llm.tables import table
from tests.conftest import data_dir

LABELS = "doc_id long, poor int, toxic int"


def made_up(n=700):
    """Clean texts, texts with words made up to stand for abuse, and shouted junk."""
    rng = random.Random(1)
    clean = ["river", "stone", "cloud", "lamp", "wolf", "green", "slow", "walks", "under", "the"]
    rows = []
    for i in range(n):
        kind = rng.choice([0, 0, 0, 1, 2])
        words = [rng.choice(clean) for _ in range(rng.randint(20, 80))]
        if kind == 1:
            words[rng.randrange(10)] = words[-1] = rng.choice(["grumblewort", "grumblewick"])
        text = " ".join(words) if kind < 2 else "!! ".join(words).upper()
        rows.append((i, text, f"site{i % 5}", "en", int(kind == 2), int(kind == 1)))
    return rows


def test_views_teach_each_other(spark):
    """With few labels, each view gains from what the other is sure of, in any of the unlabelled documents."""
    rows = made_up(1600)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows[:100]], "doc_id long, poor int")
    (alone,), (taught,) = train(docs, labels, rounds=0), train(docs, labels, sure=0.9)
    assert (alone.views[1].weights != 0).sum() < (taught.views[1].weights != 0).sum()
    wrong = score(docs, [taught], "odds").collect()[100:]
    assert np.mean([(r.odds > 0) != rows[r.doc_id][4] for r in wrong]) < 0.03
    texts = TextScores([taught.views[0]] * 2)
    for _, text, *_ in rows[:50]:
        assert abs(texts.of(text)[1] - taught.views[0].score(text_view(text))) < 1e-4


def test_forms_of_a_word_share_features():
    """One for each of the first 3, 4, 5 and 6 letters that they have in common."""
    for other, shared in (("walkerish", 4), ("walkexxxx", 3), ("walkxxxxx", 2), ("walxxxxxx", 1)):
        assert len({*text_view("walkeries")[0].tolist()} & {*text_view(other)[0].tolist()}) == shared


def test_many_texts_at_once_score_like_each_alone():
    """Made-up texts with short and long words, symbols, control characters and letters of several bytes."""
    rng = random.Random(3)
    letters = "abcdefgXYZ_09 \t\n\x1c.,!-éßжя語😀\u0301«"
    texts = ["", "ΟΔΟΣ walkeries", *("".join(rng.choices(letters[: rng.choice([26, len(letters)])], k=rng.randint(1, 200))) for _ in range(300))]
    weights = np.random.default_rng(4).normal(size=(2, SLOTS)).astype(np.float32)
    views = [Linear(w, 0.5) for w in weights]
    scores = TextScores(views).of(*texts)
    for k, text in enumerate(texts):
        assert Counter(tokens(text)) == Counter(TOKEN.findall(text.lower()))
        assert np.allclose(scores[:, k], [v.score(text_view(text)) for v in views], atol=1e-4)


def test_examples_are_read_without_copies():
    rows = [np.arange(n, dtype=np.int32) for n in (3, 0, 5, 1)]
    column = pa.chunked_array([pa.array([r.tobytes() for r in rows]), pa.array([r.tobytes() for r in rows]).slice(1, 2), pa.array([b""])])
    before = pa.total_allocated_bytes()
    found = vectors(column, np.int32)
    assert [f.tolist() for f in found] == [r.tolist() for r in [*rows, *rows[1:3], rows[1]]]
    whole = column.chunk(0).buffers()[2]
    assert whole.address <= found[0].ctypes.data < whole.address + whole.size
    assert pa.total_allocated_bytes() - before < 1000


def test_calibration_recovers_odds():
    rng = np.random.default_rng(2)
    s = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(s)) < 1 / (1 + np.exp(-(1.5 * s - 1)))).astype(float)
    assert np.allclose(calibrate(s[:, None], labels), [1.5, -1], atol=0.12)


def test_filter_on_small_rows(spark):
    rows = made_up()
    odd = [(None, "river stone", None, None), (9001, None, "site1", "en"), (9002, "", "site1", "en"), (9003, "lamp " * 50_000, "site1", "en"), (5, rows[5][1], "site0", "en")]
    docs = spark.createDataFrame([(*r[:4], 1) for r in rows] + [(*r, 1) for r in odd], "doc_id long, text string, source string, lang string, odds int")
    labels = spark.createDataFrame([(r[0], r[4], r[5]) for r in rows[:500]] + [(None, 1, 1), (3, None, 0), (rows[0][0], rows[0][4], rows[0][5])], LABELS)
    kept = keep_fit(docs, labels)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    test = rows[500:]
    good = [r[0] for r in test if not r[4] and not r[5]]
    bad = {r[0] for r in test} - set(good)
    assert sum(i in ids for i in good) >= 0.95 * len(good)
    assert sum(i in ids for i in bad) <= 0.05 * len(bad)
    assert score(docs, train(docs, labels), "s").where("s IS NULL").count() == 0
    assert keep_fit(docs, labels.limit(0)).count() == docs.count()
    assert keep_fit(docs.limit(0), labels).count() == 0


def test_held_out_accuracy_on_the_tables(spark):
    folder = data_dir("sf0.1")
    docs, labels = table(spark, folder, "documents"), quality_labels(spark, folder)
    held = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) == 0
    kept = keep_fit(docs, labels.where(~held)).select("doc_id", F.lit(1).alias("kept"))
    found = labels.where(held).join(kept, "doc_id", "left").groupBy("poor", "toxic").agg(F.count("kept").alias("kept"), F.count("*").alias("n")).collect()
    share = {(r.poor, r.toxic): r.kept / r.n for r in found}
    assert share[0, 0] > 0.96
    assert share[1, 0] < 0.1
    assert share[0, 1] < 0.35
