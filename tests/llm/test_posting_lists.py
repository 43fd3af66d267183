"""Nearest neighbours: exact where one list holds all, and recall against brute force where many do."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from martforge.llm.posting_lists import nearest, nearest_embeddings
from martforge.llm.tables import table
from tests.conftest import data_dir


def brute(rows, wanted, k=20):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 4}
    out = {}
    for q, v in usable:
        if wanted(q):
            scores = sorted((-sum(np.float64(a) * np.float64(b) for a, b in zip(v, w)), i) for i, w in usable if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_odd_vectors_and_ties(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(4)]) for i in range(120)] + [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(200, 260)]
    rows += [(300, None), (301, [0.0] * 4), (302, [1.0, None, 0.0, 0.0]), (303, [float("nan"), 1.0, 0.0, 0.0]), (304, [float("inf")] * 4), (None, [1.0] * 4), (305, []), (306, [1.0]), rows[7], rows[121]]
    frame = spark.createDataFrame([(i, v, "own", 1) for i, v in rows], "vec_id long, embedding array<float>, score string, rank int")
    expected = brute(rows, lambda i: i % 3 == 0)
    for options in ({}, {"share": 25}):
        got = answers(nearest(frame, F.col("vec_id") % 3 == 0, **options))
        assert got == expected
    few = answers(nearest(frame.where("vec_id < 6"), F.col("vec_id") == 3))
    assert few == brute([r for r in rows if r[0] is not None and r[0] < 6], lambda i: i == 3)
    assert nearest(frame.limit(0), F.lit(True)).collect() == []


def test_a_table_loaded_twice(spark):
    rows = [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(30)] + [(i, [1.0, float(i % 3), 0.5, 0.0]) for i in range(30, 60)]
    frame = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    assert answers(nearest(frame, F.col("vec_id") % 10 == 0)) == brute(rows, lambda i: i % 10 == 0)


def test_an_id_with_several_vectors(spark):
    """Each of its vectors stands for itself, and so do the ids that share one."""
    rows = [(1, [1.0, 2.0, 0.0, 1.0]), (1, [2.0, 1.0, 1.0, 0.0]), (2, [2.0, 1.0, 1.0, 0.0]), (3, [1.0, 2.0, 0.0, 1.0]), (4, [1.0, 1.0, 1.0, 1.0])]
    got = answers(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 4))
    assert got == {4: [(1, 4.0), (2, 4.0), (3, 4.0)]}


def test_recall_on_the_tables(spark):
    folder = data_dir("sf0.1")
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    for got in (answers(nearest_embeddings(spark, folder)), answers(nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, list_size=40, search_ratio=1.2))):
        assert sorted(got) == sorted(int(i) for i in ids if i % 20 == 0)
        hits = 0
        for q, found in got.items():
            scores = vectors @ vectors[np.flatnonzero(ids == q)[0]]
            scores[ids == q] = -np.inf
            best = set(ids[np.argsort(-scores)[:20]].tolist())
            hits += len(best & {i for i, _ in found})
            assert len(found) == 20
        assert hits >= 0.9 * 20 * len(got)
