"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from martforge.llm import vector_links
from martforge.llm.vector_links import linked_pairs, near_vectors, quantised

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


def brute_force(rows, threshold):
    """(id, links, component) of each row, all pairs compared in double precision."""
    def unit(v):
        v = None if v is None or any(x is None for x in v) else np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v) if v is not None and np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v in rows]
    near = [{j for j, y in enumerate(units) if j != i and x is not None and y is not None and x @ y >= threshold} for i, x in enumerate(units)]
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((key, len(near[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return out


def made_up(rng, count=900, size=24):
    """Loose clusters, chains of near copies, exact copies of one vector, and unrelated vectors."""
    centres = rng.normal(size=(12, size))
    rows = [centres[rng.integers(12)] + rng.normal(size=size) * rng.choice([0.2, 0.3, 0.45, 3]) for _ in range(count)]
    for k in range(60, 120):
        rows[k] = rows[k - 1] + rng.normal(size=size) * 0.2
    rows += [rows[5]] * 40 + [rows[5] * 3]
    return [(int(i), [float(x) for x in np.float32(v)]) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("share", [60, 100_000])
def test_links_equal_brute_force(spark, share):
    """In many small tiles with shares, and in a single one."""
    rows = made_up(np.random.default_rng(3))
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [nan] + [1.0] * 23), (2003, [inf] * 24), (2004, [None] + [1.0] * 23), (2004, None), (None, rows[7][1]), rows[7], rows[7]]
    rows += odd
    df = spark.createDataFrame([(k, v, 1, 1) for k, v in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in near_vectors(df, share=share).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, 0.95), key=str)


def test_products_near_the_threshold():
    """Every pair within the codes' error of the threshold is settled in double precision."""
    rng = np.random.default_rng(5)
    left = rng.normal(size=(700, 48))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    side = rng.normal(size=left.shape)
    side -= (side * left).sum(axis=1, keepdims=True) * left
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = 0.95 + rng.normal(size=(700, 1)) * 1e-4
    right = cosine * left + np.sqrt(1 - cosine**2) * side
    found = {(int(i), int(j)) for a, b in linked_pairs(left, right, 0.95) for i, j in zip(a, b, strict=True)}
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(left @ right.T >= 0.95), strict=True)}


def test_codes_miss_what_they_say():
    units = np.eye(3)[[0, 1]] * 1.0
    codes, scale, missed = quantised(units)
    assert codes.dtype == np.int8 and np.allclose(codes * scale[:, None], units) and np.allclose(missed, 0)


def test_strips_join_a_crowd(spark, monkeypatch):
    """A group far larger than a strip and a share stays one component."""
    monkeypatch.setattr(vector_links, "STRIP", 500)
    rng = np.random.default_rng(9)
    rows = [(k, [float(x) for x in np.float32(np.ones(8) + rng.normal(size=8) * 0.02)]) for k in range(400)]
    got = near_vectors(spark.createDataFrame([(k, v, 0, 0) for k, v in rows], SCHEMA), share=90).collect()
    assert {r.component for r in got} == {0} and {r.n_links for r in got} == {399}


def test_empty_tables(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in near_vectors(spark.createDataFrame([(1, None, 0, 0)], SCHEMA)).collect()] == [(1, 0, 1)]
