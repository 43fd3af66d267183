"""SimHash fingerprints bit by bit, and components against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from martforge.llm.components import components
from martforge.llm.simhash import (
    bit_counts, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates, simhash_components,
)
from martforge.llm.tables import table
from tests.conftest import data_dir


def by_bits(text, size=4):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def roots(nodes, linked):
    """Smallest member of each node's component, by trying all pairs."""
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint():
    rng = random.Random(2)
    texts = [None, "", " \n\x0b", "One", "a b c", "A\tb\x0cC d", "é è x y z É", "w\x1cv a b c d e"]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (4, 5, 63, 66, 67, 68, 500)]
    for t in texts:
        assert fingerprint(t) % (1 << 64) == by_bits(t), t


def test_unary_counts_bound_the_distance(spark):
    rng = random.Random(4)
    f = [rng.getrandbits(64) - (1 << 63) for _ in range(200)] + [0, -1, 1 << 62]
    got = spark.createDataFrame([(x,) for x in f], "f long").select("f", bit_counts(F.col("f")).alias("c")).collect()
    for r in got:
        for s in got[:40]:
            a, b = r.f % (1 << 64), s.f % (1 << 64)
            manhattan = sum(abs((a >> k & 3).bit_count() - (b >> k & 3).bit_count()) for k in range(0, 64, 2))
            assert ((r.c ^ s.c) % (1 << 64)).bit_count() == manhattan <= (a ^ b).bit_count()


def points(n=400):
    """Fingerprints in chains and dense balls, and some on their own."""
    rng = random.Random(6)
    out = {rng.getrandbits(64) for _ in range(n)}
    for _ in range(6):
        f = rng.getrandbits(64)
        for _ in range(12):
            for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                f ^= 1 << b
            out.add(f)
    ball = rng.getrandbits(64)
    out |= {ball ^ (1 << a) ^ (1 << b) for a in range(14) for b in range(a)}
    return sorted(x - (1 << 64) if x >> 63 else x for x in out)


@pytest.mark.parametrize(("crowd", "sample"), [(50_000, 64), (20, 1)])
def test_links_connect_all_pairs_within_the_distance(spark, crowd, sample):
    f = points()
    links = fingerprint_links(spark.createDataFrame([(x,) for x in f], "fingerprint long"), crowd=crowd, sample=sample)
    got = {r.node: r.root for r in components(links).collect()}
    for r in links.collect():
        assert ((r.a ^ r.b) % (1 << 64)).bit_count() <= 4
    assert {x: got.get(x, x) for x in f} == roots(f, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4)


def test_components_of_chains_and_no_links(spark):
    rng = random.Random(8)
    order = rng.sample(range(500), 500)
    links = [(a, b) for k, (a, b) in enumerate(zip(order, order[1:])) if k % 120 != 119] + [(7, 7), (order[1], order[0])]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {n: min(order[k : k + 120]) for k in range(0, 500, 120) for n in order[k : k + 120]}
    assert got == expected
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def made_up_docs():
    rng = random.Random(9)
    base = [" ".join(rng.choice(["river", "stone", "cloud", "Été", "lamp", "wolf"]) for _ in range(n)) for n in (300, 400, 500, 3, 2)]
    texts = base + [base[0], base[0] + " end", base[1].replace("river", "RIVER"), None, "", " ", "solo"]
    return [(i, t) for i, t in enumerate(texts)] + [(1, base[1]), (None, base[2])]


def test_near_duplicates_by_all_pairs(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, component int")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {by_bits(t) for _, t in rows}
    root = roots(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, t in rows:
        if i is not None:
            first[root[by_bits(t)]] = min(i, first.get(root[by_bits(t)], i))
    expected = sorted(((i if i is not None else -1), first[root[by_bits(t)]]) for i, t in rows)
    assert sorted(((r.id if r.id is not None else -1), r.component) for r in got) == expected
    assert near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark, tmp_path):
    rows = made_up_docs()
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    prints = {by_bits(t) for _, t in rows}
    root = roots(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert sorted(root[by_bits(r.text)] for r in kept.collect()) == sorted(set(root.values()))


def test_report_on_the_tables(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in table(spark, folder, "documents").collect()}
    rows = simhash_components(spark, folder).collect()
    prints = {i: by_bits(t) for i, t in texts.items()}
    root = roots(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, f in prints.items():
        first[root[f]] = min(i, first.get(root[f], i))
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{f:016x}", first[root[f]]) for i, f in prints.items()}
