"""Shared passages: what must be found, what must be left alone, and what removal keeps."""

from __future__ import annotations

import random

from martforge.llm.chunk_dedup import Words, boundaries, chunks, drop_repeats, repeated_passages, shared_passages
from martforge.llm.tables import table
from tests.conftest import data_dir

rng = random.Random(11)


def prose(n, letters="abcdefghijklmnoprstuvéß漢"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_boundaries_by_definition():
    for text in (prose(80), "ab " * 200, "short", "one two three four five six seven eight nine ten eleven"):
        hashes = Words(text).hashes
        h = [sum(int(hashes[i - j]) << 16 * j for j in range(4)) % (1 << 64) for i in range(3, len(hashes))]
        expected = sorted({i + k + 3 for i in range(len(h) - 7) for k in range(8) if h[i + k] == min(h[i : i + 8])})
        assert boundaries(hashes, 8).tolist() == expected


def test_insertions_move_nearby_chunks_only():
    text = prose(4000)
    middle = len(text) // 2
    before, after = (set(chunks(Words(t))[0].tolist()) for t in (text, text[:middle] + " inserted " + text[middle:]))
    assert len(before) > 500 and len(before - after) <= 45


def test_every_passage_holds_a_chunk():
    """Whatever the length of its words and whatever surrounds it."""
    for letters in ("ab", "abcdefghijklmnop", "ab"):
        for size in (50, 51, 60):
            for _ in range(150):
                passage = " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(size))
                a, b = (set(chunks(Words(f"{prose(rng.randint(0, 40))} {passage}\n{prose(rng.randint(0, 40))}"))[0].tolist()) for _ in range(2))
                assert a & b


def rows():
    passage, other, line = prose(60), prose(70), prose(8)
    texts = [
        prose(100) + " " + passage + " " + prose(100), passage, prose(40) + " " + passage, other + "\n" + prose(90), prose(5) + other + prose(5),
        prose(300), prose(90) + line, line + prose(90), None, "", "tiny", "Ja " * 20_000, prose(30) + " " + "Ja " * 90, line + prose(200), prose(3) * 400,
    ]
    return texts, {0, 1, 2, 3, 4, 11, 12}, passage


def test_passages_of_small_rows(spark, tmp_path):
    texts, shared, passage = rows()
    data = [(i if i != 2 else None, t, "own", 1) for i, t in enumerate(texts)] + [(5, texts[5], "own", 1)]
    spark.createDataFrame(data, "doc_id long, text string, later string, `row` int").coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    got = repeated_passages(docs).collect()
    assert sorted(-1 if r.id is None else r.id for r in got) == sorted([-1 if i == 2 else i for i in shared] + [5, 5])
    for r in got:
        if r.id == 0:
            s = r.repeated[0]
            assert len(r.repeated) == 1 and texts[0].encode()[s.start : s.end] in passage.encode()
            assert r.later == []
    kept = drop_repeats(docs)
    assert kept.schema == docs.schema
    left = [r.text for r in kept.collect()]
    assert len(left) == len(data)
    for i in set(range(len(texts))) - shared | {0, 3}:
        assert texts[i] in left
    whole = "\n".join(t for t in left if t)
    assert sum(len(t.encode()) for t in left if t) < sum(len((t or "").encode()) for _, t, *_ in data) - 1500
    assert passage in whole and "�" not in whole
    assert repeated_passages(docs.limit(0)).collect() == []


def shared_words(texts):
    """For each text, its words in runs of 50 that others have too, and in runs that earlier ones have."""
    held, expected = {}, {}
    for i, text in texts.items():
        words = text.split()
        for k in range(len(words) - 49):
            held.setdefault(hash(tuple(words[k : k + 50])), set()).add(i)
    for i, text in texts.items():
        words = text.split()
        sharing = [held[hash(tuple(words[k : k + 50]))] for k in range(len(words) - 49)]
        repeated, later = ({w for k, ids in enumerate(sharing) if test(ids) for w in range(k, k + 50)} for test in (lambda ids: len(ids) > 1, lambda ids: min(ids) < i))
        if repeated:
            expected[i] = [words[w] for w in sorted(repeated)], [words[w] for w in sorted(later)]
    return expected


def found_words(rows, texts):
    return {r[0]: tuple([w for s in spans for w in texts[r[0]][s.start : s.end].split()] for spans in (r.repeated, r.later)) for r in rows}


def test_copies_with_changes(spark, tmp_path):
    """Whole and changed copies, texts that repeat themselves, and pieces of both in other texts."""
    base, loop = prose(400).split(), prose(130)
    texts = [" ".join(base)] * 3 + [f"{loop} {prose(7)} {loop}", f"{prose(20)} {loop}", f"{loop} {prose(3)} {loop} {loop}"]
    for _ in range(40):
        copy = base.copy()
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(400)] = prose(rng.randint(0, 3))
        a, b = sorted(rng.sample(range(401), 2))
        texts += [" ".join(copy), " ".join([prose(rng.randint(0, 60)), *base[a:b], prose(9), *copy[a // 2 : b]])]
    rng.shuffle(texts)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    data = dict(enumerate(t.encode() for t in texts))
    assert found_words(repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect(), data) == shared_words(data)


def test_passages_of_the_tables(spark):
    """Against every run of 50 words, compared as text."""
    folder = data_dir("sf0.01")
    texts = {r.doc_id: (r.text or "").encode() for r in table(spark, folder, "documents").collect()}
    expected = shared_words(texts)
    found = found_words(shared_passages(spark, folder).collect(), texts)
    assert expected and {i: r for i, (r, _) in found.items()} == {i: r for i, (r, _) in expected.items()}
