"""Packing: every id lies in one piece, sequences never overflow, ids equal the library's."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from martforge.llm.packing import VOCABULARY, first_fit_decreasing, pack
from martforge.llm.word_tokens import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
#: Made-up texts with everything the word-by-word way must not get wrong.
ODD = [
    "", " ", "Plain words, here.\nAnd more", "it's I'll DON'T 'tis", "ÉCOLE Straße ŒUVRE İstanbul ΣΊΣΥΦΟΣ ΟΔΟΣ",
    "école à", "tabs\tand\x0bother\x1cspaces here end\r\n", "<|endoftext|> a<|endoftext|>b <|startoftext|>",
    "12345 3.14 a1b2", "漢字かな 한국어 🙂🙂 ok!?", "under_score __init__", "x" * 3000, "!!! ??? ...word", "́ alone", "ª º µ ×÷",
]


def first_fit_by_scan(lengths, capacity):
    bins, placed = [], [None] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        for b, used in enumerate(bins):
            if used + lengths[k] <= capacity:
                break
        else:
            b = len(bins)
            bins.append(0)
        placed[k] = (b, bins[b])
        bins[b] += lengths[k]
    return placed


def test_tree_places_as_a_plain_scan_does():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 50, 333):
        lengths = [rng.randint(1, 64) for _ in range(n)]
        assert first_fit_decreasing(lengths, 64) == first_fit_by_scan(lengths, 64)


def test_word_by_word_ids_equal_the_library():
    with open(PATH, encoding="utf-8") as f:
        spec = f.read()
    own, library = WordTokens(spec), Tokenizer.from_str(spec)
    for text in [*ODD, " ".join(ODD)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_id_lies_in_one_piece(spark):
    library = Tokenizer.from_file(PATH)
    texts = [*ODD, None, None, "same text twice", "same text twice", "long words " * 9000]
    ids = [*range(len(texts) - 3), 5, 5, None]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in zip(ids, texts)], "doc_id long, text string, length string, `group` int")
    out = pack(docs, PATH, group_bytes=40_000).collect()
    expected = sorted(([*library.encode(t or "", add_special_tokens=False).ids, 1], -1 if i is None else i) for i, t in zip(ids, texts))
    parts = defaultdict(list)
    for r in out:
        assert r.length == len(r.ids) // 4 and 0 < r.length <= 2048
        parts[-1 if r.doc_id is None else r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    whole = []
    for i, pieces in parts.items():
        for start, piece, total in sorted(pieces):
            if start == 0:
                whole.append(([], i, total))
            target = next(w for w in whole if w[1] == i and len(w[0]) == start and w[2] == total)
            target[0].extend(piece)
    assert sorted((w[0], w[1]) for w in whole) == expected
    assert all(len(w[0]) == w[2] for w in whole)
    filled = defaultdict(list)
    for r in out:
        filled[r.sequence_id].append((r.offset, r.length))
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
