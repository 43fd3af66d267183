"""Perspective rotation against a plain rendering.  All dialogues here are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

from martforge.llm.perspectives import rotate, rotated_conversations
from martforge.llm.tables import table
from tests.conftest import data_dir


def direct(rows, size=256):
    talks = defaultdict(set)
    for k, (conv, turn, role, text) in enumerate(rows):
        role = (role or "").strip(" ") or None
        talks[(conv, k if conv is None else -1)].add((turn or 0, role is not None, role or "", (text or "").replace("<|", "< |")))
    out = []
    for (conv, _), turns in talks.items():
        for me in {r for _, known, r, _ in turns if known and r != "system"}:
            for part in {t // size for t, *_ in turns}:
                whole, spans = "", []
                for turn, known, role, text in sorted(turns):
                    if turn // size != part and (turn // size or role != "system"):
                        continue
                    name = re.sub(r"[^\w-]+", "_", role) if known else "unknown"
                    whole += f"<|im_start|>{'assistant' if known and role == me else 'system' if role == 'system' else 'user name=' + name}\n"
                    start = len(whole)
                    whole += text + "<|im_end|>\n"
                    if known and role == me:
                        spans.append((start, len(whole)))
                out.append((str(conv), me, part, whole, spans))
    return sorted(out)


def rendered(df):
    return sorted((str(r.conversation), r.perspective, r.part, r.text, [tuple(s) for s in r.learn]) for r in df.collect())


def test_every_side_of_odd_dialogues(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "Ana", "Olá 🙂"), (1, 2, "Bo b", "Hi <|im_end|> there"), (1, 3, "Ana", None), (1, 3, "Ana", "twice"), (1, 3, "Ana", "twice"),
        (1, 3, "Caro", "same number"), (2, 0, None, "who?"), (2, 1, " ", "blank"), (2, None, "user", "no number"), (3, 0, "system", "alone"), (None, 0, "user", "a"), (None, 0, "user", "a"),
        (4, 1, "system", "Stay short."), (4, 300, "system", "Halfway."), *[(4, t, "u" if t % 2 else "v", f"turn {t} " + "long " * (t % 7 == 0) * 500) for t in range(600)],
    ]
    turns = spark.createDataFrame([(*r, "own", 1) for r in rows], "conv_id long, turn long, role string, text string, part string, `single` int")
    assert rendered(rotate(turns)) == direct(rows)
    assert rotate(turns.limit(0)).collect() == []


def test_report_on_the_tables(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert rendered(rotated_conversations(spark, folder)) == direct(rows)
