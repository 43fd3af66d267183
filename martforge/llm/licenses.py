"""License scans: known notices found by how much they help to compress a block.

The text around each licensing word is compressed alone and with each notice as
a raw dictionary.  The more a notice saves, the more of its wording the text
holds.  Going down that ranking, each notice's words are compared with the
text's until one is confirmed: it may differ by a stray few words, and by none in
the license's name or version.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.tables import table

#: Wording of common notices, by SPDX identifier.  All BSD licenses open alike, so
#: that opening has a name of its own; the last clause tells the one that has it.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Words that make the text around them a candidate block.
CUES = ("licens", "licenc", "copyright", "hereby", "redistribut", "unencumbered", "public domain", "spdx")
CUE = re.compile("|".join(CUES), re.IGNORECASE)
#: Characters before and after a cue in which its notice must lie; more, if a notice is longer.
REACH = 300
#: Words before and after a cue in which a short notice must show.
CLOSE = 8
#: Differing words allowed for each word of a notice: none in a short one.
STRAY = 0.05

WORD = re.compile(r"\w+")
#: What tells one license from another: its name, its version and whether later ones hold too.
NAME = re.compile(r"(?:\b[A-Z\d][\w.-]*\s+)+Licen[sc]e\b|\b(?:[Vv]ersion|v\.)\s+\d+(?:\.\d+)*|any later version")

FOUND = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("license", T.StringType()),
    T.StructField("closest", T.StringType()), T.StructField("saved", T.IntegerType()), T.StructField("differences", T.ArrayType(T.StringType())),
])


class Scanner:
    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.notices = notices
        self.words = [[w.lower() for w in WORD.findall(text)] for _, text in notices]
        self.counts = [Counter(words) for words in self.words]
        self.names = [[(len(WORD.findall(text[: m.start()])), len(WORD.findall(text[: m.end()]))) for m in NAME.finditer(text)] for _, text in notices]
        self.reach = max([REACH, *(2 * len(text) for _, text in notices)])
        # A notice without a licensing word is looked for at its longest word.
        own = {max(words, key=len) for (_, text), words in zip(notices, self.words, strict=True) if words and not CUE.search(text)}
        self.cue = re.compile("|".join([*CUES, *sorted(own)]), re.IGNORECASE)
        self.alone = zstandard.ZstdCompressor(level=9, write_content_size=False)
        raw = [zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for words in self.words]
        self.given = [zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=d) for d in raw]

    def saved(self, words: list[str], cue: int) -> list[int]:
        """Percent that each notice saves; case, punctuation and line breaks don't count.

        A long notice shows in all the words, a short one in the few around the
        cue; the better of the two counts.
        """
        saved = [0] * len(self.given)
        for part in (words, words[max(cue - CLOSE, 0) : cue + CLOSE + 1]):
            data = " ".join(part).encode()
            plain = len(self.alone.compress(data))
            saved = [max(s, 100 * (plain - len(c.compress(data))) // plain) for s, c in zip(saved, self.given, strict=True)]
        return saved

    def compare(self, notice: int, words: list[str]) -> tuple[int, int, int, list[str], bool]:
        """Where the notice fits best (first word, word after the last), how many words differ, which, and whether its name does."""
        own = self.words[notice]
        match = SequenceMatcher(None, own, words, autojunk=False)
        anchor = match.find_longest_match()
        first = max(anchor.b - anchor.a - len(own) // 10, 0)
        last = min(anchor.b + len(own) - anchor.a + len(own) // 10, len(words))
        match.set_seq2(words[first:last])
        base, steps = first, match.get_opcodes()
        while steps and steps[0][0] == "insert":  # text before and after the notice is no difference
            first += steps[0][4] - steps[0][3]
            steps = steps[1:]
        while steps and steps[-1][0] == "insert":
            last -= steps[-1][4] - steps[-1][3]
            steps = steps[:-1]
        steps = [s for s in steps if s[0] != "equal"]
        changes = [f"-{w}" for _, a, b, _, _ in steps for w in own[a:b]]
        changes += [f"+{w}" for _, _, _, c, d in steps for w in words[base + c : base + d]]
        # A word added right beside a name may belong to it.
        renamed = any(a < end + (d > c) and b > start - (d > c) for _, a, b, c, d in steps for start, end in self.names[notice])
        return first, last, sum(max(b - a, d - c) for _, a, b, c, d in steps), changes, renamed

    def confirmed(self, notice: int, held: Counter, words: list[str], cue: int) -> tuple[int, int, list[str]] | None:
        """First word, word after the last, and differences, if the words hold the notice and it holds the cue."""
        stray = STRAY * len(self.words[notice])
        if sum(n - held[w] for w, n in self.counts[notice].items() if n > held[w]) > stray:
            return None  # so many of its words are missing
        first, last, number, changes, renamed = self.compare(notice, words)
        return (first, last, changes) if number <= stray and not renamed and first <= cue < last else None

    def find(self, text: str | None) -> list[tuple]:
        """Notices in a text; where licensing words stand close together and none is confirmed, the closest with its differences."""
        lower = (text or "").lower()
        if not self.cue.search(lower):
            return []
        found: list[tuple] = []
        blocks: list[list] = []  # start, end, whether a notice is confirmed, and the closest one so far
        at = 0  # end of the last notice
        for m in self.cue.finditer(text):
            start, end = max(m.start() - REACH, 0), min(m.end() + REACH, len(text))
            if CUE.match(m[0]):
                if blocks and start <= blocks[-1][1]:
                    blocks[-1][1] = end
                else:
                    blocks.append([start, end, False, None])
            if m.start() < at:
                continue
            start = max(m.start() - self.reach, at)
            places = [(start + w.start(), start + w.end()) for w in WORD.finditer(text[start : m.end() + self.reach])]
            words = [text[a:b].lower() for a, b in places]
            cue = next(i for i, (_, b) in enumerate(places) if b > m.start())
            saved, held = self.saved(words, cue), Counter(words)
            ranking = sorted(range(len(saved)), key=lambda k: (-saved[k], -len(self.words[k])))
            fits = ((k, self.confirmed(k, held, words, cue)) for k in ranking)
            k, fit = next((f for f in fits if f[1]), (ranking[0], None))
            if fit:
                first, last, changes = fit
                name, at = self.notices[k][0], places[last - 1][1]
                found.append((places[first][0], at, name, name, saved[k], changes))
                if blocks:
                    blocks[-1][2] = True
            elif CUE.match(m[0]) and not blocks[-1][2] and (not blocks[-1][3] or saved[k] > blocks[-1][3][1]):
                blocks[-1][3] = k, saved[k], words
        for start, end, confirmed, closest in blocks:
            if closest and not confirmed:
                k, saved, words = closest
                found.append((start, end, None, self.notices[k][0], saved, self.compare(k, words)[3]))
        return sorted(found, key=lambda f: f[:2])


@lru_cache(maxsize=2)
def _scanner(notices: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(notices)


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: ``id``, ``start``, ``end``, ``license``, ``closest``, ``saved``, ``differences``.

    A block with a licensing word but no known wording gives one row with a
    null license, the closest notice and what differs.  Null and empty texts
    and texts without such words give no rows, nor does an empty table; repeated
    rows each give theirs.  Texts are read whole, however long.  Of notices that
    save as much, the longest is compared first.
    Ranges count code points.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("found", T.ArrayType(FOUND))])
    kind, fields = to_arrow_type(schema["found"].dataType), FOUND.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _scanner(notices).find
        for batch in batches:
            found = [[dict(zip(fields, f, strict=True)) for f in find(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=schema.names)

    return rows.mapInArrow(scan, schema).select("id", F.explode("found").alias("f")).select("id", "f.*")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents, with its wording's differences from the known one."""
    return find_licenses(table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
