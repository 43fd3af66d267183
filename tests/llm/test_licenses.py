"""License notices: exact, reworded and near-miss wording in made-up surroundings."""

from __future__ import annotations

import re

from martforge.llm.licenses import NOTICES, Scanner, find_licenses, license_notices
from martforge.llm.tables import table
from tests.conftest import data_dir

FILL = "The river bends twice before the old mill and nobody remembers why. " * 12


def test_every_notice_is_found_in_place():
    scanner = Scanner(NOTICES)
    for name, text in NOTICES:
        for doc in (text, FILL + text + " " + FILL, FILL + "\n" + text.upper().replace(" ", "\n ")):
            found = scanner.find(doc)
            assert [f[2] for f in found] == [name], (name, found)
            start, end = found[0][:2]
            assert re.findall(r"\w+", doc[start:end].lower()) == re.findall(r"\w+", text.lower())
            assert found[0][5] == []


def test_wording_decides():
    scanner = Scanner(NOTICES)
    [found] = scanner.find(FILL + "Licensed under CC BY-ND 4.0.")
    assert found[2] is None and found[3].startswith("CC-BY") and found[5]
    long = dict((n, t) for n, t in NOTICES if len(t) > 100)["MIT"]
    [found] = scanner.find(long.replace("software and", "work and"))
    assert found[2] == "MIT" and found[5] == ["-software", "+work"]
    assert [f[2] for f in scanner.find("Released under the MIT License. Licensed under the Apache License, Version 2.0.")] == ["MIT", "Apache-2.0"]


def test_names_and_versions_must_agree():
    scanner = Scanner(NOTICES)
    gpl = dict(NOTICES)["GPL-3.0-or-later"]
    for word, name in (("Lesser", "LGPL-3.0-or-later"), ("Affero", "AGPL-3.0-or-later"), ("Frobnic", None)):
        assert [f[2] for f in scanner.find(FILL + gpl.replace("General", f"{word} General") + FILL)] == [name]
    for old, new in (("version 3", "version 4"), ("version 3", "version 3.1"), ("GNU", "ACME")):
        [found] = scanner.find(FILL + gpl.replace(old, new) + FILL)
        assert found[2] is None and found[5]
    [found] = scanner.find(FILL + gpl.replace("published", "issued") + FILL)
    assert found[2] == "GPL-3.0-or-later" and found[5] == ["-published", "+issued"]


def test_many_notices_close_together():
    line = "Released under the MIT License. "
    found = Scanner(NOTICES).find(line * 3000)
    assert [f[0] for f in found] == [len(line) * k for k in range(3000)]


def test_an_exact_notice_among_near_misses():
    """However many longer notices, none of them whole, rank before it."""
    exact = "this work may be used under the open harbour licence by anyone who keeps this notice"
    near = tuple((f"near-{k}", f"{exact} unless rule {k} of part {k} says otherwise in writing") for k in range(9))
    [found] = Scanner((*near, ("exact", exact))).find(f"{FILL} {exact} unless the part says otherwise in writing")
    assert found[2] == "exact" and found[5] == []


def test_odd_rows(spark):
    texts = [None, "", "licence", "no cue here", "é🙂 Licensed under CC BY 4.0." , FILL * 100 + "Released under the MIT License." + FILL * 100]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, license string, start int")
    got = sorted((r.id, r.license or "", r.start) for r in find_licenses(docs).collect())
    assert got == [(2, "", 0), (4, "CC-BY-4.0", 3), (5, "MIT", len(FILL) * 100), (6, "CC-BY-4.0", 3)]
    assert find_licenses(docs.limit(0)).collect() == []


def test_notices_of_the_tables(spark):
    folder = data_dir("sf0.01")
    lines = {text: name for name, text in NOTICES}
    expected = sorted((r.doc_id, lines[line]) for r in table(spark, folder, "documents").collect() for line in (r.text or "").split("\n") if line in lines)
    assert expected
    assert sorted((r.doc_id, r.license) for r in license_notices(spark, folder).where("license IS NOT NULL").collect()) == expected
