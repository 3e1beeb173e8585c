import re
import textwrap
from collections import Counter

from sluice.llm import licenses
from sluice.llm.license_templates import GPL_HEADER, MIT_GRANT, MIT_NOTICE, MIT_WARRANTY, templates

PLANTED = [
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("  LICENSED under the apache license -- version 2.0 ", "Apache-2.0"),
    ("Released under the MIT License.", "MIT"), ("All rights reserved.", "proprietary"),
    ("Released under the moonlight.", None), ("", None), ("licensed", None), ("all rights " * 3, None),
]


def bag(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(zip(words, words[1:]))


def brute(text, known):
    passages = text.split("\n") + [p for p in re.split(r"\n\s*\n", text) if "\n" in p]
    for k, passage in enumerate(passages):
        own, found = bag(passage), []
        for license_, wording in known:
            other = bag(wording)
            if own and other:
                found.append((-2 * sum((own & other).values()) / (own.total() + other.total()), license_))
        if found and -min(found)[0] >= 0.8:
            yield k, min(found)[1], round(-min(found)[0], 9)


def test_notices_equal_brute_force(spark):
    lines = [line for line, _ in PLANTED]
    docs = [(k, f"Some prose first.\n{line}\nand after it") for k, line in enumerate(lines)]
    docs += [(50, "\n".join(lines)), (51, None), (None, lines[3]), (3, docs[3][1]), (52, "words " * 5000),
             (53, "Intro\n\n" + MIT_GRANT.strip().replace("free of charge", "at no charge") + "\n \nrest\n")]
    df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, license string")
    want = sorted(((i, *hit) for i, text in docs for hit in brute(text or "", templates())), key=str)
    got = sorted(((r.doc_id, r.passage, r.license, round(r.dice, 9)) for r in licenses.license_notices(df).collect()), key=str)
    assert got == want
    by_doc = {i: license_ for i, _, license_, _ in got if i is not None and i < 50}
    assert by_doc == {k: name for k, (_, name) in enumerate(PLANTED) if name}
    assert 53 in {r[0] for r in got}


def test_own_templates_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "our house rules apply")], "doc_id long, text string")
    assert [r.license for r in licenses.license_notices(df, [("house", "Our house rules apply!"), ("one", "word")]).collect()] == ["house"]
    assert licenses.license_notices(df, [("one", "word")]).count() == 0
    assert licenses.license_notices(df.limit(0)).count() == 0


def test_notices_inside_longer_passages(spark):
    def comment(*paragraphs):
        return "\n#\n".join(textwrap.fill(" ".join(p.split()), 72, initial_indent="# ", subsequent_indent="# ") for p in paragraphs)

    mit = ["Copyright (c) 2020 Acme Inc.", MIT_GRANT, MIT_NOTICE, MIT_WARRANTY]
    gpl = GPL_HEADER.format(3) + " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."
    texts = [(comment(*mit), "MIT"), (comment("Frobnicator, a tool for made-up tasks of all kinds.", gpl), "GPL-3.0"),
             (" ".join(" ".join(mit).split()), "MIT"), ("Copyright (c) 2020 Acme Inc. All rights reserved.", "proprietary"),
             ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
             ("All people have rights, and they reserved a table under the license of the house.", None)]
    df = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(df).collect()}
    assert found == {(k, name) for k, (_, name) in enumerate(texts) if name}


def test_only_texts_that_can_hold_a_notice_are_split(spark, monkeypatch):
    split, passages = [], licenses._passages
    monkeypatch.setattr(licenses, "_passages", lambda docs: split.append(docs.count()) or passages(docs))
    df = spark.createDataFrame([(k, "the house rules of the sea") for k in range(50)] + [(50, "Released under the MIT License.")],
                               "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.license_notices(df).collect()] == [(50, "MIT")]
    assert split and max(split) == 1
