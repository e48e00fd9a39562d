"""Licence phrases against a plain search, and notices in altered texts."""

import re

import pytest

from ordertide.llm.common import documents
from ordertide.llm.license_notices import PHRASES, Notice, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text, phrases=PHRASES):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase in phrases:
        want = phrase.words.split(" ")
        places += [(i, phrase.label) for i in range(len(words)) if words[i : i + len(want)] == want]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_equal_a_plain_search(spark, data_root, folder):
    docs = documents(spark, f"{data_root}/{folder}")
    want = sorted((r.doc_id, *plain_search(r.text)) for r in docs.collect())
    got = scan_licenses(docs).collect()
    assert sum(w[2] for w in want) > 10
    assert sorted(tuple(r)[:6] for r in got) == want
    for r in got:
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert (r.score > 0) == bool(r.labels) and r.score <= 1


def test_odd_documents(odd_documents):
    got = scan_licenses(odd_documents.withColumnRenamed("source", "words")).collect()
    want = sorted((r.doc_id, *plain_search(r.text)) for r in odd_documents.collect())
    assert sorted(tuple(r)[:6] for r in got) == want
    assert scan_licenses(odd_documents.limit(0)).count() == 0


# Made-up files around common notices.
FILES = {
    "Released under the MIT License.": "mit",
    "x = 1\n# Released  under the (MIT) license, see LICENSE": "mit",
    "The code is released under the terms of the MIT License": "mit",
    "Under the Apache License, Version 2.0": "apache",
    "Licensed under CC BY-NC 4.0. All rights reserved.": "cc-by,cc-by-nc,reserved",
    "CC BY CC BY": "cc-by",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "licensed under the GNU Lesser General Public License": "gpl,lgpl",
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software": "mit",
    # Words of notices without their key phrases.
    "Apache tribes were licensed under the treaty, version 2": "",
    "released under the license of MIT": "",
    "all rights are reserved": "",
    "general public": "",
}


def test_notices_in_altered_texts(spark):
    plain = [f"words about public things and the software of day {i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*FILES, *plain])), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {t: got[i].labels for i, t in enumerate(FILES)} == FILES
    assert not any(got[i].labels for i in range(len(FILES), len(got)))
    assert (got[5].n_base, got[5].first_word, got[5].last_word) == (2, 0, 2)


def test_phrases_of_ones_own(spark):
    docs = spark.createDataFrame([(1, "a b a b a"), (2, "b a a"), (3, None)], "doc_id long, text string")
    phrases = (Notice("one", "a b a", least=1), Notice("two", "a a", least=1))
    got = sorted(tuple(r)[:6] for r in scan_licenses(docs, phrases=phrases, notices=()).collect())
    assert got == [(1, 5, 2, 0, 2, "one"), (2, 3, 1, 1, 1, "two"), (3, 0, 0, None, None, "")]
