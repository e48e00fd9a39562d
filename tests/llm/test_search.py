"""Ranked search against a plain statement of the score over all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordertide.llm.common import documents
from ordertide.llm.ranked_search import build_index, place_of, search_index, sketch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=20):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c, n in counted:
            m = 100 - 25 + (25 * n * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, r + 1, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def search(docs, items, **options):
    return sorted(map(tuple, search_index(build_index(docs), items, **options).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_equal_brute_force(spark, data_root, folder):
    docs = documents(spark, f"{data_root}/{folder}").select("doc_id", "text")
    items = spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet")
    want = brute_force([tuple(r) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert len(want) > 100
    assert search(docs, items) == want
    # Small blocks and batches change nothing.
    assert search(docs, items, batch=7, block=16) == want


def test_odd_documents_and_items(spark, odd_documents):
    items = spark.createDataFrame(
        [(1, "One two"), (1, "one"), (1, "one"), (2, None), (3, "..."), (4, "word word x"), (5, "unheard"), (None, "中文 s")],
        "item_id long, text string",
    )
    got = search_index(build_index(odd_documents), items, k=3).collect()
    want = brute_force([(r.doc_id, r.text) for r in odd_documents.collect()], [(r.item_id or 0, r.text) for r in items.collect()], 3)
    assert sorted((r.item_id or 0, *r[1:]) for r in got) == want
    assert search(odd_documents.limit(0), items) == search(odd_documents, items.limit(0)) == []


def test_many_equal_copies_are_ranked_by_id(spark):
    # Made up: most documents are copies of one text.
    draw = random.Random(1)
    docs = [(i, "a rare passage of words") for i in draw.sample(range(10_000), 3000)]
    docs += [(20_000 + i, " ".join(draw.choices("abcdefgh", k=9))) for i in range(300)]
    items = [(1, "rare passage"), (2, "a b c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert search(frame, spark.createDataFrame(items, "item_id long, text string"), block=100) == brute_force(docs, items)


def test_sketches_keep_the_largest_count():
    draw = random.Random(2)
    counts = Counter({f"t{draw.randrange(10**6)}".encode(): draw.randrange(1, 50) for _ in range(6000)})
    want = {}
    for term, n in counts.items():
        want[place_of(term)] = max(n, want.get(place_of(term), 0))
    places, most = sketch(counts)
    assert len(want) < len(counts)
    assert dict(zip(places.tolist(), most.tolist())) == want
    assert np.all(np.diff(places) > 0)
