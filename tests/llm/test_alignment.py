"""Alignment of two tokenizers against a comparison of all pairs of tokens."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordertide.llm.token_alignment import align_tokens, crossing, merge_ends


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


def spans(tokens):
    """``(id, first byte, byte after the last)`` of tokens given as ``(id, bytes)``."""
    out, at = [], 0
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def encoded(text, first, second):
    """Both encodings as spans, by the libraries alone; none if the second changes the text."""
    if not text:
        return [], []
    whole = " " + text
    one = first.encode(whole, add_special_tokens=False)
    ends = np.cumsum([0, *(len(c.encode()) for c in whole)])
    a, pieces = [], []
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    for i, token in zip(one.ids, one.tokens):
        a.append((i, bytes(byte_of[c] for c in token)))
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        pieces.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    assert sum(len(t) for _, t in a) == ends[-1]
    if b"".join(t for _, t in a) != whole.encode() or b"".join(t for _, t in pieces) != whole.encode():
        return [], []
    return spans(a), spans(pieces)


def brute_force(texts, paths):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    all_links, rows, holders = [], [], Counter()
    for text in texts:
        a, b = encoded(text, first, second)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        both = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in both:
            cut = [",".join(str(i) for i, s, e in side if start < e <= end) for side in (a, b)]
            groups.append("|".join(cut))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        rows.append([len(a), len(b), len(groups), len(links), digest])
        all_links.append(links)
        holders.update(set(links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return [
        (*row[:4], sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links), row[4])
        for row, links in zip(rows, all_links)
    ]


def test_a_cut_of_the_merge_takes_the_smallest_entries():
    draw = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.sort(draw.integers(0, 30, draw.integers(0, 20))) for _ in range(2))
        merged = sorted([(x, 0) for x in a.tolist()] + [(x, 1) for x in b.tolist()])
        for d in range(len(merged) + 1):
            assert crossing(a, b, d) == sum(side == 0 for _, side in merged[:d])


def test_pieces_of_any_size_give_the_same_overlaps():
    draw = np.random.default_rng(4)
    for _ in range(100):
        last = int(draw.integers(1, 60))
        a, b = (np.union1d(draw.integers(1, last + 1, draw.integers(1, 40)), last) for _ in range(2))
        starts_a, starts_b = np.concatenate(([0], a[:-1])), np.concatenate(([0], b[:-1]))
        want = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
        for work in (1, 2, 3, 7, 1000):
            in_a, in_b, closes = merge_ends(a, b, work)
            assert list(zip(in_a.tolist(), in_b.tolist())) == want
            assert closes.sum() == len(np.intersect1d(a, b))


def test_alignment_of_odd_documents(odd_documents, paths):
    docs = odd_documents.collect()
    short = [d for d in docs if len(d.text or "") < 3000]
    rows = odd_documents.where("text is null or length(text) < 3000")
    want = sorted((d.doc_id, *r) for d, r in zip(short, brute_force([d.text for d in short], paths)))
    for lot in (1, 50, 1 << 21):
        assert sorted(map(tuple, align_tokens(rows, *paths, lot_tokens=lot).collect())) == want
    assert align_tokens(odd_documents.limit(0), *paths).count() == 0


def test_long_documents_are_aligned_whole(odd_documents, paths):
    rows = {r.doc_id: r for r in align_tokens(odd_documents, *paths).collect()}
    assert len(rows) == odd_documents.count()
    assert rows[11].n_a > 5000 and rows[11].n_groups > 4000
    for r in rows.values():
        assert r.n_links == r.n_a + r.n_b - r.n_groups


def test_repeated_rows_count_as_documents_of_their_own(spark, paths):
    # Made up: one text twice, under the same id.
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (2, "other words")], "doc_id long, text string")
    want = sorted((k, *r) for k, r in zip((1, 1, 2), brute_force(["some words", "some words", "other words"], paths)))
    assert sorted(map(tuple, align_tokens(docs, *paths).collect())) == want
