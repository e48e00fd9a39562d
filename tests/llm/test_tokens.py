"""Token counts, archives and BPE trees against the tokenizer libraries."""

import base64
import random
import sys
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordertide.llm.bpe_tree import PATTERN, BpeTree, encode_texts
from ordertide.llm.token_archive import BLOCK_SCHEMA, Boundaries, document_ids, read_archive, write_archive
from ordertide.llm.token_counts import count_in_chunks, count_tokens
from ordertide.llm.text_pieces import PieceEncoder, read_definition


@pytest.fixture(scope="module")
def json_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library(json_path):
    return Tokenizer.from_file(json_path)


@pytest.fixture(scope="module")
def reference(ranks_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n, pieces, seed):
    draw = random.Random(seed)
    for _ in range(n):
        yield "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 120)))


MIXED = ["a", "the", "tion", " ", "  ", "\n", "'", "'s", "'re", "!", "...", "12", "é", "中文", "，", "😀", "　", "\xa0", "\x1c", "_", "S", "<|endoftext|>", "½"]


@pytest.mark.parametrize("plain", [False, True])
def test_pieces_encode_as_the_library_does(json_path, library, plain):
    encoder = PieceEncoder(read_definition(json_path), plain, memory=20_000)
    library = Tokenizer.from_file(json_path)
    library.encode_special_tokens = plain
    odd_spaces = ["a \tb c\t", "q \u3000r\n", "", "tail\n\nhead s", "k\r\nl m", "\u01c5 \u02b0x \u0370 \u20ac5 \u2019s"]
    for text in [*odd_spaces, *made_up_texts(1500, MIXED, 1)]:
        got = np.frombuffer(encoder.encode(text), encoder.type).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_memory_of_pieces_is_bounded(json_path):
    limit = 200_000
    encoder = PieceEncoder(read_definition(json_path), memory=limit)
    # Long texts without a space, as some languages write them.
    for i in range(300):
        encoder.encode("".join(chr(0x4E00 + (i * 37 + k * k) % 20_000) for k in range(2000)))
        encoder.encode("".join(chr(0x61 + (i * 7 + k * k) % 26) + "." * (k % 3) for k in range(500)))
        held = sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in encoder.memory.items())
        assert held <= limit


def test_chunked_counts_equal_whole_counts(json_path, library):
    encoder = PieceEncoder(read_definition(json_path))
    for text in made_up_texts(600, MIXED, 2):
        want = len(library.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((10, 3), (40, 8)):
            assert count_in_chunks(encoder, text, chunk, overlap)[0] == want, repr(text)


def test_counts_of_odd_documents(odd_documents, json_path, library):
    for chunk in (1 << 16, 500):
        rows = {r.doc_id: r for r in count_tokens(odd_documents, json_path, chunk=chunk, overlap=20).collect()}
        assert len(rows) == odd_documents.count()
        for doc in odd_documents.collect():
            text = doc.text or ""
            got = rows[doc.doc_id]
            assert (got.n_bytes, got.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_tree_encodes_as_the_library_does(ranks_path, reference):
    tree = BpeTree(open(ranks_path, "rb").read(), leaf=6, window=2)
    runs = ["aaaa", "tion", "the", "ing"]
    for pieces, seed in ((MIXED, 3), (runs, 4), ([" ", " ", "\n", "x"], 5), (["'", "s", "re", "!"], 6), (["1", "23"], 7), (["中", "文", "é"], 8)):
        for text in made_up_texts(500, pieces, seed):
            ids = tree.encode(text)
            assert ids == reference.encode_ordinary(text), repr(text)
            assert tree.decode(ids) == text.encode()


def test_encoding_of_odd_documents(odd_documents, ranks_path, reference):
    named = odd_documents.withColumnRenamed("source", "IDS")
    rows = encode_texts(named, ranks_path).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_texts(odd_documents.limit(0), ranks_path).count() == 0


def test_boundaries_round_trip():
    draw = np.random.default_rng(1)
    for n, most in ((1, 1), (1, 10**6), (7, 1), (1000, 3), (3000, 5000)):
        values = np.cumsum(draw.integers(0, most + 1, n))
        held = Boundaries.of(values)
        assert held.all(n).tolist() == values.tolist()
        for i in draw.integers(0, n, 50):
            assert held.select(int(i)) == values[i]


def test_archive_of_odd_documents(spark, odd_documents, json_path, library, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(odd_documents.union(odd_documents.limit(3)), json_path, path, block_ids=3000)
    docs = sorted([*odd_documents.collect(), *odd_documents.limit(3).collect()], key=lambda r: r.doc_id)
    want, start = [], 0
    for doc in docs:
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_archive(spark, path).collect())) == want
    block = spark.read.schema(BLOCK_SCHEMA).parquet(path).orderBy("shard", "block").first().asDict()
    for i in range(len(block["doc_ids"])):
        assert len(document_ids(block, i)) == want[i][2]


def test_archive_without_documents(spark, odd_documents, json_path, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(odd_documents.limit(0), json_path, path)
    assert read_archive(spark, path).count() == 0
