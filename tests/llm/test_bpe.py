"""Encoding against an independent tokenizer library, appends, edits and exact round trips."""

import os
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from vendora.llm import bpe
from vendora.llm.queries import rank_file


@pytest.fixture(scope="module")
def ranks():
    return rank_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.Vocabulary.from_file(ranks).ranks, special_tokens={})


TEXTS = ["", "Hello world, it's 12345  tabs\t\t and\r\n\n lines  ", "éàü😀 漢字かな кириллица", "a" * 3000, " " * 500, "<|endoftext|>", "\x00\x01", "x y"]


def test_texts_as_the_library_encodes_them(ranks, plain):
    encoder = bpe.Encoder(bpe.Vocabulary.from_file(ranks))
    for text in TEXTS:
        assert list(array("I", encoder.encode(text))) == plain.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(text=st.text("ab'sé1.!  \n\t\x1c\x85\u2003", max_size=40))
def test_white_space(ranks, plain, text):
    encoder = bpe.Encoder(_vocabularies.setdefault("one", bpe.Vocabulary.from_file(ranks)))
    assert list(array("I", encoder.encode(text))) == plain.encode_ordinary(text)


def merged(vocabulary, data):
    """The encoding by the definition of BPE."""
    for _, parts in vocabulary.merges(data):
        pass
    return [vocabulary.ranks[p] for p in parts]


@settings(max_examples=100, deadline=None)
@given(data=st.data())
def test_appends_and_edits(ranks, data):
    vocabulary = _vocabularies.setdefault("one", bpe.Vocabulary.from_file(ranks))
    words = st.text("abehilnorst éü", max_size=90).map(str.encode)
    table = bpe.PrefixTable(vocabulary, data.draw(words))
    table.append(data.draw(words))
    assert table.ids() == merged(vocabulary, table.data)
    start = data.draw(st.integers(0, len(table.data)))
    end = data.draw(st.integers(start, len(table.data)))
    table.replace(start, end, data.draw(words))
    assert table.ids() == merged(vocabulary, table.data)
    assert table.last == bpe.PrefixTable(vocabulary, table.data).last


_vocabularies = {}


def test_table_round_trip(spark, sf001, ranks, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        assert bytes(row.decoded).decode() == texts[row.doc_id]
        assert list(array("I", bytes(row.ids))) == plain.encode_ordinary(texts[row.doc_id])


def test_odd_rows(spark, ranks, plain):
    rows = spark.createDataFrame([(None, 1, None), ("", 2, 5), ("same", 3, 5), ("same", 3, 5)], "text string, doc_id long, decoded_before int")
    found = bpe.encode_texts(rows, ranks)
    size = 4 * len(plain.encode_ordinary("same"))
    assert found.columns == ["ids", "doc_id", "decoded_before"]
    assert sorted(len(r.ids) for r in found.collect()) == [0, 0, size, size]
    assert bpe.decode_ids(bpe.encode_texts(rows.limit(0), ranks), ranks).count() == 0
