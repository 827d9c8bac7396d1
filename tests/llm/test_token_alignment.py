import collections
import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers

from vendora.llm import queries, token_alignment
from vendora.llm.token_alignment import Aligner, byte_tokenizer, piece_tokenizer

#: Made-up texts with tokens that do not line up, unusual characters, white space and special tokens in writing.
TEXTS = [
    "The cat sat on the mat.", "the the the cat", "São Paulo, 1.299,90 reais", "a  b   c\n\n d\t e ", " leading", "日本語のテキスト", "😀😀 emoji 👩‍👩‍👧",
    "<|endoftext|> <s> </s> <unk>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "0123456789" * 7, "▁ is no space", "x\x00y", "ﬁ½", "    z",
    "\x1c \x1d", "don't stop; it's fine", "", None, " ", "\n", "The cat sat on the mat.", "==========" * 30,
]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_files()


def slow_alignment(texts):
    """Tokens by the two libraries on whole texts, groups by comparing byte offsets one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = byte_tokenizer(queries.tokenizer_files()[0]).content
    b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b_side.vocab_size())]
    aligned = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if text and not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == b" " + text.encode():
            a = b = []
        groups, left, right, i, j, at_a, at_b = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                left, at_a, i = left + [a[i]], at_a + len(a_bytes[a[i]]), i + 1
            else:
                right, at_b, j = right + [b[j]], at_b + len(b_bytes[b[j]]), j + 1
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        aligned.append((a, b, groups))
    linked = [[(x, y) for left, right in groups for x in left for y in right] for _, _, groups in aligned]
    counts = collections.Counter(pair for links in linked for pair in set(links))
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for (a, b, groups), links in zip(aligned, linked):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


@pytest.mark.parametrize("frequent", [1, 50, 200_000])
def test_equals_slow_alignment(spark, tmp_dir, files, monkeypatch, frequent):
    random.seed(8)
    words = [w for t in TEXTS if t for w in t.split(" ")]
    texts = TEXTS + [" ".join(random.choices(words, k=random.randrange(1, 60))) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    monkeypatch.setattr(token_alignment.score_links, "__defaults__", (frequent,))
    found = queries.tokenizer_alignment(spark, tmp_dir).orderBy("doc_id").collect()
    expected = list(slow_alignment(texts))
    assert sum(e[0] > 0 for e in expected) > 60
    assert [tuple(r) for r in found] == [(i, *e) for i, e in enumerate(expected)]


def test_remembered_words_do_not_change_the_result(files):
    sides = byte_tokenizer(files[0]), piece_tokenizer(files[1])
    forgetful, whole = Aligner(*sides, remembered=0), Aligner(*sides)
    assert whole.separable
    whole.separable = False
    for text in [*TEXTS, *TEXTS]:
        assert [c.to_pylist() for c in forgetful.align([text])] == [c.to_pylist() for c in whole.align([text])]


def test_repeated_rows_and_clashing_columns(spark, files):
    rows = [("the cat", 1, "x"), ("the cat", 1, "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "text string, pairs int, groups string")
    found = token_alignment.align_texts(docs, *files).select("row.*", "n_a").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "x", 2), (1, "x", 2), (None, None, 0)]


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    assert queries.tokenizer_alignment(spark, tmp_dir).collect() == []
