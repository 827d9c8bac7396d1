"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both encodings of a text are cut wherever a token of each ends.  Most groups between two cuts hold
one token of either side with the same bytes.  A table made once from the two vocabularies knows
these pairs, so they are counted in a vector as long as the vocabulary; only the pairs of other
groups are shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendora.llm.storage import materialize

#: Texts are aligned together up to this many bytes, which bounds the memory of the arrays.
SLICE_BYTES = 400_000
#: Pairs with more than one in so many of all pairs are looked up where the texts are: no more pairs than this can be so frequent.
FREQUENT_PAIRS = 200_000

#: A space between two characters that are not white space.
_BREAK = re.compile(r"(?<=\S) (?=\S)")


class Tokenizer:
    """The ids that a tokenizer gives to texts, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], content: list[bytes]):
        self.encode, self.content = encode, content
        self.lengths = np.array([len(c) for c in content], np.int64)


def byte_tokenizer(file: bytes) -> Tokenizer:
    """A byte-level tokenizer from the content of its JSON file.  A space is put before each text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    found = tokenizers.Tokenizer.from_str(file.decode())
    found.encode_special_tokens = True
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = [bytes(byte[c] for c in found.id_to_token(i)) for i in range(found.get_vocab_size())]
    return Tokenizer(lambda texts: [e.ids for e in found.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], content)


def piece_tokenizer(file: bytes) -> Tokenizer:
    """A tokenizer of pieces with byte fallback from the content of its model file.  It puts a space before each text itself."""
    found = sentencepiece.SentencePieceProcessor(model_proto=file)
    content = [bytes([int(piece[3:5], 16)]) if found.is_byte(i) else piece.replace("▁", " ").encode()
               for i in range(found.vocab_size()) for piece in [found.id_to_piece(i)]]
    return Tokenizer(lambda texts: found.encode(texts, num_threads=1), content)


def same_bytes(a: Tokenizer, b: Tokenizer) -> np.ndarray:
    """For each id of ``a`` the id of ``b`` with the same bytes, or -1: the last one, as single bytes come before pieces."""
    known = {content: i for i, content in enumerate(b.content)}
    return np.array([known.get(content, -1) for content in a.content], np.int64)


def _lists(owner: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.Array]:
    """Columns of lists, one list for each of ``n`` owners, from values in the order of their owners."""
    starts = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(starts, pa.array(c)) for c in columns]


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the numbers of each."""
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


class Aligner:
    """Aligns the encodings of texts by two tokenizers."""

    def __init__(self, a: Tokenizer, b: Tokenizer, remembered: int = 2_000_000):
        self.a, self.b, self.twin = a, b, same_bytes(a, b)
        #: Ids as written between two tokens and at the end of a side, first those of ``a``.
        self.written = [f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(len(side.content))]
        #: No token reaches from a word into the next one, so that words can be encoded one by one and remembered.
        self.separable = not any(re.search(r"\S ", content.decode(errors="replace")) for side in (a, b) for content in side.content)
        self.words: dict[str, tuple[bytes, bytes] | None] = {}
        self.remembered, self.characters = remembered, 0

    def _learn(self, words: list[str]) -> None:
        """Remember both encodings of each word and the space before it; None if one side does not give it back."""
        if self.characters > self.remembered:
            self.words, self.characters = {}, 0
        new = list(set(words).difference(self.words))
        self.characters += sum(map(len, new))
        join, bytes_a, bytes_b = b"".join, self.a.content.__getitem__, self.b.content.__getitem__
        for word, a, b in zip(new, self.a.encode(new), self.b.encode(new)):
            kept = join(map(bytes_a, a)) == b" " + word.encode() == join(map(bytes_b, b))
            self.words[word] = (array("i", a).tobytes(), array("i", b).tobytes()) if kept else None

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of each text; none of a text that one side does not give back."""
        cut = [(_BREAK.split(t) if self.separable else [t]) if t else [] for t in texts]
        self._learn([word for words in cut for word in words])
        for words in cut:
            found = [*map(self.words.__getitem__, words)]
            a, b = zip(*found) if found and None not in found else ((), ())
            yield np.frombuffer(b"".join(a), np.int32), np.frombuffer(b"".join(b), np.int32)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns after ``row`` that ``align_texts`` describes, as arrays."""
        n, size_a, size_b = len(texts), len(self.a.content), len(self.b.content)
        encoded = list(self.encode(texts))
        n_a, n_b = (np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[side] for pair in encoded)]) for side in (0, 1))
        text_of_a = np.repeat(np.arange(n), n_a)

        # A group ends where a token of each side ends at the same byte.
        end_a, end_b = self.a.lengths[a].cumsum(), self.b.lengths[b].cumsum()
        match = np.searchsorted(end_b, end_a)
        last_a = end_b[match] == end_a if len(b) else np.zeros(0, bool)
        close_a = np.flatnonzero(last_a)
        close_b = match[close_a]
        last_b = np.zeros(len(b), bool)
        last_b[close_b] = True
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        many_a, many_b = np.diff(close_a, prepend=-1), np.diff(close_b, prepend=-1)
        text_of_group = text_of_a[close_a]

        # Each group's tokens of the first side are written before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (close_b - many_b + 1)[group_a]] = a + last_a * size_a
        order[np.arange(len(b)) + (close_a + 1)[group_b]] = b + last_b * size_b + 2 * size_a
        stops = (n_a + n_b).cumsum()
        groups = ["".join(map(self.written.__getitem__, order[stop - length:stop].tolist()))[:-1] for stop, length in zip(stops, n_a + n_b)]

        plain = (many_a == 1) & (many_b == 1) & (self.twin[a[close_a]] == b[close_b])
        twins, links = [text_of_group[plain] * size_a + a[close_a[plain]]], [np.ones(plain.sum(), np.int64)]
        # Of the other groups, distinct ids of one side meet distinct ids of the other.
        mixed_a, mixed_b = ~plain[group_a], ~plain[group_b]
        left, left_n = _summed(group_a[mixed_a] * size_a + a[mixed_a], np.ones(mixed_a.sum(), np.int64))
        right, right_n = _summed(group_b[mixed_b] * size_b + b[mixed_b], np.ones(mixed_b.sum(), np.int64))
        group = left // size_a
        start, stop = np.searchsorted(right, group * size_b), np.searchsorted(right, (group + 1) * size_b)
        partners = stop - start
        i = np.repeat(np.arange(len(left)), partners)
        j = np.arange(len(i)) - np.repeat(partners.cumsum() - partners, partners) + start[i]
        pair_text, pair_a, pair_b, pair_n = text_of_group[group[i]], left[i] % size_a, right[j] % size_b, left_n[i] * right_n[j]
        twin = self.twin[pair_a] == pair_b
        twins.append(pair_text[twin] * size_a + pair_a[twin])
        links.append(pair_n[twin])
        twins, links = _summed(np.concatenate(twins), np.concatenate(links))
        pairs, pair_links = _summed((pair_text[~twin] * size_a + pair_a[~twin]) * size_b + pair_b[~twin], pair_n[~twin])

        total = lambda numbers: np.bincount(text_of_group, numbers, n).astype(np.int64)
        return [pa.array(n_a), pa.array(n_b), pa.array(total(np.ones(len(close_a)))), pa.array(total(many_a * many_b)), pa.array(groups, pa.string()),
                *_lists(twins // size_a, n, twins % size_a, links),
                *_lists(pairs // (size_a * size_b), n, pairs % (size_a * size_b), pair_links)]


_aligners: dict[int, Aligner] = {}


def _aligner(files: tuple[bytes, bytes]) -> Aligner:
    """One for each Python process."""
    if hash(files) not in _aligners:
        _aligners[hash(files)] = Aligner(byte_tokenizer(files[0]), piece_tokenizer(files[1]))
    return _aligners[hash(files)]


def vocabulary_sizes(byte_file: bytes, piece_file: bytes) -> tuple[int, int]:
    return len(byte_tokenizer(byte_file).content), len(piece_tokenizer(piece_file).content)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_py() or "")
        if size >= SLICE_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align_texts(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Encode each ``text`` with a byte-level tokenizer (A) and a tokenizer of pieces (B), and align the tokens.

    The files' contents (some megabytes) are broadcast.  ``row`` holds the other columns, and

    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups, and pairs of tokens in the same group;
    - ``groups`` lists the groups' ids, as in ``5,7|3;12|9,4``: A and B ids apart from ``|``, groups from ``;``;
    - ``twins`` are the A ids linked to the B id with the same bytes, with their numbers of links ``twin_links``;
    - ``pairs`` are the other linked pairs, as A id * size of the B vocabulary + B id, with ``pair_links``.

    Null and empty texts, and texts that one tokenizer does not give back byte for byte, have no
    tokens.  Repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_file, piece_file))
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "text"]).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in batches:
            for start, stop in _slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column("row"), *aligner.align(part.column("text").to_pylist())], names)

    schema = (f"row {rows.schema['row'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "twins array<long>, twin_links array<long>, pairs array<long>, pair_links array<long>")
    names = StructType.fromDDL(schema).names
    return rows.mapInArrow(run, schema)


def count_twins(aligned: DataFrame, size_a: int) -> DataFrame:
    """In how many texts each A id is linked to the B id with the same bytes: ``a`` and ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size_a, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size_a)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["a", "texts"])

    return aligned.select("twins").mapInArrow(run, "a long, texts long").groupBy("a").agg(F.sum("texts").alias("texts"))


def score_links(aligned: DataFrame, size_a: int, size_b: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Weigh each text's links by the number of texts that have the same two ids linked.

    ``aligned`` is the written result of ``align_texts``, with any columns added and a distinct
    ``row.key``.  Adds ``count_sum``, the sum of these numbers over the text's links, and
    ``n_best``, the links whose number is the highest that their A id has with any B id.

    Vectors over the A vocabulary and the frequent pairs, whose number is bounded, go to every
    executor.  The other pairs find their numbers in a shuffle, where none of them is frequent.
    """
    twins = count_twins(aligned, size_a)
    pairs = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")), "pairs")
    of_a = F.expr(f"pair div {size_b}").alias("a")
    best = materialize(twins.withColumn("twin", F.lit(True)).union(pairs.select(of_a, "texts", F.lit(False)))
                       .groupBy("a").agg(F.max("texts").alias("best"), F.max(F.when(F.col("twin"), F.col("texts"))).alias("texts")), "best")
    numbers = np.zeros((2, size_a), np.int64)
    for a, highest, texts in best.collect():
        numbers[:, a] = highest, texts or 0
    limit = (pairs.agg(F.sum("texts")).first()[0] or 0) // frequent
    common = pairs.filter(F.col("texts") > limit).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast((numbers, common["pair"].to_numpy(), common["texts"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (highest, twin_texts), known, known_texts = shared.value
        for batch in batches:
            n = len(batch)
            twins, twin_links, pairs, pair_links = (batch.column(c).flatten().to_numpy() for c in ("twins", "twin_links", "pairs", "pair_links"))
            owner, pair_owner = (np.repeat(np.arange(n), batch.column(c).value_lengths().to_numpy()) for c in ("twins", "pairs"))
            place = np.searchsorted(known, pairs)
            found = np.zeros(len(pairs), bool)
            inside = place < len(known)
            found[inside] = known[place[inside]] == pairs[inside]
            texts = known_texts[place[found]]
            ids = np.concatenate([twins, pairs[found] // size_b])
            texts, links = np.concatenate([twin_texts[twins], texts]), np.concatenate([twin_links, pair_links[found]])
            owner = np.concatenate([owner, pair_owner[found]])
            sums = np.zeros((2, n), np.int64)
            np.add.at(sums[0], owner, links * texts)
            np.add.at(sums[1], owner, links * (texts == highest[ids]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sums[0]), pa.array(sums[1]),
                                              *_lists(pair_owner[~found], n, pairs[~found], pair_links[~found])], names)

    names = ["key", "count_sum", "n_best", "pairs", "pair_links"]
    columns = aligned.select(F.col("row.key").alias("key"), "twins", "twin_links", "pairs", "pair_links")
    looked_up = materialize(columns.mapInArrow(run, "key long, count_sum long, n_best long, pairs array<long>, pair_links array<long>"), "links")
    rare = looked_up.select("key", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select("key", "link.*").toDF("key", "pair", "links")
    weighed = pairs.filter(F.col("texts") <= limit).select("pair", "texts", of_a).join(F.broadcast(best.select("a", "best")), "a")
    rest = rare.join(weighed, "pair").select("key", (F.col("links") * F.col("texts")).alias("count_sum"),
                                             F.when(F.col("texts") == F.col("best"), F.col("links")).otherwise(0).alias("n_best"))
    sums = looked_up.select("key", "count_sum", "n_best").union(rest).groupBy("key").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("twins", "twin_links", "pairs", "pair_links").join(sums, F.col("row.key") == F.col("key")).drop("key")
