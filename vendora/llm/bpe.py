"""Byte-level BPE encoding by prefix tables, and decoding.

For a given vocabulary the BPE encoding of every prefix of a byte string ends in one token,
and that token is the only one that fits the encoding of what stands before it.  A table of
these last tokens is all that encoding needs: it grows byte by byte at its end, and after an
edit only the entries from there on can change.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Where texts are split before merging, as the rank files' publisher defines it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_NEVER = 1 << 62  # the rank of a pair that is no token


class Vocabulary:
    """Tokens and ranks, with the test whether two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 300_000):
        self.ranks, self.remembered = ranks, remembered
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Finds all tokens in a text whose characters stand for bytes.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.longest = max(map(len, ranks), default=1)
        #: Pairs that fit and pairs that do not, as left token * 2**32 + right token; -1 is no left token.
        self.fitting: set[int] = set()
        self.unfitting: set[int] = set()
        self._histories: dict[int, list[tuple[int, bytes, bytes]] | None] = {}

    @classmethod
    def from_file(cls, data: bytes) -> Vocabulary:
        """Read the lines "base64 token, rank" of a rank file's content."""
        return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)})

    def merges(self, data: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """BPE by its definition: merge the leftmost pair of least rank until none is left.

        Yields the rank of each merge and the parts after it, first of all the single bytes.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        yield -1, parts
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            if (rank := min(pairs)) == _NEVER:
                break
            at = pairs.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            yield rank, parts

    def _history(self, token: int) -> list[tuple[int, bytes, bytes]] | None:
        """The rank of each merge that makes a token, with the first and last part after it; None if merging never makes it."""
        if token not in self._histories:
            steps = [(rank, parts[0], parts[-1]) for rank, parts in self.merges(self.tokens[token])]
            self._histories[token] = steps if steps[-1][1] == self.tokens[token] else None
        return self._histories[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes together is just these two tokens.

        With -1 for the left one: whether the right token's bytes are encoded as this one token.
        Each side merges as it does alone until a pair across the border is the next to merge.
        """
        for known in (self.fitting, self.unfitting):
            if len(known) >= self.remembered:
                known.clear()
        a, b = self._history(right if left < 0 else left), self._history(right)
        fits = a is not None and b is not None
        i = j = 0
        while fits and left >= 0:
            next_a = a[i + 1][0] if i + 1 < len(a) else _NEVER
            next_b = b[j + 1][0] if j + 1 < len(b) else _NEVER
            across = self.ranks.get(a[i][2] + b[j][1], _NEVER)
            if across < next_a and across <= next_b and across != _NEVER:
                fits = False
            elif next_a == next_b == _NEVER:
                break
            elif next_a <= next_b:
                i += 1
            else:
                j += 1
        (self.fitting if fits else self.unfitting).add((left << 32) + right)
        return fits


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; no entry before them changes."""
        self.data += data
        self._fill(len(self.data))

    def _fill(self, stop: int) -> None:
        last, fits = self.last, self.vocabulary.fits
        fitting, unfitting = self.vocabulary.fitting, self.vocabulary.unfitting
        done = len(last)
        begin = max(0, done + 1 - self.vocabulary.longest)
        for end, (length, token) in self.vocabulary.finder.iter(self.data[begin:stop].decode("latin-1")):
            end += begin
            if end == done:
                left = last[end - length] if length <= end else -1
                pair = (left << 32) + token
                if pair in fitting or pair not in unfitting and fits(left, token):
                    last.append(token)
                    done += 1
        if done < stop:
            raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of bytes ``start`` to ``end``.

        Entries before ``start`` stay.  Behind the new bytes, entries are computed until as many
        in a row as the longest token has bytes are what they were.  The rest then stays too,
        since an entry depends on no others.
        """
        old, same = self.last[end:], 0
        self.data, self.last = self.data[:start] + data + self.data[end:], self.last[:start]
        self._fill(start + len(data))
        for i, before in enumerate(old):
            if same >= self.vocabulary.longest:
                self.last.extend(old[i:])
                break
            self._fill(len(self.last) + 1)
            same = same + 1 if self.last[-1] == before else 0

    def ids(self) -> list[int]:
        """The encoding, read from the end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Recent(dict):
    """Results of ``make`` for recent keys.  When it is full, what was not used lately goes."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


#: A space between two characters that are not white space.  No piece reaches across it from the left.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\s | \s|\A | \Z")


class Encoder:
    """Encodes texts piece by piece; ids are little-endian unsigned 32-bit integers.

    A text is first cut at single spaces, where ``pattern`` always begins a new piece, so that
    a word met before needs neither the pattern nor a prefix table.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN, remembered: int = 120_000):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.pieces = Recent(self._piece, remembered)
        self.words = Recent(lambda word: self._pieces(" " + word), remembered)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return struct.pack("<I", whole)
        ids = PrefixTable(self.vocabulary, data).ids()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        first, *words = _BREAK.split(text) if _UNEVEN.search(text) else text.split(" ")
        return self._pieces(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[tuple[int, str], Encoder] = {}


def shared_encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One encoder for each Python process, so that its tasks share what it remembers."""
    key = (hash(rank_file), pattern)
    if key not in _encoders:
        _encoders[key] = Encoder(Vocabulary.from_file(rank_file), pattern)
    return _encoders[key]


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers, as token files hold them.

    ``rank_file`` is the content of a file of ranks (a megabyte or so), which is broadcast.
    Other columns stay.  A null or empty text has no ids; repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, pattern)
        for batch in batches:
            ids = pa.array((encoder.encode(t.as_py() or "") for t in batch.column(at)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], ids, *batch.columns[at + 1:]], names)

    names = ["ids" if c == "text" else c for c in docs.columns]
    schema = ", ".join(f"`{n}` {'binary' if c == 'text' else kind}" for n, (c, kind) in zip(names, docs.dtypes))
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows that ``encode_texts`` gives."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, SPLIT_PATTERN)
        for batch in batches:
            decoded = pa.array((encoder.decode(ids.as_py()) for ids in batch.column(at)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names)

    names = [*encoded.columns, "decoded"]
    return encoded.mapInArrow(decode, ", ".join(f"`{c}` {kind}" for c, kind in [*encoded.dtypes, ("decoded", "binary")]))
