"""Vector compression: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted by Lloyd's rounds in whole numbers, so that every result is exact.
A part whose entry did not move between two rounds keeps its distance; only entries that moved
can take it over, and only they are compared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.storage import materialize

#: Components become whole multiples of 1 / SCALE.
SCALE = 256
#: Components count as at most this many multiples, so that squared distances of up to 4,096 components fit 64 bits.
LARGEST = 2**24


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as its bytes."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * rows.itemsize * rows.shape[1]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)]).cast(pa.binary())


def whole_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``embedding`` by its whole components as 32-bit integers; rows without a usable vector go."""
    for batch in batches:
        vectors, sizes, values = batch.column("embedding"), [], []
        usable = np.zeros(len(vectors), bool)
        for i, vector in enumerate(vectors):
            numbers = vector.values
            if numbers is not None and not numbers.null_count:
                numbers = numbers.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(numbers).all():
                    usable[i] = True
                    values.append(np.clip(np.floor(numbers * SCALE), -LARGEST, LARGEST).astype("<i4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(usable)), pa.array(values, pa.binary())], ["row", "whole"])


def _distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``part`` to all ``entries``."""
    total = np.zeros((len(part), len(entries)), np.int64)
    for a, b in zip(part.T, entries.T):
        total += (a[:, None] - b) ** 2
    return total


def assign_all(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, of equally near ones the first, and its distance."""
    distances = _distances(part, entries)
    code = distances.argmin(1)
    return code, distances[np.arange(len(part)), code]


def assign_again(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, nearest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``assign_all`` gives, from the codes and distances before the ``moved`` entries moved.

    Entries that stayed are no nearer than before, so a row whose own entry stayed can only
    change to one that moved: a nearer one, or an equally near one that comes first.
    """
    code, nearest = code.copy(), nearest.copy()
    lost = moved[code]
    code[lost], nearest[lost] = assign_all(part[lost], entries)
    active = np.flatnonzero(moved)
    if len(active):
        stayed = np.flatnonzero(~lost)
        place, distance = assign_all(part[stayed], entries[active])
        other = active[place]
        better = (distance < nearest[stayed]) | (distance == nearest[stayed]) & (other < code[stayed])
        code[stayed[better]], nearest[stayed[better]] = other[better], distance[better]
    return code, nearest


def _parts(whole: pa.Array, parts: int, width: int) -> np.ndarray:
    """Rows, parts and components; short vectors end in zeros."""
    joined = b"".join(v.ljust(4 * parts * width, b"\0") for v in whole.to_pylist())
    return np.frombuffer(joined, "<i4").reshape(-1, parts, width).astype(np.int64)


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Give each vector its ``code``, and the ``nearest`` distance of every part."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch.column("whole"), parts, width)
            if moved is None:
                found = [assign_all(cut[:, p], books[p]) for p in range(parts)]
            else:
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                nearest = np.frombuffer(b"".join(batch.column("nearest").to_pylist()), "<i8").reshape(-1, parts)
                found = [assign_again(cut[:, p], books[p], moved[p], code[:, p], nearest[:, p]) for p in range(parts)]
            codes, distances = (np.stack(columns, 1) for columns in zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("whole"), _binary(codes.astype(np.uint8)),
                                              _binary(distances.astype("<i8")), pa.array(distances.sum(1))], names)

    names = ["row", "whole", "code", "nearest", "error"]
    return state.mapInArrow(run, f"row {state.schema['row'].dataType.simpleString()}, whole binary, code binary, nearest binary, error long")


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            cut = _parts(batch.column("whole"), parts, width).reshape(-1, width)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            entry = (code + np.arange(parts) * entries).ravel()
            np.add.at(sums, entry, cut)
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
                                          pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
                                         ["entry", "position", "total", "n"])

    moved = books.reshape(-1, width).copy()
    sums = state.select("whole", "code").mapInArrow(run, "entry long, position long, total long, n long")
    for entry, position, total, n in sums.groupBy("entry", "position").agg(F.sum("total"), F.sum("n")).collect():
        moved[entry, position] = total // n
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Replace ``embedding`` by ``code``, one byte a part, with the squared ``error`` of its whole components.

    Also returns the codebooks: whole numbers by part, entry and position.  They start as the
    vectors with the smallest ``key`` and are bounded by the parameters, whatever the data
    (``entries`` is at most 256).  The vectors' states are written after each round, so that the
    next one finds the stored distances and a lost executor costs one round at most.

    Rows whose vector is null or holds a null, NaN or infinite component are dropped.  Vectors that
    are shorter than others, or cannot be cut into equal parts, end in zeros as far as needed.
    Components beyond 65,536 count as that.  Null keys come last, and equal keys by their vectors.
    Repeated rows each keep their row; columns named ``code`` and ``error`` are replaced.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    kept = [c for c in vectors.columns if c.lower() not in ("embedding", "code", "error")]
    rows = vectors.select(F.struct(*kept).alias("row"), "embedding")
    state = materialize(rows.mapInArrow(whole_components, f"row {rows.schema['row'].dataType.simpleString()}, whole binary"), "vectors")
    first = state.orderBy(F.col("row")[key].asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    longest = state.agg(F.max(F.octet_length("whole"))).first()[0] or 0
    width = max(1, -(-longest // (4 * parts)))
    books = _parts(pa.array([bytes(r[0]) for r in first], pa.binary()), parts, width).transpose(1, 0, 2)
    moved = None
    for _ in range(rounds if first else 0):
        state = materialize(_assign(state, books, moved), "codes")
        before, books = books, _moved_entries(state, books)
        moved = (books != before).any(2)
    state = materialize(_assign(state, books, moved), "codes")
    return state.select("row.*", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
