"""Near-duplicate texts by SimHash, compared through distances to reference fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.components import connected_components
from vendora.llm.storage import materialize


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, repeats included.

    Words are separated by ASCII white space and A to Z are lower-cased.  A text with fewer
    words is one shingle; a text without words, or null, has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    count = max(len(found) - words + 1, 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fingerprint long")


def references(count: int, seed: int = 7) -> np.ndarray:
    """Reference fingerprints: evenly spread bits that depend on nothing but ``count`` and ``seed``."""
    return np.random.default_rng(seed).integers(0, 1 << 64, count, dtype=np.uint64)


def visits(values: np.ndarray, pivots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints have to meet: indexes of values, indexes of references, and whether it is the value's home.

    A value's home is its nearest reference (the first of equals).  If x and y are at most
    ``distance`` apart, then x is at most ``2 * distance`` farther from y's home than from its
    own.  One meeting is enough, so only homes after x's own are visited.
    """
    table = np.bitwise_count(values[:, None] ^ pivots[None, :])
    home = table.argmin(1)
    near = table <= table[np.arange(len(values)), home][:, None] + 2 * distance
    rows, cells = np.nonzero(near)
    keep = cells >= home[rows]
    rows, cells = rows[keep], cells[keep]
    return rows, cells, cells == home[rows]


def linked(queries: np.ndarray, members: np.ndarray, pivots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs (query, member) at most ``distance`` bits apart.

    Distances to the references are a table of coordinates.  Pairs with a coordinate that
    differs by more than ``distance`` are discarded, and the pairs that are left are verified.
    """
    coordinates = lambda x: np.bitwise_count(x[:, None] ^ pivots[None, :]).astype(np.int8)
    of_query, of_member = coordinates(queries), coordinates(members)
    order = np.argsort(of_member[:, 0], kind="stable")
    found_q, found_m = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first in np.unique(of_query[:, 0]):
        low, high = np.searchsorted(of_member[order, 0], [first - distance, first + distance + 1])
        m, all_q = order[low:high], np.flatnonzero(of_query[:, 0] == first)
        step = max(1, (1 << 22) // max(len(m), 1))  # bounds memory
        for at in range(0, len(all_q) if len(m) else 0, step):
            q = all_q[at:at + step]
            near = np.ones((len(q), len(m)), bool)
            for k in range(1, min(4, len(pivots))):
                near &= np.abs(of_query[q, k][:, None] - of_member[m, k][None, :]) <= distance
            i, j = np.nonzero(near)
            i, j = q[i], m[j]
            for k in range(4, len(pivots)):
                keep = np.abs(of_query[i, k] - of_member[j, k]) <= distance
                i, j = i[keep], j[keep]
            close = np.bitwise_count(queries[i] ^ members[j]) <= distance
            found_q.append(i[close])
            found_m.append(j[close])
    return np.concatenate(found_q), np.concatenate(found_m)


def spanning_links(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each linked value with the least one it reaches here."""
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = np.flatnonzero(label != np.arange(len(values)))
    return values[own], values[label[own]]


def reference_count(values: int) -> int:
    """How many references keep the comparisons of ``values`` different fingerprints few.

    Each fingerprint is compared with every reference, and with the residents of some twenty
    cells.  Both take equal time if the references grow with the square root of the table, so
    the work grows with its power of one and a half.
    """
    return max(8, math.isqrt(20 * values))


def near_duplicates(prints: DataFrame, distance: int = 2, pivots: int | None = None, coordinates: int = 8, block: int = 20000) -> DataFrame:
    """Give each row of ``prints`` (``doc_id``, ``fingerprint``) its ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked; a row's component is the smallest
    ``doc_id`` reachable by links, its own included.  Every link between different
    fingerprints is found.

    Equal fingerprints are first reduced to one.  There are ``pivots`` references, by default
    as many as suit the number of different fingerprints (``reference_count``).  Each
    fingerprint goes to its nearest reference and, as a guest, to the references where a linked
    fingerprint can be at home (``visits``).  A cell of
    more than ``block`` residents is cut into blocks, its guests into parts, and each block
    meets each part in a task of its own, so no task grows with a hot group.  A task returns no more links than it has fingerprints.

    Null ids and repeated rows each keep their row; null ids never name a component unless
    all of its ids are null.  An empty table gives an empty result.
    """
    spark = prints.sparkSession
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    refs = references(pivots or reference_count(distinct.count()))
    at_once = max(1, (1 << 21) // len(refs))  # bounds memory

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy().view(np.uint64)
            for at in range(0, len(values), at_once):
                part = values[at:at + at_once]
                rows, cells, home = visits(part, refs, distance)
                yield pd.DataFrame({"fingerprint": part[rows].view(np.int64), "cell": cells, "home": home})

    dealt = materialize(distinct.select("fingerprint").mapInPandas(deal, "fingerprint long, cell int, home boolean"), "simhash-cells")
    # One row for each reference: a bounded table.
    sizes = dealt.groupBy("cell").agg(F.greatest(F.lit(1), F.ceil(F.sum(F.col("home").cast("int")) / block)).cast("int").alias("blocks"),
                                      F.ceil(F.count("*") / (4 * block)).cast("int").alias("parts"))
    placed = dealt.join(F.broadcast(sizes), "cell").withColumns({
        "own": F.when(F.col("home"), F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")),
        "part": F.pmod(F.xxhash64("fingerprint", F.lit(1)), "parts").cast("int")})
    residents = placed.filter("home").select("fingerprint", "cell", F.lit(True).alias("member"), F.col("own").alias("block"),
                                             F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    guests = placed.select("fingerprint", "cell", F.lit(False).alias("member"),
                           F.explode(F.sequence(F.coalesce("own", F.lit(0)), F.col("blocks") - 1)).alias("block"), "part")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        values, member = frame["fingerprint"].to_numpy(), frame["member"].to_numpy()
        here, there = np.flatnonzero(member), np.flatnonzero(~member)
        q, m = linked(values[there].view(np.uint64), values[here].view(np.uint64), refs[:coordinates], distance)
        a, b = spanning_links(values, there[q], here[m])
        return pd.DataFrame({"a": a, "b": b})

    links = residents.union(guests).groupBy("cell", "block", "part").applyInPandas(compare, "a long, b long")
    components = connected_components(links).toDF("fingerprint", "root")
    rooted = distinct.join(components, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
