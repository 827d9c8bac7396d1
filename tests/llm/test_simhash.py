"""Fingerprints and groups against a plain computation of the same definition."""

import random

import numpy as np
import pytest
import xxhash

from vendora.llm import simhash

ROWS = "doc_id long, text string, source string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    bits = [sum(xxhash.xxh64_intdigest(s, 42) >> k & 1 for s in shingles) * 2 > len(shingles) for k in range(64)]
    return sum(1 << k for k, bit in enumerate(bits) if bit and shingles)


def plain_groups(prints, distance):
    """The smallest id reachable from each row; ``prints`` is a list of (id, fingerprint)."""
    group = {i: i for i, _ in prints}
    while True:
        before = dict(group)
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance:
                    group[i] = min(group[i], group[j])
        if group == before:
            return group


@pytest.mark.parametrize("text", ["", None, " \t ", "One", "one TWO", "a b c", "a a a a a a", "É é x y\x0bz w " * 40])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    chance = random.Random(3)
    values = [chance.getrandbits(64) for _ in range(150)]
    for _ in range(250):  # chains of near fingerprints and exact copies
        value = chance.choice(values)
        for _ in range(chance.choice([0, 1, 2, 3])):
            value ^= 1 << chance.randrange(64)
        values.append(value)
    rows = list(enumerate(values, 100))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in rows]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    expected = plain_groups(rows, 2)
    for block in (20000, 7):  # with small blocks, most cells are cut up
        found = simhash.near_duplicates(table, distance=2, pivots=16, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_pivot_filter_loses_no_pair():
    chance = np.random.default_rng(5)
    a = chance.integers(0, 1 << 64, 300, dtype=np.uint64)
    b = a ^ (np.uint64(1) << chance.integers(0, 64, 300, dtype=np.uint64))
    q, m = simhash.linked(a, b, simhash.references(8), 2)
    close = np.bitwise_count(a[:, None] ^ b[None, :]) <= 2
    assert set(zip(q.tolist(), m.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(close))))


def test_comparisons_grow_slower_than_all_pairs():
    """Fingerprints of made-up texts: four times as many need about eight times the comparisons, not sixteen."""
    chance = np.random.default_rng(11)
    work = []
    for size in (4000, 16000, 64000):
        values = chance.integers(0, 1 << 64, size, dtype=np.uint64)
        refs = simhash.references(simhash.reference_count(size))
        residents, guests = np.zeros(len(refs)), np.zeros(len(refs))
        for at in range(0, size, 1000):
            _, cells, home = simhash.visits(values[at:at + 1000], refs, 2)
            residents += np.bincount(cells[home], minlength=len(refs))
            guests += np.bincount(cells[~home], minlength=len(refs))
        work.append(size * len(refs) + (residents * (guests + residents)).sum())
    assert work[1] < 12 * work[0] and work[2] < 12 * work[1], work


def test_odd_rows(spark):
    text = "the same words stand here twice over and over"
    rows = spark.createDataFrame([(5, text, "a"), (5, text, "a"), (3, text, None), (None, text, "b"), (7, None, "b"), (8, "", "b")], ROWS)
    found = simhash.near_duplicates(simhash.fingerprints(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7)]
    assert simhash.near_duplicates(simhash.fingerprints(rows.limit(0))).count() == 0
