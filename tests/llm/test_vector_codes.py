import hashlib
import math

import numpy as np
import pytest

from vendora.llm import queries
from vendora.llm.vector_codes import assign_again, assign_all, codebook_digest, compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_lloyd(rows, parts=16, entries=64, rounds=2):
    """Every part against every entry in each round, with Python's whole numbers."""
    usable = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in usable]
    width = len(whole[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((distance(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [[sum(column) // len(members[k]) for column in zip(*members[k])] if k in members else e
                        for k, e in enumerate(books[p])]
    best = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    return {i: (bytes(k for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


@pytest.mark.parametrize("spread", [0.01, 0.2])
def test_equals_plain_lloyd(spark, spread):
    # A small spread gives many equal distances.
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, spread, 32).tolist(), i % 3) for i in rng.permutation(300).tolist()]
    rows += [(-1, None, 1), (-2, [0.1] * 31 + [None], 1), (-3, [float("nan")] * 32, 1), (-4, [float("-inf")] + [0.0] * 31, None)]
    codes, books = plain_lloyd(rows)
    found, found_books = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert found_books.tolist() == books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()} == codes
    assert codebook_digest(found_books) == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_moved_entries_give_the_same_as_all_entries():
    rng = np.random.default_rng(4)
    for _ in range(200):
        part, before = rng.integers(-3, 4, (50, 2)), rng.integers(-3, 4, (8, 2))
        moved = rng.random(8) < rng.random()
        after = np.where(moved[:, None], rng.integers(-3, 4, (8, 2)), before)
        again, full = assign_again(part, after, moved, *assign_all(part, before)), assign_all(part, after)
        assert np.array_equal(again[0], full[0]) and np.array_equal(again[1], full[1])


def test_odd_vectors_and_clashing_columns(spark):
    rows = [(1, [1.0] * 5, "a"), (1, [1.0] * 5, "a"), (None, [], "b"), (2, [1e38, -1e38], None)]
    found, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string"), parts=2, entries=3)
    assert books.shape == (2, 3, 3) and found.columns == ["vec_id", "code", "error"]
    assert sorted((str(r["vec_id"]), len(r["code"])) for r in found.collect()) == [("1", 2), ("1", 2), ("2", 2), ("None", 2)]


def test_empty_table(spark):
    found, books = compress_vectors(spark.createDataFrame([(1, None, 2)], VECTORS))
    assert found.collect() == [] and books.size == 0


def test_label_errors_add_up(spark, tmp_dir):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.1, 32).tolist(), [None, 0, 1, 1][i % 4]) for i in range(200)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_dir}/embeddings.parquet")
    codes, books = plain_lloyd(rows)
    totals = {}
    for i, _, label in rows:
        totals[label] = totals.get(label, 0) + codes[i][1]
    found = queries.vector_codes_by_label(spark, tmp_dir).collect()
    assert {tuple(r)[:4] for r in found} == {(i, codes[i][0].hex(), codes[i][1], totals[label]) for i, _, label in rows}
    assert len(found) == len(rows)
