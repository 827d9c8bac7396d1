"""Vector links against the cosines of all pairs."""

import numpy as np
import pytest

from vendora.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_links(rows, cosine):
    unit = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v, np.float32).astype(float)
            unit[i] = label, x / np.sqrt(x @ x)
    links = {i: {j for j in unit if i in unit and j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1])
                 and unit[i][1] @ unit[j][1] >= cosine} for i, _, _ in rows}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("block, centres", [(8192, 4096), (16, 8)])
def test_links_match_all_pairs(spark, block, centres):
    chance = np.random.default_rng(4)
    base = chance.normal(size=(60, 12))
    rows = [[i, (base[i % 60] + chance.normal(size=12) * chance.choice([0.02, 0.1, 0.3])).tolist(), int(i % 60) % 3] for i in range(400)]
    rows[7][1], rows[8][1], rows[9][2], rows[10][1], rows[11][1] = None, [0.0] * 12, None, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11
    rows[12][1] = [1.0, 2.0]
    rows[13][1] = []
    rows[14][1] = [float("inf")] + [1.0] * 11
    rows += [[400 + i, rows[100][1], rows[100][2]] for i in range(30)]  # copies
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block, centres=centres).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(rows, 0.98)


def test_cover_tree_levels():
    chance = np.random.default_rng(8)
    points = vector_links._unit(chance.normal(size=(200, 5)))
    tree = vector_links.CoverTree(points, 0.1)
    assert sorted(tree.nodes[-1]) == list(range(200))
    for level, (above, below) in enumerate(zip(tree.nodes, tree.nodes[1:]), 1):
        assert set(above) <= set(below) and tree.cover[level].max() <= 2 / 2 ** level + 1e-9
    a, b = (np.concatenate(x) for x in zip(*vector_links.linked_vectors(tree, tree, 0.9)))
    expected = np.nonzero(points @ points.T >= 0.9)
    assert set(zip(a, b)) == set(zip(*expected))


def test_table_and_odd_rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = vector_links.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(rows, 0.98)
    assert vector_links.near_duplicate_vectors(table.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, [1.0, 1.0], 1), (4, [1.0, 1.0], 1), (4, [1.0, 1.0], 1)], SCHEMA)
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vector_links.near_duplicate_vectors(odd).collect()) == [
        (0, 2, 4), (4, 2, 4), (4, 2, 4)]


def test_dense_group_counts_every_link(spark):
    """Two thousand different vectors that are all linked with each other: two million pairs in one task."""
    chance = np.random.default_rng(2)
    rows = [(i, (1 + chance.normal(size=6) * 0.01).tolist(), 1) for i in range(2000)]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(1999, 0)}
