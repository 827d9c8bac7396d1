"""Exact near-duplicate vectors: cover trees compared two at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.components import connected_components
from vendora.llm.simhash import spanning_links
from vendora.llm.storage import materialize


class CoverTree:
    """Nested levels of a set of unit vectors, where each level's radius is half that of the level above.

    Every vector is within a level's radius of one of its nodes, and a node stays a node on all
    levels below; on the last level each vector is a node.  Of each level, ``nodes`` holds the
    nodes' rows, ``cover`` the distance to the farthest vector below each, and ``children`` the
    places of each node's children on the next level.  Trees with the same ``smallest`` radius
    have equally many levels.
    """

    def __init__(self, points: np.ndarray, smallest: float):
        self.points, self.nodes, self.cover, self.children = points, [], [], []
        everything = np.arange(len(points))
        place, nodes, radius = np.zeros(len(points), np.int64), everything[:1], 2.0
        while True:
            cover = np.zeros(len(nodes))
            np.maximum.at(cover, place, np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[nodes[place]]), 0)))
            self.nodes.append(nodes)
            self.cover.append(cover)
            if radius == 0:
                break
            radius = radius / 2 if radius > smallest else 0
            below, next_place = self._halve(nodes, place, radius) if radius else (everything, everything)
            parents = place[below]
            self.children.append(np.split(np.argsort(parents, kind="stable"), np.cumsum(np.bincount(parents, minlength=len(nodes)))[:-1]))
            nodes, place = below, next_place

    def _halve(self, above: np.ndarray, place: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Choose nodes below each node of a level until its vectors are within ``radius`` of one of them."""
        nodes, below = [], np.empty(len(place), np.int64)
        members = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place, minlength=len(above)))[:-1])
        for node, left in zip(above, members):
            while len(left):
                near = self.points[left] @ self.points[node] >= 1 - radius * radius / 2
                near[left == node] = True
                below[left[near]] = len(nodes)
                nodes.append(node)
                left = left[~near]
                node = left[0] if len(left) else node
        return np.array(nodes, np.int64), below


def linked_vectors(a: CoverTree, b: CoverTree, cosine: float, batch: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all pairs (from ``a``, from ``b``) with at least that cosine, in batches.

    Both trees are descended together.  Two nodes can have linked vectors below them only if
    they are no farther apart than the link distance and both covering radii together; other
    pairs of nodes are dropped with all that is below them.
    """
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + 1e-6
    last = len(a.nodes) - 1
    todo = [(0, 0, np.zeros(1, np.int64))] if len(a.points) and len(b.points) else []
    while todo:
        depth, node, partners = todo.pop()
        below = depth + 1
        own, other = a.children[depth][node], np.concatenate([b.children[depth][p] for p in partners])
        for start in range(0, len(own), batch):  # bounds memory
            x = own[start:start + batch]
            together = a.points[a.nodes[below][x]] @ b.points[b.nodes[below][other]].T
            if below == last:
                i, j = np.nonzero(together >= cosine)
                yield a.nodes[below][x[i]], b.nodes[below][other[j]]
                continue
            far = np.minimum(reach + a.cover[below][x][:, None] + b.cover[below][other][None, :], 2)
            near = together >= 1 - far * far / 2 - 1e-12
            todo += [(below, x[i], other[near[i]]) for i in np.flatnonzero(near.any(1))]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, block: int = 8192, centres: int = 4096) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) of equal labels by cosine.

    Two rows are linked if their labels are equal and not null and the cosine of their
    embeddings, in double precision, is at least ``cosine``.  Every such pair counts.  Vectors
    that are null, empty, zero, or hold null or non-finite numbers link with nothing, nor do
    vectors of different lengths.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id`` (the
    smallest ``vec_id`` reachable by links, itself included).  Repeated rows count as separate
    vectors, but vectors need an id to be found by links: a null id keeps its row, with its
    links counted, and names no component unless it stands alone.

    Equal vectors are reduced to one with a weight.  The rest is dealt to the nearest of some
    centres, and each centre's share is cut into blocks of about ``block`` vectors.  A pair of
    blocks is compared only if their covering radii allow a link, by the cover trees of both,
    in a task of its own: no task grows with a label or a group of copies.  The number of
    block pairs left depends on how well the data cluster, up to all pairs of blocks of a label.
    """
    spark = vectors.sparkSession
    number = F.col("embedding").cast("array<double>")
    length = F.aggregate(number, F.lit(0.0), lambda total, x: total + x * x)
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & length.isNotNull() & ~F.isnan(length) & (length > 0) & (length < float("inf"))
    rows = materialize(vectors.select("vec_id", "label", F.when(usable, number).alias("v")), "vectors")
    good = rows.filter("v is not null")
    distinct = materialize(good.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                           .withColumn("node", F.monotonically_increasing_id()), "vector-copies")

    total = max(distinct.count(), 1)
    share = min(1.0, centres / total, 1 / block)
    chosen = distinct.filter(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < share * (1 << 30)).select("label", "v").limit(2 * centres).collect()
    table: dict[tuple, list] = {}
    for row in chosen:
        table.setdefault((row["label"], len(row["v"])), []).append(row["v"])
    shared = spark.sparkContext.broadcast({k: _unit(np.array(v)) for k, v in table.items()})

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            size = frame["v"].map(len).to_numpy()
            cell, far, centre = np.zeros(len(frame), np.int64), np.full(len(frame), 2.0), [None] * len(frame)
            for (label, n), at in frame.groupby(["label", size]).indices.items():
                known = shared.value.get((label, n))
                if known is not None:
                    points = _unit(np.stack(frame["v"].to_numpy()[at]))
                    cell[at] = (points @ known.T).argmax(1)
                    far[at] = np.sqrt(((points - known[cell[at]]) ** 2).sum(1))
                    for i in at:
                        centre[i] = known[cell[i]]
            yield frame.assign(size=size, cell=cell, far=far, centre=centre)

    kind = dict(vectors.dtypes)["label"]
    placed = distinct.mapInPandas(deal, f"label {kind}, v array<double>, first long, copies long, node long, size int, cell int,"
                                        " far double, centre array<double>")
    placed = materialize(placed, "vector-cells")
    cells = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = placed.join(cells, ["label", "size", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("block", F.xxhash64("label", "size", "cell", "part"))
    blocks = dealt.groupBy("label", "size", "cell", "part", "block").agg(F.max("far").alias("far"), F.first("centre").alias("centre"))
    blocks = materialize(blocks, "vector-blocks")
    a, b = blocks.alias("a"), blocks.alias("b")
    between = F.sqrt(F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    reach = F.lit(float(np.sqrt(max(2 - 2 * cosine, 0)) + 1e-9)) + F.col("a.far") + F.col("b.far")
    pairs = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size"))
                    & (F.struct("a.cell", "a.part") <= F.struct("b.cell", "b.part")) & F.coalesce(between <= reach, F.lit(True)))
             .select(F.col("a.block").alias("left"), F.col("b.block").alias("right")))
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        points, node, weight = _unit(np.stack(frame["v"])), frame["node"].to_numpy(), frame["copies"].to_numpy()
        here = np.flatnonzero(frame["block"] == frame["left"])
        there = np.flatnonzero(frame["block"] == frame["right"])
        smallest = np.sqrt(max(2 - 2 * cosine, 0)) / 2
        tree = CoverTree(points[here], smallest)
        other = tree if frame["left"].iat[0] == frame["right"].iat[0] else CoverTree(points[there], smallest)
        links, a, b = np.zeros(len(frame), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, j in linked_vectors(tree, other, cosine):
            i, j = here[i], there[j]
            if other is tree:
                keep = i < j
                i, j = i[keep], j[keep]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            a.append(i)
            b.append(j)
            if sum(map(len, a)) > 4 * len(frame) + (1 << 20):  # bounds memory: the links counted so far connect no more than these
                i, j = spanning_links(np.arange(len(frame)), np.concatenate(a), np.concatenate(b))
                a, b = [i], [j]
        member, root = spanning_links(np.arange(len(frame)), np.concatenate(a), np.concatenate(b))
        leads = np.arange(len(frame))
        leads[member] = root
        some = links > 0
        return pd.DataFrame({"node": node[some], "links": links[some], "root": node[leads[some]]})

    linked = materialize(sides.join(dealt.select("block", "v", "node", "copies"), "block").groupBy("left", "right")
                         .applyInPandas(compare, "node long, links long, root long"), "vector-links")
    components = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "root")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "node", "left").join(components, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least, "root").select("label", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.sqrt((points * points).sum(1, keepdims=True))
