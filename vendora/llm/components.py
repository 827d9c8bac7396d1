"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns ``a`` and ``b``, comparable values) the smallest node it reaches.

    Returns ``node`` and ``component``.  Nodes without an edge, self-loops and edges with a
    null end are absent from the result.

    Each round links every node's larger neighbours to its smallest neighbour, then does the
    same for its smaller ones, which keeps all connections and at least halves long chains.
    The rounds end when the edges form stars around the smallest node of each component.
    Minima are aggregated before the shuffle and then joined, so that the neighbours of a node
    with very many edges can be split over tasks.
    """
    links = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "edges")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(smallest, "node").filter(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        pairs = large.join(smallest, "a")
        small = pairs.select("b", "least").filter("b != least").union(smallest).toDF("a", "b").distinct()
        links = materialize(small, "edges")
