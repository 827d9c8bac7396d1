"""Parent-pointer hierarchies (each row names at most one parent): depth, head reached and
totals over everyone below a node, with broken and looping chains handled.

Everything is computed by pointer doubling: in round k every node holds a pointer to its
ancestor 2^k steps up, so a hierarchy of depth d is resolved in about log2(d) rounds of
one join each, never d.  No (node, ancestor) pair list is ever built, so a long chain
costs no more than a wide tree.  Each round's state is checkpointed to the session's
checkpoint folder, which keeps the lineage short and lets a lost executor's work be
recomputed from the last round instead of from the start.

Chains end at a node whose parent is NULL (a head), at a parent that names no node
(dangling), or by returning to a node already on the chain (a loop).  Node ids must be
unique.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

HEAD, DANGLING, LOOP = "head", "dangling", "loop"


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def parent_links(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(node, parent, kind): kind is 'head' (NULL parent), 'dangling' (unknown parent) or 'edge'."""
    known = nodes.select(F.col(id_col).alias("parent"), F.lit(True).alias("_known"))
    links = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    joined = links.join(known, "parent", "left")
    kind = (F.when(F.col("parent").isNull(), F.lit(HEAD))
             .when(F.col("_known").isNull(), F.lit(DANGLING))
             .otherwise(F.lit("edge")))
    return joined.select("node", "parent", kind.alias("kind"))


def _jump(open_rows: DataFrame, state: DataFrame) -> DataFrame:
    """One doubling step of the unresolved rows against the whole state."""
    t = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
                     F.col("done").alias("t_done"), F.col("kind").alias("t_kind"))
    j = open_rows.join(t, "ptr", "left")
    return j.select("node", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"),
                    F.col("t_done").alias("done"),
                    F.when(F.col("t_done"), F.col("t_kind")).otherwise(F.lit(LOOP)).alias("kind"))


def resolve_chains(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow every node's chain to its end.

    Returns (resolved, cycle_nodes).  ``resolved`` has one row per node: (node, root,
    dist, kind) where kind says how the chain ends ('head': root is the head and dist the
    number of steps to it; 'dangling'; 'loop': the chain runs into a loop, root and dist
    NULL).  ``cycle_nodes`` lists the nodes lying on a loop (node).
    """
    state = links.select(
        "node",
        F.when(F.col("kind") == "edge", F.col("parent")).otherwise(F.col("node")).alias("ptr"),
        F.when(F.col("kind") == "edge", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        (F.col("kind") != "edge").alias("done"),
        F.when(F.col("kind") == "edge", F.lit(LOOP)).otherwise(F.col("kind")).alias("kind"))
    state = _checkpoint(state)
    open_count = state.where(~F.col("done")).count()
    rounds = 0
    while open_count:
        done = state.where(F.col("done"))
        stepped = _jump(state.where(~F.col("done")), state)
        state = _checkpoint(done.unionByName(stepped))
        rounds += 1
        remaining = state.where(~F.col("done")).count()
        # An unresolved row can only resolve through one that resolved the round before,
        # so a round that resolves nothing means the rest run into loops.
        if remaining == open_count:
            break
        open_count = remaining

    loops = state.where(~F.col("done"))
    if open_count:
        # The unresolved rows point only to unresolved rows.  Once the pointer has moved
        # at least as many steps as there are such rows it sits on a loop, and every loop
        # node is reached, since stepping along a loop permutes its nodes.
        needed = max(1, math.ceil(math.log2(open_count + 1)))
        while rounds < needed:
            loops = _checkpoint(_jump(loops, loops))
            rounds += 1
        cycle_nodes = loops.select(F.col("ptr").alias("node")).distinct()
    else:
        cycle_nodes = loops.select("node")

    resolved = state.select(
        "node",
        F.when(F.col("kind") == HEAD, F.col("ptr")).alias("root"),
        F.when(F.col("kind") == HEAD, F.col("dist")).alias("dist"),
        F.when(F.col("done"), F.col("kind")).otherwise(F.lit(LOOP)).alias("kind"))
    return resolved, _checkpoint(cycle_nodes)


def chain_paths(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, path): the ancestors of every node whose chain ends at a head, nearest first.

    Paths double in length each round, so a chain of depth d takes about log2(d) joins.
    A head has an empty path; nodes on dangling or looping chains have no row.
    """
    links = _checkpoint(parent_links(nodes, id_col, parent_col))
    resolved, _ = resolve_chains(links)
    reachable = resolved.where(F.col("kind") == HEAD)
    state = _checkpoint(links.join(reachable.select("node"), "node").select(
        "node", F.col("parent").alias("ptr"),
        F.array_compact(F.array("parent")).alias("path")))
    depth = reachable.agg(F.max("dist")).first()[0] or 0
    covered = 1
    while covered <= depth:
        t = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("path").alias("t_path"))
        stepped = state.where(F.col("ptr").isNotNull()).join(t, "ptr").select(
            "node", F.col("t_ptr").alias("ptr"), F.concat("path", "t_path").alias("path"))
        state = _checkpoint(state.where(F.col("ptr").isNull()).unionByName(stepped))
        covered *= 2
    return state.select(F.col("node").alias(id_col), "path")


def _loop_ids(links: DataFrame, cycle_nodes: DataFrame) -> DataFrame:
    """(node, loop_id): each loop node with the smallest node id of its loop (min-doubling)."""
    on_loop = links.join(cycle_nodes, "node").select("node", F.col("parent").alias("ptr"))
    state = _checkpoint(on_loop.select("node", "ptr", F.col("node").alias("low")))
    n = state.count()
    covered = 1  # loop nodes seen per row so far, starting at the row's own node
    while covered < n:
        t = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("low").alias("t_low"))
        state = _checkpoint(state.join(t, "ptr").select(
            "node", F.col("t_ptr").alias("ptr"), F.least("low", "t_low").alias("low")))
        covered *= 2
    return state.select("node", F.col("low").alias("loop_id"))


def descendant_totals(nodes: DataFrame, id_col: str, parent_col: str,
                      weights: dict[str, object]) -> DataFrame:
    """For every node x: the sum of each weight over all *other* nodes whose chain contains x.

    ``weights`` maps an output name to a numeric column of ``nodes`` (use ``F.lit(1)`` to
    count).  Nodes of one loop all lie on each other's chains, so each loop node gets its
    whole loop plus everything that runs into the loop.  Output: (id_col, *weights).
    """
    names = list(weights)
    links = parent_links(nodes, id_col, parent_col)
    _, cycle_nodes = resolve_chains(links)
    w = nodes.select(F.col(id_col).alias("node"),
                     *[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in weights.items()])
    w = w.select("node", *[F.col(n).cast("double" if _is_fractional(w, n) else "long").alias(n) for n in names])

    # Cut every loop at each of its nodes: the rest is a forest whose roots are heads,
    # dangling nodes and loop nodes.
    forest = (links.join(cycle_nodes.select("node", F.lit(True).alias("_loop")), "node", "left")
              .select("node", F.when((F.col("kind") == "edge") & F.col("_loop").isNull(), F.col("parent")).alias("anc")))
    base = forest.join(w, "node")
    # S_0[x] = weights of x's children; S_{k+1}[x] = S_k[x] + sum of S_k[y] over the y whose
    # 2^k-th ancestor is x; anc_{k+1}(y) = anc_k(anc_k(y)).
    child_sums = base.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("node")).agg(
        *[F.sum(n).alias(n) for n in names])
    zero = {n: 0 for n in names}
    state = _checkpoint(forest.join(child_sums, "node", "left").fillna(zero))
    while state.where(F.col("anc").isNotNull()).limit(1).count():
        lifted = (state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("node"))
                  .agg(*[F.sum(n).alias(f"_up_{n}") for n in names]))
        up = state.select(F.col("node").alias("anc"), F.col("anc").alias("_next"))
        state = _checkpoint(
            state.join(lifted, "node", "left").join(up, "anc", "left")
            .select("node", F.col("_next").alias("anc"),
                    *[(F.col(n) + F.coalesce(F.col(f"_up_{n}"), F.lit(0))).alias(n) for n in names]))

    tree = state.select("node", *names)
    # Loop nodes: every node of the loop's basin except the node itself.
    loop_ids = _loop_ids(links, cycle_nodes)
    basin = (loop_ids.join(tree, "node").join(w.select("node", *[F.col(n).alias(f"_w_{n}") for n in names]), "node")
             .groupBy("loop_id").agg(*[F.sum(F.col(n) + F.col(f"_w_{n}")).alias(f"_b_{n}") for n in names]))
    loop_totals = (loop_ids.join(basin, "loop_id").join(w, "node")
                   .select("node", *[(F.col(f"_b_{n}") - F.col(n)).alias(f"_l_{n}") for n in names]))
    out = tree.join(loop_totals, "node", "left").select(
        F.col("node").alias(id_col), *[F.coalesce(F.col(f"_l_{n}"), F.col(n)).alias(n) for n in names])
    return out


def _is_fractional(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float", "decimal")


def chain_levels(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id_col, level, top_id, reachable): steps to the head and the head, or NULLs and false
    when the chain dangles or loops."""
    resolved, _ = resolve_chains(parent_links(nodes, id_col, parent_col))
    ok = F.col("kind") == HEAD
    return resolved.select(
        F.col("node").alias(id_col),
        F.when(ok, F.col("dist")).cast("int").alias("level"),
        F.when(ok, F.col("root")).alias("top_id"),
        ok.alias("reachable"))


def direct_counts(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id_col, direct): number of other nodes naming each node as parent (0 included)."""
    kids = (nodes.where(F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col)))
            .groupBy(F.col(parent_col).alias(id_col)).agg(F.count(F.lit(1)).alias("direct")))
    return (nodes.select(id_col).join(kids, id_col, "left")
            .select(id_col, F.coalesce("direct", F.lit(0)).cast("long").alias("direct")))
