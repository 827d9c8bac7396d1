"""Many-to-one lookup joins that stay balanced when a few keys hold most of the rows.

A plain shuffle join sends every row of a key to one task, so a product holding a third
of all sales would make one task do a third of the work.  ``heavy_keys`` finds the keys
above a share of the rows (there can be at most 1/share of them, so the list is bounded
by construction), and ``lookup_join`` joins those rows against a broadcast copy of just
their dimension rows while the rest go through the ordinary join.  The ordinary join is
left to the planner: it broadcasts the dimension only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins, with adaptive
execution splitting any remaining skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


#: Number of keys over which the rows of hot keys are spread: many for each task of a shuffle.
SPREAD_KEYS = 100_000


def tasks_for(rows: int, rows_per_task: int) -> int:
    """Number of partitions in which a table of ``rows`` rows has about ``rows_per_task`` in each."""
    return max(1, -(-rows // rows_per_task))


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys of ``df`` that occur in at least ``min_share`` of its rows (NULL excluded).

    Two cheap jobs over the key column only (column pruning reaches the scan, and the
    count per key is combined map-side).  At most ``1 / min_share`` keys qualify.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    keyed = df.select(key)
    total = keyed.count()
    if total == 0:
        return []
    threshold = max(1, int(total * min_share))
    rows = (keyed.where(F.col(key).isNotNull())
                 .groupBy(key).count()
                 .where(F.col("count") >= threshold)
                 .select(key).collect())
    return [r[0] for r in rows]


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, hot_keys: list | None = None,
                how: str = "left") -> DataFrame:
    """Join ``facts`` to ``dim`` (at most one row per key) on ``key``.

    Rows with a key in ``hot_keys`` are joined to a broadcast of the matching ``dim``
    rows, which has at most ``len(hot_keys)`` rows; the others use the ordinary join.
    For a text key both joins run over one scan of ``facts``: a hot row's key for the
    ordinary join is replaced by a text that matches no dimension key and is spread by a
    hash of the row, so hot rows are spread over all tasks instead of meeting in one.
    The result has the same rows as ``facts.join(dim, key, how)``.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports how='left' or 'inner'")
    if not hot_keys:
        return facts.join(dim, key, how)
    hot = list(hot_keys)
    if dict(facts.dtypes).get(key) != "string" or dict(dim.dtypes).get(key) != "string":
        return _split_join(facts, dim, key, hot, how)
    dim_cols = [c for c in dim.columns if c != key]
    in_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_dim = F.broadcast(dim.where(F.col(key).isin(hot))
                          .select(F.col(key).alias("__hot_key"), *[F.col(c).alias(f"__h_{c}") for c in dim_cols]))
    cold_dim = (dim.where(~F.col(key).isin(hot))
                .select(F.col(key).alias("__cold_key"), *[F.col(c).alias(f"__c_{c}") for c in dim_cols]))
    # A leading NUL byte keeps the spread keys apart from every real key.
    spread = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(SPREAD_KEYS)).cast("string"))
    staged = facts.withColumn("__join_key", F.when(in_hot, spread).otherwise(F.col(key)))
    # The broadcast join comes last, so its columns are not shuffled.
    joined = (staged.join(cold_dim, F.col("__join_key") == F.col("__cold_key"), "left")
              .join(hot_dim, F.col(key) == F.col("__hot_key"), "left"))
    if how == "inner":
        joined = joined.where(F.col("__hot_key").isNotNull() | F.col("__cold_key").isNotNull())
    return joined.select(*facts.columns, *[F.when(in_hot, F.col(f"__h_{c}")).otherwise(F.col(f"__c_{c}")).alias(c)
                                           for c in dim_cols])


def _split_join(facts: DataFrame, dim: DataFrame, key: str, hot: list, how: str) -> DataFrame:
    in_hot = F.col(key).isin(hot)
    hot_part = facts.where(in_hot).join(F.broadcast(dim.where(in_hot)), key, how)
    cold_part = facts.where(~F.coalesce(in_hot, F.lit(False))).join(dim.where(~in_hot), key, how)
    return hot_part.unionByName(cold_part)
