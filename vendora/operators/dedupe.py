"""Latest-version selection: one row per key, the one with the greatest version column.

Planned as a hash shuffle on the key followed by a per-partition sort and a top-1
window.  The rows are dealt by key first: most keys have one row, so looking for the top one
before the shuffle would sort whole input splits, which is more than a task's memory holds,
and drop next to nothing.  No key group is collected anywhere: a key with many versions is
only sorted, never buffered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_by(df: DataFrame, key: str | list[str], version: str, *, prefer_first: str | None = None) -> DataFrame:
    """Keep, for every key, its row with the greatest ``version``.

    Rows that tie on (key, version) must be identical copies; one of them is kept.
    ``prefer_first`` names a column whose *smaller* value wins a tie (used by upserts,
    where the stored row beats an incoming row with the same version).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version).desc_nulls_last()]
    if prefer_first:
        order.append(F.col(prefer_first).asc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.repartition(*keys).withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
