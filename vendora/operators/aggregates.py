"""Ranking helpers and running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_totals(df: DataFrame, measure: str, order: list[Column]) -> DataFrame:
    """Number the rows from 1 in ``order`` (``position``), with the sum of ``measure`` before each (``before``).

    The rows are dealt into ranges of the order, so no task sorts them all: each range counts from
    where the ranges before it end.  ``order`` must tell all rows apart.  The ranges are written
    once, since their borders come from a sample.
    """
    ranges = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("total"))  # one row a range
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__n"),
                         F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("__total"))
    inside = Window.partitionBy("__range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(starts, "__range").withColumns({
        "position": F.col("__n") + F.row_number().over(inside),
        "before": F.col("__total") + F.sum(measure).over(upto) - F.col(measure)}).drop("__range", "__n", "__total")


def top_one(df: DataFrame, measure: str, tie_key: str | list[str]) -> DataFrame:
    """The single row with the greatest ``measure``; ties go to the smallest ``tie_key``.

    ``orderBy(...).limit(1)`` plans as a TakeOrderedAndProject: each partition keeps its
    own best row and only those reach the final merge.
    """
    ties = [tie_key] if isinstance(tie_key, str) else list(tie_key)
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc() for t in ties]).limit(1)


def top_k_per_group(df: DataFrame, group: str | list[str], measure: str, tie_key: str,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``measure`` desc, then ``tie_key`` asc.

    Spark pushes a partial top-k (WindowGroupLimit) below the shuffle, so each group
    ships at most k rows per map partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last(), F.col(tie_key).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
