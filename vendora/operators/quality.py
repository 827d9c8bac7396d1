"""Data-quality checks: null profiles, key uniqueness, dangling references, column rules
and load reconciliation.

Each check returns a DataFrame of counts or offending keys; the caller decides whether
to fail.  Every check is one or two aggregates over the scanned columns only, so it is a
single pass over the data whatever its size, and keys holding many rows are combined
map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def null_profile(tables: dict[str, DataFrame], blank_pattern: str = r"^\s*$") -> DataFrame:
    """One row per (table_name, column_name): row_count, null_count and blank_count.

    blank_count counts non-null text that is empty or white space only (0 for non-text
    columns).  One aggregate per table, then an unpivot of its single result row.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(_count_if(c.isNull()).alias(f"n{i}"))
            is_text = field.dataType.typeName() == "string"
            aggs.append((_count_if(c.rlike(blank_pattern)) if is_text else F.lit(0).cast("bigint")).alias(f"b{i}"))
        totals = df.agg(*aggs)
        rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                         F.col(f"b{i}").alias("blank_count"))
                for i, f in enumerate(df.schema.fields)]
        parts.append(totals.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                                   F.explode(F.array(*rows)).alias("r"))
                     .select("table_name", "r.column_name", "row_count", "r.null_count", "r.blank_count"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Key values occurring in more than one row, or with a NULL part, with row_count and ``aggs``."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return grouped.where((F.col("row_count") > 1) | any_null)


def dangling_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``child_key`` equals no ``parent_key`` of ``parent``.

    A left anti join; the parent side is reduced to its distinct keys first.
    """
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("__pk"), "left_anti"))


def rule_counts(df: DataFrame, rules: list[tuple[tuple[str, ...], Column]],
                labels: tuple[str, ...]) -> DataFrame:
    """Count the rows violating each rule in one pass.

    ``rules`` pairs a label tuple (matching ``labels`` as column names) with a boolean
    violation condition; one output row per rule, zeros included.
    """
    totals = df.agg(*[_count_if(cond).alias(f"v{i}") for i, (_, cond) in enumerate(rules)])
    rows = [F.struct(*[F.lit(v).alias(labels[j]) for j, v in enumerate(lab)], F.col(f"v{i}").alias("violations"))
            for i, (lab, _) in enumerate(rules)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select(
        *[f"r.{name}" for name in labels], "r.violations")


def longer_than(c: str, n: int) -> Column:
    """Non-null text longer than ``n`` characters."""
    return F.col(c).isNotNull() & (F.char_length(c) > n)


class RowDifference(NamedTuple):
    """Rows on either side of a comparison, and those that the other side lacks."""
    source_rows: int
    loaded_rows: int
    missing_rows: int
    extra_rows: int


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row.  Hashes skip NULLs, so the places of the NULLs are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def row_digest(hashed: Column) -> list[Column]:
    """Aggregates of ``row_hash`` that tell row multisets apart: the number of rows and a sum for each half of the hash.

    The halves are signed 32-bit numbers, so their sums fit a BIGINT for two billion copies of one row.
    """
    low = F.shiftright(F.shiftleft(hashed, 32), 32)
    return [F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(hashed, 32)).alias("x"), F.sum(low).alias("y")]


def multiset_difference(source: DataFrame, loaded: DataFrame, columns: list[str], buckets: int = 4096) -> RowDifference:
    """Compare two row multisets over ``columns``, NULLs being equal and multiplicity counting.

    Each side is first reduced to a count and two hash sums for each of ``buckets`` hash buckets,
    so equal tables are read once and hardly shuffled.  Only the rows of buckets that differ are
    then grouped by all columns.  Both sides must give the same rows when read twice.
    """
    bucket = F.pmod(row_hash(columns), F.lit(buckets)).cast("int")

    def digest(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(bucket.alias("bucket")).agg(*row_digest(row_hash(columns))).withColumn("side", F.lit(side))

    sums = {"source": {}, "loaded": {}}
    for r in digest(source, "source").unionByName(digest(loaded, "loaded")).collect():  # at most two rows a bucket
        sums[r.side][r.bucket] = (r.n, r.x, r.y)
    rows = {side: sum(n for n, _, _ in found.values()) for side, found in sums.items()}
    differing = [b for b in sums["source"].keys() | sums["loaded"].keys() if sums["source"].get(b) != sums["loaded"].get(b)]
    missing = extra = 0
    if differing:
        sides = [df.where(bucket.isin(differing)).select(*columns, F.lit(sign).alias("__sign")) for df, sign in ((source, 1), (loaded, -1))]
        surplus = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("__sign").alias("n"))
        missing, extra = surplus.agg(*[F.coalesce(F.sum(F.greatest(F.col("n") * sign, F.lit(0))), F.lit(0)) for sign in (1, -1)]).first()
    return RowDifference(rows["source"], rows["loaded"], missing, extra)
