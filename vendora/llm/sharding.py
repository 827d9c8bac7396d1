"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendora.llm.storage import materialize


def balanced_shards(docs: DataFrame, shards: int, partitions: int | None = None) -> DataFrame:
    """Cut all rows of ``docs`` (``doc_id``, ``text``) into ``shards`` runs of nearly equal size.

    Rows are put in one global order, by a hash of the text and then by ``doc_id``, so equal
    texts stand together and compress well.  A row's size is its UTF-8 bytes plus 1.  Each
    partition's total gives the place where its first row starts; a running sum inside the
    partition gives the rest.  A row belongs to the shard in which its first byte falls, so a
    shard's size is off the target by less than one row at either end.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's
    place in its shard, from 0 without gaps).  A null text has no bytes (size 1, checksum 0);
    null ids and repeated rows each keep a row of their own; an empty table gives no rows.
    With fewer rows than shards, or rows larger than a shard, some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("place"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(rows.repartitionByRange(parts, "place", "text_crc32", "doc_id")
                          .withColumn("part", F.spark_partition_id()), "shard-order")

    # One row for each partition: few enough for a single task and a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes")).first()[0] or 1

    inside = Window.partitionBy("part").orderBy("place", "text_crc32", "doc_id", "size")
    to_here = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ordered.withColumn("end", F.sum("size").over(to_here)).withColumn("number", F.row_number().over(inside))
              .join(F.broadcast(starts), "part")
              .withColumn("start", F.col("bytes_before") + F.col("end") - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.col("number") - 1)
              .withColumn("shard", F.expr(f"int(start * {shards} div {total})")))
    placed = materialize(placed.select("doc_id", "size", "text_crc32", "shard", "row"), "shard-rows")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
