"""Keyed upserts into Parquet files, merged on read.

Every upsert adds one folder, ``batch-<number>``, and leaves all earlier files alone.  A batch
counts once Spark has put its ``_SUCCESS`` marker there, which it does after all rows are in
place.  A write that stopped part way stays invisible and is replaced when the batch runs again;
a batch that is already whole is not written again.

Readers keep the newest version of each key.  ``compact`` writes that result as a new starting
point, so that reads do not slow down as batches add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vendora.operators.dedupe import latest_by

BATCH_COLUMN = "_stored_in_batch"


def committed_batches(spark: SparkSession, path: str, kind: str = "batch") -> list[int]:
    """Numbers of the whole batches at ``path``, in order."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}-*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(int(f.getPath().getParent().getName().rsplit("-", 1)[1]) for f in found or [])


def commit_batch(df: DataFrame, path: str, batch: int, kind: str = "batch") -> None:
    """Write ``df`` as batch number ``batch``, unless that batch is already whole."""
    spark = df.sparkSession
    if batch in committed_batches(spark, path, kind):
        return
    df.write.mode("overwrite").parquet(f"{path}/{kind}-{batch}")
    if batch not in committed_batches(spark, path, kind):
        raise RuntimeError("no _SUCCESS marker was written; enable mapreduce.fileoutputcommitter.marksuccessfuljobs")


def upsert_latest(spark: SparkSession, path: str, incoming: DataFrame, batch: int | None = None) -> None:
    """Add ``incoming`` to the store at ``path``.

    ``batch`` makes the upsert repeatable: a number that is already stored is skipped.  Without
    it the rows become the next batch.
    """
    if batch is None:
        batch = max(committed_batches(spark, path) + committed_batches(spark, path, "merged"), default=-1) + 1
    commit_batch(incoming.withColumn(BATCH_COLUMN, F.lit(batch).cast("long")), path, batch)


def stored_versions(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """All rows that ``read_store`` chooses from, with the number of their batch; None if there are none."""
    wanted = lambda kind: [n for n in committed_batches(spark, path, kind) if before is None or n < before]
    start = wanted("merged")[-1:]
    folders = [f"{path}/merged-{n}" for n in start]
    folders += [f"{path}/batch-{n}" for n in wanted("batch") if not start or n > start[0]]
    stored = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(stored).parquet(*folders) if folders else None


def read_store(spark: SparkSession, path: str, schema: T.StructType, key: str | list[str], version: str,
               before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """One row per key: its greatest ``version``, of equal ones the first stored.

    ``before`` leaves out that batch and later ones; ``keys`` restricts the result to the keys in it.
    An empty store gives no rows.
    """
    rows = stored_versions(spark, path, schema, before)
    if rows is None:
        return spark.createDataFrame([], schema)
    if keys is not None:
        rows = rows.join(keys.select(key), key, "left_semi")
    return latest_by(rows, key, version, prefer_first=BATCH_COLUMN).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: T.StructType, key: str, version: str) -> None:
    """Write the newest version of every key once more, for readers to start from.

    The folders it replaces are no longer read and may be deleted once no reader uses them.
    """
    batches = committed_batches(spark, path)
    if batches:
        rows = read_store(spark, path, schema, key, version, before=batches[-1] + 1)
        commit_batch(rows.withColumn(BATCH_COLUMN, F.lit(batches[-1]).cast("long")), path, batches[-1], "merged")
