"""Intermediate tables on the storage that all executors share, and row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path below the session's checkpoint folder; Spark creates it when it writes there."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/vendora-llm/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then start from files that outlive any executor, and a table used several
    times is computed once.
    """
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add a number that tells rows apart even where all their columns are equal.

    The number depends on the order in which a task reads its rows, so ``df`` should come
    straight from files, whose order is the same when a lost task runs again.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def ascii_lower(text):
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
