"""Reading the input tables of a feed folder.

A feed folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.  Reads
bind columns by name and fail when the input is missing (Spark raises PATH_NOT_FOUND
while resolving the read), so a job never runs on stale or absent data by accident.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from vendora import schemas

log = logging.getLogger(__name__)

FEED_COLUMNS = {
    "products": schemas.PRODUCT_FEED_COLUMNS,
    "product_sales": schemas.SALES_FEED_COLUMNS,
    "regional_sales": schemas.REGIONAL_FEED_COLUMNS,
}


class MissingInputError(FileNotFoundError):
    """Raised when a required input table does not exist."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, selecting ``columns`` by name; raise MissingInputError if absent."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(path) from exc
        raise
    return df.select(*columns) if columns else df


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table, or log and return a typed empty frame when it is missing."""
    try:
        return read_table(spark, path, [f.name for f in schema.fields])
    except MissingInputError:
        log.warning("input %s is missing; using an empty table", path)
        return spark.createDataFrame([], schema)


class FeedFolder:
    """The tables of one feed folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), FEED_COLUMNS.get(name))

    def products(self) -> DataFrame:
        return self.table("products")

    def sales(self) -> DataFrame:
        return self.table("product_sales")

    def regional_sales(self) -> DataFrame:
        return self.table("regional_sales")

    def categories(self) -> DataFrame:
        return self.table("categories")

    def employees(self) -> DataFrame:
        return self.table("employees")

    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    def order_details(self) -> DataFrame:
        return self.table("order_details")
