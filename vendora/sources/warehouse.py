"""Warehouse tables: declared Parquet tables in the session catalog, switched to new rows whole.

A table is created once with its declared columns (``CREATE TABLE IF NOT EXISTS``).  Every load
writes its rows to a folder of its own below the table's location and then points the table at
that folder, so the declared names and types survive and a load that fails or is stopped leaves
the earlier rows readable.  Several tables can be published together.  Loads are idempotent:
running one twice leaves the same rows.

Folders of earlier loads stay, as readers may still be using them; delete those that no table
points at when no job reads them.  The root should be shared storage that all executors see (the
cluster's warehouse or checkpoint folder), never a machine-local folder.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from vendora.schemas import column_names, ddl_columns


class Warehouse:
    """The tables of one warehouse database, stored under ``root``.

    Each root has a database of its own, named after it unless ``database`` is given.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"vendora_{zlib.crc32(self.root.encode()):08x}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, name: str, ddl: list[tuple[str, str]], partition_by: list[str] | None = None) -> None:
        """Create the table with its declared columns unless it exists (idempotent)."""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl_columns(ddl)}) "
            f"USING parquet{parts} LOCATION '{self.location(name)}'")

    def create_as(self, name: str, query: DataFrame) -> None:
        """Create the table without rows, with the column names and types of ``query``, unless it exists."""
        self.create(name, [(f.name, f.dataType.simpleString()) for f in query.schema.fields])

    def stage(self, name: str, df: DataFrame, ddl: list[tuple[str, str]]) -> str:
        """Write ``df`` for a declared table without touching the table; returns the new folder.

        Columns are bound by name and cast to the declared types.
        """
        folder = f"{self.location(name)}/load-{uuid.uuid4().hex}"
        df.select(*[F.col(c).cast(t).alias(c) for c, t in ddl]).write.parquet(folder, compression="zstd")
        return folder

    def staged(self, folder: str, ddl: list[tuple[str, str]]) -> DataFrame:
        """The rows that ``stage`` wrote."""
        return self.spark.read.schema(ddl_columns(ddl)).parquet(folder)

    def publish(self, folders: dict[str, str], ddls: dict[str, list[tuple[str, str]]]) -> None:
        """Point each declared table at the folder staged for it.

        Only the catalog changes.  If one of the changes fails, those already made are taken back.
        """
        for name in folders:
            self.create(name, ddls[name])
        before = {name: self._folder(name) for name in folders}
        try:
            for name, folder in folders.items():
                self._point(name, folder)
        except Exception:
            for name, folder in before.items():
                self._point(name, folder)
            raise

    def _folder(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(name)}").where("col_name = 'Location'").collect()
        return rows[0].data_type

    def _point(self, name: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def refresh(self, name: str, df: DataFrame, ddl: list[tuple[str, str]]) -> None:
        """Replace all rows of a declared table with ``df``, keeping the declared schema."""
        self.publish({name: self.stage(name, df, ddl)}, {name: ddl})

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows and schema with those of ``df``; the new rows are written first."""
        ddl = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        folder = self.stage(name, df, ddl)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.create(name, ddl)
        self._point(name, folder)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def count(self, name: str) -> int:
        return self.table(name).count()

    def columns(self, ddl: list[tuple[str, str]]) -> list[str]:
        return column_names(ddl)
