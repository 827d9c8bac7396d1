"""Jobs that write: feed staging, warehouse loads, reconciliation, exports, upserts and
the day-by-day incremental load.

Every job takes its output location as an argument.  Outputs are replaced, never
appended to, so a rerun or a restart after a failure ends with the same result.
Processing stamps one run time on all rows (``run_ts``), so recomputing a table for
reconciliation yields exactly the rows that were loaded.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from vendora import schemas
from vendora.operators.dedupe import latest_by
from vendora.operators.joins import heavy_keys
from vendora.operators.quality import multiset_difference, row_digest, row_hash
from vendora.operators.upsert import read_store, upsert_latest
from vendora.plans import checks, cleaning, regional, reports
from vendora.sources import csv_stage
from vendora.sources.feeds import FeedFolder, MissingInputError, read_table
from vendora.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """A loaded table does not hold exactly the rows of its source."""


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- extract and stage

def extract_feed(spark: SparkSession, feed_path: str, columns: list[str], stage_path: str,
                 name: str, timestamp_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read a feed by column name (failing if it is missing), stage it as CSV and read it back.

    Logs the feed's row and column counts (the row count is observed during the write).
    """
    feed = read_table(spark, feed_path, columns)
    csv_stage.stage_extract(feed, stage_path, name)
    return csv_stage.read_csv(spark, stage_path, columns, timestamp_columns=timestamp_columns)


def extract_products(spark: SparkSession, folder: str, stage_root: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return extract_feed(spark, feeds.path("products"), schemas.PRODUCT_FEED_COLUMNS,
                        f"{stage_root}/products_csv", "products")


def extract_product_sales(spark: SparkSession, folder: str, stage_root: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return extract_feed(spark, feeds.path("product_sales"), schemas.SALES_FEED_COLUMNS,
                        f"{stage_root}/product_sales_csv", "product_sales",
                        timestamp_columns=("extracted_at",))


# ---------------------------------------------------------------- warehouse load

#: Where sales are listed whose revenue is too large for the sales_report table.
OVERSIZED_SALES_DDL = [("sale_id", "STRING"), ("product_id", "STRING"), ("quantity", "INT"),
                       ("sale_price", "DECIMAL(10,2)"), ("revenue", "DECIMAL(20,2)")]


def fitting_report(report: DataFrame) -> DataFrame:
    """The sales report with its declared types; a revenue that does not fit is null, and the sale stays."""
    declared = dict(schemas.WAREHOUSE_TABLES["sales_report"])
    return report.withColumn("revenue", F.col("revenue").try_cast(declared["revenue"]))


#: Product columns written beside the cleaned sales of a load, from which its report is made.
REPORT_FACTS_DDL = [("product_name", "STRING"), ("category", "STRING"), ("_cost", "DECIMAL(10,2)")]


def compared_columns(table: str) -> list[str]:
    return [c for c, _ in schemas.WAREHOUSE_TABLES[table] if c != "processed_at"]


def _stage_observed(warehouse: Warehouse, name: str, source: DataFrame, more=()) -> tuple[str, Observation]:
    """Write the rows of a table's source query; returns their folder and the digest of the rows that went to the writer."""
    ddl = [*schemas.WAREHOUSE_TABLES[name], *more]
    seen = Observation()
    typed = source.select(*[F.col(c).cast(t).alias(c) for c, t in ddl])
    hashed = typed.withColumn("_row_hash", row_hash(compared_columns(name)))
    return warehouse.stage(name, hashed.observe(seen, *row_digest(F.col("_row_hash"))), ddl), seen


def load_processed_tables(warehouse: Warehouse, products: DataFrame, sales: DataFrame, run_ts, hot_keys=None,
                          supplier_label: str = cleaning.SUPPLIER_MISSING_LABEL) -> DataFrame:
    """Replace the rows of the three warehouse tables, all at once, and return their reconciliation.

    The rows are written beside the tables, cleaning the sales feed once: the sales are written with
    their product's name, category and cost, which the table does not declare, so the products and
    report tables are built from them without another lookup.  The rows read back are compared with
    those that the source queries gave, and only when all three tables are whole and equal do they
    change.  Whatever fails before that leaves the earlier rows of all three readable.

    ``hot_keys`` are the product codes with a large share of the sales; they are looked for unless given.

    A sale whose revenue is too large for the report table is listed in table ``oversized_sales``
    with its full revenue and logged; one such sale does not stop the load.
    """
    ddls = schemas.WAREHOUSE_TABLES
    hot_keys = heavy_keys(sales, "product_id") if hot_keys is None else hot_keys
    sources, folders, seen = {}, {}, {}

    def stage(name: str, source: DataFrame, more=()) -> None:
        sources[name] = source
        folders[name], seen[name] = _stage_observed(warehouse, name, source, more)

    stage("sales_processed", cleaning.sales_with_product(sales, products, run_ts, hot_keys), REPORT_FACTS_DDL)
    staged = warehouse.staged(folders["sales_processed"], [*ddls["sales_processed"], *REPORT_FACTS_DDL])
    stage("products_processed", cleaning.products_processed(products, staged, run_ts, supplier_label))
    stage("sales_report", fitting_report(cleaning.report_columns(staged, run_ts)))
    oversized = staged.where(F.col("revenue").isNotNull() & F.col("revenue").try_cast(dict(ddls["sales_report"])["revenue"]).isNull())
    folders["oversized_sales"] = warehouse.stage("oversized_sales", oversized, OVERSIZED_SALES_DDL)
    result = reconcile({name: warehouse.staged(folders[name], ddls[name]) for name in ddls}, {name: sources[name] for name in ddls},
                       digests={name: seen[name].get for name in ddls})
    warehouse.publish(folders, {**ddls, "oversized_sales": OVERSIZED_SALES_DDL})
    large = warehouse.count("oversized_sales")
    if large:
        log.warning("%d sales have a revenue too large for sales_report; see table oversized_sales", large)
    return result


def reconcile(loaded: dict[str, DataFrame], sources: dict[str, DataFrame], fail: bool = True,
              digests: dict[str, dict] | None = None) -> DataFrame:
    """Compare each loaded table with its source query as row multisets (processed_at left out).

    ``digests`` has the ``row_digest`` of the rows that a source query gave when its table was
    written.  A table that reads back with the same one is equal; for any other the source query
    runs again and the rows themselves are compared.
    """
    rows = []
    for name, source in sources.items():
        digest = (digests or {}).get(name)
        if digest and loaded[name].agg(*row_digest(row_hash(compared_columns(name)))).first().asDict() == digest:
            rows.append((name, digest["n"], digest["n"], 0, 0))
            continue
        typed = [(c, t) for c, t in schemas.WAREHOUSE_TABLES[name] if c != "processed_at"]
        difference = multiset_difference(source.select(*[F.col(c).cast(t).alias(c) for c, t in typed]),
                                         loaded[name], [c for c, _ in typed])
        rows.append((name, *difference))
    bad = [r for r in rows if r[3] or r[4]]
    if bad and fail:
        raise ReconciliationError(f"loaded tables differ from their sources (source, loaded, missing and extra rows): {bad}")
    spark = next(iter(sources.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint, missing_rows bigint, extra_rows bigint")


def first_load(spark: SparkSession, products_path: str, sales_path: str, warehouse_root: str, run_ts=None,
               on_missing_sales: str = "fail", supplier_label: str = cleaning.SUPPLIER_MISSING_LABEL) -> DataFrame:
    """Load a new warehouse from the two feeds; returns the loaded products.

    A missing sales feed fails the load.  With ``on_missing_sales="continue"`` it is logged and the
    products are loaded as if there were no sales; sales_processed and sales_report are then created
    without rows, with the columns and types of their queries.
    """
    if on_missing_sales not in ("fail", "continue"):
        raise ValueError("on_missing_sales must be 'fail' or 'continue'")
    run_ts = run_ts or now_utc()
    products = read_table(spark, products_path, schemas.PRODUCT_FEED_COLUMNS)
    warehouse = Warehouse(spark, warehouse_root)
    try:
        sales = read_table(spark, sales_path, schemas.SALES_FEED_COLUMNS)
    except MissingInputError:
        if on_missing_sales == "fail":
            raise
        log.warning("sales feed %s is missing; loading products without sales", sales_path)
        sold = cleaning.sales_processed(spark.createDataFrame([], schemas.SALES_FEED), products, run_ts)
        loaded = cleaning.products_processed(products, sold, run_ts, supplier_label)
        warehouse.refresh("products_processed", loaded, schemas.WAREHOUSE_TABLES["products_processed"])
        warehouse.create_as("sales_processed", sold)
        warehouse.create_as("sales_report", fitting_report(cleaning.sales_report(sold, loaded, run_ts)))
    else:
        load_processed_tables(warehouse, products, sales, run_ts, heavy_keys(sales, "product_id"), supplier_label)
    return warehouse.table("products_processed")


def table_counts(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) counted by reading each table back."""
    parts = [warehouse.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, folder: str, warehouse_root: str, run_ts=None) -> DataFrame:
    """Refresh the three warehouse tables, reconciled with their sources, and count their rows."""
    load_reconciliation(spark, folder, warehouse_root, run_ts)
    return table_counts(Warehouse(spark, warehouse_root), list(schemas.WAREHOUSE_TABLES))


def load_reconciliation(spark: SparkSession, folder: str, warehouse_root: str, run_ts=None) -> DataFrame:
    """Load the three tables and return the reconciliation of each with its source."""
    feeds = FeedFolder(spark, folder)
    sales = feeds.sales()
    return load_processed_tables(Warehouse(spark, warehouse_root), feeds.products(), sales, run_ts or now_utc(),
                                 heavy_keys(sales, "product_id"))


# ---------------------------------------------------------------- exports

def category_totals_exact(report: DataFrame) -> DataFrame:
    return (report.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_sales")))


def export_category_report(spark: SparkSession, report: DataFrame, export_path: str) -> DataFrame:
    """Write the category totals as one headed CSV file in ascending category order; read it back.

    The totals are one row per category, so gathering them into a single sorted
    partition is safe; the earlier export is replaced.
    """
    totals = category_totals_exact(report)
    csv_stage.write_csv(totals.repartition(1).sortWithinPartitions("category"), export_path)
    back = csv_stage.read_csv(spark, export_path, ["category", "total_sales"])
    return back.select("category", F.col("total_sales").cast("decimal(20,2)").alias("total_sales"))


def export_sales_partitioned(processed_sales: DataFrame, out_path: str) -> DataFrame:
    """Write the cleaned sales split into one folder per sale_month (NULL month in its own) and read back.

    The whole earlier export is replaced, months that are absent now included.  A month with
    many sales is written by several tasks.
    """
    cols = [c for c in processed_sales.columns if c != "processed_at"]
    (processed_sales.select(*cols)
        .hint("rebalance", "sale_month")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sale_month").parquet(out_path, compression="zstd"))
    schema = T.StructType([f for f in processed_sales.select(*cols).schema.fields])
    spark = processed_sales.sparkSession
    return spark.read.schema(schema).parquet(out_path).select(*cols)


def read_sales_month(spark: SparkSession, out_path: str, month: str) -> DataFrame:
    """One month of a partitioned sales export; the filter prunes to that month's folder."""
    return spark.read.parquet(out_path).where(F.col("sale_month") == month)


# ---------------------------------------------------------------- other tables

def low_performers_job(spark: SparkSession, products: DataFrame, processed_sales: DataFrame,
                       warehouse: Warehouse, measure: str = "sales") -> DataFrame:
    """Products with fewer than two sales: log an alert with their number and save them as a table."""
    low = reports.low_performers(cleaning.distinct_products(products), processed_sales, measure=measure)
    warehouse.refresh("low_performers", low, schemas.LOW_PERFORMERS_DDL)
    saved = warehouse.table("low_performers")
    n = saved.count()
    log.warning("ALERT: %d products have fewer than 2 %s", n, "sales" if measure == "sales" else "units")
    return saved


def regional_sales_etl(spark: SparkSession, regional_path: str, warehouse: Warehouse) -> DataFrame:
    """Read the regional feed (failing if missing), load the cleaned rows and report revenue per region."""
    feed = read_table(spark, regional_path, schemas.REGIONAL_FEED_COLUMNS)
    warehouse.refresh("regional_sales_clean", regional.clean_regional_sales(feed),
                      schemas.REGIONAL_SALES_CLEAN_DDL)
    return regional.revenue_by_region(warehouse.table("regional_sales_clean"))


QUARANTINE_DDL = [("sale_id", "STRING"), ("quantity", "STRING"), ("sale_price", "STRING"),
                  ("sale_date", "STRING"), ("bad_quantity", "BOOLEAN"), ("bad_price", "BOOLEAN"),
                  ("bad_date", "BOOLEAN")]


def quarantine_job(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the current sales with unreadable fields to their own table and return it."""
    warehouse.refresh("quarantined_sales", cleaning.quarantine_bad_sales(sales), QUARANTINE_DDL)
    return warehouse.table("quarantined_sales")


# ---------------------------------------------------------------- the whole daily job

def full_refresh(spark: SparkSession, folder: str, out_root: str, run_ts=None) -> DataFrame:
    """Extract, check, clean, load the three tables, reconcile, report and export, in one run.

    Every step replaces its output, so a rerun or a restart after a stop ends with the
    same tables, summary and export.  Processing reads the feeds themselves; the staged
    CSVs are the extract's record and are rewritten on every run, so no stale stage is used.
    """
    run_ts = run_ts or now_utc()
    extract_products(spark, folder, f"{out_root}/stage")
    extract_product_sales(spark, folder, f"{out_root}/stage")
    feeds = FeedFolder(spark, folder)
    products, sales = feeds.products(), feeds.sales()
    checks.report_repeated_products(products)
    wh = Warehouse(spark, f"{out_root}/warehouse")
    load_processed_tables(wh, products, sales, run_ts, heavy_keys(sales, "product_id"))
    totals = cleaning.sales_totals(wh.table("sales_processed")).checkpoint()
    wh.replace("report_summary", reports.summary_of_totals(totals, cleaning.clean_products(products).checkpoint()))
    export_category_report(spark, wh.table("sales_report"), f"{out_root}/export/category_report")
    return table_counts(wh, list(schemas.WAREHOUSE_TABLES))


# ---------------------------------------------------------------- upserts

SALES_KEY, SALES_VERSION = "sale_id", "extracted_at"


def merge_sales_corrections(spark: SparkSession, products: DataFrame, sales: DataFrame,
                            store_path: str, cutoff, run_ts=None) -> DataFrame:
    """Store the cleaned sales landed before ``cutoff``, then upsert every later-landed row.

    Returns the stored table after the merge: one row per sale_id, its newest version.
    """
    run_ts = run_ts or now_utc()
    costs = cleaning.product_costs(products).checkpoint()
    hot = heavy_keys(sales, "product_id")
    before = sales.where(F.col("extracted_at") < F.lit(cutoff).cast("timestamp"))
    after = sales.where(F.col("extracted_at") >= F.lit(cutoff).cast("timestamp"))
    first = cleaning.clean_sales(before, costs, run_ts, hot)
    upsert_latest(spark, store_path, first)
    upsert_latest(spark, store_path, cleaning.clean_sales(after, costs, run_ts, hot))
    return read_store(spark, store_path, first.schema, SALES_KEY, SALES_VERSION)


BATCH_LOG_SCHEMA = T.StructType([T.StructField("landing_date", T.DateType()),
                                 T.StructField("rows_landed", T.LongType()),
                                 T.StructField("committed_at", T.TimestampType())])


def committed_days(spark: SparkSession, log_path: str) -> DataFrame:
    """The batch log: the last record of each committed landing day."""
    if not _exists(spark, log_path):
        return spark.createDataFrame([], BATCH_LOG_SCHEMA)
    records = spark.read.schema(BATCH_LOG_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(log_path)
    return records.groupBy("landing_date").agg(F.max("rows_landed").alias("rows_landed"), F.max("committed_at").alias("committed_at"))


def _record_day(spark: SparkSession, log_path: str, day: dt.date, rows: int) -> None:
    """Commit one day to the batch log: write its record under a hidden name, then rename it.

    The rename is the commit, so a stop leaves either no record or a whole one.  The
    record is one short line written through the cluster file system from the driver.
    """
    line = json.dumps({"landing_date": day.isoformat(), "rows_landed": rows,
                       "committed_at": now_utc().strftime("%Y-%m-%dT%H:%M:%S.%f")})
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{log_path}/{day.isoformat()}-{rows}.json")
    temp = jvm.org.apache.hadoop.fs.Path(f"{log_path}/_{day.isoformat()}-{rows}.json.tmp")
    fs = final.getFileSystem(conf)
    out = fs.create(temp, True)
    out.write(bytearray((line + "\n").encode("utf-8")))
    out.close()
    if fs.exists(final):
        fs.delete(temp, False)
        return
    if not fs.rename(temp, final):
        raise OSError(f"could not commit batch record {final}")


def incremental_sales_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The merged sales table of an incremental load: the newest version of every sale over
    the committed days' batches (merge on read).  A day written but not yet committed is
    not visible."""
    days = committed_days(spark, f"{root}/batch_log").select("landing_date")
    try:
        versions = read_table(spark, f"{root}/versions")
    except FileNotFoundError:
        return spark.createDataFrame([], schema)
    visible = versions.join(F.broadcast(days), "landing_date", "left_semi")
    return latest_by(visible.select(*[f.name for f in schema.fields]), SALES_KEY, SALES_VERSION)


def incremental_daily_load(spark: SparkSession, products: DataFrame, sales: DataFrame, root: str,
                           run_ts=None, max_days: int | None = None) -> DataFrame:
    """Load the sales one landing day (UTC date of extracted_at) at a time, in date order,
    with a record of committed days.

    The days to load are those in the feed that have no record yet, or a record of fewer rows
    than the feed has by now, so nothing that lands after an earlier run is missed.  Each day's rows are cleaned and
    written as that day's folder of the versions store (``root/versions/landing_date=<day>``),
    replacing any earlier attempt of the same day; then the day's record is committed to
    ``root/batch_log``, in date order.  Readers see committed days only, and merge by sale_id
    on read (``incremental_sales_table``): per sale the newest extracted_at wins, so a day's
    corrections supersede earlier days' versions.

    The folders of all pending days are written in one pass over their rows, usually one day's;
    a day with many rows is written by several tasks.  A restarted run skips the committed days
    and rewrites the others' folders, so no day is lost or applied twice.  ``max_days`` stops
    after that many days (to resume later).  A row without a landing time belongs to no day
    and fails the load before anything is written.  Returns the batch log.
    """
    run_ts = run_ts or now_utc()
    log_path = f"{root}/batch_log"
    done = dict(committed_days(spark, log_path).select("landing_date", "rows_landed").collect())
    # One row per landing day: a few hundred per year, independent of the data volume.
    landed = dict(sales.groupBy(F.to_date("extracted_at")).count().collect())
    if None in landed:
        raise ValueError(f"{landed[None]} sales have no landing time (extracted_at)")
    pending = sorted(day for day, rows in landed.items() if rows > done.get(day, 0))[:max_days]
    if pending:
        day = F.to_date("extracted_at")
        # The range reaches the scan and skips files of other days; the list is exact.
        batch = sales.where((F.col("extracted_at") >= F.lit(pending[0]).cast("timestamp"))
                            & (F.col("extracted_at") < F.lit(pending[-1] + dt.timedelta(days=1)).cast("timestamp"))
                            & day.isin(pending))
        costs = cleaning.product_costs(products).checkpoint()
        # Every row is kept as a version: the newest per sale wins on read.
        (cleaning.clean_sales(batch, costs, run_ts, heavy_keys(batch, "product_id"), latest_only=False)
            .withColumn("landing_date", day).hint("rebalance", "landing_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("landing_date").parquet(f"{root}/versions"))
        for d in pending:
            _record_day(spark, log_path, d, landed[d])
    return committed_days(spark, log_path).select("landing_date", "rows_landed")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# ---------------------------------------------------------------- external database

def jdbc_sales_report_roundtrip(report: DataFrame, url: str, table: str, partitions: int = 4,
                                properties: dict | None = None) -> DataFrame:
    """Write the sales report to a database table (replacing its rows) and read it back in parallel.

    A numeric ``row_bucket`` column (a hash of sale_id into 0..9999) is written with the
    rows so that the read can split into ``partitions`` ranges over it; Spark's range
    reads put the bounds' edges and NULLs in exactly one partition.
    """
    props = dict(properties or {})
    cols = [c for c in report.columns if c != "processed_at"]
    out = report.select(*cols, F.pmod(F.xxhash64("sale_id"), F.lit(10000)).cast("int").alias("row_bucket"))
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", "5000")
        .jdbc(url, table, properties=props))
    back = report.sparkSession.read.jdbc(url, table, column="row_bucket", lowerBound=0, upperBound=10000,
                                         numPartitions=partitions, properties=props)
    schema = dict((f.name, f.dataType.simpleString()) for f in report.schema.fields)
    return back.select(*[F.col(c.upper() if c.upper() in back.columns else c).cast(schema[c]).alias(c)
                         for c in cols])


# ---------------------------------------------------------------- reference SQL

STAGED_PRODUCTS_SQL = """
SELECT NULLIF(product_id, '') AS product_id, NULLIF(product_name, '') AS product_name, NULLIF(category, '') AS category,
       NULLIF(cost_price, '') AS cost_price, NULLIF(supplier, '') AS supplier, NULLIF(status, '') AS status
FROM products
"""
STAGED_SALES_SQL = """
SELECT NULLIF(sale_id, '') AS sale_id, NULLIF(product_id, '') AS product_id, NULLIF(quantity, '') AS quantity,
       NULLIF(sale_price, '') AS sale_price, NULLIF(sale_date, '') AS sale_date, NULLIF(channel, '') AS channel,
       extracted_at
FROM product_sales
"""
LOADED_TABLE_COUNTS_SQL = """
SELECT 'products_processed' AS table_name, COUNT(DISTINCT product_id) AS row_count FROM products
UNION ALL SELECT 'sales_processed', COUNT(DISTINCT sale_id) FROM product_sales
UNION ALL SELECT 'sales_report', COUNT(DISTINCT sale_id) FROM product_sales
"""
LOAD_RECONCILIATION_SQL = """
WITH c AS (
  SELECT 'products_processed' AS table_name, COUNT(DISTINCT product_id) AS n FROM products
  UNION ALL SELECT 'sales_processed', COUNT(DISTINCT sale_id) FROM product_sales
  UNION ALL SELECT 'sales_report', COUNT(DISTINCT sale_id) FROM product_sales)
SELECT table_name, n AS source_rows, n AS loaded_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM c
"""
LANDED_ROWS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS landing_date, COUNT(*) AS rows_landed
FROM product_sales GROUP BY 1
"""
