"""Structured Streaming jobs over the sales feed.

The feed is read as a file stream (new files are picked up as they land) and every
micro-batch is handled in ``foreachBatch`` with the same batch code the daily job uses:

* ``ingest_latest_sales`` cleans each batch and upserts it by sale_id into a
  Parquet store (newest ``extracted_at`` wins, re-applying a batch changes nothing).
* ``stream_revenue_by_day_channel`` keeps revenue per (sale_date, channel) exact under
  corrections: each batch turns the versions it supersedes into negative deltas and the
  new versions into positive ones, and adds them to the running totals.
* ``stream_landing_counts`` is a plain streaming aggregate (state kept by Spark's state
  store) whose updated rows replace their keys in a small output table.

Progress lives in the query's checkpoint folder.  Spark replays at most the last
uncommitted batch after a stop; every output here is written so that a replay is
harmless: stored sales and running totals have one folder per batch id, which counts only
once it is whole, so a batch is neither lost nor added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vendora import schemas
from vendora.functions import parse_iso_date
from vendora.operators.upsert import commit_batch, committed_batches, read_store, upsert_latest
from vendora.plans import cleaning

SALES_KEY, SALES_VERSION = "sale_id", "extracted_at"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset folder, or over one Parquet file.

    A single file is watched through its folder with a file-name filter.  Files are taken
    oldest first, so batches follow landing order.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ------------------------------------------------------------------ latest-version store

def ingest_latest_sales(spark: SparkSession, sales_path: str, costs: DataFrame, store_path: str,
                        checkpoint: str, run_ts=None) -> DataFrame:
    """Stream the sales feed into a store holding the latest cleaned version of every sale.

    ``costs`` is ``cleaning.product_costs(products)``, a fixed table.  Returns the store.
    """
    stream = parquet_stream(spark, sales_path, schemas.SALES_FEED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_sales(batch, costs, run_ts)
        upsert_latest(batch.sparkSession, store_path, cleaned, batch_id)

    _run(stream, handle, checkpoint, "sales_ingest")
    return read_store(spark, store_path, cleaning_schema(costs, run_ts), SALES_KEY, SALES_VERSION)


def cleaning_schema(costs: DataFrame, run_ts=None) -> T.StructType:
    empty = costs.sparkSession.createDataFrame([], schemas.SALES_FEED)
    return cleaning.clean_sales(empty, costs, run_ts).schema


# ------------------------------------------------------------------ versioned running totals

class VersionedTotals:
    """Running totals kept as one folder per batch id; the newest whole one is current.

    Writing a new version never touches the folder being read, so a stop during a write
    leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def latest_version(self) -> int | None:
        return max(committed_batches(self.spark, self.root), default=None)

    def current(self) -> DataFrame:
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch-{v}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        commit_batch(df.select(*self.schema.fieldNames()).coalesce(8), self.root, batch_id)


TOTALS_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("channel", T.StringType()),
    T.StructField("revenue_sum", T.DecimalType(30, 2)), T.StructField("sale_count", T.LongType())])


def _version_deltas(spark: SparkSession, store_path: str, cleaned: DataFrame, batch_id: int) -> DataFrame:
    """What a cleaned batch changes against the versions that earlier batches stored.

    +revenue/+1 for each row newer than the stored version of its sale (or of a new sale)
    and −revenue/−1 for the stored version it replaces, per (sale_date, channel).
    """
    cols = cleaned.columns
    old = read_store(spark, store_path, cleaned.schema, SALES_KEY, SALES_VERSION, before=batch_id, keys=cleaned)
    old_v = old.select(SALES_KEY, F.col(SALES_VERSION).alias("_old_version"))
    winners = (cleaned.join(old_v, SALES_KEY, "left")
               .where(F.col("_old_version").isNull() | (F.col(SALES_VERSION) > F.col("_old_version")))
               .select(*cols))
    replaced = old.join(winners.select(SALES_KEY), SALES_KEY, "left_semi")
    plus = winners.select("sale_date", "channel", F.col("revenue").cast("decimal(30,2)").alias("d_rev"),
                          F.lit(1).cast("long").alias("d_n"))
    minus = replaced.select("sale_date", "channel", (-F.col("revenue")).cast("decimal(30,2)").alias("d_rev"),
                            F.lit(-1).cast("long").alias("d_n"))
    return plus.unionByName(minus)


def _apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    both = totals.select("sale_date", "channel", F.col("revenue_sum").alias("d_rev"),
                         F.col("sale_count").alias("d_n")).unionByName(deltas)
    # eqNullSafe grouping: a NULL date or channel is its own key.
    return (both.groupBy("sale_date", "channel")
            .agg(F.sum("d_rev").cast("decimal(30,2)").alias("revenue_sum"), F.sum("d_n").alias("sale_count"))
            .where(F.col("sale_count") != 0))


def stream_revenue_by_day_channel(spark: SparkSession, sales_path: str, costs: DataFrame, root: str,
                                  run_ts=None, accept=None) -> DataFrame:
    """Stream the sales feed and keep exact revenue and sale counts per (sale_date, channel).

    Each sale counts once in its newest version; a correction replaces the contribution
    of the version it supersedes.  ``accept`` is an optional row filter on the raw feed
    (rows failing it are dropped before anything else).  Returns the current totals
    (sale_date, channel, revenue_sum, sale_count) with NULL keys kept.
    """
    stream = parquet_stream(spark, sales_path, schemas.SALES_FEED)
    if accept is not None:
        stream = stream.where(accept)
    store_path, totals = f"{root}/latest", VersionedTotals(spark, f"{root}/totals", TOTALS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Cut the lineage to the batch's files: the deltas and the upsert both reuse it.
        cleaned = cleaning.clean_sales(batch, costs, run_ts).checkpoint()
        done = totals.latest_version()
        if done is None or done < batch_id:
            deltas = _version_deltas(session, store_path, cleaned, batch_id)
            totals.commit(_apply_deltas(totals.current(), deltas), batch_id)
        upsert_latest(session, store_path, cleaned, batch_id)

    _run(stream, handle, f"{root}/checkpoint", "revenue_by_day_channel")
    return totals.current()


def accepted_within(days: int):
    """Row filter: sale_date is a valid date and the row landed before midnight UTC at the
    start of sale_date + ``days``."""
    d = parse_iso_date("sale_date")
    return d.isNotNull() & (F.col("extracted_at") < F.to_timestamp(F.date_add(d, days)))


# ------------------------------------------------------------------ landing-day counts

LANDING_SCHEMA = T.StructType([
    T.StructField("landing_date", T.DateType()), T.StructField("landed_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("undated_rows", T.LongType())])


def stream_landing_counts(spark: SparkSession, sales_path: str, root: str) -> DataFrame:
    """Per landing day (UTC date of extracted_at): rows landed, rows late (valid sale_date
    more than one day before landing) and rows undated (missing or invalid sale_date).

    A streaming aggregate in update mode: Spark's state store holds the running counts,
    and each batch's updated rows replace their days in the output table.
    """
    stream = parquet_stream(spark, sales_path, schemas.SALES_FEED)
    landing = F.to_date("extracted_at")
    d = parse_iso_date("sale_date")
    counts = (stream.groupBy(landing.alias("landing_date"))
              .agg(F.count(F.lit(1)).alias("landed_rows"),
                   F.sum(F.when(d.isNotNull() & (F.datediff(landing, d) > 1), 1).otherwise(0)).cast("long")
                   .alias("late_rows"),
                   F.sum(F.when(d.isNull(), 1).otherwise(0)).cast("long").alias("undated_rows")))
    table = VersionedTotals(spark, f"{root}/counts", LANDING_SCHEMA)

    def handle(updated: DataFrame, batch_id: int) -> None:
        done = table.latest_version()
        if done is not None and done >= batch_id:
            return
        keep = table.current().join(updated.select("landing_date"), "landing_date", "left_anti")
        table.commit(keep.unionByName(updated.select(*[f.name for f in LANDING_SCHEMA.fields])), batch_id)

    query = (counts.writeStream.queryName("landing_counts").outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table.current()


def revenue_report(totals: DataFrame) -> DataFrame:
    """(sale_date, channel, total_revenue, sale_count) over totals with both keys present."""
    return (totals.where(F.col("sale_date").isNotNull() & F.col("channel").isNotNull())
            .select("sale_date", "channel", F.col("revenue_sum").cast("double").alias("total_revenue"),
                    "sale_count"))


# ---------------------------------------------------------------- reference SQL

LANDING_COUNTS_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS landing_date,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS d
  FROM product_sales)
SELECT landing_date, COUNT(*) AS landed_rows,
       COUNT(*) FILTER (WHERE d IS NOT NULL AND date_diff('day', d, landing_date) > 1) AS late_rows,
       COUNT(*) FILTER (WHERE d IS NULL) AS undated_rows
FROM t GROUP BY landing_date
"""


def _accepted_revenue_sql(days: int) -> str:
    from vendora.plans.cleaning import CLEANED_TABLES_SQL
    accepted = f"""
WITH product_sales AS (
  SELECT * FROM product_sales_feed
  WHERE regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(sale_date AS DATE) IS NOT NULL
    AND timezone('UTC', extracted_at) < CAST(TRY_CAST(sale_date AS DATE) + INTERVAL {days} DAY AS TIMESTAMP)),"""
    body = CLEANED_TABLES_SQL.replace("WITH latest_sales AS (", "latest_sales AS (", 1)
    return ("WITH product_sales_feed AS (SELECT * FROM product_sales)," + accepted[len("\nWITH"):]
            + body + "\nSELECT sale_date, channel, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS sale_count "
            "FROM sales_processed WHERE channel IS NOT NULL GROUP BY sale_date, channel")


ACCEPTED_REVENUE_BY_DAY_CHANNEL_SQL = _accepted_revenue_sql(3)
