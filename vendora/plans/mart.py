"""The sales mart that reporting tools read, and the sales of all sources in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from vendora.functions import month_label
from vendora.operators.joins import lookup_join
from vendora.operators.upsert import BATCH_COLUMN, read_store, stored_versions, upsert_latest
from vendora.plans import cleaning, orders, regional, reports
from vendora.sources.warehouse import Warehouse

SALES_MART_DDL = [("sale_month", "STRING"), ("category", "STRING"), ("channel", "STRING"), ("sale_count", "BIGINT"),
                  ("total_units", "BIGINT"), ("total_revenue", "DOUBLE"), ("total_margin", "DOUBLE")]


def _folded_code(code: str) -> Column:
    return F.lower(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def product_facts_as_written(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Category and cost under every product code that the sales use for a product.

    Beside the catalog's own codes these are the codes that equal none of them exactly but one when
    outer white space and case are ignored (the smallest, if several).  A sale can then be repaired
    by the same lookup that finds its cost.
    """
    facts = cleaning.clean_products(products).select("product_id", "category", F.col("cost_price").alias("product_cost")).checkpoint()
    unknown = (sales.select("product_id").where(F.col("product_id").isNotNull()).distinct()
               .join(facts.select("product_id"), "product_id", "left_anti")
               .withColumn("_folded", _folded_code("product_id")))
    folded = (facts.groupBy(_folded_code("product_id").alias("_folded"))
              .agg(F.min(F.struct("product_id", "category", "product_cost")).alias("_known")))
    repaired = unknown.join(folded, "_folded").select("product_id", "_known.category", "_known.product_cost")
    return facts.unionByName(repaired)


def sales_mart(sales: DataFrame, products: DataFrame, categories: DataFrame, hot_keys: list | None = None) -> DataFrame:
    """Sales, units, revenue and margin per month, category and channel, with labels in one form.

    Sales are cleaned first and then counted under their labels as stored; only these few sums are
    brought to the category table's names and to folded channels.  Missing labels form groups of
    their own, so every sale counts once.  Sales without a known cost add nothing to the margin.
    """
    facts = product_facts_as_written(sales, products)
    cleaned = cleaning.clean_sales(sales, facts, hot_keys=hot_keys, keep=("category", "product_cost"))
    margin = F.coalesce(F.col("quantity") * (F.col("sale_price") - F.col("product_cost")), F.lit(0)).cast("decimal(22,2)")
    stored = cleaned.groupBy("sale_month", "category", "channel").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(F.col("quantity").cast("bigint")).alias("total_units"),
        F.sum("revenue").alias("total_revenue"), F.sum(margin).alias("total_margin"))
    named = reports.with_category_names(stored, categories).withColumn("channel", reports.folded_label("channel"))
    return named.groupBy("sale_month", "category", "channel").agg(
        F.sum("sale_count").alias("sale_count"), F.sum("total_units").alias("total_units"),
        F.sum("total_revenue").cast("double").alias("total_revenue"), F.sum("total_margin").cast("double").alias("total_margin"))


def build_sales_mart(sales: DataFrame, products: DataFrame, categories: DataFrame, warehouse: Warehouse,
                     hot_keys: list | None = None) -> DataFrame:
    """Write the mart as table ``sales_mart``, replacing its rows, and return the table."""
    warehouse.refresh("sales_mart", sales_mart(sales, products, categories, hot_keys), SALES_MART_DDL)
    return warehouse.table("sales_mart")


CHANNEL_TOTALS_SCHEMA = T.StructType([
    T.StructField("sale_month", T.StringType()), T.StructField("channel", T.StringType()), T.StructField("sale_count", T.LongType()),
    T.StructField("total_units", T.LongType()), T.StructField("total_revenue", T.DecimalType(38, 2)), T.StructField("refresh", T.LongType())])
_MONTH_CHANNEL = ["sale_month", "channel"]


def refresh_channel_totals(spark: SparkSession, root: str, landed: DataFrame, costs: DataFrame, number: int,
                           hot_keys: list | None = None) -> None:
    """Take the sales rows in ``landed`` into the stored totals per month and channel below ``root``.

    The cleaned sales are stored beside the totals.  Each landed sale's earlier version is taken
    off the totals of its month and channel and its newest one is added, so only the landed
    sales are added up.  All totals of the months they touch are written as refresh ``number``;
    those of other months stay as they are.  Rows that were taken in before change no total.

    Refreshes are numbered in order.  One that stopped part way is repeated under its number; one
    that is complete is not done again.
    """
    sales = cleaning.clean_sales(landed, costs, hot_keys=hot_keys)
    upsert_latest(spark, f"{root}/sales", sales, number)
    changes = _replaced_and_new(spark, f"{root}/sales", sales.schema, number).groupBy(*_MONTH_CHANNEL).agg(
        F.sum(F.col("sign").cast("bigint")).alias("sale_count"), F.sum(F.col("sign") * F.col("quantity").cast("bigint")).alias("total_units"),
        F.sum(F.when(F.col("sign") > 0, F.col("revenue")).otherwise(-F.col("revenue"))).alias("total_revenue")).checkpoint()
    months = changes.select(F.col("sale_month").alias("month")).distinct()
    earlier = read_store(spark, f"{root}/totals", CHANNEL_TOTALS_SCHEMA, _MONTH_CHANNEL, "refresh", number)
    touched = earlier.join(months, F.col("sale_month").eqNullSafe(F.col("month")), "left_semi").drop("refresh")
    totals = touched.unionByName(changes).groupBy(*_MONTH_CHANNEL).agg(
        *[F.sum(c).cast(CHANNEL_TOTALS_SCHEMA[c].dataType).alias(c) for c in ("sale_count", "total_units", "total_revenue")])
    upsert_latest(spark, f"{root}/totals", totals.withColumn("refresh", F.lit(number).cast("bigint")), number)


def _replaced_and_new(spark: SparkSession, path: str, schema: T.StructType, number: int) -> DataFrame:
    """Of every sale in batch ``number`` of the store: its version before (sign -1), if any, and after that batch (sign 1).

    One shuffle of the columns that the totals need; a first batch needs none.
    """
    columns = ["sale_id", "extracted_at", "sale_month", "channel", "quantity", "revenue"]
    incoming = spark.read.schema(schema).parquet(f"{path}/batch-{number}").select(*columns, F.lit(number).cast("bigint").alias(BATCH_COLUMN))
    earlier = stored_versions(spark, path, schema, before=number)
    if earlier is None:
        return incoming.withColumn("sign", F.lit(1))
    sale = Window.partitionBy("sale_id")
    landed_now = F.col(BATCH_COLUMN) == number
    newest = [F.col("extracted_at").desc_nulls_last(), F.col(BATCH_COLUMN)]
    ranked = (earlier.select(*columns, BATCH_COLUMN).unionByName(incoming).repartition("sale_id")
              .withColumn("after", F.row_number().over(sale.orderBy(*newest)) == 1)
              .withColumn("before", ~landed_now & (F.row_number().over(sale.orderBy(landed_now, *newest)) == 1))
              .withColumn("landed", F.max(landed_now).over(sale)))
    signs = F.array_compact(F.array(F.when(F.col("before"), -1), F.when(F.col("after"), 1)))
    return ranked.where("landed AND (before OR after)").withColumn("sign", F.explode(signs))


def channel_totals(spark: SparkSession, root: str, number: int) -> DataFrame:
    """The stored totals per month and channel after refresh ``number``, and whether it touched their month.

    A month and channel that lost all of its sales is stored with a count of zero and left out here.
    """
    rows = read_store(spark, f"{root}/totals", CHANNEL_TOTALS_SCHEMA, _MONTH_CHANNEL, "refresh", number + 1)
    return rows.where("sale_count > 0").select(
        *_MONTH_CHANNEL, "sale_count", "total_units", F.col("total_revenue").cast("double").alias("total_revenue"),
        (F.col("refresh") == number).alias("refreshed"))


#: The totals after the sales landed since December 2024 were taken in.
REFRESHED_CHANNEL_TOTALS_SQL = cleaning.CLEANED_TABLES_SQL + f"""
, landed AS (SELECT DISTINCT sale_id FROM product_sales WHERE extracted_at >= TIMESTAMP '2024-12-01'),
earlier AS (
  SELECT sale_id, strftime({cleaning._date_sql('sale_date')}, '%Y-%m') AS sale_month FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn
    FROM product_sales WHERE extracted_at < TIMESTAMP '2024-12-01') WHERE rn = 1),
touched AS (
  SELECT sale_month FROM earlier JOIN landed USING (sale_id) UNION SELECT sale_month FROM sales_processed JOIN landed USING (sale_id))
SELECT s.sale_month, s.channel, COUNT(*) AS sale_count, SUM(CAST(s.quantity AS BIGINT)) AS total_units,
       CAST(SUM(s.revenue) AS DOUBLE) AS total_revenue,
       COALESCE(s.sale_month, '') IN (SELECT COALESCE(sale_month, '') FROM touched) AS refreshed
FROM sales_processed s GROUP BY 1, 2
"""


SALES_RECORDS_DDL = [("source", "STRING"), ("product_id", "STRING"), ("category", "STRING"), ("sale_month", "STRING"),
                     ("quantity", "BIGINT"), ("revenue", "DOUBLE")]


def sales_records(processed_sales: DataFrame, regional_sales: DataFrame, shop_orders: DataFrame, order_details: DataFrame,
                  products: DataFrame, hot_keys: list | None = None) -> DataFrame:
    """The records of the sales feed, the regional feed and the store's orders in one form, with categories as stored.

    The sources hold different sales, so nothing is matched between them.  Lines of unknown orders are left out.
    """
    placed = shop_orders.select("order_id", F.col("order_date").alias("sale_date"))
    lines = order_details.join(placed, "order_id").withColumn("revenue", orders.line_net())
    parts = [df.select(F.lit(source).alias("source"), "product_id", month_label("sale_date").alias("sale_month"),
                       F.col("quantity").cast("bigint").alias("quantity"), F.col("revenue").cast("double").alias("revenue"))
             for source, df in [("sales_feed", processed_sales), ("regional_feed", regional.clean_regional_sales(regional_sales)),
                                ("store_orders", lines)]]
    categories = cleaning.distinct_products(products).select("product_id", "category")
    return lookup_join(parts[0].unionByName(parts[1]).unionByName(parts[2]), categories, "product_id", hot_keys)


def consolidate_sales_sources(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``sales_records`` as a table of that name, and report it per source, month and category."""
    warehouse.refresh("sales_records", records, SALES_RECORDS_DDL)
    return warehouse.table("sales_records").groupBy("source", "sale_month", "category").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("quantity").alias("total_units"), F.sum("revenue").alias("total_revenue"))


CONSOLIDATED_SALES_SQL = cleaning.CLEANED_TABLES_SQL + f"""
, regional AS (SELECT product_id, {cleaning._date_sql('sale_date')} AS sale_date, COALESCE({cleaning._whole_sql('quantity')}, 0) AS quantity,
                      COALESCE({cleaning._money_sql('unit_price')}, 0) AS price FROM regional_sales),
records AS (
  SELECT 'sales_feed' AS source, product_id, sale_month, quantity, CAST(revenue AS DOUBLE) AS revenue FROM sales_processed
  UNION ALL SELECT 'regional_feed', product_id, strftime(sale_date, '%Y-%m'), quantity, CAST(quantity * price AS DOUBLE) FROM regional
  UNION ALL SELECT 'store_orders', d.product_id, strftime(o.order_date, '%Y-%m'), d.quantity,
                   CAST(d.unit_price AS DOUBLE) * d.quantity * (1 - CAST(d.discount AS DOUBLE))
            FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id)
SELECT r.source, r.sale_month, p.category, COUNT(*) AS record_count, SUM(CAST(r.quantity AS BIGINT)) AS total_units, SUM(r.revenue) AS total_revenue
FROM records r LEFT JOIN distinct_products p ON r.product_id = p.product_id GROUP BY 1, 2, 3
"""
