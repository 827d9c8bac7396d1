"""Reports on when sales landed: late first landings, corrections and restated months.

The sales feed keeps every landed version of a sale, told apart by ``extracted_at``.
Versions of one sale are compared in windows over its sale_id, so a busy channel, product
or month never gathers its rows in one task.  Exact copies of a version count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vendora.functions import parse_iso_date
from vendora.plans.cleaning import CLEANED_TABLES_SQL, clean_sales, product_costs


def utc_time(timestamp: str) -> Column:
    """The UTC wall-clock time of a timestamp column, whatever the session's time zone."""
    return F.to_utc_timestamp(timestamp, F.current_timezone())


def landed_versions(sales: DataFrame) -> DataFrame:
    """One row per landed version of each sale, with the first and the next landing time of the sale."""
    versions = sales.dropDuplicates(["sale_id", "extracted_at"])
    by_time = Window.partitionBy("sale_id").orderBy("extracted_at")
    whole_sale = Window.partitionBy("sale_id")
    return (versions.withColumn("next_landing", F.lead("extracted_at").over(by_time))
            .withColumn("first_landing", F.min("extracted_at").over(whole_sale)))


def daily_landing_lateness(sales: DataFrame) -> DataFrame:
    """Sales per channel, sale month and days from the sale to its first landing.

    cumulative_share is the part of the month's sales in the channel that landed with
    this delay or a shorter one.  Sales without a channel or a readable date are left out.
    """
    by_time = Window.partitionBy("sale_id").orderBy(F.col("extracted_at").asc_nulls_last())
    first = sales.withColumn("_rank", F.row_number().over(by_time)).where(F.col("_rank") == 1)
    dated = (first.withColumn("_date", parse_iso_date("sale_date"))
             .where(F.col("_date").isNotNull() & F.col("channel").isNotNull() & F.col("extracted_at").isNotNull()))
    counts = (dated.groupBy("channel", F.date_format("_date", "yyyy-MM").alias("sale_month"),
                            F.datediff(F.to_date(utc_time("extracted_at")), "_date").alias("delay_days"))
              .agg(F.count(F.lit(1)).alias("sale_count")))
    month = Window.partitionBy("channel", "sale_month")
    so_far = F.sum("sale_count").over(month.orderBy("delay_days"))
    return counts.select("channel", "sale_month", "delay_days", "sale_count",
                         (so_far / F.sum("sale_count").over(month)).cast("double").alias("cumulative_share"))


def sales_correction_audit(sales: DataFrame, products: DataFrame, hot_keys: list | None = None) -> DataFrame:
    """First and final quantity, price and revenue of each sale that was sent again.

    Only the first and the last version of such sales are cleaned and priced.
    """
    versions = landed_versions(sales.where(F.col("extracted_at").isNotNull()))
    is_first = F.col("extracted_at") == F.col("first_landing")
    is_final = F.col("next_landing").isNull()
    ends = versions.where(is_first != is_final).drop("first_landing", "next_landing")
    cleaned = clean_sales(ends, product_costs(products), hot_keys=hot_keys, latest_only=False)
    row = F.struct("quantity", "sale_price", "revenue", "sale_date", "extracted_at")
    pairs = cleaned.groupBy("sale_id").agg(F.min_by(row, "extracted_at").alias("first"),
                                           F.max_by(row, "extracted_at").alias("final"))
    first_day, final_day = F.to_date(utc_time("first.extracted_at")), F.to_date(utc_time("final.extracted_at"))
    return pairs.select(
        "sale_id",
        F.col("first.quantity").alias("first_quantity"), F.col("final.quantity").alias("final_quantity"),
        F.col("first.sale_price").alias("first_price"), F.col("final.sale_price").alias("final_price"),
        F.col("first.revenue").alias("first_revenue"), F.col("final.revenue").alias("final_revenue"),
        F.datediff(final_day, "final.sale_date").alias("landing_delay_days"),
        F.datediff(final_day, first_day).alias("days_after_first"))


def monthly_revenue_restatement(sales: DataFrame, products: DataFrame, hot_keys: list | None = None) -> DataFrame:
    """Revenue of each month as known at its close, and what late sales and corrections changed.

    A month closes at 00:00 UTC on the 2nd of the next month.  A version counts as
    reported in its own month if it landed before that month's close and no later
    version of the sale did.  All three sums come from one pass over the versions.
    """
    cleaned = clean_sales(sales, product_costs(products), hot_keys=hot_keys, latest_only=False)
    rows = (landed_versions(cleaned).where(F.col("sale_month").isNotNull())
            .withColumn("_close", F.date_add(F.last_day("sale_date"), 2).cast("timestamp")))

    def open_at(landing: str) -> Column:
        return F.coalesce(utc_time(landing) < F.col("_close"), F.lit(False))

    is_final = F.col("next_landing").isNull()
    reported = open_at("extracted_at") & ~open_at("next_landing")
    late = is_final & ~open_at("first_landing")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast("decimal(30,2)")

    sums = (rows.where(reported | is_final).groupBy("sale_month")
            .agg(total(reported).alias("_reported"), total(late).alias("_late"), total(is_final).alias("_final")))
    return sums.select(
        "sale_month",
        F.col("_reported").cast("double").alias("reported_revenue"),
        F.col("_late").cast("double").alias("late_revenue"),
        (F.col("_final") - F.col("_reported") - F.col("_late")).cast("double").alias("correction_change"),
        F.col("_final").cast("double").alias("final_revenue"))


# ---------------------------------------------------------------- reference SQL

LANDING_LATENESS_SQL = """
WITH firsts AS (
  SELECT channel, extracted_at,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS day
  FROM product_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY extracted_at) = 1),
counts AS (
  SELECT channel, strftime(day, '%Y-%m') AS sale_month,
         CAST(CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) - day AS INTEGER) AS delay_days, COUNT(*) AS sale_count
  FROM firsts WHERE day IS NOT NULL AND channel IS NOT NULL GROUP BY ALL)
SELECT *, CAST(SUM(sale_count) OVER (PARTITION BY channel, sale_month ORDER BY delay_days) AS DOUBLE)
          / SUM(sale_count) OVER (PARTITION BY channel, sale_month) AS cumulative_share
FROM counts"""

#: Each sale's first and last version beside each other, priced from the cleaned products.
SALES_CORRECTIONS_SQL = CLEANED_TABLES_SQL + """
, ends AS (
  SELECT sale_id, MIN(extracted_at) AS first_at, MAX(extracted_at) AS final_at FROM product_sales
  GROUP BY sale_id HAVING COUNT(DISTINCT extracted_at) > 1),
firsts AS (
  SELECT DISTINCT s.sale_id, e.first_at, e.final_at,
         COALESCE(TRY_CAST(TRIM(s.quantity) AS INTEGER), 0) AS quantity,
         COALESCE(TRY_CAST(TRIM(s.sale_price) AS DECIMAL(10,2)),
                  TRY_CAST(ROUND(p.imputed_cost * 1.3, 2) AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2))) AS sale_price
  FROM product_sales s JOIN ends e ON s.sale_id = e.sale_id AND s.extracted_at = e.first_at
  LEFT JOIN imputed_products p ON s.product_id = p.product_id)
SELECT f.sale_id, f.quantity AS first_quantity, l.quantity AS final_quantity, f.sale_price AS first_price,
       l.sale_price AS final_price, CAST(f.quantity * f.sale_price AS DECIMAL(20,2)) AS first_revenue,
       l.revenue AS final_revenue,
       CAST(CAST(f.final_at AT TIME ZONE 'UTC' AS DATE) - l.sale_date AS INTEGER) AS landing_delay_days,
       CAST(CAST(f.final_at AT TIME ZONE 'UTC' AS DATE) - CAST(f.first_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
         AS days_after_first
FROM firsts f JOIN sales_processed l ON f.sale_id = l.sale_id"""
