"""The regional sales job: clean the regional feed, load it and report per region and month.

The regional feed has no key, and identical rows are real sales, so every row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendora.functions import month_label, parse_decimal, parse_iso_date, parse_whole
from vendora.operators.aggregates import top_k_per_group


def clean_regional_sales(regional: DataFrame) -> DataFrame:
    """Typed rows: unreadable or missing price and quantity become 0; revenue = quantity × price."""
    price = F.coalesce(parse_decimal("unit_price"), F.lit(0).cast("decimal(10,2)"))
    qty = F.coalesce(parse_whole("quantity"), F.lit(0))
    sale_date = parse_iso_date("sale_date")
    return regional.select(
        "product_id",
        price.alias("unit_price"),
        qty.alias("quantity"),
        sale_date.alias("sale_date"),
        "region",
        (qty.cast("decimal(10,0)") * price).cast("decimal(20,2)").alias("revenue"),
    )


def revenue_by_keys(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and units per combination of ``keys`` (any columns of the feed); rows with a null key are left out."""
    return (clean.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.sum("revenue").cast("double").alias("total_revenue"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))


def revenue_by_region(clean: DataFrame) -> DataFrame:
    return revenue_by_keys(clean, ["region"])


def regional_revenue_by_region_month(clean: DataFrame) -> DataFrame:
    month = month_label("sale_date")
    return (clean.where(F.col("region").isNotNull() & month.isNotNull())
            .groupBy("region", month.alias("sale_month"))
            .agg(F.sum("revenue").cast("double").alias("total_revenue"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))


def regional_best_seller_by_region(clean: DataFrame) -> DataFrame:
    """The product with the most units per region; ties go to the smaller product_id."""
    per_product = (clean.where(F.col("region").isNotNull())
                   .groupBy("region", "product_id")
                   .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_units")))
    best = top_k_per_group(per_product, "region", "total_units", "product_id", 1)
    return best.select("region", "product_id", "total_units")


# ---------------------------------------------------------------- reference SQL

_CLEAN_REGIONAL_SQL = """
WITH clean AS (
  SELECT product_id,
         COALESCE(TRY_CAST(ROUND(TRY_CAST(TRIM(unit_price) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)),
                  CAST(0 AS DECIMAL(10,2))) AS unit_price,
         COALESCE(CASE WHEN TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)) = FLOOR(TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)))
                       THEN TRY_CAST(TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)) AS INTEGER) END, 0) AS quantity,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END
           AS sale_date,
         region
  FROM regional_sales)
"""
REGIONAL_REVENUE_BY_REGION_SQL = _CLEAN_REGIONAL_SQL + """
SELECT region, CAST(SUM(CAST(quantity * unit_price AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       SUM(CAST(quantity AS BIGINT)) AS total_quantity
FROM clean WHERE region IS NOT NULL GROUP BY region
"""
REGIONAL_REVENUE_BY_PRODUCT_REGION_SQL = _CLEAN_REGIONAL_SQL + """
SELECT product_id, region, CAST(SUM(CAST(quantity * unit_price AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       SUM(CAST(quantity AS BIGINT)) AS total_quantity
FROM clean WHERE product_id IS NOT NULL AND region IS NOT NULL GROUP BY product_id, region
"""
REGIONAL_REVENUE_BY_REGION_MONTH_SQL = _CLEAN_REGIONAL_SQL + """
SELECT region, strftime(sale_date, '%Y-%m') AS sale_month,
       CAST(SUM(CAST(quantity * unit_price AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       SUM(CAST(quantity AS BIGINT)) AS total_quantity
FROM clean WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
"""
REGIONAL_BEST_SELLER_BY_REGION_SQL = _CLEAN_REGIONAL_SQL + """
SELECT region, product_id, total_units FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_units DESC, product_id) AS rn FROM (
    SELECT region, product_id, SUM(CAST(quantity AS BIGINT)) AS total_units FROM clean
    WHERE region IS NOT NULL GROUP BY region, product_id))
WHERE rn = 1
"""
