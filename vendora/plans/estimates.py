"""Approximate reports: distinct counts, medians and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and medians the
Greenwald-Khanna quantile summary (``percentile_approx``).  Both are fixed-size sketches
merged map-side, so a month or a category holding a third of all rows costs one small
sketch per partition, never a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendora.functions import month_label

#: Relative standard deviation asked of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
#: Share of all units from which a product is a heavy hitter.
HEAVY_SHARE = 0.01


def approx_distinct_products_by_month(processed_sales: DataFrame) -> DataFrame:
    """Sales per month (exact) and an estimate of the distinct products sold that month."""
    return (processed_sales.where(F.col("sale_month").isNotNull())
            .groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.approx_count_distinct("product_id", DISTINCT_RSD).cast("bigint").alias("distinct_products")))


def approx_distinct_customers_by_month(shop_orders: DataFrame) -> DataFrame:
    """Orders per month (exact) and an estimate of the distinct customers ordering that month."""
    return (shop_orders.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.approx_count_distinct("customer_code", DISTINCT_RSD).cast("bigint").alias("distinct_customers")))


def approx_median_sale_price_by_category(priced_sales: DataFrame, processed_products: DataFrame) -> DataFrame:
    """Per category: the number of charged prices and their approximate median.

    ``priced_sales`` carries (product_id, given_price); only given prices count.
    """
    cats = processed_products.where(F.col("category").isNotNull()).select("product_id", "category")
    given = priced_sales.where(F.col("given_price").isNotNull()).select("product_id", "given_price")
    return (given.join(cats, "product_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("price_count"),
                 F.percentile_approx("given_price", 0.5, QUANTILE_ACCURACY).cast("decimal(10,2)").alias("median_price")))


def heavy_hitter_products(processed_sales: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``min_share`` of all units, with their units and share.

    Units per product are a partial + final aggregate (one partial row per product and
    partition), which is already as small as a frequency sketch would be and exact; the
    grand total is one scalar aggregate, read back as a single number.  The estimate is
    therefore exact.
    """
    sold = processed_sales.where(F.col("product_id").isNotNull())
    total = sold.agg(F.sum(F.col("quantity").cast("bigint"))).first()[0]
    per_product = sold.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("est_units"))
    if not total or total <= 0:
        return per_product.where(F.lit(False)).select(
            "product_id", "est_units", F.lit(None).cast("double").alias("share_pct"))
    return (per_product
            .where(F.col("est_units") >= F.lit(total) * F.lit(min_share))
            .select("product_id", "est_units",
                    (F.col("est_units") * 100.0 / F.lit(total)).alias("share_pct")))
