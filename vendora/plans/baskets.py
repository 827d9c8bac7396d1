"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendora.operators.aggregates import top_k_per_group
from vendora.operators.joins import tasks_for


def products_bought_together(order_details: DataFrame, shop_orders: DataFrame, k: int = 5,
                             slice_size: int = 1000, lines_per_task: int = 250_000, pairs_per_task: int = 1_000_000) -> DataFrame:
    """For each product, the ``k`` others found in most orders with it (ties: smaller product code).

    An order holds a product once, however many lines name it; lines of unknown orders are left
    out.  Each unordered pair is counted once and combined map-side, so a product that is in many
    orders adds one row per companion and task to the shuffle.  The products of an order with more
    than ``slice_size`` of them are dealt into slices, each paired with the whole order by another
    task.  The number of tasks follows from the lines and pairs there are, so the memory that one
    needs does not grow with the tables.
    """
    placed = shop_orders.select("order_id").where(F.col("order_id").isNotNull())
    lines = (order_details.select("order_id", "product_id").where(F.col("product_id").isNotNull())
             .repartition(tasks_for(order_details.count(), lines_per_task), "order_id", "product_id")
             .join(placed, "order_id", "left_semi").distinct().checkpoint())
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    tasks = tasks_for(sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0))).first()[0], pairs_per_task)
    large = sizes.select("order_id", F.ceil(F.col("n") / slice_size).cast("int").alias("slices")).where(F.col("slices") > 1)
    sliced = lines.join(large, "order_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    left = sliced.select("order_id", "product_id", F.pmod(F.xxhash64("product_id"), "slices").cast("int").alias("slice"))
    right = sliced.select("order_id", F.col("product_id").alias("companion_id"),
                          F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = (left.repartition(tasks, "order_id", "slice").join(right.repartition(tasks, "order_id", "slice"), ["order_id", "slice"]).where(F.col("product_id") < F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("order_count")))
    both = pairs.union(pairs.select("companion_id", "product_id", "order_count"))
    best = top_k_per_group(both, "product_id", "order_count", "companion_id", k)
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return best.join(orders, "product_id").select(
        "product_id", F.col("rank").cast("int").alias("rank"), "companion_id", "order_count",
        (F.col("order_count") * 100 / F.col("_orders")).alias("share_pct"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_details
               WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS order_count
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY order_count DESC, companion_id) AS rnk FROM pairs)
SELECT r.product_id, CAST(rnk AS INTEGER) AS rank, companion_id, order_count, order_count * 100.0 / n AS share_pct
FROM ranked r JOIN (SELECT product_id, COUNT(*) AS n FROM lines GROUP BY 1) o ON r.product_id = o.product_id WHERE rnk <= 5
"""
