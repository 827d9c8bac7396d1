"""Data-quality checks of the feeds and order tables, as the warehouse would enforce them.

The warehouse tables are plain Parquet: Spark accepts NOT NULL and rejects PRIMARY KEY
on them and enforces neither, so these checks do that work before a load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from vendora.functions import is_blank, parse_whole, wide_decimal
from vendora.operators.joins import tasks_for
from vendora.operators.quality import (dangling_references, duplicate_keys, longer_than, null_profile,
                                       rule_counts)
from vendora.plans.cleaning import latest_sales

log = logging.getLogger(__name__)

#: Declared widths of the product table's text columns, and the cost bound of DECIMAL(10,2).
PRODUCT_TEXT_WIDTHS = [("product_id", 10), ("product_name", 100), ("category", 50),
                       ("supplier", 100), ("status", 20)]
CATEGORY_NAME_WIDTH = 15
COST_LIMIT = 10 ** 8


def feed_null_profile(products: DataFrame, sales: DataFrame) -> DataFrame:
    return null_profile({"products": products, "product_sales": sales})


def check_primary_key_products(products: DataFrame) -> DataFrame:
    """Product codes occurring more than once (or null), with the number of distinct rows among them."""
    row = F.struct(*[F.col(c) for c in products.columns])
    return duplicate_keys(products, ["product_id"], F.count_distinct(row).alias("distinct_rows"))


def report_repeated_products(products: DataFrame) -> int:
    """Log the product codes the feed repeats (one row is kept per code); returns their number."""
    dup = check_primary_key_products(products)
    row = dup.agg(F.count(F.lit(1)).alias("keys"),
                  F.coalesce(F.sum(F.when(F.col("distinct_rows") > 1, 1).otherwise(0)), F.lit(0))
                  .alias("conflicting")).first()
    if row.keys:
        log.warning("products feed repeats %d product codes (%d with differing rows); one row is kept per code",
                    row.keys, row.conflicting)
    return int(row.keys)


def check_primary_key_sales(sales: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Sale codes occurring more than once, split into distinct versions and exact copies.

    Most codes occur once, so counting them before the shuffle would keep nearly every row of an
    input split in memory.  The rows are dealt by code first, about ``rows_per_task`` to a task.
    """
    landed = sales.select("sale_id", "extracted_at")
    dealt = landed.repartition(tasks_for(landed.count(), rows_per_task), "sale_id")
    dup = duplicate_keys(dealt, ["sale_id"], F.count_distinct("extracted_at").alias("versions"))
    return dup.select("sale_id", "row_count", "versions", (F.col("row_count") - F.col("versions")).alias("copies"))


def check_primary_key_order_details(order_details: DataFrame) -> DataFrame:
    return duplicate_keys(order_details, ["order_id", "product_id"],
                          F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))


def check_foreign_key_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes of current sales that name no catalog product, with sales and units under them.

    Sales are counted per product first, so only one row per product takes part in the lookup.
    """
    sold = latest_sales(sales).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum(F.coalesce(parse_whole("quantity"), F.lit(0)).cast("bigint")).alias("total_quantity"))
    return dangling_references(sold, products, "product_id", "product_id").select("product_id", "sale_count", "total_quantity")


def check_foreign_key_order_details(order_details: DataFrame, shop_orders: DataFrame,
                                    products: DataFrame) -> DataFrame:
    """Missing parents of order lines: unknown orders and unknown products, with line counts."""
    def missing(parents: DataFrame, key: str, name: str) -> DataFrame:
        lines = order_details.groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
        return dangling_references(lines, parents, key, key).select(
            F.lit(name).alias("parent"), F.col(key).cast("string").alias("value"), "line_count")

    no_order, no_product = missing(shop_orders, "order_id", "shop_orders"), missing(products, "product_id", "products")
    return no_order.unionByName(no_product)


def check_foreign_key_employees(employees: DataFrame) -> DataFrame:
    """Employees whose manager reference names no employee (self-reference counts as found)."""
    return dangling_references(employees.select("employee_id", "reports_to"), employees,
                               "reports_to", "employee_id")


def check_foreign_key_products_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product category labels matching no category name, with their number of distinct products."""
    orphans = dangling_references(products.select("product_id", "category"), categories,
                                  "category", "category_name")
    return orphans.groupBy("category").agg(F.count_distinct("product_id").alias("product_count"))


def check_column_rules_products(products: DataFrame) -> DataFrame:
    """Violations of the declared product table over distinct rows, one row per rule."""
    distinct = products.distinct()
    cost = F.col("cost_price")
    parsed = wide_decimal(cost)
    bad_cost = (cost.isNotNull() & ~is_blank(cost)
                & (parsed.isNull() | (F.abs(F.round(parsed, 2)) >= COST_LIMIT)))
    rules = [(("product_id", "not_null"), F.col("product_id").isNull())]
    rules += [((c, "max_length"), longer_than(c, n)) for c, n in PRODUCT_TEXT_WIDTHS]
    rules.append((("cost_price", "numeric"), bad_cost))
    return rule_counts(distinct, rules, ("column_name", "rule"))


def check_column_rules_categories(categories: DataFrame) -> DataFrame:
    rules = [
        (("category_id", "not_null"), F.col("category_id").isNull()),
        (("category_name", "not_null"), F.col("category_name").isNull()),
        (("category_name", "max_length"), longer_than("category_name", CATEGORY_NAME_WIDTH)),
    ]
    return rule_counts(categories, rules, ("column_name", "rule"))


def check_column_rules_order_details(order_details: DataFrame) -> DataFrame:
    any_null = F.lit(False)
    for c in order_details.columns:
        any_null = any_null | F.col(c).isNull()
    rules = [
        (("not_null",), any_null),
        (("quantity_positive",), F.col("quantity") < 1),
        (("unit_price_nonnegative",), F.col("unit_price") < 0),
        (("discount_range",), (F.col("discount") < 0) | (F.col("discount") > 1)),
    ]
    return rule_counts(order_details, rules, ("rule",))


# ---------------------------------------------------------------- reference SQL

def _null_profile_sql(table: str, columns: list[str], text_columns: set[str]) -> str:
    parts = []
    for c in columns:
        blank = (f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if c in text_columns else "0")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
                     f"COUNT(*) - COUNT({c}) AS null_count, CAST({blank} AS BIGINT) AS blank_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = (
    _null_profile_sql("products", ["product_id", "product_name", "category", "cost_price", "supplier", "status"],
                      {"product_id", "product_name", "category", "cost_price", "supplier", "status"})
    + "\nUNION ALL\n"
    + _null_profile_sql("product_sales", ["sale_id", "product_id", "quantity", "sale_price", "sale_date", "channel",
                                          "extracted_at"],
                        {"sale_id", "product_id", "quantity", "sale_price", "sale_date", "channel"}))
PRODUCT_KEY_REPEATS_SQL = """
SELECT product_id, COUNT(*) AS row_count, COUNT(DISTINCT (product_id, product_name, category, cost_price, supplier, status))
  AS distinct_rows
FROM products GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
"""
SALE_KEY_REPEATS_SQL = """
SELECT sale_id, COUNT(*) AS row_count, COUNT(DISTINCT extracted_at) AS versions,
       COUNT(*) - COUNT(DISTINCT extracted_at) AS copies
FROM product_sales GROUP BY sale_id HAVING COUNT(*) > 1 OR sale_id IS NULL
"""
ORDER_LINE_KEY_REPEATS_SQL = """
SELECT order_id, product_id, COUNT(*) AS row_count, SUM(CAST(quantity AS BIGINT)) AS total_quantity
FROM order_details GROUP BY order_id, product_id HAVING COUNT(*) > 1 OR order_id IS NULL OR product_id IS NULL
"""
UNKNOWN_SALE_PRODUCTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn
                 FROM product_sales) WHERE rn = 1)
SELECT product_id, COUNT(*) AS sale_count,
       SUM(COALESCE(CASE WHEN TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)) = FLOOR(TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)))
                         THEN TRY_CAST(TRY_CAST(TRIM(quantity) AS DECIMAL(38,18)) AS BIGINT) END, 0)) AS total_quantity
FROM latest WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
"""
UNKNOWN_ORDER_LINE_PARENTS_SQL = """
SELECT 'shop_orders' AS parent, CAST(order_id AS VARCHAR) AS value, COUNT(*) AS line_count FROM order_details
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'products', product_id, COUNT(*) FROM order_details
WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
"""
UNKNOWN_MANAGERS_SQL = """
SELECT employee_id, reports_to FROM employees
WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM employees)
"""
UNKNOWN_PRODUCT_CATEGORIES_SQL = """
SELECT category, COUNT(DISTINCT product_id) AS product_count FROM products
WHERE category IS NOT NULL AND category NOT IN (SELECT category_name FROM categories) GROUP BY category
"""
PRODUCT_COLUMN_RULES_SQL = """
WITH d AS (SELECT DISTINCT * FROM products),
c AS (SELECT *, TRY_CAST(TRIM(cost_price) AS DECIMAL(38,18)) AS cost FROM d)
SELECT 'product_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM c
UNION ALL SELECT 'product_id', 'max_length', COUNT(*) FILTER (WHERE length(product_id) > 10) FROM c
UNION ALL SELECT 'product_name', 'max_length', COUNT(*) FILTER (WHERE length(product_name) > 100) FROM c
UNION ALL SELECT 'category', 'max_length', COUNT(*) FILTER (WHERE length(category) > 50) FROM c
UNION ALL SELECT 'supplier', 'max_length', COUNT(*) FILTER (WHERE length(supplier) > 100) FROM c
UNION ALL SELECT 'status', 'max_length', COUNT(*) FILTER (WHERE length(status) > 20) FROM c
UNION ALL SELECT 'cost_price', 'numeric', COUNT(*) FILTER (
  WHERE cost_price IS NOT NULL AND NOT regexp_full_match(cost_price, '\\s*')
    AND (cost IS NULL OR ABS(ROUND(cost, 2)) >= 100000000)) FROM c
"""
CATEGORY_COLUMN_RULES_SQL = """
SELECT 'category_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE category_id IS NULL) AS violations
FROM categories
UNION ALL SELECT 'category_name', 'not_null', COUNT(*) FILTER (WHERE category_name IS NULL) FROM categories
UNION ALL SELECT 'category_name', 'max_length', COUNT(*) FILTER (WHERE length(category_name) > 15) FROM categories
"""
ORDER_LINE_RULES_SQL = """
SELECT 'not_null' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR unit_price IS NULL
                                             OR quantity IS NULL OR discount IS NULL) AS violations FROM order_details
UNION ALL SELECT 'quantity_positive', COUNT(*) FILTER (WHERE quantity < 1) FROM order_details
UNION ALL SELECT 'unit_price_nonnegative', COUNT(*) FILTER (WHERE unit_price < 0) FROM order_details
UNION ALL SELECT 'discount_range', COUNT(*) FILTER (WHERE discount < 0 OR discount > 1) FROM order_details
"""
