"""Schemas of the raw feeds and of the declared warehouse tables.

The three feeds (products, product_sales, regional_sales) arrive as text: every value
is kept exactly as it landed and typed later by the cleaning steps.  The warehouse
tables carry the declared types below; loads keep them (see sources.warehouse).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed columns, bound by name when read.
PRODUCT_FEED_COLUMNS = ["product_id", "product_name", "category", "cost_price", "supplier", "status"]
SALES_FEED_COLUMNS = ["sale_id", "product_id", "quantity", "sale_price", "sale_date", "channel", "extracted_at"]
REGIONAL_FEED_COLUMNS = ["product_id", "unit_price", "quantity", "sale_date", "region"]

PRODUCT_FEED = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_FEED_COLUMNS])
SALES_FEED = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_FEED_COLUMNS[:-1]]
    + [T.StructField("extracted_at", T.TimestampType())]
)
REGIONAL_FEED = T.StructType([T.StructField(c, T.StringType()) for c in REGIONAL_FEED_COLUMNS])

MONEY = T.DecimalType(10, 2)
BIG_MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(20, 2)

# Declared warehouse tables (column name, SQL type).  Order is the table's column order.
PRODUCTS_PROCESSED_DDL = [
    ("product_id", "STRING"), ("product_name", "STRING"), ("category", "STRING"),
    ("cost_price", "DECIMAL(10,2)"), ("supplier", "STRING"), ("status", "STRING"),
    ("list_price", "DECIMAL(10,2)"), ("total_sold", "BIGINT"), ("avg_sale_price", "DECIMAL(10,2)"),
    ("product_revenue", "DECIMAL(20,2)"), ("processed_at", "TIMESTAMP"),
]
SALES_PROCESSED_DDL = [
    ("sale_id", "STRING"), ("product_id", "STRING"), ("quantity", "INT"),
    ("sale_price", "DECIMAL(10,2)"), ("sale_date", "DATE"), ("channel", "STRING"),
    ("extracted_at", "TIMESTAMP"), ("revenue", "DECIMAL(20,2)"), ("sale_month", "STRING"),
    ("processed_at", "TIMESTAMP"),
]
SALES_REPORT_DDL = [
    ("sale_id", "STRING"), ("product_id", "STRING"), ("product_name", "STRING"),
    ("category", "STRING"), ("quantity", "INT"), ("revenue", "DECIMAL(10,2)"),
    ("unit_margin", "DECIMAL(10,2)"), ("channel", "STRING"), ("sale_month", "STRING"),
    ("processed_at", "TIMESTAMP"),
]
LOW_PERFORMERS_DDL = [
    ("product_id", "STRING"), ("product_name", "STRING"), ("category", "STRING"),
    ("sale_count", "BIGINT"), ("total_sold", "BIGINT"),
]
REGIONAL_SALES_CLEAN_DDL = [
    ("product_id", "STRING"), ("unit_price", "DECIMAL(10,2)"), ("quantity", "INT"),
    ("sale_date", "DATE"), ("region", "STRING"), ("revenue", "DECIMAL(20,2)"),
]

WAREHOUSE_TABLES = {
    "products_processed": PRODUCTS_PROCESSED_DDL,
    "sales_processed": SALES_PROCESSED_DDL,
    "sales_report": SALES_REPORT_DDL,
}


def ddl_columns(ddl: list[tuple[str, str]]) -> str:
    """Column list for CREATE TABLE: ``a STRING, b INT``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in ddl)


def struct_of(ddl: list[tuple[str, str]]) -> T.StructType:
    """The StructType of a declared table."""
    return T.StructType.fromDDL(ddl_columns(ddl))


def column_names(ddl: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in ddl]
