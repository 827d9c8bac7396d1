"""Sales reports over the cleaned tables.

Every report is a grouped aggregate: Spark combines each group map-side (partial
aggregation) before the shuffle, so a category, channel or product holding a large
share of the sales never gathers its rows in one task.  Sums are exact decimals and are
converted to double only at the end.  Rows whose grouping key is NULL are left out.
Top-k reports use ``orderBy(...).limit(k)`` or a ranked window, which Spark plans as a
partial top-k on each partition before the final merge.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from vendora.operators.aggregates import running_totals, top_k_per_group, top_one
from vendora.plans.cleaning import CLEANED_TABLES_SQL, product_markup, products_with_totals, rollup_of_totals


def _exact_sum(col: str, alias: str) -> F.Column:
    return F.sum(col).cast("double").alias(alias)


def revenue_by_category(report: DataFrame) -> DataFrame:
    """Revenue per category over the sales report, each sale counted once."""
    return (report.where(F.col("category").isNotNull())
            .groupBy("category").agg(_exact_sum("revenue", "total_sales")))


def revenue_by_category_as_coded(with_totals: DataFrame) -> DataFrame:
    """Category revenue summed over sale rows of whole-product revenue (a product counts once per sale)."""
    return (with_totals.where(F.col("category").isNotNull())
            .groupBy("category").agg(_exact_sum("product_revenue", "total_product_revenue")))


def revenue_by_channel_as_coded(with_totals: DataFrame) -> DataFrame:
    """Channel revenue summed over sale rows of whole-product revenue, marking the top channel.

    Sales of unknown products add 0.  A tie for the top goes to the smallest channel text.
    """
    sums = (with_totals.where(F.col("channel").isNotNull())
            .groupBy("channel").agg(F.coalesce(F.sum("product_revenue"), F.lit(0)).alias("_sum")))
    top = top_one(sums, "_sum", "channel").select("channel", F.lit(True).alias("_top"))
    return sums.join(top, "channel", "left").select(
        "channel", F.col("_sum").cast("double").alias("total_product_revenue"),
        F.coalesce("_top", F.lit(False)).alias("is_top"))


@F.pandas_udf(StringType())
def folded_label(labels: pd.Series) -> pd.Series:
    """Labels in lower case and composed Unicode form, with single inner and no outer white space.

    Spark has no function for Unicode forms; call it on distinct labels, not on every sale.
    """
    return labels.map(lambda s: unicodedata.normalize("NFC", " ".join(s.lower().split())), na_action="ignore")


def channel_revenue_normalized(processed_sales: DataFrame) -> DataFrame:
    """Revenue of each channel text as stored, beside the total over all its spellings."""
    stored = revenue_by_channel_exact(processed_sales).withColumn("_folded", folded_label("channel"))
    total = F.sum("_revenue").over(Window.partitionBy("_folded"))
    return stored.select(
        F.col("channel").alias("stored_channel"), F.col("_folded").alias("channel"),
        F.col("_revenue").cast("double").alias("stored_revenue"), total.cast("double").alias("total_revenue"))


def category_revenue_normalized(report: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per category, spellings mapped to the names of the category table.

    A label that is no name itself takes the name with the same folded form (the smallest
    category_id if several); a label without one stays as stored.
    """
    stored = report.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("revenue").alias("_revenue"))
    return with_category_names(stored, categories).groupBy("category").agg(_exact_sum("_revenue", "total_sales"))


def with_category_names(stored: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace each ``category`` by the category table's name for it; meant for sums, not for every sale."""
    names = categories.where(F.col("category_name").isNotNull()).select("category_id", "category_name")
    exact = names.select(F.col("category_name").alias("category"), F.lit(True).alias("_exact")).distinct()
    folded = (names.groupBy(folded_label("category_name").alias("_folded"))
              .agg(F.min(F.struct(F.col("category_id").isNull(), "category_id", "category_name"))
                   .getField("category_name").alias("_name")))
    mapped = stored.withColumn("_folded", folded_label("category")).join(exact, "category", "left").join(folded, "_folded", "left")
    name = F.when(F.col("_exact"), F.col("category")).otherwise(F.coalesce("_name", "category"))
    return mapped.withColumn("category", name).drop("_folded", "_exact", "_name")


def units_by_product(report: DataFrame) -> DataFrame:
    """Units sold per known product (code and name)."""
    return (report.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
            .groupBy("product_id", "product_name")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_units")))


def revenue_by_channel_exact(processed_sales: DataFrame) -> DataFrame:
    return (processed_sales.where(F.col("channel").isNotNull())
            .groupBy("channel").agg(F.sum("revenue").alias("_revenue")))


def revenue_by_channel(processed_sales: DataFrame) -> DataFrame:
    """Revenue per channel text exactly as stored, unknown products included."""
    return revenue_by_channel_exact(processed_sales).select(
        "channel", F.col("_revenue").cast("double").alias("total_revenue"))


def product_category_mean(markups: DataFrame, measure: str, alias: str) -> DataFrame:
    return (markups.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.round(F.avg(measure), 4).alias(alias)))


def avg_markup_by_category(markups: DataFrame) -> DataFrame:
    """Mean percentage markup over products (unsold included) per category."""
    return product_category_mean(markups, "markup_pct", "avg_markup_pct")


def avg_margin_by_category(report: DataFrame) -> DataFrame:
    """Mean money margin per unit per category, averaged over sales."""
    return (report.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.round(F.avg(F.col("unit_margin").cast("double")), 4).alias("avg_unit_margin")))


def best_selling_product(units: DataFrame) -> DataFrame:
    """The product with the most units; ties go to the smallest product code."""
    return top_one(units, "total_units", "product_id")


def top_channel(processed_sales: DataFrame) -> DataFrame:
    """The channel with the most revenue, compared as exact sums; ties go to the smallest text."""
    best = top_one(revenue_by_channel_exact(processed_sales), "_revenue", "channel")
    return best.select("channel", F.col("_revenue").cast("double").alias("total_revenue"))


def monthly_revenue_by_category(report: DataFrame) -> DataFrame:
    return (report.where(F.col("sale_month").isNotNull() & F.col("category").isNotNull())
            .groupBy("sale_month", "category")
            .agg(_exact_sum("revenue", "total_revenue"), F.count(F.lit(1)).alias("sale_count")))


def monthly_revenue_by_channel(processed_sales: DataFrame) -> DataFrame:
    return (processed_sales.where(F.col("sale_month").isNotNull() & F.col("channel").isNotNull())
            .groupBy("sale_month", "channel")
            .agg(_exact_sum("revenue", "total_revenue"), F.count(F.lit(1)).alias("sale_count")))


def category_channel_cube(report: DataFrame) -> DataFrame:
    """Revenue by (category, channel) with per-category, per-channel and grand subtotals.

    One CUBE aggregate (an Expand feeding a single partial + final aggregate), so the
    sales are read and shuffled once for all four levels.
    """
    base = report.where(F.col("category").isNotNull() & F.col("channel").isNotNull())
    cube = base.cube("category", "channel").agg(
        _exact_sum("revenue", "total_revenue"), F.count(F.lit(1)).alias("sale_count"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "category_channel")
              .when(F.col("_gid") == 1, "category")
              .when(F.col("_gid") == 2, "channel")
              .otherwise("total"))
    return cube.select(level.alias("level"), "category", "channel", "total_revenue", "sale_count")


def top_products_by_category(report: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by units in each category (ties: smaller product code)."""
    per_product = (report.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
                                & F.col("category").isNotNull())
                   .groupBy("category", "product_id", "product_name")
                   .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_units")))
    ranked = top_k_per_group(per_product, "category", "total_units", "product_id", k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "total_units")


def daily_revenue_moving_average(processed_sales: DataFrame) -> DataFrame:
    """Daily revenue and its trailing seven-calendar-day average (missing days count as 0).

    The daily totals are one row per date (a few hundred per year), so the ordered window
    over them runs on a small, already aggregated table.
    """
    daily = (processed_sales.where(F.col("sale_date").isNotNull())
             .groupBy("sale_date").agg(F.sum("revenue").alias("_rev")))
    day_number = F.unix_date("sale_date").cast("long")
    w = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "sale_date",
        F.col("_rev").cast("double").alias("revenue"),
        (F.sum("_rev").over(w).cast("double") / 7).alias("avg_7d"))


def category_revenue_share(by_category: DataFrame) -> DataFrame:
    """Each category's percentage share of all category revenue; NULL when there is no revenue at all."""
    # One row per category, so the grand total is a window over a small table.
    everything = Window.partitionBy()
    return by_category.select(
        "category", "total_sales",
        F.try_divide(F.col("total_sales") * 100, F.sum("total_sales").over(everything)).alias("share_pct"))


def supplier_revenue(processed_sales: DataFrame, processed_products: DataFrame) -> DataFrame:
    """Revenue and number of selling products per supplier label."""
    per_product = (processed_sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("revenue").alias("_rev")))
    joined = per_product.join(processed_products.select("product_id", "supplier"), "product_id")
    return (joined.groupBy("supplier")
            .agg(F.sum("_rev").cast("double").alias("total_revenue"),
                 F.count(F.lit(1)).alias("product_count")))


def revenue_gap_by_product(processed_sales: DataFrame, processed_products: DataFrame) -> DataFrame:
    """Units × mean price revenue beside the true revenue sum, per sold product."""
    true_rev = (processed_sales.where(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("true_revenue")))
    joined = processed_products.select("product_id", "product_revenue").join(true_rev, "product_id")
    return joined.select(
        "product_id", "product_revenue", "true_revenue",
        (F.col("true_revenue") - F.col("product_revenue")).cast("decimal(20,2)").alias("gap"))


def classify_products_abc(products: DataFrame, processed_sales: DataFrame) -> DataFrame:
    """Products by revenue, in class A while the better ones hold under 80% of it, B under 95%, else C.

    ``products`` has one row per product.  The product that crosses a limit still gets the better
    class; unsold ones are C, and so is everything where there is no revenue to divide.
    """
    sold = (processed_sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue")))
    totals = products.select("product_id").join(sold, "product_id", "left").withColumn(
        "total_revenue", F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")))
    ranked = running_totals(totals, "total_revenue", [F.desc("total_revenue"), F.asc("product_id")]).withColumnRenamed("position", "revenue_rank")
    whole = ranked.agg(F.sum("total_revenue")).first()[0] or 0
    before = F.col("before") * 100
    if whole > 0:
        share = (F.col("before") + F.col("total_revenue")).cast("double") / F.lit(float(whole))
        label = F.when(before < F.lit(80 * whole), "A").when(before < F.lit(95 * whole), "B").otherwise("C")
    else:
        share, label = F.lit(None).cast("double"), F.lit("C")
    return ranked.select("product_id", "total_revenue", "revenue_rank", share.alias("cumulative_share"), label.alias("abc_class"))


def low_performers(processed_products_raw: DataFrame, processed_sales: DataFrame,
                   measure: str = "sales", threshold: int = 2) -> DataFrame:
    """Distinct products with fewer than ``threshold`` sales (or units), unsold ones included.

    ``processed_products_raw`` is the distinct product feed (name and category as stored).
    """
    per_product = (processed_sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("sale_count"),
                        F.sum(F.col("quantity").cast("bigint")).alias("total_sold")))
    joined = processed_products_raw.select("product_id", "product_name", "category").join(
        per_product, "product_id", "left")
    filled = joined.select(
        "product_id", "product_name", "category",
        F.coalesce("sale_count", F.lit(0).cast("bigint")).alias("sale_count"),
        F.coalesce("total_sold", F.lit(0).cast("bigint")).alias("total_sold"))
    test = "sale_count" if measure == "sales" else "total_sold"
    return filled.where(F.col(test) < threshold)


def report_summary(by_category: DataFrame, best: DataFrame, channel: DataFrame,
                   markup_by_category: DataFrame) -> DataFrame:
    """The four report sections as (section, key, label, value) rows."""
    null_text = F.lit(None).cast("string")
    parts = [
        by_category.select(F.lit("revenue_by_category").alias("section"), F.col("category").alias("key"),
                           null_text.alias("label"), F.col("total_sales").alias("value")),
        best.select(F.lit("best_selling_product").alias("section"), F.col("product_id").alias("key"),
                    F.col("product_name").alias("label"), F.col("total_units").cast("double").alias("value")),
        channel.select(F.lit("top_channel").alias("section"), F.col("channel").alias("key"),
                       null_text.alias("label"), F.col("total_revenue").alias("value")),
        markup_by_category.select(F.lit("avg_markup_by_category").alias("section"),
                                  F.col("category").alias("key"), null_text.alias("label"),
                                  F.col("avg_markup_pct").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_of_totals(totals: DataFrame, cleaned_products: DataFrame) -> DataFrame:
    """The report sections from ``cleaning.sales_totals`` and ``cleaning.clean_products``, both read several times."""
    rollup = rollup_of_totals(totals)
    sold = rollup.join(cleaned_products.select("product_id", "product_name", "category"), "product_id").withColumn("quantity", F.col("total_sold"))
    return report_summary(
        revenue_by_category(sold),
        best_selling_product(units_by_product(sold)),
        top_channel(totals),
        avg_markup_by_category(product_markup(products_with_totals(cleaned_products, rollup))))


# ---------------------------------------------------------------- reference SQL
#
# Each report as plain SQL over the cleaned tables of ``cleaning.CLEANED_TABLES_SQL``,
# used by the tests to check the DataFrame plans.



_CATEGORY_TOTALS = "SELECT category, CAST(SUM(revenue) AS DOUBLE) AS total_sales FROM sales_report " \
                   "WHERE category IS NOT NULL GROUP BY category"
_CHANNEL_TOTALS = "SELECT channel, SUM(revenue) AS revenue FROM sales_processed " \
                  "WHERE channel IS NOT NULL GROUP BY channel"
_UNITS = ("SELECT product_id, product_name, SUM(CAST(quantity AS BIGINT)) AS total_units FROM sales_report "
          "WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id, product_name")
_MARKUP_BY_CATEGORY = ("SELECT category, ROUND(AVG(markup_pct), 4) AS avg_markup_pct FROM product_markup "
                       "WHERE category IS NOT NULL GROUP BY category")

REVENUE_BY_CATEGORY_SQL = CLEANED_TABLES_SQL + _CATEGORY_TOTALS
REVENUE_BY_CATEGORY_AS_CODED_SQL = CLEANED_TABLES_SQL + (
    "SELECT category, CAST(SUM(product_revenue) AS DOUBLE) AS total_product_revenue "
    "FROM sales_with_product_totals WHERE category IS NOT NULL GROUP BY category")
REVENUE_BY_CHANNEL_AS_CODED_SQL = CLEANED_TABLES_SQL + """
, sums AS (SELECT channel, COALESCE(SUM(product_revenue), 0) AS total FROM sales_with_product_totals
           WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, CAST(total AS DOUBLE) AS total_product_revenue,
       ROW_NUMBER() OVER (ORDER BY total DESC, channel) = 1 AS is_top FROM sums"""
UNITS_BY_PRODUCT_SQL = CLEANED_TABLES_SQL + _UNITS
REVENUE_BY_CHANNEL_SQL = CLEANED_TABLES_SQL + (
    f"SELECT channel, CAST(revenue AS DOUBLE) AS total_revenue FROM ({_CHANNEL_TOTALS})")
AVG_MARKUP_BY_CATEGORY_SQL = CLEANED_TABLES_SQL + _MARKUP_BY_CATEGORY
AVG_MARGIN_BY_CATEGORY_SQL = CLEANED_TABLES_SQL + (
    "SELECT category, ROUND(AVG(CAST(unit_margin AS DOUBLE)), 4) AS avg_unit_margin FROM sales_report "
    "WHERE category IS NOT NULL GROUP BY category")
BEST_SELLING_PRODUCT_SQL = CLEANED_TABLES_SQL + f"SELECT * FROM ({_UNITS}) ORDER BY total_units DESC, product_id LIMIT 1"
TOP_CHANNEL_SQL = CLEANED_TABLES_SQL + (
    f"SELECT channel, CAST(revenue AS DOUBLE) AS total_revenue FROM ({_CHANNEL_TOTALS}) "
    "ORDER BY revenue DESC, channel LIMIT 1")
MONTHLY_REVENUE_BY_CATEGORY_SQL = CLEANED_TABLES_SQL + (
    "SELECT sale_month, category, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS sale_count "
    "FROM sales_report WHERE sale_month IS NOT NULL AND category IS NOT NULL GROUP BY sale_month, category")
MONTHLY_REVENUE_BY_CHANNEL_SQL = CLEANED_TABLES_SQL + (
    "SELECT sale_month, channel, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS sale_count "
    "FROM sales_processed WHERE sale_month IS NOT NULL AND channel IS NOT NULL GROUP BY sale_month, channel")
CATEGORY_CHANNEL_CUBE_SQL = CLEANED_TABLES_SQL + """
SELECT CASE GROUPING(category, channel) WHEN 0 THEN 'category_channel' WHEN 1 THEN 'category'
            WHEN 2 THEN 'channel' ELSE 'total' END AS level,
       category, channel, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS sale_count
FROM sales_report WHERE category IS NOT NULL AND channel IS NOT NULL
GROUP BY CUBE (category, channel)
"""
TOP_PRODUCTS_BY_CATEGORY_SQL = CLEANED_TABLES_SQL + """
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, total_units FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_units DESC, product_id) AS rnk FROM (
    SELECT category, product_id, product_name, SUM(CAST(quantity AS BIGINT)) AS total_units FROM sales_report
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY category, product_id, product_name))
WHERE rnk <= 5
"""
DAILY_REVENUE_MOVING_AVERAGE_SQL = CLEANED_TABLES_SQL + """
SELECT sale_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7
         AS avg_7d
FROM (SELECT sale_date, SUM(revenue) AS rev FROM sales_processed WHERE sale_date IS NOT NULL GROUP BY sale_date)
"""
CATEGORY_REVENUE_SHARE_SQL = CLEANED_TABLES_SQL + f"""
SELECT category, total_sales, total_sales * 100 / SUM(total_sales) OVER () AS share_pct FROM ({_CATEGORY_TOTALS})
"""
SUPPLIER_REVENUE_SQL = CLEANED_TABLES_SQL + """
SELECT p.supplier, CAST(SUM(r.rev) AS DOUBLE) AS total_revenue, COUNT(*) AS product_count
FROM (SELECT product_id, SUM(revenue) AS rev FROM sales_processed WHERE product_id IS NOT NULL GROUP BY product_id) r
JOIN products_processed p ON r.product_id = p.product_id GROUP BY p.supplier
"""
REVENUE_GAP_BY_PRODUCT_SQL = CLEANED_TABLES_SQL + """
SELECT p.product_id, p.product_revenue, t.true_revenue, CAST(t.true_revenue - p.product_revenue AS DECIMAL(20,2)) AS gap
FROM products_processed p JOIN (
  SELECT product_id, CAST(SUM(revenue) AS DECIMAL(20,2)) AS true_revenue FROM sales_processed
  WHERE product_id IS NOT NULL GROUP BY product_id) t ON p.product_id = t.product_id
"""


def _low_performers_sql(measure: str) -> str:
    return CLEANED_TABLES_SQL + f"""
SELECT * FROM (
  SELECT p.product_id, p.product_name, p.category, COALESCE(s.sale_count, 0) AS sale_count,
         COALESCE(s.total_sold, 0) AS total_sold
  FROM distinct_products p LEFT JOIN (
    SELECT product_id, COUNT(*) AS sale_count, SUM(CAST(quantity AS BIGINT)) AS total_sold FROM sales_processed
    WHERE product_id IS NOT NULL GROUP BY product_id) s ON p.product_id = s.product_id)
WHERE {measure} < 2
"""


LOW_PERFORMERS_SQL = _low_performers_sql("sale_count")
LOW_PERFORMERS_BY_UNITS_SQL = _low_performers_sql("total_sold")
REPORT_SUMMARY_SQL = CLEANED_TABLES_SQL + f"""
SELECT 'revenue_by_category' AS section, category AS key, CAST(NULL AS VARCHAR) AS label, total_sales AS value
FROM ({_CATEGORY_TOTALS})
UNION ALL
SELECT * FROM (SELECT 'best_selling_product', product_id, product_name, CAST(total_units AS DOUBLE)
               FROM ({_UNITS}) ORDER BY total_units DESC, product_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_channel', channel, CAST(NULL AS VARCHAR), CAST(revenue AS DOUBLE)
               FROM ({_CHANNEL_TOTALS}) ORDER BY revenue DESC, channel LIMIT 1)
UNION ALL
SELECT 'avg_markup_by_category', category, CAST(NULL AS VARCHAR), avg_markup_pct FROM ({_MARKUP_BY_CATEGORY})
"""
EXPORTED_CATEGORY_TOTALS_SQL = CLEANED_TABLES_SQL + (
    "SELECT category, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_sales FROM sales_report "
    "WHERE category IS NOT NULL GROUP BY category")
REVENUE_BY_DAY_CHANNEL_SQL = CLEANED_TABLES_SQL + (
    "SELECT sale_date, channel, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS sale_count "
    "FROM sales_processed WHERE sale_date IS NOT NULL AND channel IS NOT NULL GROUP BY sale_date, channel")
PRODUCTS_ABC_SQL = CLEANED_TABLES_SQL + """
, totals AS (SELECT p.product_id, COALESCE(SUM(s.revenue), 0) AS total_revenue FROM distinct_products p
             LEFT JOIN sales_processed s ON p.product_id = s.product_id GROUP BY 1),
ranked AS (SELECT *, ROW_NUMBER() OVER w AS revenue_rank, SUM(total_revenue) OVER w AS upto, SUM(total_revenue) OVER () AS whole
           FROM totals WINDOW w AS (ORDER BY total_revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue, revenue_rank,
       CASE WHEN whole > 0 THEN CAST(upto AS DOUBLE) / CAST(whole AS DOUBLE) END AS cumulative_share,
       CASE WHEN whole <= 0 THEN 'C' WHEN (upto - total_revenue) * 100 < whole * 80 THEN 'A'
            WHEN (upto - total_revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
