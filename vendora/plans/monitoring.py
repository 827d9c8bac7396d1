"""Watching the feeds: all data checks in one report, incomplete landing days and unusual prices."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window, functions as F

from vendora.functions import parse_decimal
from vendora.operators.joins import heavy_keys, lookup_join
from vendora.plans import checks, cleaning
from vendora.sources.feeds import FeedFolder, MissingInputError
from vendora.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUALITY_REPORT_DDL = [("check_name", "STRING"), ("table_name", "STRING"), ("checked_rows", "BIGINT"),
                      ("violations", "BIGINT"), ("passed", "BOOLEAN")]

_ROWS = F.count, "*"
_VIOLATIONS = F.sum, "violations"
#: Each check's name, the table it is about, its result over a feed folder, and how that counts the violations.
DATA_CHECKS = [
    ("check_primary_key_products", "products", lambda f: checks.check_primary_key_products(f.products()), _ROWS),
    ("check_primary_key_sales", "product_sales", lambda f: checks.check_primary_key_sales(f.sales()), _ROWS),
    ("check_primary_key_order_details", "order_details", lambda f: checks.check_primary_key_order_details(f.order_details()), _ROWS),
    ("check_foreign_key_sales_products", "product_sales",
     lambda f: checks.check_foreign_key_sales_products(f.sales(), f.products()), _ROWS),
    ("check_foreign_key_order_details", "order_details",
     lambda f: checks.check_foreign_key_order_details(f.order_details(), f.shop_orders(), f.products()), _ROWS),
    ("check_foreign_key_employees", "employees", lambda f: checks.check_foreign_key_employees(f.employees()), _ROWS),
    ("check_foreign_key_products_categories", "products",
     lambda f: checks.check_foreign_key_products_categories(f.products(), f.categories()), _ROWS),
    ("check_column_rules_products", "products", lambda f: checks.check_column_rules_products(f.products()), _VIOLATIONS),
    ("check_column_rules_categories", "categories", lambda f: checks.check_column_rules_categories(f.categories()), _VIOLATIONS),
    ("check_column_rules_order_details", "order_details",
     lambda f: checks.check_column_rules_order_details(f.order_details()), _VIOLATIONS),
    ("quarantine_bad_sales", "product_sales", lambda f: cleaning.quarantine_bad_sales(f.sales()), _ROWS),
]


def data_quality_report(feeds: FeedFolder, warehouse: Warehouse) -> DataFrame:
    """Run every data check, write table ``data_quality_report`` and return it: one row per check.

    A check with violations is logged and has not passed.  One that cannot run at all, for example
    because a table or column is missing, has not passed either and has no number of violations;
    the others still run.
    """
    rows, counts = [], {}
    for name, table, find, (total, column) in DATA_CHECKS:
        violations = None
        try:
            if table not in counts:
                counts[table] = feeds.table(table).count()
            violations = find(feeds).agg(F.coalesce(total(column), F.lit(0))).first()[0]
        except (PySparkException, MissingInputError):
            log.exception("%s could not run", name)
        if violations:
            log.warning("%s found %d violations in %s", name, violations, table)
        rows.append((name, table, counts.get(table), violations, violations == 0))
    report = warehouse.spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in QUALITY_REPORT_DDL))
    warehouse.refresh("data_quality_report", report, QUALITY_REPORT_DDL)
    return warehouse.table("data_quality_report")


def feed_completeness(sales: DataFrame, usual_days: int = 28, share: float = 0.5) -> DataFrame:
    """Rows landed per calendar day (UTC), and whether they are fewer than ``share`` of the usual number.

    Usual is the median of the ``usual_days`` days before; the first days have none.  Exact copies
    count once and days without rows count as 0.  The ordered window runs over one row per day.
    """
    landed = (sales.where(F.col("extracted_at").isNotNull()).groupBy(F.to_date("extracted_at").alias("landing_date"))
              .agg(F.count_distinct("sale_id", "extracted_at").alias("landed_rows")))
    first_last = landed.agg(F.min("landing_date").alias("first"), F.max("landing_date").alias("last")).where("first is not null")
    calendar = first_last.select(F.explode(F.sequence("first", "last")).alias("landing_date"))
    daily = calendar.join(landed, "landing_date", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0).cast("bigint")))
    before = Window.orderBy(F.unix_date("landing_date")).rangeBetween(-usual_days, -1)
    earlier = daily.withColumn("earlier", F.sort_array(F.collect_list("landed_rows").over(before)))
    middle = (F.col("earlier")[(usual_days - 1) // 2] + F.col("earlier")[usual_days // 2]) / 2
    usual = F.when(F.size("earlier") == usual_days, middle)
    return earlier.select("landing_date", "landed_rows", usual.alias("usual_rows")).withColumn(
        "incomplete", F.coalesce(F.col("landed_rows") < F.col("usual_rows") * share, F.lit(False)))


def feed_completeness_check(sales: DataFrame) -> DataFrame:
    """``feed_completeness``, with an alert in the log that names the incomplete days."""
    found = feed_completeness(sales).checkpoint()
    days = [str(r[0]) for r in found.where("incomplete").select("landing_date").orderBy("landing_date").collect()]
    if days:
        log.warning("ALERT: the sales feed is incomplete on %d days: %s", len(days), ", ".join(days))
    return found


PRICE_OUTLIERS_DDL = [("sale_id", "STRING"), ("product_id", "STRING"), ("given_price", "DECIMAL(10,2)"),
                      ("usual_price", "DECIMAL(10,2)"), ("price_count", "BIGINT")]


def price_outliers(sales: DataFrame, products: DataFrame, factor: int | Fraction = 3) -> DataFrame:
    """Current sales priced above ``factor`` times, or below one such part of, their product's median price.

    The median is exact, the lower of two middle prices.  It is taken from the number of sales at
    each distinct price, counted map-side, so a product with very many sales is no burden.
    """
    priced = (cleaning.latest_sales(sales).select("sale_id", "product_id", parse_decimal("sale_price").alias("given_price"))
              .where(F.col("given_price").isNotNull())
              .join(products.select("product_id").distinct(), "product_id", "left_semi"))
    by_price = priced.groupBy("product_id", "given_price").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("product_id").orderBy("given_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("product_id")
    ranked = by_price.select("product_id", "given_price", F.sum("n").over(upto).alias("upto"), F.sum("n").over(whole).alias("price_count"))
    usual = (ranked.where(F.col("upto") * 2 >= F.col("price_count")).groupBy("product_id")
             .agg(F.min("given_price").alias("usual_price"), F.first("price_count").alias("price_count")))
    joined = lookup_join(priced, usual, "product_id", heavy_keys(sales, "product_id"))
    above, below = Fraction(factor).numerator, Fraction(factor).denominator
    given, median = F.col("given_price"), F.col("usual_price")
    return joined.where((given * below > median * above) | (given * above < median * below)).select(*[c for c, _ in PRICE_OUTLIERS_DDL])


def quarantine_price_outliers(sales: DataFrame, products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the sales with unusual prices to table ``price_outliers`` and return it."""
    warehouse.refresh("price_outliers", price_outliers(sales, products), PRICE_OUTLIERS_DDL)
    return warehouse.table("price_outliers")


PRICE_OUTLIERS_SQL = cleaning.CLEANED_TABLES_SQL + """
, priced AS (SELECT sale_id, product_id, given_price FROM priced_sales
             WHERE given_price IS NOT NULL AND product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
usual AS (SELECT product_id, quantile_disc(given_price, 0.5) AS usual_price, COUNT(*) AS price_count FROM priced GROUP BY 1)
SELECT sale_id, p.product_id, given_price, usual_price, price_count FROM priced p JOIN usual u ON p.product_id = u.product_id
WHERE given_price > 3 * usual_price OR 3 * given_price < usual_price
"""
FEED_COMPLETENESS_SQL = """
WITH landed AS (SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS d, COUNT(DISTINCT (sale_id, extracted_at)) AS n FROM product_sales GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM landed),
daily AS (SELECT days.d, COALESCE(n, 0) AS n, ROW_NUMBER() OVER (ORDER BY days.d) AS i FROM days LEFT JOIN landed ON days.d = landed.d),
usual AS (SELECT d, n, CASE WHEN i > 28 THEN CAST(median(n) OVER (ORDER BY i ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS DOUBLE) END AS u FROM daily)
SELECT d AS landing_date, n AS landed_rows, u AS usual_rows, COALESCE(n < u / 2, FALSE) AS incomplete FROM usual
"""
