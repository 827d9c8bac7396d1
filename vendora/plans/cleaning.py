"""Typing and cleaning of the raw feeds.

The feeds arrive as text.  Numbers are read with ``functions.parse_decimal`` /
``parse_whole`` and dates with ``parse_iso_date``; unreadable values become NULL and no
value ever fails a job.  The sales feed is reduced to the latest landed version of each
sale before anything is counted; the product feed to one row per product code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from vendora.functions import half_up_div, is_blank, month_label, parse_decimal, parse_iso_date, parse_whole
from vendora.operators.dedupe import latest_by
from vendora.operators.joins import lookup_join

#: Label given to a product whose supplier is missing (null or the empty text).
SUPPLIER_MISSING_LABEL = "Não informado"
#: A sale's missing price is its product's cost times this factor; it is also the list-price factor.
PRICE_FROM_COST_FACTOR = Decimal("1.3")


def run_timestamp(run_ts=None) -> Column:
    """The processing time stamped on loaded rows: a fixed value when given, else now."""
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def conform_sales_types(sales: DataFrame) -> DataFrame:
    """Every raw sales row with quantity as INT, sale_price as DECIMAL(10,2) and sale_date as DATE."""
    return sales.select(
        "sale_id", "product_id",
        parse_whole("quantity").alias("quantity"),
        parse_decimal("sale_price").alias("sale_price"),
        parse_iso_date("sale_date").alias("sale_date"),
        "channel", "extracted_at",
    )


def latest_sales(sales: DataFrame) -> DataFrame:
    """The latest landed version of each sale (greatest extracted_at); exact copies count once."""
    return latest_by(sales, "sale_id", "extracted_at")


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product code.  Rows sharing a product_id are copies, so any one is kept."""
    return products.dropDuplicates(["product_id"])


def price_from_cost(cost) -> Column:
    """cost × 1.3, rounded half-up to cents, in exact decimal arithmetic."""
    c = F.col(cost) if isinstance(cost, str) else cost
    return F.round(c * F.lit(PRICE_FROM_COST_FACTOR), 2).try_cast("decimal(10,2)")


def impute_cost_by_category(products: DataFrame) -> DataFrame:
    """Distinct products with parsed cost, their category's mean known cost and the filled cost.

    The category mean is computed as one grouped aggregate (sum and count, combined
    map-side) and joined back, rather than a window that would send a whole category to
    one task.  The mean used to fill is rounded half-up from the exact sum and count.
    """
    typed = distinct_products(products).withColumn("cost_price", parse_decimal("cost_price"))
    means = (typed.where(F.col("category").isNotNull() & F.col("cost_price").isNotNull())
                  .groupBy("category")
                  .agg(F.sum("cost_price").alias("_cost_sum"), F.count("cost_price").alias("_cost_n")))
    joined = typed.join(means, "category", "left")
    return (joined
            .withColumn("category_mean", F.col("_cost_sum").cast("double") / F.col("_cost_n"))
            .withColumn("imputed_cost", F.coalesce(
                F.col("cost_price"),
                half_up_div("_cost_sum", "_cost_n").cast("decimal(10,2)")))
            .drop("_cost_sum", "_cost_n"))


def clean_products(products: DataFrame, supplier_label: str = SUPPLIER_MISSING_LABEL) -> DataFrame:
    """Distinct products with imputed cost, labelled supplier and list price (no sales totals)."""
    imputed = impute_cost_by_category(products)
    supplier = F.when(F.col("supplier").isNull() | (F.col("supplier") == ""),
                      F.lit(supplier_label)).otherwise(F.col("supplier"))
    return imputed.select(
        "product_id", "product_name", "category",
        F.col("imputed_cost").alias("cost_price"),
        supplier.alias("supplier"),
        "status",
        price_from_cost("imputed_cost").alias("list_price"),
    )


def impute_sale_price(sales: DataFrame, products: DataFrame, hot_keys: list | None = None) -> DataFrame:
    """Current sales with the given price, the product's imputed cost and the filled price.

    The cost is looked up by exact product_id, never by row position.  ``hot_keys`` lists
    product codes holding a large share of the sales; their rows join against a broadcast
    of just those products (see ``operators.joins.lookup_join``).
    """
    current = latest_sales(sales).select(
        "sale_id", "product_id", parse_decimal("sale_price").alias("given_price"))
    costs = impute_cost_by_category(products).select(
        "product_id", F.col("imputed_cost").alias("product_cost"))
    joined = lookup_join(current, costs, "product_id", hot_keys)
    from_cost = price_from_cost("product_cost")
    return joined.select(
        "sale_id", "product_id", "given_price", "product_cost",
        F.coalesce("given_price", from_cost, F.lit(Decimal("0.00")).cast("decimal(10,2)")).alias("sale_price"),
        F.when(F.col("given_price").isNotNull(), "given")
         .when(from_cost.isNotNull(), "cost").otherwise("zero").alias("price_source"),
    )


def product_costs(products: DataFrame) -> DataFrame:
    """(product_id, product_cost): each distinct product's imputed cost, the price-fill lookup."""
    return impute_cost_by_category(products).select(
        "product_id", F.col("imputed_cost").alias("product_cost"))


def clean_sales(sales: DataFrame, costs: DataFrame, run_ts=None, hot_keys: list | None = None,
                latest_only: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest version of each sale in ``sales``, typed, with prices and quantities filled.

    ``costs`` is ``product_costs(products)``; its columns named in ``keep`` are added to the sales.  A missing price is the product's imputed
    cost × 1.3 (exact product_id match), else 0; a missing quantity is 0.  Sales of
    products missing from the catalog are kept.  ``latest_only=False`` cleans every row
    as it is, for stores that keep all versions and pick the newest when read.

    Unless ``keep`` asks for product columns, only the rows without a price take part in the
    lookup, before the latest versions are picked, so the other rows are shuffled once.  The
    sales are then read twice and must give the same rows both times.

    Revenue is wide enough for any quantity and price.  Loading a table with a narrower
    column fails on a value that does not fit, so no revenue goes missing.
    """
    typed = conform_sales_types(sales)
    latest = latest_sales if latest_only else lambda rows: rows
    price = F.coalesce("sale_price", price_from_cost("product_cost"),
                       F.lit(Decimal("0.00")).cast("decimal(10,2)"))
    if keep:
        priced = lookup_join(latest(typed), costs, "product_id", hot_keys).withColumn("sale_price", price)
    else:
        unpriced = lookup_join(typed.where(F.col("sale_price").isNull()), costs.select("product_id", "product_cost"), "product_id", hot_keys)
        filled = unpriced.withColumn("sale_price", price).select(*typed.columns)
        priced = latest(typed.where(F.col("sale_price").isNotNull()).unionByName(filled))
    return (priced
            .withColumn("quantity", F.coalesce("quantity", F.lit(0)))
            .select(
                "sale_id", "product_id", "quantity", "sale_price", "sale_date", "channel", "extracted_at",
                (F.col("quantity") * F.col("sale_price")).cast("decimal(20,2)").alias("revenue"),
                month_label("sale_date").alias("sale_month"),
                run_timestamp(run_ts).alias("processed_at"), *keep,
            ))


def sales_processed(sales: DataFrame, products: DataFrame, run_ts=None,
                    hot_keys: list | None = None) -> DataFrame:
    """Cleaned current sales: typed, prices and quantities filled, revenue and sale month."""
    return clean_sales(sales, product_costs(products), run_ts, hot_keys)


def sales_totals(processed_sales: DataFrame) -> DataFrame:
    """Sums of the cleaned sales per product and channel, from which coarser totals can be added up."""
    return (processed_sales.groupBy("product_id", "channel")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_sold"),
                 F.sum("sale_price").cast("decimal(20,2)").alias("price_sum"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def rollup_of_totals(totals: DataFrame) -> DataFrame:
    """What ``sales_rollup`` gives for the sales behind ``sales_totals``, with their revenue."""
    return _with_mean_price(
        totals.where(F.col("product_id").isNotNull()).groupBy("product_id")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("total_sold").alias("total_sold"),
             F.sum("price_sum").cast("decimal(20,2)").alias("price_sum"), F.sum("revenue").alias("revenue")))


def _with_mean_price(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("avg_sale_price", half_up_div("price_sum", "sale_count").cast("decimal(10,2)"))


def sales_rollup(processed_sales: DataFrame) -> DataFrame:
    """Per product code of the cleaned sales: number of sales, units, price sum and mean price.

    The mean is unweighted (each sale's filled price counts once, zeros included) and is
    rounded half-up from the exact sum and count.  Grouping is a partial + final
    aggregate, so a product holding a large share of the sales is combined map-side.
    """
    return _with_mean_price(
        processed_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sale_count"),
             F.sum(F.col("quantity").cast("bigint")).alias("total_sold"),
             F.sum("sale_price").cast("decimal(20,2)").alias("price_sum")))


def products_processed(products: DataFrame, processed_sales: DataFrame, run_ts=None,
                       supplier_label: str = SUPPLIER_MISSING_LABEL) -> DataFrame:
    """Cleaned products with the totals of their cleaned sales."""
    return products_with_totals(clean_products(products, supplier_label), sales_rollup(processed_sales), run_ts)


def products_with_totals(cleaned_products: DataFrame, rollup: DataFrame, run_ts=None) -> DataFrame:
    """Cleaned products beside their row of ``sales_rollup``.

    total_sold is 0 and avg_sale_price the list price for unsold products;
    product_revenue = units × the unrounded mean price, half-up to cents.  Each side is
    one row per product code, so the join neither fans out nor meets a hot key.
    """
    joined = cleaned_products.join(rollup, "product_id", "left")
    revenue = half_up_div(F.col("total_sold").cast("decimal(20,0)") * F.col("price_sum"), "sale_count")
    return joined.select(
        "product_id", "product_name", "category", "cost_price", "supplier", "status", "list_price",
        F.coalesce("total_sold", F.lit(0).cast("bigint")).alias("total_sold"),
        F.coalesce("avg_sale_price", "list_price").alias("avg_sale_price"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("product_revenue"),
        run_timestamp(run_ts).alias("processed_at"),
    )


def sales_report(processed_sales: DataFrame, processed_products: DataFrame, run_ts=None,
                 hot_keys: list | None = None) -> DataFrame:
    """Each cleaned sale with its product's name and category, its revenue and unit margin.

    unit_margin = sale price − the product's (imputed) cost, per unit; NULL for unknown
    products or unknown cost.
    """
    dims = processed_products.select("product_id", "product_name", "category",
                                     F.col("cost_price").alias("_cost"))
    return report_columns(lookup_join(processed_sales, dims, "product_id", hot_keys), run_ts)


def sales_report_of_feeds(sales: DataFrame, products: DataFrame, run_ts=None, hot_keys: list | None = None) -> DataFrame:
    """The sales report straight from the feeds: one lookup gives cost, name and category of each sale."""
    return report_columns(sales_with_product(sales, products, run_ts, hot_keys), run_ts)


def sales_with_product(sales: DataFrame, products: DataFrame, run_ts=None, hot_keys: list | None = None) -> DataFrame:
    """The cleaned sales with their product's name, category and cost (``_cost``), found by one lookup."""
    facts = clean_products(products).select("product_id", "product_name", "category", F.col("cost_price").alias("product_cost"))
    cleaned = clean_sales(sales, facts, run_ts, hot_keys, keep=("product_name", "category", "product_cost"))
    return cleaned.withColumnRenamed("product_cost", "_cost")


def report_columns(sales_with_product: DataFrame, run_ts=None) -> DataFrame:
    """The sales report from cleaned sales that have their product's columns beside them."""
    return sales_with_product.select(
        "sale_id", "product_id", "product_name", "category", "quantity", "revenue",
        (F.col("sale_price") - F.col("_cost")).try_cast("decimal(10,2)").alias("unit_margin"),
        "channel", "sale_month",
        run_timestamp(run_ts).alias("processed_at"),
    )


def sales_with_product_totals(processed_sales: DataFrame, processed_products: DataFrame,
                              hot_keys: list | None = None) -> DataFrame:
    """Each cleaned sale beside its product's name, category and whole-product totals."""
    dims = processed_products.select("product_id", "product_name", "category",
                                     "total_sold", "product_revenue")
    joined = lookup_join(processed_sales, dims, "product_id", hot_keys)
    return joined.select(
        "sale_id", "product_id", "product_name", "category", "quantity", "sale_price",
        "sale_date", "channel", "total_sold", "product_revenue",
    )


def product_markup(processed_products: DataFrame) -> DataFrame:
    """Percentage markup of each product's mean sale price, and of its list price, over cost."""
    def markup(price: str) -> Column:
        cost = F.col("cost_price")
        return F.when(cost != 0, (F.col(price) - cost).cast("double") / cost.cast("double") * 100)

    return processed_products.select(
        "product_id", "category", "cost_price", "avg_sale_price",
        markup("avg_sale_price").alias("markup_pct"),
        markup("list_price").alias("list_markup_pct"),
    )


def quarantine_bad_sales(sales: DataFrame) -> DataFrame:
    """Current sales with at least one present but unreadable quantity, price or date text.

    Missing values (NULL, empty or white space only) are not bad; the raw texts are kept.
    """
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_blank(c)

    bad_q = present("quantity") & parse_whole("quantity").isNull()
    bad_p = present("sale_price") & parse_decimal("sale_price").isNull()
    bad_d = present("sale_date") & parse_iso_date("sale_date").isNull()
    flagged = latest_sales(sales).select(
        "sale_id", "quantity", "sale_price", "sale_date",
        bad_q.alias("bad_quantity"), bad_p.alias("bad_price"), bad_d.alias("bad_date"))
    return flagged.where(F.col("bad_quantity") | F.col("bad_price") | F.col("bad_date"))


# ---------------------------------------------------------------- reference SQL
#
# The cleaning rules written as plain SQL over the raw tables (products, product_sales),
# used by the tests as an independent statement of what the DataFrame code computes.
# Money stays DECIMAL; means are rounded half-up from exact integer cents.

def _half_up_sql(total: str, count: str, precision: int = 10) -> str:
    """SQL for total / count rounded half-up to cents, exactly (total has two decimals)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"(SIGN({cents}) * ((2 * ABS({cents}) + ({count})) // (2 * ({count}))))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL({precision},2))"


def _money_sql(text: str) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST(TRIM({text}) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))"


def _whole_sql(text: str) -> str:
    d = f"TRY_CAST(TRIM({text}) AS DECIMAL(38,18))"
    return f"CASE WHEN {d} = FLOOR({d}) THEN TRY_CAST({d} AS INTEGER) END"


def _date_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"


CLEANED_TABLES_SQL = f"""
WITH latest_sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM product_sales)
  WHERE rn = 1),
distinct_products AS (SELECT DISTINCT * FROM products),
typed_products AS (
  SELECT product_id, product_name, category, {_money_sql('cost_price')} AS cost_price, supplier, status
  FROM distinct_products),
category_costs AS (
  SELECT category, SUM(cost_price) AS cost_sum, COUNT(cost_price) AS cost_n
  FROM typed_products WHERE category IS NOT NULL AND cost_price IS NOT NULL GROUP BY category),
imputed_products AS (
  SELECT p.*, c.cost_sum / c.cost_n AS category_mean,
         COALESCE(p.cost_price, {_half_up_sql('c.cost_sum', 'c.cost_n')}) AS imputed_cost
  FROM typed_products p LEFT JOIN category_costs c ON p.category = c.category),
typed_sales AS (
  SELECT sale_id, product_id, {_whole_sql('quantity')} AS quantity, {_money_sql('sale_price')} AS sale_price,
         {_date_sql('sale_date')} AS sale_date, channel, extracted_at
  FROM latest_sales),
priced_sales AS (
  SELECT s.sale_id, s.product_id, s.sale_price AS given_price, p.imputed_cost AS product_cost,
         COALESCE(s.sale_price, TRY_CAST(ROUND(p.imputed_cost * 1.3, 2) AS DECIMAL(10,2)),
                  CAST(0 AS DECIMAL(10,2))) AS sale_price,
         CASE WHEN s.sale_price IS NOT NULL THEN 'given'
              WHEN p.imputed_cost IS NOT NULL THEN 'cost' ELSE 'zero' END AS price_source,
         COALESCE(s.quantity, 0) AS quantity, s.sale_date, s.channel, s.extracted_at
  FROM typed_sales s LEFT JOIN imputed_products p ON s.product_id = p.product_id),
sales_processed AS (
  SELECT sale_id, product_id, quantity, sale_price, sale_date, channel, extracted_at,
         CAST(quantity * sale_price AS DECIMAL(20,2)) AS revenue, strftime(sale_date, '%Y-%m') AS sale_month
  FROM priced_sales),
sales_rollup AS (
  SELECT product_id, COUNT(*) AS sale_count, SUM(CAST(quantity AS BIGINT)) AS total_sold,
         CAST(SUM(sale_price) AS DECIMAL(20,2)) AS price_sum
  FROM sales_processed WHERE product_id IS NOT NULL GROUP BY product_id),
products_processed AS (
  SELECT p.product_id, p.product_name, p.category, p.imputed_cost AS cost_price,
         CASE WHEN p.supplier IS NULL OR p.supplier = '' THEN 'Não informado' ELSE p.supplier END AS supplier,
         p.status, TRY_CAST(ROUND(p.imputed_cost * 1.3, 2) AS DECIMAL(10,2)) AS list_price,
         COALESCE(r.total_sold, 0) AS total_sold,
         COALESCE({_half_up_sql('r.price_sum', 'r.sale_count')},
                  TRY_CAST(ROUND(p.imputed_cost * 1.3, 2) AS DECIMAL(10,2))) AS avg_sale_price,
         COALESCE({_half_up_sql('CAST(r.total_sold AS DECIMAL(20,0)) * r.price_sum', 'r.sale_count', 12)},
                  CAST(0 AS DECIMAL(20,2))) AS product_revenue
  FROM imputed_products p LEFT JOIN sales_rollup r ON p.product_id = r.product_id),
sales_report AS (
  SELECT s.sale_id, s.product_id, p.product_name, p.category, s.quantity, s.revenue,
         CAST(s.sale_price - p.cost_price AS DECIMAL(10,2)) AS unit_margin, s.channel, s.sale_month
  FROM sales_processed s LEFT JOIN products_processed p ON s.product_id = p.product_id),
sales_with_product_totals AS (
  SELECT s.sale_id, s.product_id, p.product_name, p.category, s.quantity, s.sale_price, s.sale_date,
         s.channel, p.total_sold, p.product_revenue
  FROM sales_processed s LEFT JOIN products_processed p ON s.product_id = p.product_id),
product_markup AS (
  SELECT product_id, category, cost_price, avg_sale_price,
         CASE WHEN cost_price <> 0 THEN CAST(avg_sale_price - cost_price AS DOUBLE) / CAST(cost_price AS DOUBLE) * 100 END
           AS markup_pct,
         CASE WHEN cost_price <> 0 THEN CAST(list_price - cost_price AS DOUBLE) / CAST(cost_price AS DOUBLE) * 100 END
           AS list_markup_pct
  FROM products_processed)
"""

CONFORMED_SALES_SQL = f"""
SELECT sale_id, product_id, {_whole_sql('quantity')} AS quantity, {_money_sql('sale_price')} AS sale_price,
       {_date_sql('sale_date')} AS sale_date, channel, extracted_at
FROM product_sales
"""

LATEST_SALES_SQL = CLEANED_TABLES_SQL + "SELECT * FROM latest_sales"
IMPUTED_COSTS_SQL = (CLEANED_TABLES_SQL
                     + "SELECT product_id, category, cost_price, category_mean, imputed_cost FROM imputed_products")
IMPUTED_PRICES_SQL = (CLEANED_TABLES_SQL + "SELECT sale_id, product_id, given_price, product_cost, sale_price, "
                      "price_source FROM priced_sales")
CLEANED_SALES_SQL = CLEANED_TABLES_SQL + "SELECT * FROM sales_processed"
SALES_ROLLUP_SQL = (CLEANED_TABLES_SQL + "SELECT *, " + _half_up_sql("price_sum", "sale_count")
                    + " AS avg_sale_price FROM sales_rollup")
SALES_WITH_PRODUCT_TOTALS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM sales_with_product_totals"
PRODUCT_MARKUP_SQL = CLEANED_TABLES_SQL + "SELECT * FROM product_markup"
SALES_REPORT_ROWS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM sales_report"

QUARANTINED_SALES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn
                 FROM product_sales) WHERE rn = 1),
flagged AS (
  SELECT sale_id, quantity, sale_price, sale_date,
         (quantity IS NOT NULL AND NOT regexp_full_match(quantity, '\\s*') AND {_whole_sql('quantity')} IS NULL)
           AS bad_quantity,
         (sale_price IS NOT NULL AND NOT regexp_full_match(sale_price, '\\s*') AND {_money_sql('sale_price')} IS NULL)
           AS bad_price,
         (sale_date IS NOT NULL AND NOT regexp_full_match(sale_date, '\\s*') AND {_date_sql('sale_date')} IS NULL)
           AS bad_date
  FROM latest)
SELECT * FROM flagged WHERE bad_quantity OR bad_price OR bad_date
"""
