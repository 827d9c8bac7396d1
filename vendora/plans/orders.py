"""Reports over the store order tables (shop_orders, order_details).

Order lines are first reduced to one row per order (line count, gross and net value)
with a partial + final aggregate, and only that per-order table is joined to the
orders.  Both sides of that join are keyed by order_id, one row per key, so it neither
fans out nor meets a hot key; a customer or employee with a large share of the orders
is handled by the grouped aggregates that follow, which combine map-side.

Money here is the stored float/double values, computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vendora.functions import month_label


def line_gross() -> Column:
    return F.col("unit_price").cast("double") * F.col("quantity")


def line_net() -> Column:
    return F.col("unit_price").cast("double") * F.col("quantity") * (F.lit(1.0) - F.col("discount").cast("double"))


def order_line_totals(order_details: DataFrame) -> DataFrame:
    """One row per order_id of the lines: line_count, gross and net (every line counts)."""
    return (order_details.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(line_gross()).alias("gross"),
                 F.sum(line_net()).alias("net")))


def orders_with_net(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Every order with its line_count, gross and net (0 for an order without lines)."""
    lines = order_line_totals(order_details)
    joined = shop_orders.join(lines, "order_id", "left")
    return (joined
            .withColumn("line_count", F.coalesce("line_count", F.lit(0).cast("bigint")))
            .withColumn("gross", F.coalesce("gross", F.lit(0.0)))
            .withColumn("net", F.coalesce("net", F.lit(0.0))))


def order_totals(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per order: line count, gross, net after discounts, freight and net + freight."""
    o = orders_with_net(shop_orders.select("order_id", "customer_code", "order_date", "freight"),
                        order_details)
    return o.select("order_id", "customer_code", "order_date", "line_count", "gross", "net",
                    "freight", (F.col("net") + F.col("freight")).alias("total"))


def late_shipments(shop_orders: DataFrame) -> DataFrame:
    """Orders shipped after their required date, with the number of days late."""
    days = F.datediff("shipped_date", "required_date")
    return (shop_orders.where(F.col("shipped_date").isNotNull() & (days > 0))
            .select("order_id", "employee_id", "required_date", "shipped_date",
                    days.cast("int").alias("days_late")))


def employee_order_net(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per non-null employee_id of the orders: order_count and net_revenue."""
    o = orders_with_net(shop_orders.select("order_id", "employee_id").where(F.col("employee_id").isNotNull()),
                        order_details)
    return (o.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net_revenue")))


def employee_sales_performance(employees: DataFrame, shop_orders: DataFrame,
                               order_details: DataFrame) -> DataFrame:
    """Per employee: orders handled and their net value (0 and 0 without orders)."""
    per_emp = employee_order_net(shop_orders, order_details)
    joined = employees.select("employee_id", "last_name", "first_name").join(per_emp, "employee_id", "left")
    return joined.select(
        "employee_id", "last_name", "first_name",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"))


def customer_order_summary(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date and net value ordered."""
    o = orders_with_net(shop_orders.select("order_id", "customer_code", "order_date"), order_details)
    return (o.groupBy("customer_code")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.sum("net").alias("net_revenue")))


def revenue_by_ship_country_month(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Net order value and number of orders per destination country and order month."""
    o = orders_with_net(shop_orders.select("order_id", "ship_country", "order_date"), order_details)
    return (o.groupBy("ship_country", month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net_revenue")))


def freight_by_shipper_month(shop_orders: DataFrame) -> DataFrame:
    """Orders, total and mean freight per shipper and order month."""
    return (shop_orders.groupBy("ship_via", month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("freight").alias("total_freight"))
            .withColumn("avg_freight", F.col("total_freight") / F.col("order_count")))


def product_profit_after_freight(order_details: DataFrame, shop_orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Per product of the store's orders: net revenue less purchase cost and its share of the freight.

    An order's freight is divided over its lines in proportion to their net value, or equally if
    that adds up to 0.  Lines of unknown orders are left out.  ``costs`` is ``product_costs``; the
    profit of a product without a cost is null.
    """
    totals = order_line_totals(order_details).select("order_id", "line_count", F.col("net").alias("order_net"))
    freights = shop_orders.select("order_id", "freight").join(totals, "order_id")
    lines = order_details.select("order_id", "product_id", "quantity", line_net().alias("net")).join(freights, "order_id")
    share = F.col("freight") * F.when(F.col("order_net") == 0, 1 / F.col("line_count")).otherwise(F.try_divide("net", "order_net"))
    products = lines.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("total_units"),
                                               F.sum("net").alias("net_revenue"), F.sum(share).alias("freight_share"))
    cost = F.col("total_units") * F.col("product_cost").cast("double")
    return products.join(costs, "product_id", "left").select(
        "product_id", "total_units", "net_revenue", cost.alias("product_cost"), "freight_share",
        (F.col("net_revenue") - cost - F.col("freight_share")).alias("profit"))


def customer_cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month.

    A customer becomes one row with the months of their orders, combined map-side, so one who places
    many orders gathers nothing.  Everyone orders in their first month, which gives a cohort's size.
    """
    month = F.trunc("order_date", "MM")
    customers = (shop_orders.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("customer_code").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months")))
    active = (customers.select("cohort", F.explode("months").alias("month"))
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") * 100 / F.col("cohort_size")).alias("retention_pct"))


# ---------------------------------------------------------------- reference SQL

_ORDER_NET_SQL = """
WITH lines AS (
  SELECT order_id, COUNT(*) AS line_count, SUM(CAST(unit_price AS DOUBLE) * quantity) AS gross,
         SUM(CAST(unit_price AS DOUBLE) * quantity * (1.0 - CAST(discount AS DOUBLE))) AS net
  FROM order_details GROUP BY order_id),
orders_net AS (
  SELECT o.*, COALESCE(l.line_count, 0) AS line_count, COALESCE(l.gross, 0.0) AS gross, COALESCE(l.net, 0.0) AS net
  FROM shop_orders o LEFT JOIN lines l ON o.order_id = l.order_id)
"""
ORDER_TOTALS_SQL = _ORDER_NET_SQL + (
    "SELECT order_id, customer_code, order_date, line_count, gross, net, freight, net + freight AS total FROM orders_net")
LATE_SHIPMENTS_SQL = """
SELECT order_id, employee_id, required_date, shipped_date, CAST(date_diff('day', required_date, shipped_date) AS INTEGER)
  AS days_late
FROM shop_orders WHERE shipped_date IS NOT NULL AND date_diff('day', required_date, shipped_date) > 0
"""
EMPLOYEE_SALES_PERFORMANCE_SQL = _ORDER_NET_SQL + """
SELECT e.employee_id, e.last_name, e.first_name, COALESCE(o.order_count, 0) AS order_count,
       COALESCE(o.net_revenue, 0.0) AS net_revenue
FROM employees e LEFT JOIN (
  SELECT employee_id, COUNT(*) AS order_count, SUM(net) AS net_revenue FROM orders_net
  WHERE employee_id IS NOT NULL GROUP BY employee_id) o ON e.employee_id = o.employee_id
"""
CUSTOMER_ORDER_SUMMARY_SQL = _ORDER_NET_SQL + """
SELECT customer_code, COUNT(*) AS order_count, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       SUM(net) AS net_revenue
FROM orders_net GROUP BY customer_code
"""
REVENUE_BY_SHIP_COUNTRY_MONTH_SQL = _ORDER_NET_SQL + """
SELECT ship_country, strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS order_count, SUM(net) AS net_revenue
FROM orders_net GROUP BY 1, 2
"""
FREIGHT_BY_SHIPPER_MONTH_SQL = """
SELECT ship_via, strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS order_count, SUM(freight) AS total_freight,
       SUM(freight) / COUNT(*) AS avg_freight
FROM shop_orders GROUP BY 1, 2
"""
CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_code, date_trunc('month', order_date) AS m FROM shop_orders),
cohorts AS (SELECT customer_code, MIN(m) AS c FROM months GROUP BY 1),
sizes AS (SELECT c, COUNT(*) AS n FROM cohorts GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, n AS cohort_size,
       COUNT(*) AS active_customers, COUNT(*) * 100.0 / n AS retention_pct
FROM months JOIN cohorts USING (customer_code) JOIN sizes USING (c) GROUP BY c, m, n
"""
