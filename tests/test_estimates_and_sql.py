import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from vendora.plans import checks, cleaning, estimates, jobs, orders, reports

RUN = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["products", "product_sales", "categories", "shop_orders", "order_details", "employees"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def _rows(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("job, sql", [
    (jobs.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    (jobs.sales_rollup, cleaning.SALES_ROLLUP_SQL),
    (jobs.impute_cost_by_category, cleaning.IMPUTED_COSTS_SQL),
    (jobs.report_summary, reports.REPORT_SUMMARY_SQL),
    (jobs.category_channel_cube, reports.CATEGORY_CHANNEL_CUBE_SQL),
    (jobs.order_totals, orders.ORDER_TOTALS_SQL),
    (jobs.check_column_rules_products, checks.PRODUCT_COLUMN_RULES_SQL),
    (jobs.null_profile, checks.NULL_PROFILE_SQL),
])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001)
    assert _rows(got.collect()) == _rows(duck.execute(sql).fetchall())


def test_distinct_estimates_within_five_percent(spark, sf001):
    sp = jobs.SalesInputs(spark, sf001).sales_processed()
    est = estimates.approx_distinct_products_by_month(sp)
    exact = (sp.where("sale_month is not null").groupBy("sale_month")
             .agg(F.count_distinct("product_id").alias("exact")))
    for r in est.join(exact, "sale_month").collect():
        assert abs(r.distinct_products - r.exact) <= 0.05 * r.exact


def test_heavy_hitters_hold_every_heavy_product(spark, sf001):
    sp = jobs.SalesInputs(spark, sf001).sales_processed()
    units = {r.product_id: r.u for r in sp.where("product_id is not null").groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in estimates.heavy_hitter_products(sp).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.009 * total and abs(got[p] - units[p]) <= 0.001 * total for p in got)


def test_median_is_a_given_price_near_the_middle(spark, sf001):
    inputs = jobs.SalesInputs(spark, sf001)
    priced = cleaning.impute_sale_price(inputs.sales, inputs.products)
    med = estimates.approx_median_sale_price_by_category(priced, inputs.products_processed())
    cats = inputs.products_processed().select("product_id", "category").where("category is not null")
    prices = priced.where("given_price is not null").join(cats, "product_id")
    for r in med.collect():
        vals = sorted(x.given_price for x in prices.where(F.col("category") == r.category).collect())
        assert len(vals) == r.price_count and r.median_price in vals
        lo = sum(1 for v in vals if v < r.median_price)
        hi = sum(1 for v in vals if v <= r.median_price)
        mid = 0.5 * len(vals)
        assert lo - 0.01 * len(vals) - 1 <= mid <= hi + 0.01 * len(vals) + 1


def test_top_k_plans_without_a_full_sort(spark, sf001):
    plan = jobs.best_selling_product(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = jobs.revenue_by_channel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    scans = [line for line in plan.splitlines() if "product_sales.parquet" in line and "ReadSchema" in line]
    assert scans and all("status" not in s for s in scans)
