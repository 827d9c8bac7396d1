"""Checks in one report, incomplete days and unusual prices, each with planted faults.  All rows are made up for the tests."""

import datetime as dt
import logging
import os
from decimal import Decimal

import duckdb
import pytest

from vendora import schemas
from vendora.plans import baskets, checks, jobs, mart, monitoring, orders, reports
from vendora.sources.feeds import FeedFolder
from vendora.sources.warehouse import Warehouse

LANDED = dt.datetime(2024, 3, 1, 6)


def tables(spark, faults):
    """The six tables with one fault for each check, or none."""
    product = ("P1", "A", "Books", "1.00", "S", "Ativo")
    sale = ("V1", "P1", "1", "1.00", "2024-02-01", "Loja", LANDED)
    rows = {"products": [product], "product_sales": [sale], "categories": [(1, "Books")], "employees": [(1, None)],
            "shop_orders": [(1, "C")], "order_details": [(1, "P1", 1.0, 1, 0.0)]}
    if faults:
        rows["products"] += [product, ("P2", "B", "Toys", "cheap", "S", "Ativo")]
        rows["product_sales"] += [sale, ("V2", "gone", "many", "1.00", "2024-02-01", "Loja", LANDED)]
        rows["categories"] += [(2, "A name of more than fifteen characters")]
        rows["employees"] += [(2, 77)]
        rows["order_details"] += [(1, "P1", 1.0, 2, 0.0), (5, "P1", 1.0, 0, 0.0)]
    columns = {"products": schemas.PRODUCT_FEED, "product_sales": schemas.SALES_FEED, "categories": "category_id long, category_name string",
               "employees": "employee_id long, reports_to long", "shop_orders": "order_id long, customer_code string",
               "order_details": "order_id long, product_id string, unit_price double, quantity int, discount double"}
    return {name: spark.createDataFrame(rows[name], columns[name]) for name in rows}


@pytest.mark.parametrize("faults", [False, True])
def test_report_finds_one_planted_fault_per_check(spark, tmp_dir, caplog, faults):
    for name, table in tables(spark, faults).items():
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    with caplog.at_level(logging.WARNING, logger="vendora.plans.monitoring"):
        report = monitoring.data_quality_report(FeedFolder(spark, tmp_dir), Warehouse(spark, f"{tmp_dir}/w")).collect()
    assert len(report) == 11 and {r.check_name for r in report} == {name for name, *_ in monitoring.DATA_CHECKS}
    assert {(r.violations, r.passed) for r in report} == {(int(faults), not faults)}
    assert {r.checked_rows for r in report if r.table_name == "products"} == {3 if faults else 1}
    assert caplog.text.count("found 1 violations") == (11 if faults else 0)


def test_check_that_cannot_run_does_not_stop_the_others(spark, tmp_dir, caplog):
    for name, table in tables(spark, False).items():
        if name != "employees":
            table.write.parquet(f"{tmp_dir}/{name}.parquet")
    report = monitoring.data_quality_report(FeedFolder(spark, tmp_dir), Warehouse(spark, f"{tmp_dir}/w")).collect()
    assert [(r.check_name, r.checked_rows, r.violations) for r in report if not r.passed] == [("check_foreign_key_employees", None, None)]
    assert "check_foreign_key_employees could not run" in caplog.text


def test_incomplete_days(spark, caplog):
    landed = [10, 12, 11, 4, 0, 13, 14, 5]
    rows = [(f"V{day}-{i}", dt.datetime(2024, 1, 1 + day, 6)) for day, n in enumerate(landed) for i in range(n)]
    sales = spark.createDataFrame(rows + rows[:30], "sale_id string, extracted_at timestamp")
    found = monitoring.feed_completeness(sales, usual_days=4).orderBy("landing_date").collect()
    assert [r.landed_rows for r in found] == landed
    assert [r.usual_rows for r in found] == [None] * 4 + [10.5, 7.5, 7.5, 8.5]
    assert [r.incomplete for r in found] == [False] * 4 + [True] + [False] * 3
    with caplog.at_level(logging.WARNING):
        monitoring.feed_completeness_check(spark.createDataFrame(
            [("V", dt.datetime(2024, 1, 1) + dt.timedelta(i)) for i in [*range(28), 29]], "sale_id string, extracted_at timestamp"))
    assert "incomplete on 1 days: 2024-01-29" in caplog.text


def test_price_outliers_at_the_limits(spark):
    prices = ["3.00", "1.00", "9.00", "9.01", "0.99", "3.00", "4.00", "abc", None]
    rows = [(f"V{i}", "P1", "1", p, "2024-01-01", "Loja", LANDED) for i, p in enumerate(prices)]
    rows += [("W1", "P2", "1", "1.00", None, None, LANDED), ("W2", "P2", "1", "4.00", None, None, LANDED), ("X", "gone", "1", "1.00", None, None, LANDED)]
    products = spark.createDataFrame([(p, "", "", "1", "", "") for p in ("P1", "P1", "P2")], schemas.PRODUCT_FEED)
    found = monitoring.price_outliers(spark.createDataFrame(rows, schemas.SALES_FEED), products)
    money = Decimal
    assert {tuple(r) for r in found.collect()} == {
        ("V3", "P1", money("9.01"), money("3.00"), 7), ("V4", "P1", money("0.99"), money("3.00"), 7), ("W2", "P2", money("4.00"), money("1.00"), 2)}


@pytest.mark.parametrize("job, sql", [
    (jobs.feed_completeness_check, monitoring.FEED_COMPLETENESS_SQL), (jobs.quarantine_price_outliers, monitoring.PRICE_OUTLIERS_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL), (jobs.customer_cohort_retention, orders.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.classify_products_abc, reports.PRODUCTS_ABC_SQL), (jobs.consolidate_sales_sources, mart.CONSOLIDATED_SALES_SQL)])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    with duckdb.connect() as db:
        db.execute("SET TimeZone='UTC'")
        for name in ("products", "product_sales", "regional_sales", "shop_orders", "order_details"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')")
        expected = db.execute(sql).fetchall()
    rows = lambda found: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found), key=str)
    assert rows(job(spark, sf001).collect()) == rows(expected)


def test_sale_codes_are_counted_after_they_are_dealt_to_tasks(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("V1", first), ("V1", first), ("V1", second), ("V2", first), ("V3", first), ("V3", first)]
    repeats = checks.check_primary_key_sales(spark.createDataFrame(rows, "sale_id string, extracted_at timestamp"), rows_per_task=2)
    assert "Aggregate" not in repeats._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert sorted(map(tuple, repeats.collect())) == [("V1", 3, 2, 1), ("V3", 2, 1, 1)]
