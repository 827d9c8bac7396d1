"""Values beyond everyday sizes, and outputs that have to be replaced as a whole.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from vendora.functions import parse_iso_date
from vendora.plans import checks, cleaning, reports, sinks
from vendora.schemas import PRODUCT_FEED, SALES_FEED
from vendora.sources.warehouse import Warehouse

LANDED = dt.datetime(2024, 1, 2, 6)


def sale(name, product, quantity, price, date="2024-01-01"):
    return (name, product, quantity, price, date, "Marketplace", LANDED)


def products(spark):
    return spark.createDataFrame([("P1", "One", "Books", "10.00", "S", "Ativo")], PRODUCT_FEED)


def test_large_revenue_stays_in_totals(spark):
    sales = spark.createDataFrame([sale("V1", "P1", "1000000", "1000.00"), sale("V2", "P1", "50000000", "1000.00")], SALES_FEED)
    cleaned = cleaning.sales_processed(sales, products(spark))
    assert sorted(r.revenue for r in cleaned.collect()) == [Decimal("1000000000.00"), Decimal("50000000000.00")]
    assert cleaning.products_processed(products(spark), cleaned).first().product_revenue == Decimal("51000000000.00")


def test_quantities_beyond_the_declared_type_are_unreadable(spark):
    sales = spark.createDataFrame([sale("V1", "gone", "99999999999", "1.00"), sale("V2", "gone", "3", "1.00"), sale("V3", "P1", "5", "1.00")], SALES_FEED)
    assert [tuple(r) for r in checks.check_foreign_key_sales_products(sales, products(spark)).collect()] == [("gone", 2, 3)]


def test_date_followed_by_a_line_break(spark):
    rows = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string").select(parse_iso_date("d").alias("d"))
    assert [r.d for r in rows.collect()] == [None, dt.date(2024, 1, 1)]


def test_share_of_no_revenue(spark):
    rows = spark.createDataFrame([("Books", Decimal("0.00"))], "category string, total_sales decimal(20,2)")
    assert reports.category_revenue_share(rows).first().share_pct is None


def test_export_drops_months_that_are_gone(spark, tmp_dir):
    for date in ("2024-01-01", "2024-02-01"):
        cleaned = cleaning.sales_processed(spark.createDataFrame([sale("V1", "P1", "1", "1.00", date)], SALES_FEED), products(spark))
        months = [r.sale_month for r in sinks.export_sales_partitioned(cleaned, f"{tmp_dir}/export").collect()]
        assert months == [date[:7]]


def test_each_root_has_its_own_tables(spark, tmp_dir):
    for name in ("a", "b"):
        Warehouse(spark, f"{tmp_dir}/{name}").refresh("t", spark.createDataFrame([(name,)], "x string"), [("x", "STRING")])
    assert [Warehouse(spark, f"{tmp_dir}/{name}").table("t").first().x for name in ("a", "b")] == ["a", "b"]
