"""Products bought together, the sales mart, forecasts, cohorts and profits.  All rows are made up for the tests."""

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vendora import schemas
from vendora.operators.aggregates import running_totals
from vendora.plans import baskets, cleaning, forecast, jobs, mart, orders, reports
from vendora.sources.warehouse import Warehouse


@pytest.mark.parametrize("slice_size", [1000, 3])
def test_products_bought_together_equal_brute_force(spark, slice_size):
    random.seed(2)
    names = [f"P{i}" for i in range(12)]
    lines = [(order, random.choice(names[:random.choice([3, 12])])) for order in range(40) for _ in range(random.randrange(1, 9))]
    lines += [(100, name) for name in names] + [(999, "P1"), (999, "P2"), (None, "P1"), (1, None), (101, "alone")]
    placed = [(order,) for order in [*range(40), 100, 101, None]]
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id long, product_id string"),
                                             spark.createDataFrame(placed, "order_id long"), slice_size=slice_size)
    carts = collections.defaultdict(set)
    for order, name in lines:
        if order not in (None, 999) and name:
            carts[order].add(name)
    pairs = collections.Counter(pair for cart in carts.values() for pair in itertools.permutations(cart, 2))
    single = collections.Counter(name for cart in carts.values() for name in cart)
    expected = []
    for name in single:
        best = sorted((-n, other) for (this, other), n in pairs.items() if this == name)[:5]
        expected += [(name, i, other, -n, pytest.approx(-n * 100 / single[name])) for i, (n, other) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda r: r[:2])


def test_sales_mart_repairs_codes_and_labels(spark, tmp_dir):
    products = spark.createDataFrame([("P1", "A", "áudio", "5.00", "S", ""), ("p2", "B", "Redes", "8.00", "S", ""), ("P2 ", "C", "Áudio", "1.00", "S", ""),
                                      ("P3", "D", None, None, "S", "")], schemas.PRODUCT_FEED)
    landed = dt.datetime(2024, 3, 1)
    sale = lambda i, code, price, channel="Loja": (f"V{i}", code, "2", price, "2024-02-01", channel, landed)
    rows = [sale(1, "P1", "10.00"), sale(2, " p1\t", None, " LOJA "), sale(3, "P2", "3.00"), sale(4, "p2", "9.00"), sale(5, "gone", "4.00"),
            sale(6, None, "4.00"), sale(7, "P3", "1.00", None), ("V1", "P1", "1", "10.00", "2024-02-01", "Loja", dt.datetime(2024, 1, 1))]
    categories = spark.createDataFrame([(1, "Áudio"), (2, "Redes")], "category_id long, category_name string")
    sales = spark.createDataFrame(rows, schemas.SALES_FEED)
    for _ in range(2):
        found = mart.build_sales_mart(sales, products, categories, Warehouse(spark, tmp_dir))
    # V2 is a sale of P1 and takes its price from that product's cost; V3 takes the smallest code that matches.
    assert {tuple(r) for r in found.collect()} == {
        ("2024-02", "Áudio", "loja", 3, 6, 20.0 + 13.0 + 6.0, 10.0 + 3.0 + 4.0), ("2024-02", "Redes", "loja", 1, 2, 18.0, 2.0),
        ("2024-02", None, "loja", 2, 4, 16.0, 0.0), ("2024-02", None, None, 1, 2, 2.0, 0.0)}


def test_sales_mart_loses_no_sale(spark, sf001):
    rows = jobs.build_sales_mart(spark, sf001).collect()
    sold = jobs.SalesInputs(spark, sf001).sales_processed().agg({"sale_id": "count", "quantity": "sum"}).first()
    assert (sum(r.sale_count for r in rows), sum(r.total_units for r in rows)) == (sold["count(sale_id)"], sold["sum(quantity)"])


def test_forecast_beats_repeating_old_sales_and_ignores_later_ones(spark, sf001):
    inputs = jobs.SalesInputs(spark, sf001)
    facts = cleaning.clean_products(inputs.products).selectExpr("product_id", "category", "cost_price AS product_cost")
    daily = forecast.daily_units(cleaning.clean_sales(inputs.sales, facts, keep=("category",))).checkpoint()
    units = {(r.category, r.sale_date): r.units for r in daily.collect()}
    for start in (dt.date(2024, 12, 1), dt.date(2024, 9, 1)):
        rows = forecast.forecast_daily_units(daily, start).collect()
        assert len(rows) == 31 * len({c for c, day in units if day < start})
        assert all(r.forecast_units >= 0 and r.actual_units == units.get((r.category, r.sale_date), 0) for r in rows)
        naive = sum(abs(units.get((r.category, r.sale_date - dt.timedelta(35)), 0) - r.actual_units) for r in rows)
        assert sum(abs(r.forecast_units - r.actual_units) for r in rows) <= naive
        blind = forecast.forecast_daily_units(daily.where(daily.sale_date < start), start).collect()
        assert {tuple(r)[:3] for r in blind} == {tuple(r)[:3] for r in rows}


def test_forecast_with_little_history(spark):
    start, daily = dt.date(2024, 12, 1), "category string, sale_date date, units long"
    assert forecast.forecast_daily_units(spark.createDataFrame([("A", start, 5)], daily), start).collect() == []
    two_days = [("A", dt.date(2024, 11, 29), 6), ("A", dt.date(2024, 11, 30), 2), ("B", dt.date(2024, 11, 30), 2)]
    rows = forecast.forecast_daily_units(spark.createDataFrame(two_days, daily), start, days=2).collect()
    assert sorted(tuple(r) for r in rows) == [("A", start, 4.0, 0), ("A", dt.date(2024, 12, 2), 4.0, 0), ("B", start, 1.0, 0), ("B", dt.date(2024, 12, 2), 1.0, 0)]


def test_cohorts(spark):
    day = dt.date
    rows = [("A", day(2023, 11, 30)), ("A", day(2024, 1, 1)), ("A", day(2024, 1, 2)), ("B", day(2023, 11, 1)), ("C", day(2024, 1, 5)), ("a", day(2024, 1, 5))]
    found = orders.customer_cohort_retention(spark.createDataFrame(rows, "customer_code string, order_date date"))
    assert sorted(map(tuple, found.collect())) == [("2023-11", 0, 2, 2, 100.0), ("2023-11", 2, 2, 1, 50.0), ("2024-01", 0, 2, 2, 100.0)]


def test_profit_after_freight(spark):
    lines = spark.createDataFrame([(1, "P1", 10.0, 3, 0.0), (1, "P2", 10.0, 1, 0.0), (2, "P1", 5.0, 1, 1.0), (2, "P2", 0.0, 1, 0.0), (9, "P1", 1.0, 1, 0.0)],
                                  "order_id long, product_id string, unit_price float, quantity smallint, discount float")
    placed = spark.createDataFrame([(1, 8.0), (2, 3.0), (3, 7.0)], "order_id long, freight double")
    costs = spark.createDataFrame([("P1", Decimal("2.00"))], "product_id string, product_cost decimal(10,2)")
    found = orders.product_profit_after_freight(lines, placed, costs)
    assert {tuple(r) for r in found.collect()} == {("P1", 4, 30.0, 8.0, 7.5, 14.5), ("P2", 2, 10.0, None, 3.5, None)}


def test_abc_classes_at_the_limits(spark):
    money = Decimal
    sales = [("P1", money(80)), ("P2", money(10)), ("P3", money(5)), ("P4", money(5)), ("gone", money(900)), (None, money(900))]
    sold = spark.createDataFrame(sales, "product_id string, revenue decimal(20,2)")
    products = spark.createDataFrame([(f"P{i}",) for i in range(1, 7)], "product_id string")
    found = reports.classify_products_abc(products, sold).orderBy("revenue_rank").collect()
    assert [(r.product_id, r.revenue_rank, r.abc_class, round(r.cumulative_share, 9)) for r in found] == [
        ("P1", 1, "A", 0.8), ("P2", 2, "B", 0.9), ("P3", 3, "B", 0.95), ("P4", 4, "C", 1.0), ("P5", 5, "C", 1.0), ("P6", 6, "C", 1.0)]
    unsold = reports.classify_products_abc(products, sold.limit(0)).collect()
    assert {(r.abc_class, r.cumulative_share) for r in unsold} == {("C", None)}


def test_running_totals_over_several_ranges(spark):
    numbers = list(range(1, 500))
    random.seed(1)
    random.shuffle(numbers)
    found = running_totals(spark.createDataFrame([(n,) for n in numbers], "n long").repartition(7), "n", [F.desc("n")]).collect()
    assert sorted((r.position, r.n, r.before) for r in found) == [(i + 1, 499 - i, sum(range(499 - i + 1, 500))) for i in range(499)]


def test_products_bought_together_in_many_tasks(spark):
    lines = spark.createDataFrame([(order, f"P{name}") for order in range(20) for name in range(order % 5 + 1)], "order_id long, product_id string")
    placed = lines.select("order_id").distinct()
    found = baskets.products_bought_together(lines, placed, lines_per_task=7, pairs_per_task=11)
    assert sorted(found.collect()) == sorted(baskets.products_bought_together(lines, placed).collect())
