"""Loads of the warehouse tables: replaced whole or not at all, with and without a sales feed.  All rows are made up for the tests."""

import datetime as dt
import logging
import pathlib
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vendora import schemas
from vendora.operators.quality import multiset_difference, row_digest, row_hash
from vendora.plans import cleaning, sinks
from vendora.sources.feeds import MissingInputError
from vendora.sources.warehouse import Warehouse

RUN = dt.datetime(2025, 1, 1)
LANDED = dt.datetime(2024, 3, 1, 6)


@pytest.fixture
def feeds(spark):
    products = spark.createDataFrame([("P1", "A", "C1", "5.00", None, "Ativo"), ("P2", "B", "C1", None, "S", "Ativo"),
                                      ("P3", "C", None, None, " ", None)], schemas.PRODUCT_FEED)
    rows = [("V1", "P1", "1", "10.00", "2024-02-28", "E-commerce", LANDED), ("V2", "gone", "2", None, "x", None, LANDED)]
    return products, spark.createDataFrame(rows, schemas.SALES_FEED)


def contents(warehouse):
    return {name: sorted(warehouse.table(name).collect(), key=str) for name in schemas.WAREHOUSE_TABLES}


def test_failed_load_leaves_all_tables_as_they_were(spark, tmp_dir, feeds):
    products, sales = feeds
    warehouse = Warehouse(spark, tmp_dir)
    sinks.load_processed_tables(warehouse, products, sales, RUN)
    before = contents(warehouse)
    more = sales.union(sales.withColumn("sale_id", F.lit("V9")))
    failing = products.withColumn("status", F.when(F.col("product_id") == "P2", F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(PySparkException, match="made-up failure"):
        sinks.load_processed_tables(warehouse, failing, more, RUN)
    # The new sales were written already when the products failed.
    staged = spark.read.parquet(f"{warehouse.location('sales_processed')}/load-*").where("sale_id = 'V9'")
    assert staged.count() == 1 and contents(warehouse) == before
    sinks.load_processed_tables(warehouse, products, more, RUN)
    assert [len(rows) for rows in contents(warehouse).values()] == [3, 3, 3]


def test_switch_that_fails_is_taken_back(spark, tmp_dir, monkeypatch):
    warehouse, ddl = Warehouse(spark, tmp_dir), [("x", "INT")]
    rows = lambda x: spark.createDataFrame([(x,)], "x int")
    for name in "ab":
        warehouse.refresh(name, rows(1), ddl)
    folders = {name: warehouse.stage(name, rows(2), ddl) for name in "ab"}
    point = Warehouse._point

    def failing(self, name, folder):
        if (name, folder) == ("b", folders["b"]):
            raise RuntimeError("made-up failure")
        point(self, name, folder)

    monkeypatch.setattr(Warehouse, "_point", failing)
    with pytest.raises(RuntimeError):
        warehouse.publish(folders, dict.fromkeys("ab", ddl))
    assert [warehouse.table(name).first().x for name in "ab"] == [1, 1]


def test_value_that_does_not_fit_keeps_the_earlier_rows(spark, tmp_dir):
    warehouse, ddl = Warehouse(spark, tmp_dir), [("x", "DECIMAL(4,2)")]
    warehouse.refresh("t", spark.createDataFrame([(1.5,)], "x double"), ddl)
    with pytest.raises(PySparkException):
        warehouse.refresh("t", spark.createDataFrame([(2.5,), (1e9,)], "x double"), ddl)
    assert [r.x for r in warehouse.table("t").collect()] == [Decimal("1.50")]


def test_table_files_are_compressed_with_zstd(spark, tmp_dir):
    folder = Warehouse(spark, tmp_dir).stage("t", spark.range(3), [("id", "BIGINT")])
    assert {"".join(f.suffixes) for f in pathlib.Path(folder).glob("*.parquet")} == {".zstd.parquet"}


def test_replace_changes_rows_and_schema(spark, tmp_dir):
    warehouse = Warehouse(spark, tmp_dir)
    warehouse.replace("t", spark.createDataFrame([(1,)], "x int"))
    warehouse.replace("t", spark.createDataFrame([("a", 2)], "y string, z long"))
    assert warehouse.table("t").schema.simpleString() == "struct<y:string,z:bigint>" and warehouse.table("t").first() == ("a", 2)


def test_table_made_from_a_query_is_empty_and_typed(spark, tmp_dir):
    warehouse = Warehouse(spark, tmp_dir)
    query = spark.createDataFrame([("a", Decimal("1.0"), LANDED)], "k string, v decimal(7,1), t timestamp")
    warehouse.create_as("t", query)
    warehouse.create_as("t", query.select("k"))  # exists already
    assert warehouse.table("t").dtypes == query.dtypes and warehouse.count("t") == 0


def test_missing_sales_feed_fails_unless_told_to_go_on(spark, tmp_dir, feeds, caplog):
    products, sales = feeds
    products.write.parquet(f"{tmp_dir}/products")
    load = lambda root, **options: sinks.first_load(spark, f"{tmp_dir}/products", f"{tmp_dir}/sales", f"{tmp_dir}/{root}", RUN, **options)
    with pytest.raises(MissingInputError):
        load("failed")
    with caplog.at_level(logging.WARNING):
        loaded = load("w", on_missing_sales="continue", supplier_label="Unknown")
    assert f"{tmp_dir}/sales is missing" in caplog.text
    assert {(r.product_id, r.supplier, r.total_sold, r.avg_sale_price, r.product_revenue) for r in loaded.collect()} == {
        ("P1", "Unknown", 0, Decimal("6.50"), 0), ("P2", "S", 0, Decimal("6.50"), 0), ("P3", " ", 0, None, 0)}
    warehouse = Warehouse(spark, f"{tmp_dir}/w")
    sold = cleaning.sales_processed(sales, products, RUN)
    assert warehouse.table("sales_processed").dtypes == sold.dtypes and warehouse.count("sales_processed") == 0
    assert warehouse.count("sales_report") == 0
    sales.write.parquet(f"{tmp_dir}/sales")
    assert {r.product_id: r.total_sold for r in load("w").collect()} == {"P1": 1, "P2": 0, "P3": 0}
    assert warehouse.count("sales_report") == 2


def test_sale_too_large_for_the_report_is_listed_and_kept(spark, tmp_dir, feeds, caplog):
    products, sales = feeds
    large = sales.where("sale_id = 'V1'").withColumn("sale_id", F.lit("V3")).withColumn("quantity", F.lit("100000000"))
    warehouse = Warehouse(spark, tmp_dir)
    with caplog.at_level(logging.WARNING):
        result = sinks.load_processed_tables(warehouse, products, sales.union(large), RUN)
    assert "1 sales have a revenue too large" in caplog.text
    assert {r.table_name: (r.loaded_rows, r.missing_rows) for r in result.collect()}["sales_report"] == (3, 0)
    assert {r.sale_id: r.revenue for r in warehouse.table("sales_report").collect()} == {"V1": 10, "V2": 0, "V3": None}
    assert [(r.sale_id, r.revenue) for r in warehouse.table("oversized_sales").collect()] == [("V3", Decimal("1000000000.00"))]
    assert {r.product_id: r.product_revenue for r in warehouse.table("products_processed").collect()}["P1"] == Decimal("1000000010.00")


def test_reconciliation_finds_planted_differences(spark, tmp_dir, feeds):
    products, sales = feeds
    sold = cleaning.sales_processed(sales, products, RUN)
    changed = sold.where("sale_id = 'V1'").union(sold.where("sale_id = 'V1'"))
    result = sinks.reconcile({"sales_processed": changed}, {"sales_processed": sold}, fail=False)
    assert [tuple(r) for r in result.collect()] == [("sales_processed", 2, 2, 1, 1)]
    with pytest.raises(sinks.ReconciliationError, match="sales_processed"):
        sinks.reconcile({"sales_processed": changed}, {"sales_processed": sold})


@pytest.mark.parametrize("buckets", [1, 4096])
def test_row_difference_counts_copies_and_places_of_nulls(spark, buckets):
    frame = lambda *rows: spark.createDataFrame(list(rows), "a string, b string")
    difference = lambda left, right: tuple(multiset_difference(left, right, ["a", "b"], buckets))
    assert difference(frame(("x", None), ("x", None)), frame(("x", None), ("x", None))) == (2, 2, 0, 0)
    assert difference(frame(("x", None)), frame((None, "x"))) == (1, 1, 1, 1)
    assert difference(frame(("x", "y"), ("x", "y"), ("z", "z")), frame(("x", "y"), ("z", "z"), ("z", "z"), ("z", "z"))) == (3, 4, 1, 2)
    assert difference(frame(), frame()) == (0, 0, 0, 0)
    assert difference(frame(("x", "y")), frame()) == (1, 0, 1, 0)


def test_row_digest_needs_no_decimals_and_tells_rows_apart(spark):
    digest = lambda *rows: spark.createDataFrame(list(rows), "a string, b string").agg(*row_digest(row_hash(["a", "b"])))
    assert digest(("x", None)).dtypes == [("n", "bigint"), ("x", "bigint"), ("y", "bigint")]
    found = [digest(*rows).first() for rows in ([("x", None)], [(None, "x")], [("x", None)] * 3, [("x", "y"), ("z", "z")], [("x", "z"), ("z", "y")])]
    assert len(set(found)) == 5 and digest(("z", "z"), ("x", "y")).first() == found[3]


def test_day_is_loaded_again_when_more_rows_land(spark, tmp_dir, feeds):
    products, sales = feeds
    sinks.incremental_daily_load(spark, products, sales.where("sale_id = 'V1'"), tmp_dir, RUN)
    log = sinks.incremental_daily_load(spark, products, sales, tmp_dir, RUN)
    assert [tuple(r) for r in log.collect()] == [(LANDED.date(), 2)]
    expected = cleaning.sales_processed(sales, products, RUN)
    assert sorted(sinks.incremental_sales_table(spark, tmp_dir, expected.schema).collect()) == sorted(expected.collect())


def test_full_refresh_twice_gives_the_same(spark, sf001, tmp_dir):
    results = []
    for _ in range(2):
        counts = sinks.full_refresh(spark, sf001, tmp_dir, RUN).collect()
        warehouse = Warehouse(spark, f"{tmp_dir}/warehouse")
        results.append((sorted(counts), contents(warehouse), sorted(warehouse.table("report_summary").collect(), key=str)))
    assert results[0] == results[1]


def test_equal_tables_need_no_second_run_of_their_queries(spark, tmp_dir, feeds, monkeypatch):
    products, sales = feeds
    compared = []
    monkeypatch.setattr(sinks, "multiset_difference", lambda *sides: compared.append(sides) or multiset_difference(*sides))
    result = sinks.load_processed_tables(Warehouse(spark, tmp_dir), products, sales, RUN)
    assert not compared and {tuple(r) for r in result.collect()} == {
        ("products_processed", 3, 3, 0, 0), ("sales_processed", 2, 2, 0, 0), ("sales_report", 2, 2, 0, 0)}
    sold = cleaning.sales_processed(sales, products, RUN)
    other = {"sales_processed": {"n": 2, "x": 1, "y": 1}}
    with pytest.raises(sinks.ReconciliationError):
        sinks.reconcile({"sales_processed": sold.limit(1)}, {"sales_processed": sold}, digests=other)
    assert len(compared) == 1


def test_report_of_a_load_needs_no_second_lookup(spark, tmp_dir, feeds, monkeypatch):
    products, sales = feeds
    lookups = []
    lookup = cleaning.lookup_join
    monkeypatch.setattr(cleaning, "lookup_join", lambda *a, **b: lookups.append(a) or lookup(*a, **b))
    warehouse = Warehouse(spark, tmp_dir)
    sinks.load_processed_tables(warehouse, products, sales, RUN)
    assert len(lookups) == 1
    assert {(r.sale_id, r.product_name, r.unit_margin) for r in warehouse.table("sales_report").collect()} == {
        ("V1", "A", Decimal("5.00")), ("V2", None, None)}
    assert warehouse.table("sales_processed").columns == [c for c, _ in schemas.WAREHOUSE_TABLES["sales_processed"]]


def test_load_looks_for_products_with_many_sales(spark, tmp_dir, feeds, monkeypatch):
    found = []
    heavy = sinks.heavy_keys
    monkeypatch.setattr(sinks, "heavy_keys", lambda *a: found.extend(heavy(*a)) or found)
    sinks.load_processed_tables(Warehouse(spark, tmp_dir), *feeds, RUN)
    assert set(found) == {"P1", "gone"}


def test_summary_totals_have_one_row_per_product_and_channel(spark, feeds):
    products, sales = feeds
    later = sales.withColumn("sale_id", F.concat("sale_id", F.lit("b"))).withColumn("sale_date", F.lit("2024-01-05"))
    totals = cleaning.sales_totals(cleaning.sales_processed(sales.union(later), products, RUN))
    assert {(r.product_id, r.channel, r.sale_count) for r in totals.collect()} == {("P1", "E-commerce", 2), ("gone", None, 2)}
    assert totals.count() == 2
