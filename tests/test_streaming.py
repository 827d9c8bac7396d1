import datetime as dt

from pyspark.sql import functions as F

from vendora import schemas
from vendora.operators.dedupe import latest_by
from vendora.plans import cleaning
from vendora.streaming import sales as streaming

RUN = dt.datetime(2025, 1, 1)


def _day(d, h=6):
    return dt.datetime(2024, 3, d, h)


def _products(spark):
    return spark.createDataFrame([("P1", "A", "C1", "5.00", "S", "Ativo")], schemas.PRODUCT_FEED)


def _write(spark, folder, name, rows):
    """Land ``rows`` as one more file of the feed folder (``name`` only labels the call)."""
    spark.createDataFrame(rows, schemas.SALES_FEED).coalesce(1).write.mode("append").parquet(folder)


def test_corrections_replace_earlier_versions_across_batches(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    first = [("V1", "P1", "1", "10.00", "2024-03-01", "E-commerce", _day(2)),
             ("V2", "P1", "2", "10.00", "2024-03-01", "E-commerce", _day(2)),
             ("V2", "P1", "2", "10.00", "2024-03-01", "E-commerce", _day(2))]
    second = [("V1", "P1", "3", "10.00", "2024-03-01", "Marketplace", _day(9)),   # correction moves channel
              ("V2", "P1", "9", "10.00", "2024-03-01", "E-commerce", _day(1)),    # older version: ignored
              ("V3", "P1", None, None, "2024-03-02", "E-commerce", _day(3))]
    products = _products(spark)
    costs = cleaning.product_costs(products)
    _write(spark, feed, "part1", first)
    root = f"{tmp_dir}/rev"
    streaming.stream_revenue_by_day_channel(spark, feed, costs, root, RUN)
    _write(spark, feed, "part2", second)
    totals = streaming.revenue_report(streaming.stream_revenue_by_day_channel(spark, feed, costs, root, RUN))
    got = {(r.sale_date.day, r.channel): (r.total_revenue, r.sale_count) for r in totals.collect()}
    assert got == {(1, "E-commerce"): (20.0, 1), (1, "Marketplace"): (30.0, 1), (2, "E-commerce"): (0.0, 1)}
    # A restart with nothing new changes nothing.
    again = streaming.revenue_report(streaming.stream_revenue_by_day_channel(spark, feed, costs, root, RUN))
    assert sorted(again.collect()) == sorted(totals.collect())

    store = streaming.ingest_latest_sales(spark, feed, costs, f"{tmp_dir}/ingest", f"{tmp_dir}/ingest_ck", RUN)
    all_rows = spark.read.schema(schemas.SALES_FEED).parquet(feed)
    assert sorted(store.collect()) == sorted(cleaning.sales_processed(all_rows, products, RUN).collect())


def test_late_rows_are_dropped_and_landing_counts(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    rows = [("V1", "P1", "1", "10.00", "2024-03-01", "E-commerce", _day(3, 23)),   # inside three days
            ("V2", "P1", "1", "10.00", "2024-03-01", "E-commerce", _day(4, 0)),    # too late
            ("V3", "P1", "1", "10.00", "2024-02-30", "E-commerce", _day(2)),       # invalid date
            ("V4", "P1", "1", "10.00", None, "E-commerce", _day(2))]
    _write(spark, feed, "part1", rows)
    costs = cleaning.product_costs(_products(spark))
    totals = streaming.revenue_report(streaming.stream_revenue_by_day_channel(
        spark, feed, costs, f"{tmp_dir}/late", RUN, accept=streaming.accepted_within(3)))
    assert [(r.total_revenue, r.sale_count) for r in totals.collect()] == [(10.0, 1)]
    counts = {r.landing_date.day: (r.landed_rows, r.late_rows, r.undated_rows)
              for r in streaming.stream_landing_counts(spark, feed, f"{tmp_dir}/land").collect()}
    assert counts == {2: (2, 0, 2), 3: (1, 1, 0), 4: (1, 1, 0)}
    assert streaming.stream_landing_counts(spark, feed, f"{tmp_dir}/land").agg(F.sum("landed_rows")).first()[0] == 4


def test_latest_version_sorts_no_whole_input_split(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    latest = latest_by(rows, "k", "v")
    before_shuffle = latest._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert "Sort" not in before_shuffle
    assert sorted(map(tuple, latest.collect())) == [("a", 2), ("b", 1)]
