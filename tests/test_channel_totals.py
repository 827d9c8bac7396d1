"""Stored totals per month and channel that take in new and corrected sales.  All rows are made up for the tests."""

import datetime as dt
import os

import duckdb

from vendora import schemas
from vendora.operators.upsert import committed_batches
from vendora.plans import cleaning, jobs, mart

DAY = dt.datetime(2024, 3, 1, 6)


def landed(spark, rows, day):
    return spark.createDataFrame([(i, "P1", str(n), price, date, channel, DAY + dt.timedelta(days=day))
                                  for i, n, price, date, channel in rows], schemas.SALES_FEED)


def totals(spark, root, number):
    return {tuple(r) for r in mart.channel_totals(spark, root, number).collect()}


FIRST = [("V1", 1, "10.00", "2024-01-05", "Loja"), ("V2", 2, "1.50", "2024-01-06", None), ("V3", 3, "2.00", "2024-02-01", "Loja"),
         ("V4", 1, "4.00", "unknown", "Loja"), ("V5", 1, "7.00", "2023-12-31", "App")]
#: V2 moves to another month and V3 to another channel, V4 gets a date, V6 is new.
LATER = [("V2", 2, "1.50", "2024-02-06", None), ("V3", 4, "2.00", "2024-02-01", "App"), ("V4", 1, "4.00", "2024-01-09", "Loja"),
         ("V6", 1, "0.10", "2024-04-01", "App")]
AFTER = {("2024-01", "Loja", 2, 2, 14.0), ("2024-02", None, 1, 2, 3.0), ("2024-02", "App", 1, 4, 8.0), ("2024-04", "App", 1, 1, 0.1)}


def test_corrections_move_totals_and_repeats_change_nothing(spark, tmp_dir):
    costs = cleaning.product_costs(spark.createDataFrame([("P1", "A", "C", "1.00", None, None)], schemas.PRODUCT_FEED))
    take = lambda rows, day, number: mart.refresh_channel_totals(spark, tmp_dir, landed(spark, rows, day), costs, number)
    take(FIRST, 0, 0)
    assert totals(spark, tmp_dir, 0) == {
        ("2024-01", "Loja", 1, 1, 10.0, True), ("2024-01", None, 1, 2, 3.0, True), ("2024-02", "Loja", 1, 3, 6.0, True),
        (None, "Loja", 1, 1, 4.0, True), ("2023-12", "App", 1, 1, 7.0, True)}

    take(LATER, 1, 1)
    untouched = ("2023-12", "App", 1, 1, 7.0, False)
    expected = {(*row, True) for row in AFTER} | {untouched}
    assert totals(spark, tmp_dir, 1) == expected
    written = spark.read.parquet(f"{tmp_dir}/totals/batch-1").select("sale_month").distinct().collect()
    assert {r.sale_month for r in written} == {"2024-01", "2024-02", "2024-04", None}

    take(LATER, 1, 1)  # the same refresh once more
    assert totals(spark, tmp_dir, 1) == expected
    take(LATER, 1, 2)  # the same rows as a refresh of their own
    assert {row[:5] for row in totals(spark, tmp_dir, 2)} == {row[:5] for row in expected}


def test_refresh_that_stopped_between_its_two_writes(spark, tmp_dir, monkeypatch):
    costs = cleaning.product_costs(spark.createDataFrame([("P1", "A", "C", "1.00", None, None)], schemas.PRODUCT_FEED))
    take = lambda rows, day, number: mart.refresh_channel_totals(spark, tmp_dir, landed(spark, rows, day), costs, number)
    take(FIRST, 0, 0)
    write = mart.upsert_latest

    def stopping(session, path, rows, number):
        if path.endswith("/totals"):
            raise InterruptedError
        write(session, path, rows, number)

    monkeypatch.setattr(mart, "upsert_latest", stopping)
    try:
        take(LATER, 1, 1)
    except InterruptedError:
        pass
    assert committed_batches(spark, f"{tmp_dir}/sales") == [0, 1] and committed_batches(spark, f"{tmp_dir}/totals") == [0]
    monkeypatch.setattr(mart, "upsert_latest", write)
    take(LATER, 1, 1)
    assert {row[:5] for row in totals(spark, tmp_dir, 1)} == AFTER | {("2023-12", "App", 1, 1, 7.0)}


def test_job_matches_a_full_computation(spark, sf001):
    with duckdb.connect() as db:
        db.execute("SET TimeZone='UTC'")
        for name in ("products", "product_sales"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')")
        expected = db.execute(mart.REFRESHED_CHANNEL_TOTALS_SQL).fetchall()
    rows = lambda found: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found), key=str)
    found = jobs.incremental_mart_refresh(spark, sf001).collect()
    assert rows(found) == rows(expected)
    assert {r.refreshed for r in found} == {True, False}


def test_changes_of_a_refresh_need_one_shuffle_of_the_stored_sales(spark, tmp_dir):
    costs = cleaning.product_costs(spark.createDataFrame([("P1", "A", "C", "1.00", None, None)], schemas.PRODUCT_FEED))
    for number, rows in enumerate([FIRST, LATER]):
        mart.refresh_channel_totals(spark, tmp_dir, landed(spark, rows, number), costs, number)
    changes = mart._replaced_and_new(spark, f"{tmp_dir}/sales", cleaning.clean_sales(landed(spark, FIRST, 0), costs).schema, 1)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.sale_id, r.sign) for r in changes.collect()) == [
        ("V2", -1), ("V2", 1), ("V3", -1), ("V3", 1), ("V4", -1), ("V4", 1), ("V6", 1)]
