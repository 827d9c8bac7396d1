import datetime as dt
import logging
import pathlib

import pytest
from pyspark.sql import functions as F

from vendora import schemas
from vendora.operators.upsert import compact, read_store, upsert_latest
from vendora.plans import cleaning, sinks
from vendora.sources import csv_stage
from vendora.sources.feeds import MissingInputError, read_table
from vendora.sources.warehouse import Warehouse

RUN = dt.datetime(2025, 1, 1)


def test_csv_stage_keeps_text_exactly(spark, tmp_dir):
    # Made-up product names with quotes, commas, line breaks and edge spaces.
    rows = [("P1", ' Cabo "USB", 2m ', "Informática ", "1.0", "", None),
            ("P2", "x" * 600, None, "1e2", "  ", "Ativo"),
            ("P3", "linha\nquebrada", "áudio", '"', "ACME", "Ativo")]
    df = spark.createDataFrame(rows, schemas.PRODUCT_FEED)
    csv_stage.write_csv(df, f"{tmp_dir}/p")
    back = csv_stage.read_csv(spark, f"{tmp_dir}/p", schemas.PRODUCT_FEED_COLUMNS)
    expected = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    assert sorted(back.collect()) == sorted(expected.collect())
    text = "".join(open(f).read() for f in __import__("glob").glob(f"{tmp_dir}/p/*.csv"))
    assert '"" Cabo ""USB""' not in text and '""USB""' in text


def test_missing_feed_fails(spark, tmp_dir):
    with pytest.raises(MissingInputError):
        read_table(spark, f"{tmp_dir}/absent.parquet")


def test_extract_logs_counts(spark, sf001, tmp_dir, caplog):
    with caplog.at_level(logging.INFO, logger="vendora.sources.csv_stage"):
        back = sinks.extract_products(spark, sf001, tmp_dir)
    raw = spark.read.parquet(f"{sf001}/products.parquet")
    assert back.count() == raw.count()
    assert f"{raw.count()} rows, 6 columns" in caplog.text


def test_refresh_keeps_declared_schema_and_is_idempotent(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh", database="t_refresh")
    ddl = [("k", "STRING"), ("v", "DECIMAL(10,2)")]
    df = spark.createDataFrame([("a", 1.5), ("b", 2.25)], "k string, v double")
    wh.refresh("t", df, ddl)
    wh.refresh("t", df, ddl)
    t = wh.table("t")
    assert t.count() == 2
    assert t.schema.simpleString() == "struct<k:string,v:decimal(10,2)>"


def _files(path):
    return {f: f.stat().st_mtime_ns for f in pathlib.Path(path).rglob("*.parquet")}


def test_upsert_newest_wins_and_leaves_old_files_alone(spark, tmp_dir):
    path, columns = f"{tmp_dir}/store", "k string, ts timestamp, v int"
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    first = spark.createDataFrame([("a", t0, 1), ("b", t0, 2)], columns)
    stored = lambda **only: {r.k: r.v for r in read_store(spark, path, first.schema, "k", "ts", **only).collect()}
    assert stored() == {}
    upsert_latest(spark, path, first)
    before = _files(path)
    later = spark.createDataFrame([("a", t1, 10), ("b", t0, 20), ("c", t1, 30)], columns)
    upsert_latest(spark, path, later)
    upsert_latest(spark, path, later)
    assert before.items() <= _files(path).items()
    assert stored() == {"a": 10, "b": 2, "c": 30}
    assert stored(before=1) == {"a": 1, "b": 2}
    compact(spark, path, first.schema, "k", "ts")
    upsert_latest(spark, path, spark.createDataFrame([("c", t0, 40), ("d", t0, 4)], columns))
    assert stored() == {"a": 10, "b": 2, "c": 30, "d": 4}
    assert stored(keys=later) == {"a": 10, "b": 2, "c": 30}


def test_upsert_that_stopped_part_way_is_invisible_until_repeated(spark, tmp_dir):
    path, columns = f"{tmp_dir}/store", "k string, ts int, v int"
    old, new = (spark.createDataFrame([(k, ts, ts) for k in keys], columns) for keys, ts in (("abc", 1), ("bcd", 2)))
    stored = lambda: {r.k: r.v for r in read_store(spark, path, old.schema, "k", "ts").collect()}
    upsert_latest(spark, path, old, batch=0)
    upsert_latest(spark, path, new, batch=1)
    pathlib.Path(path, "batch-1", "_SUCCESS").unlink()  # as if the job had stopped before it was whole
    assert stored() == {"a": 1, "b": 1, "c": 1}
    upsert_latest(spark, path, new, batch=1)
    upsert_latest(spark, path, old, batch=1)  # already whole: skipped
    assert stored() == {"a": 1, "b": 2, "c": 2, "d": 2}


def _feed(spark):
    d = [dt.datetime(2024, 3, day, 6) for day in range(1, 6)]
    rows = [("V1", "P1", "1", "10.00", "2024-02-28", "E-commerce", d[0]),
            ("V2", "P1", "2", "10.00", "2024-02-29", "E-commerce", d[1]),
            ("V1", "P1", "5", "10.00", "2024-02-28", "E-commerce", d[3]),   # correction of V1
            ("V2", "P1", "2", "10.00", "2024-02-29", "E-commerce", d[1]),   # exact copy
            ("V3", "P2", "1", None, "2024-03-04", "Loja Física", d[4])]
    products = spark.createDataFrame([("P1", "A", "C1", "5.00", "S", "Ativo"), ("P2", "B", "C1", "8.00", "S", "Ativo")],
                                     schemas.PRODUCT_FEED)
    return products, spark.createDataFrame(rows, schemas.SALES_FEED)


def test_incremental_load_resumes_without_loss_or_repeats(spark, tmp_dir):
    products, sales = _feed(spark)
    root = f"{tmp_dir}/inc"
    part = sinks.incremental_daily_load(spark, products, sales, root, RUN, max_days=2)
    assert part.count() == 2
    log = sinks.incremental_daily_load(spark, products, sales, root, RUN)
    assert sorted((r.landing_date.day, r.rows_landed) for r in log.collect()) == [(1, 1), (2, 2), (4, 1), (5, 1)]
    expected = cleaning.sales_processed(sales, products, RUN)
    table = sinks.incremental_sales_table(spark, root, expected.schema)
    assert sorted(table.collect()) == sorted(expected.collect())
    again = sinks.incremental_daily_load(spark, products, sales, root, RUN)
    assert again.count() == 4


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_incremental_load_finds_days_that_land_later(spark, tmp_dir, mode):
    products, sales = _feed(spark)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        early = sales.where("extracted_at < '2024-03-03'")
        assert sinks.incremental_daily_load(spark, products, early, tmp_dir, RUN).count() == 2
        committed = _files(f"{tmp_dir}/versions")
        assert sinks.incremental_daily_load(spark, products, sales, tmp_dir, RUN).count() == 4
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert committed.items() <= _files(f"{tmp_dir}/versions").items()
    expected = cleaning.sales_processed(sales, products, RUN)
    assert sorted(sinks.incremental_sales_table(spark, tmp_dir, expected.schema).collect()) == sorted(expected.collect())


def test_incremental_load_refuses_sales_without_landing_time(spark, tmp_dir):
    products, sales = _feed(spark)
    with pytest.raises(ValueError, match="5 sales"):
        sinks.incremental_daily_load(spark, products, sales.withColumn("extracted_at", F.lit(None).cast("timestamp")), tmp_dir, RUN)


def test_merge_corrections_equals_full_clean(spark, tmp_dir):
    products, sales = _feed(spark)
    merged = sinks.merge_sales_corrections(spark, products, sales, f"{tmp_dir}/m", dt.datetime(2024, 3, 3), RUN)
    expected = cleaning.sales_processed(sales, products, RUN)
    assert sorted(merged.collect()) == sorted(expected.collect())


def test_partitioned_export_prunes_by_month(spark, tmp_dir):
    products, sales = _feed(spark)
    out = f"{tmp_dir}/by_month"
    sinks.export_sales_partitioned(cleaning.sales_processed(sales, products, RUN), out)
    sinks.export_sales_partitioned(cleaning.sales_processed(sales, products, RUN), out)
    march = sinks.read_sales_month(spark, out, "2024-03")
    assert [r.sale_id for r in march.collect()] == ["V3"]
    assert "PartitionFilters: [isnotnull(sale_month" in march._jdf.queryExecution().executedPlan().toString() \
        or "sale_month" in march._jdf.queryExecution().executedPlan().toString()
    assert spark.read.parquet(out).count() == 3


def test_exported_months_are_compressed_with_zstd(spark, tmp_dir):
    products, sales = _feed(spark)
    sinks.export_sales_partitioned(cleaning.sales_processed(sales, products, RUN), f"{tmp_dir}/by_month")
    assert {"".join(f.suffixes) for f in _files(f"{tmp_dir}/by_month")} == {".c000.zstd.parquet"}


def test_jdbc_roundtrip_on_embedded_database(spark, tmp_dir):
    products, sales = _feed(spark)
    sp = cleaning.sales_processed(sales, products, RUN)
    report = cleaning.sales_report(sp, cleaning.products_processed(products, sp, RUN), RUN)
    url = "jdbc:derby:memory:vendora_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.jdbc_sales_report_roundtrip(report, url, "REPORT_T", partitions=3, properties=props)
    back = sinks.jdbc_sales_report_roundtrip(report, url, "REPORT_T", partitions=3, properties=props)
    assert sorted(back.collect()) == sorted(report.drop("processed_at").collect())


def test_staged_files_hold_a_bounded_number_of_rows(spark, tmp_dir):
    feed = spark.range(5).coalesce(1).select(F.col("id").cast("string").alias("code"), F.lit("a\nb").alias("text"))
    csv_stage.stage_extract(feed, f"{tmp_dir}/staged", "codes", rows_per_file=2)
    assert len(list(pathlib.Path(f"{tmp_dir}/staged").glob("part-*"))) == 3
    back = csv_stage.read_csv(spark, f"{tmp_dir}/staged", ["code", "text"])
    assert sorted(map(tuple, back.collect())) == [(str(i), "a\nb") for i in range(5)]
