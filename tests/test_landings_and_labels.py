import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from vendora import schemas
from vendora.plans import jobs, landings, regional, reports, staff


def _at(month, day, hour=6):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


# Sales, versions and copies made up for these tests.
SALES = [
    ("V1", "P1", "1", "10.00", "2024-01-10", "Loja", _at(1, 11)),
    ("V1", "P1", "1", "10.00", "2024-01-10", "Loja", _at(1, 11)),    # exact copy: not re-sent
    ("V2", "P1", "2", "10.00", "2024-01-20", "Loja", _at(1, 21)),
    ("V2", "P1", "9", "10.00", "2024-01-20", "Loja", _at(1, 25)),    # between: does not show
    ("V2", "P1", "3", "10.00", "2024-01-20", "Loja", _at(2, 5)),     # corrected after the close
    ("V3", "P9", "1", "7.00", "2024-01-31", "Loja", _at(2, 2, 0)),   # lands at the close: late
    ("V4", "P1", "1", None, "2024-02-03", None, _at(2, 4)),          # price from cost
    ("V5", "P1", "1", "5.00", "2024-01-05", "Loja", _at(1, 6)),      # moves to February after the close
    ("V5", "P1", "1", "5.00", "2024-02-05", "Loja", _at(2, 6)),
    ("V6", "P1", "1", "5.00", "2024-13-05", "Loja", _at(2, 6)),      # no real date
]


@pytest.fixture(scope="module")
def feeds(spark):
    products = spark.createDataFrame([("P1", "Mouse", "A", "10.00", "ACME", "Ativo")], schemas.PRODUCT_FEED)
    return spark.createDataFrame(SALES, schemas.SALES_FEED), products


def test_months_are_restated_by_late_sales_and_corrections(feeds):
    rows = {r[0]: tuple(r)[1:] for r in landings.monthly_revenue_restatement(*feeds).collect()}
    # January at its close: V1 10, V2 90, V5 5.  Final: V1 10, V2 30, V3 7 (late).
    assert rows == {"2024-01": (105.0, 7.0, -65.0, 47.0), "2024-02": (18.0, 0.0, 0.0, 18.0)}


def test_corrections_show_first_and_final_version(feeds):
    rows = {r[0]: tuple(r)[1:] for r in landings.sales_correction_audit(*feeds).collect()}
    ten, five = Decimal("10.00"), Decimal("5.00")
    assert rows == {"V2": (2, 3, ten, ten, Decimal("20.00"), Decimal("30.00"), 16, 15),
                    "V5": (1, 1, five, five, five, five, 1, 31)}


def test_lateness_counts_first_landings(feeds):
    rows = {tuple(r)[:3]: (r[3], round(r[4], 6)) for r in landings.daily_landing_lateness(feeds[0]).collect()}
    assert rows == {("Loja", "2024-01", 1): (3, 0.75), ("Loja", "2024-01", 2): (1, 1.0)}


def test_spellings_of_a_channel_share_a_total(spark):
    sales = spark.createDataFrame(
        [("Loja Física", Decimal("1.10")), (" loja  física ", Decimal("2.20")), ("Loja Fisica", Decimal("4.00")),
         (None, Decimal("8.00"))], "channel string, revenue decimal(20,2)")
    rows = {tuple(r) for r in reports.channel_revenue_normalized(sales).collect()}
    assert rows == {("Loja Física", "loja física", 1.1, 3.3), (" loja  física ", "loja física", 2.2, 3.3),
                    ("Loja Fisica", "loja fisica", 4.0, 4.0)}


def test_spellings_of_a_category_take_its_name(spark):
    report = spark.createDataFrame(
        [("Áudio", Decimal("1.00")), (" áudio", Decimal("2.00")), ("ÁUDIO", Decimal("4.00")), ("Outros", Decimal("8.00")),
         (None, Decimal("16.00"))], "category string, revenue decimal(20,2)")
    names = spark.createDataFrame([(2, "ÁUDIO"), (1, "Áudio"), (3, None)], "category_id long, category_name string")
    rows = dict(map(tuple, reports.category_revenue_normalized(report, names).collect()))
    assert rows == {"Áudio": 3.0, "ÁUDIO": 4.0, "Outros": 8.0}


def test_channel_totals_over_whole_products_mark_one_top(spark):
    rows = spark.createDataFrame([("b", Decimal("5.00")), ("a", Decimal("5.00")), ("c", None), (None, Decimal("9.00"))],
                                 "channel string, product_revenue decimal(20,2)")
    got = {tuple(r) for r in reports.revenue_by_channel_as_coded(rows).collect()}
    assert got == {("a", 5.0, True), ("b", 5.0, False), ("c", 0.0, False)}


def test_manager_paths_end_at_the_head(spark):
    # A chain of 9, a dangling manager (99) and a loop (20, 21) with a follower (22).
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 10)] + [(15, 99), (20, 21), (21, 20), (22, 20), (30, None)]
    got = staff.employee_hierarchy_paths(spark.createDataFrame(rows, "employee_id long, reports_to long")).collect()
    assert {r[0]: r[1] for r in got} == {i: list(range(i - 1, 0, -1)) for i in range(1, 10)} | {30: []}
    assert len(got) == 10


@pytest.mark.parametrize("job, sql", [
    (jobs.revenue_by_channel_as_coded, reports.REVENUE_BY_CHANNEL_AS_CODED_SQL),
    (jobs.daily_landing_lateness, landings.LANDING_LATENESS_SQL),
    (jobs.sales_correction_audit, landings.SALES_CORRECTIONS_SQL),
    (jobs.regional_revenue_by_product_region, regional.REGIONAL_REVENUE_BY_PRODUCT_REGION_SQL),
])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["products", "product_sales", "regional_sales"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf001, table + '.parquet')}')")

    def plain(rows):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    assert plain(job(spark, sf001).collect()) == plain(con.execute(sql).fetchall())
