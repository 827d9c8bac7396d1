import datetime as dt
from decimal import Decimal

from vendora import schemas
from vendora.plans import cleaning, reports

RUN = dt.datetime(2025, 1, 1)
T0 = dt.datetime(2024, 1, 2, 6)
T1 = dt.datetime(2024, 1, 20, 6)


def _products(spark):
    rows = [
        ("P1", "Mouse", "Informática", "10.00", None, "Ativo"),
        ("P1", "Mouse", "Informática", "10.00", None, "Ativo"),      # exported twice
        ("P2", 'Cabo "USB", 2m', "Informática", None, "", "Ativo"),  # no cost: category mean
        ("P3", "Fone", "Informática", "0.00", " ", "Inativo"),       # zero cost counts in the mean
        ("P4", "Sem categoria", None, None, "ACME", None),           # null category: stays null
        ("P5", "Caixa", "Áudio", "abc", "ACME", "Ativo"),            # junk cost, only one in category
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_FEED)


def _sales(spark):
    rows = [
        ("V1", "P1", "2", "15.00", "2024-01-01", "E-commerce", T0),
        ("V1", "P1", "2", "15.00", "2024-01-01", "E-commerce", T0),   # exact copy
        ("V2", "P2", "1", None, "2024-01-01", "Marketplace", T0),     # price from cost x 1.3
        ("V2", "P2", "3", None, "2024-01-01", "Marketplace", T1),     # later correction wins
        ("V3", "P9", None, None, "2024-13-01", "Marketplace", T0),    # unknown product, bad date
        ("V4", "P4", "1", "1.299,90", "2024-01-02", None, T0),        # junk price, no cost: zero
    ]
    return spark.createDataFrame(rows, schemas.SALES_FEED)


def test_category_mean_imputation(spark):
    got = {r.product_id: r for r in cleaning.impute_cost_by_category(_products(spark)).collect()}
    assert set(got) == {"P1", "P2", "P3", "P4", "P5"}
    assert got["P2"].imputed_cost == Decimal("5.00")    # (10.00 + 0.00) / 2
    assert got["P3"].imputed_cost == Decimal("0.00")
    assert got["P4"].imputed_cost is None
    assert got["P5"].imputed_cost is None


def test_supplier_label_and_list_price(spark):
    got = {r.product_id: r for r in cleaning.clean_products(_products(spark)).collect()}
    assert got["P1"].supplier == "Não informado"
    assert got["P2"].supplier == "Não informado"
    assert got["P3"].supplier == " "
    assert got["P2"].list_price == Decimal("6.50")


def test_sales_processed_rules(spark):
    sp = {r.sale_id: r for r in cleaning.sales_processed(_sales(spark), _products(spark), RUN).collect()}
    assert set(sp) == {"V1", "V2", "V3", "V4"}
    assert sp["V1"].revenue == Decimal("30.00")
    assert sp["V2"].quantity == 3 and sp["V2"].sale_price == Decimal("6.50")
    assert sp["V2"].revenue == Decimal("19.50")
    assert sp["V3"].quantity == 0 and sp["V3"].sale_price == Decimal("0.00") and sp["V3"].sale_date is None
    assert sp["V3"].sale_month is None
    assert sp["V4"].sale_price == Decimal("0.00")
    assert sp["V1"].sale_month == "2024-01"


def test_products_processed_totals(spark):
    sp = cleaning.sales_processed(_sales(spark), _products(spark), RUN)
    pp = {r.product_id: r for r in cleaning.products_processed(_products(spark), sp, RUN).collect()}
    assert pp["P1"].total_sold == 2 and pp["P1"].avg_sale_price == Decimal("15.00")
    assert pp["P1"].product_revenue == Decimal("30.00")
    assert pp["P3"].total_sold == 0 and pp["P3"].avg_sale_price == pp["P3"].list_price
    assert pp["P3"].product_revenue == Decimal("0.00")


def test_report_counts_each_sale_once(spark):
    sp = cleaning.sales_processed(_sales(spark), _products(spark), RUN)
    pp = cleaning.products_processed(_products(spark), sp, RUN)
    report = cleaning.sales_report(sp, pp, RUN)
    by_cat = {r.category: r.total_sales for r in reports.revenue_by_category(report).collect()}
    assert by_cat == {"Informática": 49.5}
    by_channel = {r.channel: r.total_revenue for r in reports.revenue_by_channel(sp).collect()}
    assert by_channel == {"E-commerce": 30.0, "Marketplace": 19.5}
    assert reports.top_channel(sp).first().channel == "E-commerce"


def test_price_lookup_is_by_key_not_position(spark):
    priced = {r.sale_id: r for r in cleaning.impute_sale_price(_sales(spark), _products(spark)).collect()}
    assert priced["V2"].product_cost == Decimal("5.00")
    assert priced["V2"].price_source == "cost"
    assert priced["V3"].price_source == "zero"
    assert priced["V1"].price_source == "given"


def test_quarantine_flags_only_unreadable_text(spark):
    bad = {r.sale_id: r for r in cleaning.quarantine_bad_sales(_sales(spark)).collect()}
    assert set(bad) == {"V3", "V4"}
    assert bad["V3"].bad_date and not bad["V3"].bad_quantity and not bad["V3"].bad_price
    assert bad["V4"].bad_price


def test_only_sales_without_a_price_are_looked_up(spark, tmp_dir):
    landed = dt.datetime(2024, 3, 1)
    rows = [("V1", "P1", "1", "10.00", None, None, landed), ("V2", "P1", "1", None, None, None, landed),
            ("V1", "P1", "1", None, None, None, landed + dt.timedelta(days=1))]
    spark.createDataFrame(rows, schemas.SALES_FEED).write.parquet(f"{tmp_dir}/sales")
    costs = spark.createDataFrame([("P1", Decimal("2.00"))], "product_id string, product_cost decimal(10,2)")
    cleaned = cleaning.clean_sales(spark.read.parquet(f"{tmp_dir}/sales"), costs)
    looked_up = cleaned._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert "Filter isnull(" in looked_up
    assert {(r.sale_id, r.sale_price) for r in cleaned.collect()} == {("V1", Decimal("2.60")), ("V2", Decimal("2.60"))}
