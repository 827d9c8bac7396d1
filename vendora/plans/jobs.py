"""The jobs of the product and sales feeds, bound to a folder of input tables.

Each function takes a SparkSession and the folder holding ``<table>.parquet`` inputs and
returns the job's result DataFrame.  Sink jobs (loads, exports, streams) also take or
make an output location; see ``vendora.plans.sinks`` and ``vendora.streaming``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from vendora import schemas
from vendora.operators.joins import heavy_keys
from vendora.plans import baskets, checks, cleaning, estimates, forecast, landings, mart, monitoring, orders, regional, reports, sinks, staff
from vendora.session import work_dir
from vendora.sources.feeds import FeedFolder
from vendora.sources.warehouse import Warehouse
from vendora.streaming import sales as streaming

log = logging.getLogger(__name__)

#: A product code holding at least this share of the sales rows is joined through a
#: broadcast of its own catalog row instead of the shuffle (at most 1/share such codes).
HOT_PRODUCT_SHARE = 0.01


class SalesInputs:
    """The cleaned tables of one feed folder, built lazily and shared by the reports."""

    def __init__(self, spark: SparkSession, folder: str, run_ts=None):
        self.spark = spark
        self.feeds = FeedFolder(spark, folder)
        self.run_ts = run_ts
        self._hot = None
        self._staged_sales = None

    @property
    def products(self) -> DataFrame:
        return self.feeds.products()

    @property
    def sales(self) -> DataFrame:
        return self.feeds.sales()

    def hot_keys(self) -> list:
        if self._hot is None:
            self._hot = heavy_keys(self.sales, "product_id", HOT_PRODUCT_SHARE)
        return self._hot

    def sales_processed(self) -> DataFrame:
        if self._staged_sales is not None:
            return self._staged_sales
        return cleaning.sales_processed(self.sales, self.products, self.run_ts, self.hot_keys())

    def stage_sales(self) -> "SalesInputs":
        """Write the cleaned sales once to the shared work folder and read them from there.

        For jobs that use the cleaned sales more than once: the dedupe, parsing and price
        lookup then run once, each later use reads only the Parquet columns it needs, and
        a lost executor costs a re-read of the written files, not a re-clean of the feed.
        """
        if self._staged_sales is None:
            path = work_dir(self.spark, "sales-stage") + "/sales_processed"
            self.sales_processed().write.parquet(path)
            self._staged_sales = self.spark.read.parquet(path)
        return self

    def products_processed(self) -> DataFrame:
        return cleaning.products_processed(self.products, self.sales_processed(), self.run_ts)

    def sales_report(self) -> DataFrame:
        if self._staged_sales is None:
            return cleaning.sales_report_of_feeds(self.sales, self.products, self.run_ts, self.hot_keys())
        return cleaning.sales_report(self.sales_processed(), self.products_processed(),
                                     self.run_ts, self.hot_keys())

    def sales_with_product_totals(self) -> DataFrame:
        return cleaning.sales_with_product_totals(self.sales_processed(), self.products_processed(),
                                                  self.hot_keys())

    def product_markup(self) -> DataFrame:
        return cleaning.product_markup(self.products_processed())


def conform_sales_types(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.conform_sales_types(FeedFolder(spark, folder).sales())


def dedupe_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_sales(FeedFolder(spark, folder).sales())


def impute_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_cost_by_category(FeedFolder(spark, folder).products()).select(
        "product_id", "category", "cost_price", "category_mean", "imputed_cost")


def impute_sale_price(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return cleaning.impute_sale_price(inputs.sales, inputs.products, inputs.hot_keys())


def _scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    root = work_dir(spark, purpose)
    return Warehouse(spark, root, database=f"vendora_{root.rstrip('/').rsplit('-', 1)[-1]}")


def _load_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = _scratch_warehouse(spark, name)
    wh.refresh(name, df, schemas.WAREHOUSE_TABLES[name])
    return wh.table(name)


def sales_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the sales and write them as table sales_processed; returns the table."""
    inputs = SalesInputs(spark, folder, sinks.now_utc())
    return _load_and_read(spark, "sales_processed", inputs.sales_processed())


def products_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Report repeated product codes, clean the products with their sales totals and write
    them as table products_processed; returns the table."""
    inputs = SalesInputs(spark, folder, sinks.now_utc())
    checks.report_repeated_products(inputs.products)
    return _load_and_read(spark, "products_processed", inputs.products_processed())


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-sale report and write it as table sales_report; returns the table."""
    inputs = SalesInputs(spark, folder, sinks.now_utc())
    return _load_and_read(spark, "sales_report", sinks.fitting_report(inputs.sales_report()))


def sales_with_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    return SalesInputs(spark, folder).stage_sales().sales_with_product_totals()


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sales_rollup(SalesInputs(spark, folder).sales_processed())


def product_markup(spark: SparkSession, folder: str) -> DataFrame:
    return SalesInputs(spark, folder).product_markup()


def revenue_gap_by_product(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder).stage_sales()
    return reports.revenue_gap_by_product(inputs.sales_processed(), inputs.products_processed())


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(SalesInputs(spark, folder).sales_report())


def revenue_by_category_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category_as_coded(SalesInputs(spark, folder).stage_sales().sales_with_product_totals())


def revenue_by_channel_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_channel_as_coded(SalesInputs(spark, folder).stage_sales().sales_with_product_totals())


def channel_revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_revenue_normalized(SalesInputs(spark, folder).sales_processed())


def category_revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return reports.category_revenue_normalized(inputs.sales_report(), inputs.feeds.categories())


def daily_landing_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return landings.daily_landing_lateness(FeedFolder(spark, folder).sales())


def sales_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return landings.sales_correction_audit(inputs.sales, inputs.products, inputs.hot_keys())


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return landings.monthly_revenue_restatement(inputs.sales, inputs.products, inputs.hot_keys())


def units_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_product(SalesInputs(spark, folder).sales_report())


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_channel(SalesInputs(spark, folder).sales_processed())


def avg_markup_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_markup_by_category(SalesInputs(spark, folder).product_markup())


def avg_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_margin_by_category(SalesInputs(spark, folder).sales_report())


def best_selling_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_selling_product(reports.units_by_product(SalesInputs(spark, folder).sales_report()))


def top_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_channel(SalesInputs(spark, folder).sales_processed())


def low_performers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return reports.low_performers(cleaning.distinct_products(inputs.products), inputs.sales_processed(),
                                  measure="units")


def supplier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return reports.supplier_revenue(inputs.sales_processed(), inputs.products_processed())


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_category(SalesInputs(spark, folder).sales_report())


def monthly_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_channel(SalesInputs(spark, folder).sales_processed())


def category_channel_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_channel_cube(SalesInputs(spark, folder).sales_report())


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_category(SalesInputs(spark, folder).sales_report())


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_moving_average(SalesInputs(spark, folder).sales_processed())


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue_share(revenue_by_category(spark, folder))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report.  All sections come from one table of totals, so the sales are cleaned once."""
    inputs = SalesInputs(spark, folder)
    totals = cleaning.sales_totals(inputs.sales_processed()).checkpoint()
    return reports.summary_of_totals(totals, cleaning.clean_products(inputs.products).checkpoint())


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales mart (month, category and channel in one form) as a table; returns the table."""
    inputs = SalesInputs(spark, folder)
    return mart.build_sales_mart(inputs.sales, inputs.products, inputs.feeds.categories(),
                                 _scratch_warehouse(spark, "mart"), inputs.hot_keys())


def consolidate_sales_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the sales of both feeds and of the store's orders into one table, reported per source, month and category."""
    inputs = SalesInputs(spark, folder)
    feeds = inputs.feeds
    records = mart.sales_records(inputs.sales_processed(), feeds.regional_sales(), feeds.shop_orders(), feeds.order_details(),
                                 inputs.products, inputs.hot_keys())
    return mart.consolidate_sales_sources(records, _scratch_warehouse(spark, "sources"))


def classify_products_abc(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    return reports.classify_products_abc(cleaning.distinct_products(inputs.products), inputs.sales_processed())


def forecast_daily_units(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Units each category is expected to sell on each of the 31 days from ``start``, beside those sold."""
    inputs = SalesInputs(spark, folder)
    facts = cleaning.clean_products(inputs.products).select("product_id", "category", F.col("cost_price").alias("product_cost"))
    sales = cleaning.clean_sales(inputs.sales, facts, hot_keys=inputs.hot_keys(), keep=("category",))
    return forecast.forecast_daily_units(forecast.daily_units(sales).checkpoint(), start)


# ---------------------------------------------------------------- data-quality checks

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return checks.feed_null_profile(feeds.products(), feeds.sales())


def check_primary_key_products(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key_products(FeedFolder(spark, folder).products())


def check_primary_key_sales(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key_sales(FeedFolder(spark, folder).sales())


def check_primary_key_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key_order_details(FeedFolder(spark, folder).order_details())


def check_foreign_key_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return checks.check_foreign_key_sales_products(feeds.sales(), feeds.products())


def check_foreign_key_order_details(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return checks.check_foreign_key_order_details(feeds.order_details(), feeds.shop_orders(), feeds.products())


def check_foreign_key_employees(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_key_employees(FeedFolder(spark, folder).employees())


def check_foreign_key_products_categories(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return checks.check_foreign_key_products_categories(feeds.products(), feeds.categories())


def check_column_rules_products(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_rules_products(FeedFolder(spark, folder).products())


def check_column_rules_categories(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_rules_categories(FeedFolder(spark, folder).categories())


def check_column_rules_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_rules_order_details(FeedFolder(spark, folder).order_details())


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks above over the folder's tables and write their outcome as one table."""
    return monitoring.data_quality_report(FeedFolder(spark, folder), _scratch_warehouse(spark, "quality"))


def feed_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.feed_completeness_check(FeedFolder(spark, folder).sales())


def quarantine_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales with prices far from their product's usual price to their own table; returns it."""
    feeds = FeedFolder(spark, folder)
    return monitoring.quarantine_price_outliers(feeds.sales(), feeds.products(), _scratch_warehouse(spark, "outliers"))


def quarantine_bad_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current sales with unreadable fields to table quarantined_sales; returns it."""
    wh = _scratch_warehouse(spark, "quarantine")
    return sinks.quarantine_job(FeedFolder(spark, folder).sales(), wh)


# ---------------------------------------------------------------- store orders and staff

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return orders.order_totals(feeds.shop_orders(), feeds.order_details())


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return orders.late_shipments(FeedFolder(spark, folder).shop_orders())


def employee_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return orders.employee_sales_performance(feeds.employees(), feeds.shop_orders(), feeds.order_details())


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return orders.customer_order_summary(feeds.shop_orders(), feeds.order_details())


def revenue_by_ship_country_month(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return orders.revenue_by_ship_country_month(feeds.shop_orders(), feeds.order_details())


def freight_by_shipper_month(spark: SparkSession, folder: str) -> DataFrame:
    return orders.freight_by_shipper_month(FeedFolder(spark, folder).shop_orders())


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_cohort_retention(FeedFolder(spark, folder).shop_orders())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five products most often ordered together with it."""
    feeds = FeedFolder(spark, folder)
    return baskets.products_bought_together(feeds.order_details(), feeds.shop_orders())


def product_profit_after_freight(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return orders.product_profit_after_freight(feeds.order_details(), feeds.shop_orders(), cleaning.product_costs(feeds.products()))


def employee_hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_hierarchy_levels(FeedFolder(spark, folder).employees())


def employee_hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_hierarchy_paths(FeedFolder(spark, folder).employees())


def employee_subordinate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_subordinate_counts(FeedFolder(spark, folder).employees())


def manager_rollup_revenue(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return staff.manager_rollup_revenue(feeds.employees(), feeds.shop_orders(), feeds.order_details())


# ---------------------------------------------------------------- regional feed

def _regional_clean(spark: SparkSession, folder: str) -> DataFrame:
    return regional.clean_regional_sales(FeedFolder(spark, folder).regional_sales())


def regional_revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return regional.regional_revenue_by_region_month(_regional_clean(spark, folder))


def regional_revenue_by_product_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.revenue_by_keys(_regional_clean(spark, folder), ["product_id", "region"])


def regional_best_seller_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.regional_best_seller_by_region(_regional_clean(spark, folder))


def regional_sales_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The regional daily job: load the cleaned feed as a table and report revenue per region."""
    wh = _scratch_warehouse(spark, "regional")
    return sinks.regional_sales_etl(spark, FeedFolder(spark, folder).path("regional_sales"), wh)


# ---------------------------------------------------------------- approximate reports

def approx_distinct_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_products_by_month(SalesInputs(spark, folder).sales_processed())


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(FeedFolder(spark, folder).shop_orders())


def approx_median_sale_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    inputs = SalesInputs(spark, folder)
    priced = cleaning.impute_sale_price(inputs.sales, inputs.products, inputs.hot_keys())
    return estimates.approx_median_sale_price_by_category(priced, inputs.products_processed())


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_hitter_products(SalesInputs(spark, folder).stage_sales().sales_processed())


# ---------------------------------------------------------------- staging, loads and exports

def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.extract_products(spark, folder, work_dir(spark, "stage"))


def extract_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.extract_product_sales(spark, folder, work_dir(spark, "stage"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.load_warehouse(spark, folder, work_dir(spark, "warehouse"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.load_reconciliation(spark, folder, work_dir(spark, "warehouse"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.full_refresh(spark, folder, work_dir(spark, "daily"))


def low_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Products with fewer than two sales, logged as an alert and saved as table low_performers."""
    inputs = SalesInputs(spark, folder)
    return sinks.low_performers_job(spark, inputs.products, inputs.sales_processed(),
                                    _scratch_warehouse(spark, "low_performers"))


def export_category_report(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.export_category_report(spark, SalesInputs(spark, folder).sales_report(),
                                        work_dir(spark, "export") + "/category_report")


def export_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.export_sales_partitioned(SalesInputs(spark, folder).sales_processed(),
                                          work_dir(spark, "export") + "/sales_by_month")


def merge_sales_corrections(spark: SparkSession, folder: str,
                            cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Store the sales landed before ``cutoff`` and upsert everything landed later."""
    feeds = FeedFolder(spark, folder)
    return sinks.merge_sales_corrections(spark, feeds.products(), feeds.sales(),
                                         work_dir(spark, "merge") + "/sales", cutoff)


def incremental_mart_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """Totals per month and channel of the sales landed before ``cutoff``, brought up to date with those landed since."""
    inputs = SalesInputs(spark, folder)
    costs = cleaning.product_costs(inputs.products).checkpoint()
    root = work_dir(spark, "channel-totals")
    since = F.col("extracted_at") >= F.lit(cutoff).cast("timestamp")
    for number, landed in enumerate([inputs.sales.where(~since), inputs.sales.where(since)]):
        mart.refresh_channel_totals(spark, root, landed, costs, number, inputs.hot_keys())
    return mart.channel_totals(spark, root, number=1)


def incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return sinks.incremental_daily_load(spark, feeds.products(), feeds.sales(), work_dir(spark, "incremental"))


def jdbc_sales_report_roundtrip(spark: SparkSession, folder: str, url: str | None = None,
                                properties: dict | None = None) -> DataFrame:
    """Write the sales report to a database table and read it back in parallel ranges.

    Without ``url`` the embedded Derby database bundled with Spark is used, in memory;
    it lives inside the driver JVM, so this default only suits a local session.
    """
    if url is None:
        name = work_dir(spark, "jdbc").rstrip("/").rsplit("-", 1)[-1]
        url = f"jdbc:derby:memory:vendora_{name};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    report = SalesInputs(spark, folder).sales_report()
    return sinks.jdbc_sales_report_roundtrip(report, url, "SALES_REPORT", properties=properties)


# ---------------------------------------------------------------- streaming

def _stream_setup(spark: SparkSession, folder: str):
    feeds = FeedFolder(spark, folder)
    costs = cleaning.product_costs(feeds.products()).checkpoint()
    return feeds.path("product_sales"), costs


def streaming_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    sales_path, costs = _stream_setup(spark, folder)
    root = work_dir(spark, "stream-ingest")
    store = streaming.ingest_latest_sales(spark, sales_path, costs, f"{root}/sales", f"{root}/checkpoint")
    return store.drop("processed_at")


def streaming_revenue_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    sales_path, costs = _stream_setup(spark, folder)
    totals = streaming.stream_revenue_by_day_channel(spark, sales_path, costs, work_dir(spark, "stream-revenue"))
    return streaming.revenue_report(totals)


def windowed_revenue_with_lateness(spark: SparkSession, folder: str, allowed_days: int = 3) -> DataFrame:
    sales_path, costs = _stream_setup(spark, folder)
    totals = streaming.stream_revenue_by_day_channel(spark, sales_path, costs, work_dir(spark, "stream-late"),
                                                     accept=streaming.accepted_within(allowed_days))
    return streaming.revenue_report(totals)


def streaming_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.stream_landing_counts(spark, FeedFolder(spark, folder).path("product_sales"),
                                           work_dir(spark, "stream-landing"))
