"""vendora: product and sales ETL and reporting as composable Spark DataFrame jobs.

The library reads the product, sales and regional feeds (text columns exactly as they
arrived) and the store order tables, cleans and types them, imputes missing costs and
prices, joins sales to products, derives revenue and margins, loads and reconciles
warehouse tables, and reports revenue by category, channel, region and month.

Layout:
    functions/  Column helpers: text parsing, exact money rounding, markup.
    operators/  General DataFrame operators: latest-version dedupe, skew-safe lookup
                join, grouped sums with report null rules, top-k, data-quality checks,
                manager hierarchies, keyed upserts, approximate aggregates.
    sources/    Feeds, CSV staging, warehouse tables, JDBC and CSV export.
    plans/      The product/sales/regional/order pipelines and reports built from them.
    streaming/  Structured Streaming versions of the sales ingest and reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
