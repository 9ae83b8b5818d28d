"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(``mock_data.parquet``, ``landing_files.parquet``, ``source_columns.parquet``),
does its work on Spark and returns its result as a DataFrame. Jobs that publish
tables write them to the session's warehouse (see ``salesmart.config``) and
return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import affinity, analytics, approx, audits, identity, ingest, models, spelling, star
from salesmart.operators import reports as rep
from salesmart.plans import ingest_job, report_job, star_job
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.sinks import WarehouseSink
from salesmart.sources.tables import overwrite_table, read_raw, read_table


class _Inputs(dict):
    """Report inputs built on first use: the raw table and the star tables from it."""

    _BUILDERS = {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_seller": star.dim_seller,
        "dim_date": star.dim_date,
        "fact_sales": star.fact_sales,
    }

    def __init__(self, raw: DataFrame):
        super().__init__(raw=raw)

    def __missing__(self, name: str) -> DataFrame:
        df = self._BUILDERS[name](self["raw"])
        self[name] = df
        return df


def _inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _Inputs(read_raw(spark, tables_dir))


def publish_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Compute report ``name`` from the raw table, replace its published table and
    return the stored rows in the report's order."""
    report = rep.REPORTS[name](_inputs(spark, tables_dir))
    sink = WarehouseSink(Warehouse(spark))
    sink.write(name, report)
    return rep.sort_report(name, sink.read(name))


# Single star tables built on their own are published apart from the star, which
# only ever changes as a whole (all five tables in one commit).
SINGLE_TABLES = "star_tables"


def _publish_star_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse(spark)
    warehouse.publish(SINGLE_TABLES, {name: df})
    return warehouse.read(SINGLE_TABLES, name)


# Star schema -----------------------------------------------------------------


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the customer dimension (distinct attribute tuples per id)."""
    return _publish_star_table(spark, "dim_customer", star.dim_customer(read_raw(spark, tables_dir)))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the product dimension (distinct attribute tuples per id)."""
    return _publish_star_table(spark, "dim_product", star.dim_product(read_raw(spark, tables_dir)))


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the seller dimension (distinct attribute tuples per id)."""
    return _publish_star_table(spark, "dim_seller", star.dim_seller(read_raw(spark, tables_dir)))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the date dimension of the sale dates that occur."""
    return _publish_star_table(spark, "dim_date", star.dim_date(read_raw(spark, tables_dir)))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the sales fact of sales with all four keys."""
    return _publish_star_table(spark, "fact_sales", star.fact_sales(read_raw(spark, tables_dir)))


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the star from the raw table; (table_name, rows) per table."""
    return star_job.star_schema_build(read_raw(spark, tables_dir), Warehouse(spark))


def star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the star, then audit the stored tables: (table_name, rows) by name."""
    warehouse = Warehouse(spark)
    star_job.star_schema_build(read_raw(spark, tables_dir), warehouse)
    return star_job.star_row_counts(warehouse)


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension with a surrogate key over all raw rows."""
    return star.dim_store(read_raw(spark, tables_dir))


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier dimension with a surrogate key over all raw rows."""
    return star.dim_supplier(read_raw(spark, tables_dir))


def fact_sales_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact carrying store and supplier keys."""
    return star.fact_sales_extended(read_raw(spark, tables_dir))


def conformed_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product id with the attributes of its latest sale."""
    return star.conformed_dim_product(read_raw(spark, tables_dir))


def conformed_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer id with the attributes of its latest sale."""
    return star.conformed_dim_customer(read_raw(spark, tables_dir))


def dim_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions with their validity dates (type 2 history)."""
    return star.dim_customer_history(read_raw(spark, tables_dir))


# The 18 reports --------------------------------------------------------------


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 product names by units sold; published as a report table."""
    return publish_report(spark, tables_dir, "top_products")


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category; published as a report table."""
    return publish_report(spark, tables_dir, "revenue_by_category")


def product_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and total reviews per product name; published as a report table."""
    return publish_report(spark, tables_dir, "product_rating")


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 customer names by total spent; published as a report table."""
    return publish_report(spark, tables_dir, "top_customers")


def customers_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension rows per country; published as a report table."""
    return publish_report(spark, tables_dir, "customers_country")


def avg_check_cust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 customer names by mean sale total; published as a report table."""
    return publish_report(spark, tables_dir, "avg_check_cust")


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per calendar month; published as a report table."""
    return publish_report(spark, tables_dir, "monthly_sales")


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per calendar year; published as a report table."""
    return publish_report(spark, tables_dir, "yearly_sales")


def avg_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale total per calendar month; published as a report table."""
    return publish_report(spark, tables_dir, "avg_monthly")


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 store names by revenue over all raw rows; published as a report table."""
    return publish_report(spark, tables_dir, "top_stores")


def sales_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store city and country; published as a report table."""
    return publish_report(spark, tables_dir, "sales_city")


def avg_check_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 store names by mean sale total; published as a report table."""
    return publish_report(spark, tables_dir, "avg_check_store")


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 supplier names by revenue; published as a report table."""
    return publish_report(spark, tables_dir, "top_suppliers")


def avg_price_supp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 supplier names by mean list price over sale rows; published as a report table."""
    return publish_report(spark, tables_dir, "avg_price_supp")


def supplier_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per supplier country; published as a report table."""
    return publish_report(spark, tables_dir, "supplier_country")


def high_low_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions at the highest and lowest rating; published as a report table."""
    return publish_report(spark, tables_dir, "high_low_rating")


def rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of rating and reviews, NULL read as 0; published as a report table."""
    return publish_report(spark, tables_dir, "rating_correlation")


def most_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 product names by reviews; published as a report table."""
    return publish_report(spark, tables_dir, "most_reviewed")


# Uncut variants of the top-k averages ------------------------------------------


def avg_check_cust_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale total for every customer name."""
    t = _inputs(spark, tables_dir)
    return rep.avg_check_cust(t["fact_sales"], t["dim_customer"], limit=None)


def avg_check_store_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale total for every store name."""
    return rep.avg_check_store(read_raw(spark, tables_dir), limit=None)


def avg_price_supp_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean list price over sale rows for every supplier name."""
    return rep.avg_price_supp(read_raw(spark, tables_dir), limit=None)


# Subject marts -----------------------------------------------------------------


def _mart(spark: SparkSession, tables_dir: str, subject: str) -> DataFrame:
    reports = rep.build_reports(_inputs(spark, tables_dir), rep.MARTS[subject])
    return rep.mart(subject, reports)


def mart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products mart: top_products, revenue_by_category and product_rating tagged by report."""
    return _mart(spark, tables_dir, "products")


def mart_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers mart: top_customers, customers_country and avg_check_cust tagged by report."""
    return _mart(spark, tables_dir, "customers")


def mart_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time mart: monthly_sales, yearly_sales and avg_monthly tagged by report."""
    return _mart(spark, tables_dir, "time")


def mart_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores mart: top_stores, sales_city and avg_check_store tagged by report."""
    return _mart(spark, tables_dir, "stores")


def mart_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers mart: top_suppliers, avg_price_supp and supplier_country tagged by report."""
    return _mart(spark, tables_dir, "suppliers")


def mart_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality mart: high_low_rating, rating_correlation and most_reviewed tagged by report."""
    return _mart(spark, tables_dir, "quality")


# Publishing and audits ---------------------------------------------------------


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw sales table, repeats and NULL rows included."""
    return read_raw(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def _reports_from_star(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """All reports over a refreshed, stored star, so that no dimension is built twice."""
    raw = read_raw(spark, tables_dir)
    star_job.star_schema_build(raw, warehouse)
    return report_job.shared_reports(star_job.read_star(warehouse) | {"raw": raw})


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all 18 reports to the warehouse sink; one (report, ok, error) row each."""
    warehouse = Warehouse(spark)
    reports = _reports_from_star(spark, tables_dir, warehouse)
    return report_job.publish_reports(spark, reports, WarehouseSink(warehouse), raise_on_failure=False)


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six subject marts to the warehouse sink; the stored rows of each report in them."""
    warehouse = Warehouse(spark)
    return report_job.publish_marts(_reports_from_star(spark, tables_dir, warehouse), WarehouseSink(warehouse, "marts"))


def report_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the star, then compute and publish the 18 reports from it and the raw table."""
    raw = read_raw(spark, tables_dir)
    warehouse = Warehouse(spark)
    star_job.star_schema_build(raw, warehouse)
    return report_job.report_marts_build(warehouse, raw)


def report_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the 18 reports, then list each report table stored in the sink's
    report namespace with its row count."""
    warehouse = Warehouse(spark)
    sink = WarehouseSink(warehouse)
    reports = _reports_from_star(spark, tables_dir, warehouse)
    report_job.publish_reports(spark, reports, sink, raise_on_failure=True)
    return report_job.report_row_counts(sink)


# Drop-folder checks over the landing table -------------------------------------


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed .csv files whose content repeats an earlier-landed file."""
    return ingest.duplicate_file_deliveries(read_table(spark, tables_dir, "landing_files"))


# Analyses ----------------------------------------------------------------------


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_sales(read_raw(spark, tables_dir))


def store_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store name: sales, revenue, average check, customers and revenue share."""
    return analytics.store_scorecard(read_raw(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier name: sales, units, revenue, products and store countries."""
    return analytics.supplier_scorecard(read_raw(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling product names of each category."""
    return analytics.top_products_by_category(read_raw(spark, tables_dir))


def revenue_rollup_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year and category with yearly subtotals and a grand total."""
    return analytics.revenue_rollup_year_category(read_raw(spark, tables_dir))


def weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per ISO week of the ISO week-numbering year."""
    return analytics.weekly_sales(_fact(spark, tables_dir))


def daily_sales_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales for every calendar day between the first and last sale."""
    return analytics.daily_sales_dense(_fact(spark, tables_dir))


def cumulative_revenue_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with the running year-to-date total."""
    return analytics.cumulative_revenue_ytd(_fact(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per first-purchase cohort and month offset."""
    return analytics.customer_cohort_retention(_fact(spark, tables_dir))


def cross_border_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales split by whether customer and store country match."""
    return analytics.cross_border_sales(read_raw(spark, tables_dir))


def pet_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and revenue per pet category."""
    return analytics.pet_category_sales(read_raw(spark, tables_dir))


def price_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per list-price band."""
    return analytics.price_band_distribution(read_raw(spark, tables_dir))


def expired_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold after their recorded expiry date, with units and revenue."""
    return analytics.expired_product_sales(read_raw(spark, tables_dir))


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller id: sales, units, revenue and distinct customers."""
    return analytics.seller_performance(_fact(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product id: sales, units, revenue, buyers, first and last sale."""
    return analytics.product_performance(_fact(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: purchase span, sales, spend, average check and products."""
    return analytics.customer_lifetime_summary(_fact(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer id."""
    return analytics.rfm_segments(_fact(spark, tables_dir))


def revenue_period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the previous month and the same month a year before."""
    return analytics.revenue_period_comparison(_fact(spark, tables_dir))


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of product rating and units sold, one pair per product id."""
    raw = read_raw(spark, tables_dir)
    return analytics.rating_sales_correlation(star.fact_sales(raw), star.dim_product(raw))


def rating_correlation_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of rating and reviews over versions with both present."""
    return analytics.rating_correlation_pairwise(star.dim_product(read_raw(spark, tables_dir)))


# Audits ------------------------------------------------------------------------


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: NULLs, distinct values and longest text."""
    return audits.raw_profile(read_raw(spark, tables_dir), read_table(spark, tables_dir, "source_columns"))


def duplicate_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return audits.duplicate_sale_rows(read_raw(spark, tables_dir))


def fact_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue the star drops, per missing key."""
    return audits.fact_dropped_rows(read_raw(spark, tables_dir))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several attribute versions, with versions and fact rows."""
    return audits.dimension_key_conflicts(read_raw(spark, tables_dir))


# Approximate aggregates and identity -------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    return approx.approx_distinct_customers_by_month(_fact(spark, tables_dir))


def approx_check_percentiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the sale total per store."""
    return approx.approx_check_percentiles_by_store(read_raw(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter product ids by units sold, from mergeable per-partition summaries."""
    return approx.approx_top_products(_fact(spark, tables_dir))


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped into persons by shared email or name and postal code."""
    return identity.customer_identity_resolution(read_raw(spark, tables_dir))


# Models ------------------------------------------------------------------------


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments by recency, frequency and spend (k-means)."""
    return models.customer_segments_kmeans(_fact(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue forecast for the twelve months after the last month with sales."""
    return models.monthly_revenue_forecast(_fact(spark, tables_dir))


def rating_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing product ratings predicted from product attributes."""
    return models.rating_imputation(star.conformed_dim_product(read_raw(spark, tables_dir)))


# Star-only report variants -----------------------------------------------------


def revenue_by_category_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category with one row per product id, so totals match the fact."""
    raw = read_raw(spark, tables_dir)
    return rep.revenue_by_category_conformed(star.fact_sales(raw), star.conformed_dim_product(raw))


def top_stores_from_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 store names by revenue from the extended fact and the store dimension."""
    raw = read_raw(spark, tables_dir)
    return rep.top_stores_from_star(star.fact_sales_extended(raw), star.dim_store(raw))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 seller names by revenue over the fact and the seller dimension."""
    raw = read_raw(spark, tables_dir)
    return rep.top_sellers(star.fact_sales(raw), star.dim_seller(raw))


# Tills, names and what sells together ---------------------------------------------


def till_exports_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw table from the tills' exports, each counted once in its last delivery."""
    warehouse = Warehouse(spark)
    rules = ingest.rules_from_catalog(read_table(spark, tables_dir, "source_columns"))
    ingest_job.load_exports(read_table(spark, tables_dir, "till_exports"), rules, warehouse)
    return warehouse.read(ingest_job.RAW, ingest_job.RAW_TABLE)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the tills' corrected exports change each month's revenue."""
    rules = ingest.rules_from_catalog(read_table(spark, tables_dir, "source_columns"))
    return ingest_job.revenue_restatements(read_table(spark, tables_dir, "till_exports"), rules)


def standardised_raw_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table with one spelling per name, apart from the raw table itself."""
    warehouse = Warehouse(spark)
    overwrite_table(spelling.standardised_names(read_raw(spark, tables_dir)), warehouse, "standardised", "mock_data")
    return warehouse.read("standardised", "mock_data")


def also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    return affinity.also_bought_products(_fact(spark, tables_dir))


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products to offer every customer next."""
    return affinity.customer_recommendations(_fact(spark, tables_dir))


def sales_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue split into trend and season."""
    return analytics.sales_seasonality(_fact(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reports, then compare the revenue they store with that of the raw table."""
    warehouse = Warehouse(spark)
    report_job.publish_reports(spark, _reports_from_star(spark, tables_dir, warehouse), WarehouseSink(warehouse))
    return report_job.revenue_reconciliation(read_raw(spark, tables_dir), WarehouseSink(warehouse))
