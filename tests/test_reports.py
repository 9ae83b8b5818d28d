"""The 18 reports and their uncut variants against plain SQL over the same
tables, plus the invariants that tie reports to the fact and the raw table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, assert_same_rows_in_order, duckdb_rows
from salesmart.operators import reports, reports_sql, star
from salesmart.sources.tables import read_raw

ORDERED = {
    "top_products": reports_sql.UNITS_BY_PRODUCT_NAME,
    "revenue_by_category": reports_sql.REVENUE_BY_PRODUCT_CATEGORY,
    "product_rating": reports_sql.RATING_AND_REVIEWS_BY_PRODUCT_NAME,
    "top_customers": reports_sql.SPEND_BY_CUSTOMER_NAME,
    "customers_country": reports_sql.CUSTOMER_VERSIONS_BY_COUNTRY,
    "avg_check_cust": reports_sql.AVG_CHECK_BY_CUSTOMER_NAME_TOP50,
    "monthly_sales": reports_sql.REVENUE_AND_SALES_BY_MONTH,
    "yearly_sales": reports_sql.REVENUE_AND_SALES_BY_YEAR,
    "avg_monthly": reports_sql.AVG_ORDER_VALUE_BY_MONTH,
    "top_stores": reports_sql.REVENUE_BY_STORE_TOP5,
    "sales_city": reports_sql.REVENUE_BY_STORE_CITY_COUNTRY,
    "avg_check_store": reports_sql.AVG_CHECK_BY_STORE_TOP20,
    "top_suppliers": reports_sql.REVENUE_BY_SUPPLIER_TOP5,
    "avg_price_supp": reports_sql.AVG_PRICE_BY_SUPPLIER_TOP20,
    "supplier_country": reports_sql.REVENUE_BY_SUPPLIER_COUNTRY,
    "most_reviewed": reports_sql.REVIEWS_BY_PRODUCT_NAME_TOP20,
}
UNORDERED = {
    "high_low_rating": reports_sql.PRODUCTS_AT_RATING_EXTREMES,
    "rating_correlation": reports_sql.RATING_REVIEWS_CORRELATION_NULL_AS_ZERO,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    tables_dir = str(data_root / request.param)
    raw = read_raw(spark, tables_dir)
    tables = star.build_star(raw)
    tables["raw"] = raw
    return tables_dir, tables


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_report_matches_sql(inputs, name):
    tables_dir, tables = inputs
    actual = reports.REPORTS[name](tables).collect()
    _, expected = duckdb_rows(tables_dir, ORDERED[name])
    assert_same_rows_in_order(actual, expected)


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_unordered_report_matches_sql(inputs, name):
    tables_dir, tables = inputs
    actual = reports.REPORTS[name](tables).collect()
    _, expected = duckdb_rows(tables_dir, UNORDERED[name])
    assert_same_bag(actual, expected)


def test_uncut_averages_match_sql(inputs):
    tables_dir, t = inputs
    cases = [
        (reports.avg_check_cust(t["fact_sales"], t["dim_customer"], limit=None),
         reports_sql.AVG_CHECK_BY_CUSTOMER_NAME),
        (reports.avg_check_store(t["raw"], limit=None), reports_sql.AVG_CHECK_BY_STORE),
        (reports.avg_price_supp(t["raw"], limit=None), reports_sql.AVG_PRICE_BY_SUPPLIER),
    ]
    for df, sql in cases:
        _, expected = duckdb_rows(tables_dir, sql)
        assert_same_rows_in_order(df.collect(), expected)


def test_monthly_totals_add_up_to_years_and_fact(inputs):
    _, t = inputs
    monthly = reports.monthly_sales(t["fact_sales"])
    by_year = monthly.groupBy("year").agg(F.sum("total_revenue").alias("r"), F.sum("total_orders").alias("n"))
    yearly = reports.yearly_sales(t["fact_sales"])
    joined = by_year.join(yearly, "year")
    assert joined.where((F.col("r") != F.col("total_revenue")) | (F.col("n") != F.col("total_orders"))).count() == 0
    fact_total = t["fact_sales"].agg(F.sum("total_price")).first()[0]
    assert yearly.agg(F.sum("total_revenue")).first()[0] == fact_total


def test_store_and_supplier_country_reports_add_up_to_raw_revenue(inputs):
    _, t = inputs
    raw_total = t["raw"].agg(F.sum("sale_total_price")).first()[0]
    assert reports.sales_city(t["raw"]).agg(F.sum("total_revenue")).first()[0] == raw_total
    assert reports.supplier_country(t["raw"]).agg(F.sum("total_revenue")).first()[0] == raw_total


def test_marts_add_nothing_and_drop_nothing(inputs):
    _, t = inputs
    built = reports.build_reports(t)
    for subject, names in reports.MARTS.items():
        m = reports.mart(subject, built)
        counts = {r["report"]: r["count"] for r in m.groupBy("report").count().collect()}
        for n in names:
            assert counts.get(n, 0) == built[n].count(), (subject, n)
        assert m.columns == ["report"] + [c for c, _ in reports.MART_COLUMNS[subject]]


def test_shared_rollups_give_the_same_reports(inputs):
    _, t = inputs
    direct = reports.build_reports(t)
    shared = reports.build_reports_shared(
        t, reports.fact_rollup(t["fact_sales"]), reports.raw_rollup(t["raw"])
    )
    for name in reports.REPORTS:
        a, b = direct[name].collect(), shared[name].collect()
        assert direct[name].schema.simpleString() == shared[name].schema.simpleString(), name
        if name in reports.REPORT_ORDER:
            assert a == b, name
        else:
            assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr), name


def test_star_only_variants_match_sql_and_add_up(inputs):
    tables_dir, t = inputs
    raw, fact = t["raw"], t["fact_sales"]
    conformed = reports.revenue_by_category_conformed(fact, star.conformed_dim_product(raw))
    _, expected = duckdb_rows(tables_dir, reports_sql.REVENUE_BY_CATEGORY_OF_LATEST_PRODUCT_VERSION)
    assert_same_rows_in_order(conformed.collect(), expected)
    assert conformed.agg(F.sum("total_revenue")).first()[0] == fact.agg(F.sum("total_price")).first()[0]
    stores = reports.top_stores_from_star(star.fact_sales_extended(raw), star.dim_store(raw))
    _, expected = duckdb_rows(tables_dir, reports_sql.REVENUE_BY_STORE_OF_KEYED_SALES_TOP5)
    assert_same_rows_in_order(stores.collect(), expected)


def test_top_sellers_matches_sql(inputs):
    tables_dir, t = inputs
    got = reports.top_sellers(t["fact_sales"], t["dim_seller"]).collect()
    _, expected = duckdb_rows(tables_dir, reports_sql.REVENUE_BY_SELLER_NAME_TOP10)
    assert_same_rows_in_order(got, expected)
