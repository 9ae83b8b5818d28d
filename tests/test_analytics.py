"""Analyses, audits and star tables against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_bag, duckdb_rows
from salesmart.operators import  audits, star, star_sql
from salesmart.sources.tables import read_raw


CASE_NAMES = [
    "store_scorecard", "supplier_scorecard", "top_products_by_category",
    "revenue_rollup_year_category", "weekly_sales", "daily_sales_dense", "cumulative_revenue_ytd",
    "customer_cohort_retention", "cross_border_sales", "pet_category_sales",
    "price_band_distribution", "expired_product_sales", "seller_performance",
    "product_performance", "customer_lifetime_summary", "rfm_segments",
    "revenue_period_comparison", "rating_sales_correlation", "rating_correlation_pairwise",
    "raw_profile", "duplicate_sale_rows", "fact_dropped_rows", "dimension_key_conflicts",
    "duplicate_file_deliveries", "dim_customer", "dim_product", "dim_seller", "dim_date",
    "fact_sales", "conformed_dim_product", "conformed_dim_customer", "dim_customer_history",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_tables(request, spark, data_root):
    tables_dir = str(data_root / request.param)
    return tables_dir, read_raw(spark, tables_dir)


def test_surrogate_key_dimensions_and_the_extended_fact(raw_tables):
    from pyspark.sql import functions as F

    from salesmart.schema import STORE_COLUMNS, SUPPLIER_COLUMNS

    tables_dir, raw = raw_tables
    fact_ext = star.fact_sales_extended(raw)
    for dim, cols, key, sql in [
        (star.dim_store(raw), STORE_COLUMNS, "store_key", star_sql.STORE_TUPLES),
        (star.dim_supplier(raw), SUPPLIER_COLUMNS, "supplier_key", star_sql.SUPPLIER_TUPLES),
    ]:
        _, expected = duckdb_rows(tables_dir, sql)
        assert_same_bag(dim.select(*cols).collect(), expected)
        assert dim.select(key).distinct().count() == dim.count()
        assert dim.where(F.col(key).isNull()).isEmpty()
        matches = fact_ext.join(dim.select(key), key).count()
        assert matches == fact_ext.count()
    assert fact_ext.drop("store_key", "supplier_key").exceptAll(star.fact_sales(raw)).isEmpty()
    assert fact_ext.count() == star.fact_sales(raw).count()
