"""Results stay exact when one product, one store and one email carry a third
of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, assert_same_rows_in_order, duckdb_rows
from salesmart.operators import analytics, analytics_sql, identity, reports, reports_sql, star, star_sql
from salesmart.sources.tables import read_raw


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    base = read_raw(spark, sf001)
    n = base.count()
    template = base.where(F.col("sale_product_id").isNotNull() & F.col("sale_date").isNotNull()
                          & F.col("sale_customer_id").isNotNull() & F.col("sale_seller_id").isNotNull()).first()
    # Made-up hot rows: half as many as the base table, all on one product, one
    # store and one email, with varying customers, quantities and dates.
    seq = F.col("seq")
    varying = {
        "sale_customer_id": (seq % 97 + 100000).cast("int"),
        "sale_quantity": (seq % 5).cast("int"),
        "sale_date": F.date_add(F.lit("2020-01-01").cast("date"), (seq % 900).cast("int")),
        "customer_email": F.lit("hot@example.com"),
    }
    hot = spark.range(n // 2).withColumnRenamed("id", "seq").select(*[
        varying.get(c, F.lit(template[c]).cast(base.schema[c].dataType)).alias(c) for c in base.columns
    ])
    folder = tmp_path_factory.mktemp("skewed")
    base.unionByName(hot).repartition(8).write.parquet(str(folder / "mock_data.parquet"))
    return str(folder), read_raw(spark, str(folder))


def test_hot_keys_hold_a_third_of_the_rows(skewed):
    _, raw = skewed
    total = raw.count()
    top = raw.groupBy("sale_product_id").count().orderBy(F.desc("count")).first()["count"]
    assert top >= total / 3


@pytest.mark.parametrize("name,sql", [
    ("top_products", reports_sql.UNITS_BY_PRODUCT_NAME),
    ("revenue_by_category", reports_sql.REVENUE_BY_PRODUCT_CATEGORY),
    ("avg_check_cust", reports_sql.AVG_CHECK_BY_CUSTOMER_NAME_TOP50),
    ("top_stores", reports_sql.REVENUE_BY_STORE_TOP5),
    ("avg_check_store", reports_sql.AVG_CHECK_BY_STORE_TOP20),
])
def test_reports_exact_under_skew(skewed, name, sql):
    folder, raw = skewed
    t = star.build_star(raw)
    t["raw"] = raw
    _, expected = duckdb_rows(folder, sql)
    assert_same_rows_in_order(reports.REPORTS[name](t).collect(), expected)


def test_shared_rollups_exact_under_skew(skewed):
    _, raw = skewed
    t = star.build_star(raw)
    t["raw"] = raw
    shared = reports.build_reports_shared(t, reports.fact_rollup(t["fact_sales"]), reports.raw_rollup(raw))
    for name in ("top_products", "monthly_sales", "top_stores", "avg_price_supp"):
        assert shared[name].collect() == reports.REPORTS[name](t).collect(), name


def test_per_id_views_exact_under_skew(skewed):
    folder, raw = skewed
    for df, sql in [
        (star.conformed_dim_product(raw), star_sql.LATEST_PRODUCT_ATTRIBUTES),
        (analytics.store_scorecard(raw), analytics_sql.STORE_SCORECARD),
        (analytics.product_performance(star.fact_sales(raw)), analytics_sql.PRODUCT_PERFORMANCE),
    ]:
        _, expected = duckdb_rows(folder, sql)
        assert_same_bag(df.collect(), expected)


def test_a_shared_email_joins_all_its_customers(skewed):
    _, raw = skewed
    people = identity.customer_identity_resolution(raw)
    hot_ids = raw.where(F.col("customer_email") == "hot@example.com").select("sale_customer_id").distinct()
    persons = people.join(hot_ids.withColumnRenamed("sale_customer_id", "customer_id"), "customer_id")
    assert persons.select("person_id").distinct().count() == 1
    assert persons.count() == hot_ids.count()
