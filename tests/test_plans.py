"""Physical plans of the reports: JVM-only, pruned and filtered scans, top-k
without a full sort, and lazy construction."""

from __future__ import annotations

import pytest

from salesmart.operators import reports, star
from salesmart.sources.tables import read_raw

TOP_K = ["top_products", "top_customers", "avg_check_cust", "top_stores", "avg_check_store",
         "top_suppliers", "avg_price_supp", "most_reviewed"]


@pytest.fixture(scope="module")
def built(spark, sf0001):
    raw = read_raw(spark, sf0001)
    t = star.build_star(raw)
    t["raw"] = raw
    return reports.build_reports(t)


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_run_without_python(built, name):
    plan = _plan(built[name])
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_reports_take_ordered_rows(built, name):
    assert "TakeOrderedAndProject" in _plan(built[name])


def test_fact_scan_pushes_key_filters_and_prunes_columns(built):
    plan = _plan(built["monthly_sales"])
    assert "IsNotNull(sale_customer_id)" in plan and "IsNotNull(sale_date)" in plan
    assert "product_description" not in plan and "supplier_name" not in plan


def test_store_report_reads_two_columns(built):
    plan = _plan(built["top_stores"])
    assert "ReadSchema: struct<sale_total_price:decimal(10,2),store_name:string>" in plan


def test_fact_is_aggregated_before_the_dimension_join(built):
    physical = built["top_products"]._jdf.queryExecution().optimizedPlan().toString()
    join_at = physical.index("Join Inner")
    assert "Aggregate [product_id" in physical[join_at:]


def test_building_reports_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building reports")
    raw = read_raw(spark, sf0001)
    t = star.build_star(raw)
    t["raw"] = raw
    reports.build_reports(t)
    assert list(tracker.getJobIdsForGroup("build-only")) == []
    spark.sparkContext.setJobGroup("", "")


def test_top_k_per_category_limits_before_the_shuffle(spark, sf0001):
    from salesmart.operators import analytics

    plan = _plan(analytics.top_products_by_category(read_raw(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
