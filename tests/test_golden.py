"""An eight-row sales extract with every quirk the reports must keep, and edge
cases: empty input, constant ratings, ties at a top-k cut, ISO weeks and gaps."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import analytics, reports, star
from salesmart.schema import RAW_SCHEMA

# Made-up sales for the tests. Columns not listed are NULL.
COLUMNS = ["id", "sale_customer_id", "customer_first_name", "customer_last_name", "customer_country",
           "sale_product_id", "product_name", "product_category", "product_price", "product_rating",
           "product_reviews", "sale_seller_id", "sale_date", "sale_quantity", "sale_total_price",
           "store_name", "store_city", "store_country", "supplier_name", "supplier_country"]
ROWS = [
    "1,1,Ann,Lee,US,10,Leash,Toy,5.00,5.0,10,100,2021-01-01,1,10.00,S1,Paris,FR,P1,DE",
    "2,2,Ann,Lee,CA,10,Leash,Toy,5.00,5.0,10,100,2021-01-15,2,10.01,S1,Paris,FR,P1,DE",
    "3,3,Bob,Ray,US,20,Kibble,Food,8.00,1.0,30,101,2021-02-01,3,30.00,S2,Paris,US,P2,CN",
    "4,3,Cy,Fox,,20,Crate,Cage,40.00,3.0,20,101,2022-02-01,4,40.00,S2,Paris,US,P2,CN",
    "5,,Di,Orr,US,30,Bowl,Food,2.00,,100,100,2022-03-01,5,50.00,S3,Oslo,NO,P1,DE",
    "6,1,Ann,Lee,US,10,Leash,Toy,5.00,5.0,10,100,,6,60.00,,,NO,P3,",
    "7,3,Bob,Ray,US,20,Kibble,Food,8.00,1.0,30,101,2021-02-01,3,30.00,S2,Paris,US,P2,CN",
    "8,4,Eve,Poe,CA,40,Ball,Toy,1.00,5.0,,102,2022-02-10,,,S4,Oslo,NO,P3,",
]


def _value(name: str, text: str):
    if text == "":
        return None
    kind = RAW_SCHEMA[name].dataType.simpleString()
    if kind == "int":
        return int(text)
    if kind.startswith("decimal"):
        return Decimal(text)
    if kind == "date":
        return date.fromisoformat(text)
    return text


def raw_of(spark, rows: list[str], columns: list[str] = COLUMNS):
    records = []
    for line in rows:
        given = dict(zip(columns, line.split(",")))
        records.append(tuple(_value(c, given.get(c, "")) for c in RAW_SCHEMA.names))
    return spark.createDataFrame(records, RAW_SCHEMA)


def inputs(raw):
    t = star.build_star(raw)
    t["raw"] = raw
    return t


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def D(x: str) -> Decimal:
    return Decimal(x)


@pytest.fixture(scope="module")
def golden(spark):
    return inputs(raw_of(spark, ROWS))


def test_star_table_sizes(golden):
    sizes = {n: golden[n].count() for n in ("dim_customer", "dim_product", "dim_seller", "dim_date", "fact_sales")}
    assert sizes == {"dim_customer": 5, "dim_product": 5, "dim_seller": 3, "dim_date": 6, "fact_sales": 6}


EXPECTED = {
    "top_products": [("Crate", 10), ("Kibble", 10), ("Leash", 3), ("Ball", None)],
    "revenue_by_category": [("Cage", D("100.00")), ("Food", D("100.00")), ("Toy", D("20.01"))],
    "product_rating": [("Ball", D("5.00000"), None), ("Leash", D("5.00000"), 10), ("Crate", D("3.00000"), 20),
                       ("Kibble", D("1.00000"), 30), ("Bowl", None, 100)],
    "top_customers": [("Bob", "Ray", D("100.00")), ("Cy", "Fox", D("100.00")), ("Ann", "Lee", D("20.01")),
                      ("Eve", "Poe", None)],
    "customers_country": [("CA", 2), ("US", 2), (None, 1)],
    "avg_check_cust": [("Bob", "Ray", D("33.33")), ("Cy", "Fox", D("33.33")), ("Ann", "Lee", D("10.01")),
                       ("Eve", "Poe", None)],
    "monthly_sales": [(2021, 1, D("20.01"), 2), (2021, 2, D("60.00"), 2), (2022, 2, D("40.00"), 2)],
    "yearly_sales": [(2021, D("80.01"), 4), (2022, D("40.00"), 2)],
    "avg_monthly": [(2021, 1, D("10.01")), (2021, 2, D("30.00")), (2022, 2, D("40.00"))],
    "top_stores": [("S2", D("100.00")), (None, D("60.00")), ("S3", D("50.00")), ("S1", D("20.01")), ("S4", None)],
    "sales_city": [("Paris", "US", D("100.00")), (None, "NO", D("60.00")), ("Oslo", "NO", D("50.00")),
                   ("Paris", "FR", D("20.01"))],
    "avg_check_store": [(None, D("60.00")), ("S3", D("50.00")), ("S2", D("33.33")), ("S1", D("10.01")), ("S4", None)],
    "top_suppliers": [("P2", D("100.00")), ("P1", D("70.01")), ("P3", D("60.00"))],
    "avg_price_supp": [("P2", D("18.67")), ("P1", D("4.00")), ("P3", D("3.00"))],
    "supplier_country": [("CN", D("100.00")), ("DE", D("70.01")), (None, D("60.00"))],
    "most_reviewed": [("Bowl", 100), ("Kibble", 30), ("Crate", 20), ("Leash", 10), ("Ball", None)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_report(golden, name):
    assert rows(reports.REPORTS[name](golden)) == EXPECTED[name]


def test_golden_rating_extremes_and_correlation(golden):
    got = sorted(rows(reports.high_low_rating(golden["dim_product"])))
    assert got == [("Ball", D("5.0"), "highest"), ("Kibble", D("1.0"), "lowest"), ("Leash", D("5.0"), "highest")]
    corr = reports.rating_correlation(golden["dim_product"]).first()[0]
    assert round(corr, 6) == -0.852195


def test_golden_revenue_after_joins(golden):
    fact, raw = golden["fact_sales"], golden["raw"]
    assert raw.agg(F.sum("sale_total_price")).first()[0] == D("230.01")
    assert fact.agg(F.sum("total_price")).first()[0] == D("120.01")
    for dim, key in (("dim_product", "product_id"), ("dim_customer", "customer_id")):
        joined = fact.join(golden[dim].select(key), key)
        assert joined.agg(F.sum("total_price")).first()[0] == D("220.01")


def test_empty_input_gives_empty_reports_and_a_nan_correlation(spark):
    t = inputs(spark.createDataFrame([], RAW_SCHEMA))
    for name, build in reports.REPORTS.items():
        out = rows(build(t))
        if name == "rating_correlation":
            assert len(out) == 1 and math.isnan(out[0][0])
        else:
            assert out == [], name


def test_equal_ratings_are_all_highest_and_correlation_is_nan(spark):
    same = [line.replace(",1.0,", ",5.0,").replace(",3.0,", ",5.0,") for line in ROWS if ",,100," not in line]
    t = inputs(raw_of(spark, same))
    got = rows(reports.high_low_rating(t["dim_product"]))
    assert {r[2] for r in got} == {"highest"} and len(got) == t["dim_product"].count()
    assert math.isnan(reports.rating_correlation(t["dim_product"]).first()[0])


def test_ties_at_the_top_k_cut_go_by_name(spark):
    lines = [f"{i},1,A,B,US,1,P,C,1.00,1.0,1,1,2021-01-01,1,10.00,S{c},X,Y,Z,W" for i, c in enumerate("FEDCBA")]
    t = inputs(raw_of(spark, lines))
    assert [r[0] for r in rows(reports.top_stores(t["raw"]))] == ["SA", "SB", "SC", "SD", "SE"]


def test_iso_weeks_across_year_ends(spark):
    lines = ["1,1,A,B,US,1,P,C,1.00,1.0,1,1,2021-01-01,1,10.00,S,X,Y,Z,W",
             "2,1,A,B,US,1,P,C,1.00,1.0,1,1,2024-12-30,1,10.00,S,X,Y,Z,W"]
    t = inputs(raw_of(spark, lines))
    dates = {r["full_date"]: (r["year"], r["week_of_year"]) for r in t["dim_date"].collect()}
    assert dates == {date(2021, 1, 1): (2021, 53), date(2024, 12, 30): (2024, 1)}
    weeks = sorted(rows(analytics.weekly_sales(t["fact_sales"]).select("iso_year", "iso_week")))
    assert weeks == [(2020, 53), (2025, 1)]


def test_a_month_without_sales_leaves_the_next_comparison_empty(spark):
    lines = ["1,1,A,B,US,1,P,C,1.00,1.0,1,1,2021-01-10,1,10.00,S,X,Y,Z,W",
             "2,1,A,B,US,1,P,C,1.00,1.0,1,1,2021-03-10,1,30.00,S,X,Y,Z,W",
             "3,1,A,B,US,1,P,C,1.00,1.0,1,1,2021-04-10,1,60.00,S,X,Y,Z,W",
             "4,1,A,B,US,1,P,C,1.00,1.0,1,1,2022-04-10,1,90.00,S,X,Y,Z,W"]
    t = inputs(raw_of(spark, lines))
    got = {(r["year"], r["month"]): (r["prev_month_revenue"], r["mom_pct"], r["yoy_pct"])
           for r in analytics.revenue_period_comparison(t["fact_sales"]).collect()}
    assert got[(2021, 3)] == (None, None, None)
    assert got[(2021, 4)][0] == D("30.00") and got[(2021, 4)][1] == pytest.approx(100.0)
    assert got[(2022, 4)][2] == pytest.approx(50.0) and got[(2022, 4)][0] is None
    dense = analytics.daily_sales_dense(t["fact_sales"])
    assert dense.count() == (date(2022, 4, 10) - date(2021, 1, 10)).days + 1
    assert rows(dense.where(F.col("sale_date") == date(2021, 2, 1))) == [(date(2021, 2, 1), D("0.00"), 0)]
