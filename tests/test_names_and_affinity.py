"""Products bought together, one spelling per name and seasons, on made-up sales with odd and hot keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import affinity, analytics, spelling


def best_partners(bought: set[tuple[int, int]]) -> set[tuple]:
    baskets, buyers = defaultdict(set), Counter(p for _, p in bought)
    for c, p in bought:
        baskets[c].add(p)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    partners = defaultdict(list)
    for (a, b), n in both.items():
        partners[a].append((-n, b))
        partners[b].append((-n, a))
    return {(a, i, b, -n, round(-n * len(baskets) / (buyers[a] * buyers[b]), 9)) for a, found in partners.items() for i, (n, b) in enumerate(sorted(found)[:5], 1)}


def test_one_buyer_of_very_many_products(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BASKET", 16)
    bought = {(1, p) for p in range(600)} | {(c, (c * 7 + i * i) % 40) for c in range(2, 60) for i in range(c % 5 + 1)} | {(99, 1000)}
    fact = spark.createDataFrame(sorted(bought) * 2, "customer_id int, product_id int")
    found = affinity.also_bought_products(fact).collect()
    assert {(*r[:4], round(r.lift, 9)) for r in found} == best_partners(bought) and len(found) == len(set(found))
    baskets = affinity.shared_buyers(fact.distinct())
    assert baskets.agg(F.sum("customers")).first()[0] == sum(n * (n - 1) // 2 for n in Counter(c for c, _ in bought).values())
    assert affinity.also_bought_products(fact.limit(0)).count() == 0


NAMES = ["Oslo", "oslo", " OSLO ", "Oslo", None, "  ", "", "Århus", "ÅRHUS", "århus ", "Zürich", "ZURICH", "bonn", "Bonn"]
RIGHT = ["Oslo"] * 4 + [None, "", "", "Århus", "Århus", "Århus", "Zürich", "ZURICH", "Bonn", "Bonn"]


@pytest.mark.parametrize("limit", [1000, 0])
def test_every_name_gets_one_spelling(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "BROADCAST_CORRECTIONS", limit)
    rows = [(i, n, "x " if i % 2 else "X", " stays ") for i, n in enumerate([*NAMES, "Århus"])]
    table = spark.createDataFrame(rows, "id int, store_city string, store_name string, note string")
    columns = ("store_city", "store_name")
    once = spelling.standardised_names(table, columns)
    assert [tuple(r) for r in once.orderBy("id").collect()] == [(i, n, "X", " stays ") for i, n in enumerate([*RIGHT, "Århus"])]
    assert spelling.standardised_names(once, columns).exceptAll(once).isEmpty()


def test_seasons_need_a_whole_year_of_ratios(spark):
    def sales(months: range) -> list:
        rows = [(date(2020 + m // 12, m % 12 + 1, 5), 100 * (1 + (m % 12 == 11))) for m in months if m != 14]
        return analytics.sales_seasonality(spark.createDataFrame(rows, "full_date date, total_price int").withColumn("total_price", F.col("total_price").cast("decimal(10,2)"))).orderBy("year", "month").collect()

    long, short = sales(range(48)), sales(range(13))
    assert len(long) == 48 and long[14].total_revenue == 0 and long[5].trend is None
    assert sum(r.season_index for r in long[:12]) == pytest.approx(12) and long[11].season_index > 1.5
    assert long[30].trend == pytest.approx(1300 / 12) and long[30].adjusted_revenue == pytest.approx(100 / long[30].season_index)
    assert {r.season_index for r in short} == {None} and short[6].trend == pytest.approx((50 + 50 + 1000 + 200) / 12)
    assert sales(range(0)) == []
