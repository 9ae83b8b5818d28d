"""Approximate aggregates against exact answers, and identity resolution against
a brute-force union-find over the same links."""

from __future__ import annotations

import math

import pytest

from helpers import duckdb_rows
from salesmart.operators import identity
from salesmart.sources.tables import read_raw

ALL_KEYS = ("sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL "
            "AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    tables_dir = str(data_root / request.param)
    return tables_dir, read_raw(spark, tables_dir)


def _check_heavy_hitters(result, exact: dict[int, float]) -> None:
    total = sum(exact.values())
    got = {r["product_id"]: r["approx_units"] for r in result}
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got, f"heavy product {pid} missing"
    for pid, est in got.items():
        assert exact[pid] >= 0.005 * total
        assert abs(est - exact[pid]) <= 0.001 * total


def _union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def test_identity_resolution_matches_union_find(tables):
    tables_dir, raw = tables
    got = {r["customer_id"]: r["person_id"] for r in identity.customer_identity_resolution(raw).collect()}
    _, ids = duckdb_rows(tables_dir, "SELECT DISTINCT sale_customer_id FROM mock_data WHERE sale_customer_id IS NOT NULL")
    _, by_email = duckdb_rows(tables_dir, """
        SELECT sale_customer_id, lower(trim(customer_email)) FROM mock_data
        WHERE sale_customer_id IS NOT NULL AND customer_email IS NOT NULL""")
    _, by_name = duckdb_rows(tables_dir, """
        SELECT sale_customer_id, customer_first_name || chr(1) || customer_last_name || chr(1) || customer_postal_code
        FROM mock_data WHERE sale_customer_id IS NOT NULL AND customer_first_name IS NOT NULL
          AND customer_last_name IS NOT NULL AND customer_postal_code IS NOT NULL""")
    links = []
    for pairs in (by_email, by_name):
        first: dict[str, int] = {}
        for cid, key in pairs:
            if key in first:
                links.append((cid, first[key]))
            else:
                first[key] = cid
    expected = _union_find([i for (i,) in ids], links)
    assert got == expected


def test_components_of_a_long_chain(spark):
    # Made-up graph: a chain 1-2-...-40 and an isolated node 99.
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [99]], "id int")
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 40)], "id int, hub int")
    out = {r["id"]: r["component"] for r in identity.connected_components(nodes, edges).collect()}
    assert all(out[i] == 1 for i in range(1, 41))
    assert out[99] == 99
