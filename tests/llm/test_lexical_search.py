"""Lexical search compared with scoring every document, in plain Python and in SQL."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from salesmart.llm import corpus_sql, jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(UPPER)))


def best(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Score every document for every item."""
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    length, holders = sum(sum(t.values()) for _, t in held), Counter(w for _, t in held for w in t)
    found = set()
    for item in {i for i, _ in items}:
        asked = sum((terms(t) for i, t in set(items) if i == item), Counter())
        scores = []
        for i, own in held:
            m, score = 75 + 25 * sum(own.values()) * len(held) // length, 0
            for w, repeats in asked.items():
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[w] + 1)))
                score += repeats * weight * (1_000_000_000 * own[w] // (1000 * own[w] + 12 * m))
            scores.append((-score, i is None, i, score))
        found |= {(item, n, i, s) for n, (_, _, i, s) in enumerate(sorted(x for x in scores if x[3] > 0)[:20], 1)}
    return found


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    made = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "éüñ012345"]
    docs = [(i, " ".join(made.choices(words, weights=range(1, 73), k=made.choice([1, 5, 40, 300])))) for i in range(300)]
    # Many copies of one text share their scores, one text is very long, and some rows are odd or repeated.
    docs += [(400 + i, "a0 a1 a2 a3 A4") for i in range(60)] + [(500, "b0 " * 50_000), (501, None), (502, ""), (503, " ,. "), (7, "a0 b0"), (7, "a0 b0"), (None, "a0 a1")]
    return docs


ITEMS = [(1, "A0, a1! a2"), (2, "b0 b0 b0 hñ"), (2, "b0 b0 b0 hñ"), (3, None), (4, "unknown"), (5, "c0"), (5, "d0"), (None, "eé fü")]


def test_equals_scoring_every_document(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS id", "3 AS rank")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = [tuple(r) for r in lexical_search.search(docs.repartition(5), items).collect()]
    assert set(found) == best(corpus, ITEMS) and len(found) == len(set(found))


def test_several_query_sets_change_nothing(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 4)
    docs, items = spark.createDataFrame(corpus, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {tuple(r) for r in lexical_search.search(docs, items).collect()} == best(corpus, ITEMS)


def test_nothing_to_search(spark, corpus):
    docs, items = spark.createDataFrame(corpus, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_few_documents_are_rescored(spark, sf001, monkeypatch):
    asked, kept = [], lexical_search.stored

    def noted(table):
        out = kept(table)
        asked.extend(out.selectExpr("sum(size(items))").first() if "items" in out.columns else [])
        return out

    monkeypatch.setattr(lexical_search, "stored", noted)
    jobs.benchmark_search(spark, sf001).collect()
    assert asked[-1] < 40 * 1000 / 5


def test_equals_sql(spark, sf0001):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf0001}/{name}.parquet')")
    assert {tuple(r) for r in jobs.benchmark_search(spark, sf0001).collect()} == set(tables.sql(corpus_sql.BEST_DOCUMENTS_BY_TERMS).fetchall())
