"""Every stage of the corpus pipeline on odd rows made up for the test, and the whole of it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import language, repetition

made = random.Random(8)
WORDS = ["".join(made.choices("abcdefghij", k=6)) for _ in range(500)]


def prose(n: int = 60) -> str:
    return " ".join(made.choices(WORDS, k=n))


COPIED, ITEM = prose(), prose(40)
ROWS = [
    (1, COPIED), (1, COPIED), (1, prose()), (2, COPIED.upper()), (None, COPIED), (None, prose()), (3, prose(5) + " " + ITEM), (3, prose()), (4, None), (5, ""), (6, "12 34"),
    (7, "same line again and again\n" * 30), (8, "щъ ѳж фы " * 20),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'row' AS row", "0 AS number", "0 AS n_chars")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def left(spark, folder: str, stage: str, **columns) -> list[tuple]:
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(columns)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0
    return [(r.doc_id, r.text) for r in kept.collect()]


def same(found: list[tuple], expected: list[tuple]) -> bool:
    return sorted(map(str, found)) == sorted(map(str, expected))


def test_language_stage(spark, folder):
    assert same(left(spark, folder, "language"), [r for r in ROWS if r[0] not in (4, 5, 6)])
    assert same(left(spark, folder, "language", lang=F.lit(None).cast("string")), [r for r in ROWS if r[0] not in (4, 5, 6)])


def test_quality_stage(spark, folder):
    assert same(left(spark, folder, "quality"), [r for r in ROWS if r[0] not in (4, 5, 6, 7, 8)])


@pytest.mark.parametrize(("stage", "operator"), [("language", (language, "identify")), ("quality", (repetition, "repetition_rules"))])
def test_verdicts_need_no_whole_rows(spark, folder, monkeypatch, stage, operator):
    """Whole rows would hold every text twice in a Python worker's memory."""
    seen, judge = [], getattr(*operator)
    monkeypatch.setattr(*operator, lambda docs, *options: seen.append(docs.dtypes) or judge(docs, *options))
    left(spark, folder, stage)
    assert seen and all(types == [("number", "bigint"), ("text", "string")] for types in seen)


def test_near_duplicates_go_by_row(spark, folder):
    assert same(left(spark, folder, "near_duplicates"), [r for i, r in enumerate(ROWS) if i not in (1, 3, 4)])


def test_benchmark_leaks_go_by_row(spark, folder):
    assert same(left(spark, folder, "decontamination"), [r for i, r in enumerate(ROWS) if i != 6])


def test_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "3", "None"] and all(r.restored for r in found)
