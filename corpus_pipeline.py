"""Pipeline that turns raw documents into training data.

Each stage gets what its predecessor kept, as a table, and its decisions take effect. All
but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import checkpoint_dir
from salesmart.functions.lineage import stored
from salesmart.llm import decontamination, jobs, language, near_dedup, pieces, repetition


#: A text is rejected if even its likeliest language has a smaller share of its words. Of 10,000 documents in
#: known languages, none has less than 0.36.
LEAST_SHARE = 0.3


def _numbered_rows(docs: DataFrame) -> DataFrame:
    """Rows (row, number), stored: verdicts then go by the row, whatever ids are missing or repeated.

    Only the number and the text need to pass through Python, not the whole row with its text a second time.
    """
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null, without a letter, or unlike all languages learned.

    Where no document has a language to learn from, all with a letter stay.
    """
    model = language.train(docs.filter(~jobs.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = _numbered_rows(docs)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE)
    unknown = language.identify(rows.select("number", "row.text"), model, "number").filter(~known).select("number")
    return rows.join(stored(unknown), "number", "left_anti").select("row.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    rows = _numbered_rows(docs)
    failed = repetition.repetition_rules(rows.select("number", "row.text"), "number").filter("not kept").select("number")
    return rows.join(stored(failed), "number", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    rows = _numbered_rows(docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "number")
    copies = near_dedup.near_duplicates(rows.select(key.alias("key"), "row.text"), "key").filter("not kept").select("key.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered_rows(docs)
    leaks = decontamination.find_passages(rows.select("number", "row.text"), jobs.table(spark, sf_dir, "benchmark"), "number").select("number").distinct()
    return rows.join(leaks, "number", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left: doc_id, pieces, n_pieces, restored."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", drop_repetitive),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    What each stage keeps is written to a new folder in the cluster's shared checkpoint
    folder and read from there by the next one, so that a lost executor costs no earlier stage.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
