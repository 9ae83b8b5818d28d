"""Jobs over a folder of corpus tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes (spark, tables folder), runs one operator over a whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import checkpoint_dir
from salesmart.llm import decontamination, language, lexical_search, licences, near_dedup, page_text, perplexity, personal_data, pieces, prefix_trie, repetition, sharding, urls

URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; operators called on it may checkpoint."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents; one of each group is kept."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to those labelled good and not toxic."""
    chosen = table(spark, folder, "labels").filter("quality = 1 and toxic = 0").select("doc_id")
    return perplexity.score(table(spark, folder, "documents"), chosen)


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licence that a document is, or that its lines put it under."""
    return licences.find_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_texts(table(spark, folder, "documents"), piece_model())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of near equal bytes."""
    placed = sharding.shard(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the repetition in every document and judge it."""
    return repetition.repetition_rules(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items inside documents."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.filter(~held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "runs")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, by the terms they share."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversations that begin like the first one of their hundred, for up to five turns."""
    conv = F.col("conv")
    return prefix_trie.prefix_trie(table(spark, folder, "conversations"), conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what stands there plainly, and all spans with the disguised ones."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"),
    )
