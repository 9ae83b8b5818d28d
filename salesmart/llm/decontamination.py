"""Benchmark passages inside documents, by SimHash windows.

Wherever a document shares a shingle with a benchmark item, a window of the item's
size is laid over it so that the two shingles meet. A window that resembles the item
shares at least one shingle, so none is missed. Windows are reduced to SimHash
fingerprints and looked up in an index of the items' fingerprints: cut into one block
more than the allowed number of different bits, two fingerprints within that radius
must agree on a whole block. What the index returns is compared exactly, on shingles
with their counts. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Different bits allowed between fingerprints of 64. Windows at a similarity of 0.75 differ in 11 on
#: average, with a standard deviation of 3.
RADIUS = 24
#: Item shingles (12 bytes each in memory, and overhead) that may be sent to every executor; above, rows are shuffled.
BROADCAST_SHINGLES = 1_000_000
SPACES = r"[\x20\x09-\x0D]+"


def shingles(text: Column) -> Column:
    """Hashes of every five words in a row, lower-cased; of the whole sequence if it is shorter; empty without words."""
    # The word array is bound once by the outer transform: written plainly it would be split again for each shingle.
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: w != "")
    hashed = F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1))), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))
        ),
    )
    return F.coalesce(hashed[0], F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes, repeats counted."""
    none = F.lit(0).cast("long")

    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(none)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, lambda bits, bit: bits.bitwiseOR(majority(bit)))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 numbered blocks."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        ]
    )


def common(a: Column, b: Column) -> Column:
    """Size of the intersection of two arrays, repeats counted."""

    def count(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items that occur in documents with a weighted shingle similarity of 0.75 or more.

    Returns one row per document and item found: the id, the item's id, ``first_word`` (where
    the most similar window starts, from 0), ``n_shingles`` of that window and ``similarity``.
    Documents and items without words, or null, match nothing; an item of fewer than five
    words matches only a document of just these words. Repeated rows count once. Needs a
    checkpoint folder.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = (
        benchmark.select(F.col(item_column).alias("item"), shingles(F.col(item_text_column)).alias("item_shingles"))
        .filter(F.size("item_shingles") > 0)
        .distinct()
        .withColumn("print", simhash(F.col("item_shingles")))
        .checkpoint()
    )
    known = items.select("item", "print", F.size("item_shingles").alias("length"), F.posexplode("item_shingles").alias("offset", "shingle"))
    small = known.count() <= BROADCAST_SHINGLES
    sent = F.broadcast if small else lambda table: table

    seen = rows.select("id", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    laid = (
        seen.join(sent(known), "shingle")
        .select("id", "item", "print", "length", (F.col("at") - F.col("offset")).alias("start"))
        .distinct()
        .checkpoint()
    )
    texts = rows.join(laid.select(F.col("id").alias("found")).distinct(), F.col("id").eqNullSafe(F.col("found")), "left_semi")
    hashed = texts.select("id", shingles(F.col("text")).alias("all")).withColumnRenamed("id", "doc")
    first = F.greatest(F.col("start"), F.lit(0))
    length = F.greatest(F.lit(0), F.col("start") + F.col("length") - first)
    # A struct of the columns is never null, so rows without an id join like all others.
    windows = (
        laid.join(hashed, F.col("id").eqNullSafe(F.col("doc")))
        .select(F.struct("id", "item", "print", first.alias("start")).alias("key"), F.slice("all", first + 1, length).alias("window"))
        .filter(F.size("window") > 0)
        .withColumn("own_print", simhash(F.col("window")))
        .checkpoint()
    )
    index = items.select("item", F.inline(blocks(F.col("print"))))
    near = (
        windows.select("key", "own_print", "key.item", F.inline(blocks(F.col("own_print"))))
        .join(index, ["item", "block", "bits"])
        .filter(F.bit_count(F.col("own_print").bitwiseXOR(F.col("key.print"))) <= RADIUS)
        .select("key")
        .distinct()
    )
    union = F.size("window") + F.size("item_shingles") - F.col("both")
    similarity = (F.col("both") / F.col("union")).alias("similarity")
    return (
        windows.join(near, "key", "left_semi")
        .select("key.*", "window")
        .join(items, ["item", "print"])
        .withColumn("both", common(F.col("window"), F.col("item_shingles")))
        .withColumn("union", union)
        .filter(F.col("both") * 100 >= F.col("union") * SIMILARITY_PERCENT)
        .groupBy("id", "item")
        .agg(F.max(F.struct(similarity, (-F.col("start")).alias("start"), F.size("window").alias("n"))).alias("best"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.start")).alias("first_word"), F.col("best.n").alias("n_shingles"), "best.similarity")
    )
