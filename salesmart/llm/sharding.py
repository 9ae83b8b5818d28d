"""Shards of near equal bytes by sampled splitters.

Rows are placed on a line by a hash of their text, so that equal texts lie together.
Keys drawn in proportion to size give quantile splitters; these cut the line into
ranges of about equal bytes, and a range that is overfull all the same (one text
repeated very often) is subdivided by id. Running sums inside the ranges, plus what
lies before each range, give every row its exact place in the corpus.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Ranges on the line. Their number bounds the splitters and range totals that are broadcast.
RANGES = 1024
#: Keys drawn for each range; all of them are sorted together.
DRAWS = 16
FINE = 32


def _share(value: Column) -> Column:
    """A number from 0 up to 1, fixed by the value."""
    return F.pmod(value, F.lit(1 << 30)) / F.lit(1 << 30)


def _range_of(place: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the place: first whole groups of FINE, then within the next group."""
    if not splitters:
        return F.lit(0)

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda s: s <= place))

    groups = splitters[FINE - 1 :: FINE]
    coarse = below(F.lit(groups)) if groups else F.lit(0)
    return coarse * FINE + below(F.slice(F.lit(splitters), coarse * FINE + 1, FINE))


def shard(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal size.

    Returns per input row: the id, ``size`` (UTF-8 bytes of the text, none for null, plus
    1), ``text_crc32`` (null for a null text), ``shard`` and ``slot``, the row's gapless
    number in its shard. Equal texts share a shard, unless together they are larger than about a
    five-hundredth of the corpus. Identical rows are interchangeable. Needs a checkpoint folder.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("place"),
        F.xxhash64(id_column, text_column).alias("turn"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1

    drawn = rows.filter(_share(F.xxhash64("turn")) * total < F.col("size") * (RANGES * DRAWS))
    quantiles = drawn.select("place", F.ntile(RANGES).over(Window.orderBy("place")).alias("range"))
    starts = Counter(r[1] for r in quantiles.groupBy("range").agg(F.min("place")).collect())
    # A text that begins several ranges gets one for itself.
    splitters = sorted(set(starts) | {place + 1 for place, n in starts.items() if n > 1})[1:]
    ranged = rows.withColumn("range", _range_of(F.col("place"), splitters))

    pieces = F.greatest(F.lit(1), F.ceil(F.sum("size") * RANGES / F.lit(2 * total))).alias("pieces")
    parts = ranged.groupBy("range").agg(pieces)
    ranged = ranged.join(F.broadcast(parts), "range").withColumn("piece", F.floor(_share(F.col("turn")) * F.col("pieces")))
    line = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range", "piece")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            "piece",
            F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range", "piece").orderBy("place", "turn", "id")
    # All rows of a text count as standing where the last of them does, so that no shard ends among them.
    texts = Window.partitionBy("range", "piece").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    up_to = F.when(F.col("pieces") > 1, F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).otherwise(F.sum("size").over(texts))
    middle = F.col("bytes_before") + up_to - F.col("size") / 2
    placed = (
        ranged.join(F.broadcast(starts), ["range", "piece"])
        .select(
            "id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("row"),
        )
        .checkpoint()
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
