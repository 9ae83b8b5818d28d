"""Global positions of rows in a total order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.lineage import reliable_checkpoint

# Lower bits of monotonically_increasing_id that hold the row's index within its
# partition (the partition id sits in the upper bits).
_INDEX_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], id_col: str, out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """(id_col, position) with position 1..n of each row in ``order``.

    ``order`` must be a total order (end it with a unique column). Rows are range
    partitioned and sorted within their partitions, so partition p holds the
    p-th slice of the order. Each row keeps its partition id and its index in
    the partition (checkpointed once, so both are stable); the position is that
    index plus the number of rows in earlier partitions. The offsets come from a
    table of one row per partition, which is broadcast. Everything runs in the
    JVM, and no step gathers the rows into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = reliable_checkpoint(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            id_col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_BITS)).alias("_index"),
        )
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(
        id_col, (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(out)
    )
