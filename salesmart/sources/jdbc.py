"""Database tables over JDBC: parallel scans and whole-table replacement.

Connection URL, credentials and driver come from the caller (``options``); the
driver jar must be on Spark's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Slicing:
    """How a scan is split: ranges of an integer column read by parallel tasks."""

    column: str
    lower: int
    upper: int
    partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower),
            "upperBound": str(self.upper),
            "numPartitions": str(self.partitions),
        }


def slicing_for(lower: int | None, upper: int | None, column: str, partitions: int) -> Slicing | None:
    """Slices covering [lower, upper]; None (one task) when the column has no values.

    Spark's JDBC source turns the bounds into range predicates whose first slice
    also takes NULLs and whose outer slices are open-ended, so every row is read
    exactly once whatever the bounds.
    """
    if lower is None or upper is None:
        return None
    span = int(upper) - int(lower) + 1
    return Slicing(column, int(lower), int(upper) + 1, max(1, min(partitions, span)))


def jdbc_scan(spark: SparkSession, table: str, options: dict[str, str], split_column: str | None = None,
              partitions: int = 8, fetchsize: int = 10_000) -> DataFrame:
    """Read a whole table, optionally in parallel ranges of an integer column.

    The bounds are looked up with one aggregate query pushed to the database.
    """
    reader = spark.read.format("jdbc").options(**options).option("fetchsize", str(fetchsize))
    if split_column:
        bounds = (
            spark.read.format("jdbc").options(**options)
            .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        slicing = slicing_for(bounds[0] if bounds else None, bounds[1] if bounds else None,
                              split_column, partitions)
        if slicing:
            reader = reader.options(**slicing.options())
    return reader.option("dbtable", table).load()


def jdbc_overwrite(df: DataFrame, table: str, options: dict[str, str], batchsize: int = 10_000,
                   partitions: int | None = None, truncate: bool = False) -> None:
    """Replace a database table with ``df``; errors propagate.

    ``truncate`` keeps the table definition and only removes its rows.
    """
    writer = (
        df.write.format("jdbc").options(**options).option("dbtable", table)
        .option("batchsize", str(batchsize)).option("truncate", str(truncate).lower())
    )
    if partitions:
        writer = writer.option("numPartitions", str(partitions))
    writer.mode("overwrite").save()
