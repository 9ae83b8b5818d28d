"""Readers for the stored input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str = "mock_data") -> DataFrame:
    """Read the raw sales table with its declared 50-column schema.

    Passing the schema skips footer inference and pins the column types, so
    every downstream expression sees the declared decimals and dates.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, name))


def overwrite_table(df: DataFrame, warehouse, namespace: str, table: str) -> int:
    """Replace a warehouse table with ``df``'s rows, names and types; errors propagate.

    The new rows are written aside and published in one step, so readers see the
    old table or the new one, never a mix. Returns the number of rows written.
    """
    return warehouse.publish(namespace, {table: df})[table]
