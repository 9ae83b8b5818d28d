"""Star schema refresh jobs.

``star_schema_build`` is the full refresh: it builds the four dimensions and the
fact from the raw table, writes them into one new warehouse version and
publishes them together, so readers never see a star mixing old and new tables.
``incremental_star_refresh`` merges a new batch of raw rows into the published
star without rebuilding it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import star
from salesmart.plans.warehouse import Warehouse
from salesmart.schema import CUSTOMER, PRODUCT, SELLER, STAR_TABLES

log = logging.getLogger(__name__)

STAR = "star"


def row_counts(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name",
               count_col: str = "rows") -> DataFrame:
    """A small (table name, row count) table, sorted by name."""
    rows = sorted(counts.items())
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint").orderBy(name_col)


def star_schema_build(raw: DataFrame, warehouse: Warehouse, parallelism: int = 5) -> DataFrame:
    """Full refresh of the star schema from ``raw``.

    Counts the raw rows while the fact is written (an observation, not an extra
    scan), writes the five tables into a fresh version, and publishes them only
    when all five are written; any error propagates and publishes nothing.
    Returns (table_name, rows) for the five tables.
    """
    spark = raw.sparkSession
    raw_obs = Observation("raw_rows")
    observed_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    tables = star.build_star(raw)
    tables["fact_sales"] = star.fact_sales(observed_raw)

    version = warehouse.begin(STAR)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(version.write, name, tables[name]) for name in STAR_TABLES}
        counts = {name: f.result() for name, f in futures.items()}
    log.info("raw table: %s rows", raw_obs.get["rows"])
    version.commit()
    return row_counts(spark, counts)


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The published star tables by name."""
    return {name: warehouse.read(STAR, name) for name in STAR_TABLES}


def star_row_counts(warehouse: Warehouse) -> DataFrame:
    """One labelled row count per published star table, sorted by name."""
    parts = [
        warehouse.read(STAR, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def incremental_star_refresh(batch: DataFrame, warehouse: Warehouse, raw_namespace: str = "raw",
                             raw_table: str = "mock_data", tag: str | None = None) -> None:
    """Merge a batch of new raw rows into the published raw table and star.

    New dimension tuples are added once (tuples already present are not
    repeated), new dates are added, and the batch's fact rows are appended.
    Only the batch and the current dimensions are read; nothing is rebuilt.
    All additions are published in one appending commit per namespace, the
    star's after the raw table's. ``tag`` names the batch: a refresh that stopped
    between the two commits and runs again under the same tag adds only what is missing.
    """
    current = read_star(warehouse)
    batch = batch.persist()

    def new_versions(spec) -> DataFrame:
        # Only versions of ids that occur in the batch can equal a batch tuple, so
        # the current dimension is narrowed to those ids (a semi-join that adaptive
        # execution broadcasts when the batch's ids are few) before the EXCEPT.
        fresh = star.dimension(batch, spec)
        touched = current[spec.name].join(fresh.select(spec.key).distinct(), spec.key, "left_semi")
        return fresh.subtract(touched)

    additions: dict[str, DataFrame] = {
        "dim_customer": new_versions(CUSTOMER),
        "dim_product": new_versions(PRODUCT),
        "dim_seller": new_versions(SELLER),
        "dim_date": star.dim_date(batch).join(
            current["dim_date"].select("full_date"), "full_date", "left_anti"
        ),
        "fact_sales": star.fact_sales(batch),
    }
    try:
        for namespace, tables in ((raw_namespace, {raw_table: batch}), (STAR, additions)):
            if tag is None or tag not in warehouse.published_tags(namespace):
                warehouse.publish(namespace, tables, mode="append", tag=tag)
    finally:
        batch.unpersist()
