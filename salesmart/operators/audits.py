"""Data-quality audits of the raw table and of the star built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum
from salesmart.operators.star import has_all_sale_keys
from salesmart.schema import ENTITY_DIMENSIONS

# Reason labels of sales the fact drops, one per missing key, in key order.
DROP_REASONS: list[tuple[str, str]] = [
    ("no_customer", "sale_customer_id"),
    ("no_product", "sale_product_id"),
    ("no_seller", "sale_seller_id"),
    ("no_date", "sale_date"),
]

TEXT_TYPES = ("character varying", "text")


def raw_profile(raw: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Per catalogued column: NULL count, distinct non-NULL values and, for text
    columns, the longest value in characters.

    The table is unpivoted into (column, value-as-text) pairs so all columns are
    profiled by one aggregation with a single distinct count; casting to text is
    one-to-one for the declared types, so distinct counts are unchanged.
    """
    names = [r["column_name"] for r in source_columns.select("column_name").collect()]
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in names])
    pairs = as_text.unpivot([], names, "column_name", "value")
    stats = pairs.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.countDistinct("value").alias("distinct_count"),
        F.max(F.length("value")).alias("longest"),
    )
    catalog = source_columns.select("column_name", "ordinal_position", "data_type")
    return catalog.join(stats, "column_name", "left").select(
        "column_name",
        F.col("ordinal_position").cast("int"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.lower("data_type").isin(*TEXT_TYPES), F.col("longest")).cast("int").alias("max_length"),
    )


def duplicate_sale_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once, with their number of copies.

    Rows are first counted by a hash, so that only rows whose hash repeats are grouped by all their columns.
    """
    digest = F.xxhash64(*raw.columns).alias("_row_hash")
    repeated = raw.groupBy(digest).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_row_hash")
    return (
        raw.select("*", digest)
        .join(repeated, "_row_hash", "left_semi")
        .groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def fact_dropped_rows(raw: DataFrame) -> DataFrame:
    """Rows and revenue of the raw sales the fact drops, per missing key.

    One pass with conditional aggregates, then one row per reason that occurs;
    a row missing two keys counts under both.
    """
    aggs = []
    for reason, col in DROP_REASONS:
        missing = F.col(col).isNull()
        aggs += [
            F.count_if(missing).alias(f"{reason}__rows"),
            money_sum(F.when(missing, F.col("sale_total_price"))).alias(f"{reason}__revenue"),
        ]
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(reason).alias("reason"),
                    F.col(f"{reason}__rows").alias("rows"),
                    F.col(f"{reason}__revenue").alias("revenue"),
                )
                for reason, _ in DROP_REASONS
            ]
        )
    ).alias("r")
    return (
        wide.select(stacked)
        .select("r.reason", "r.rows", "r.revenue")
        .where(F.col("rows") > 0)
    )


def dimension_key_conflicts(raw: DataFrame) -> DataFrame:
    """Customer, product and seller ids with more than one attribute version, with
    their number of versions and of fact rows (which a join would multiply).

    Fact rows are counted while the versions are found: one scan for each dimension, no join.
    """
    parts = []
    for spec, label in zip(ENTITY_DIMENSIONS, ("customer", "product", "seller")):
        versions = (
            raw.where(F.col(spec.source_key).isNotNull())
            .groupBy(F.col(spec.source_key).alias("id"), *[F.col(src) for _, src in spec.columns])
            .agg(F.count_if(has_all_sale_keys()).alias("fact_rows"))
        )
        parts.append(
            versions.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("fact_rows").alias("fact_rows"))
            .where(F.col("versions") > 1)
            .select(F.lit(label).alias("dimension"), F.col("id").cast("int"), "versions", "fact_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

