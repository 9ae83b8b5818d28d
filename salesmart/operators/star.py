"""Star schema construction from the raw sales table.

Every builder is a lazy function from DataFrames to a DataFrame. Entity
dimensions are *distinct attribute tuples* per id, not one row per id: an id
whose attributes changed has several versions, and a join of the fact against
such a dimension counts each sale once per version. ``conformed_dimension``
builds the one-row-per-id alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.schema import (
    CUSTOMER,
    PRODUCT,
    SALE_KEYS,
    SELLER,
    STORE_COLUMNS,
    SUPPLIER_COLUMNS,
    DimensionSpec,
)


def _dimension_projection(spec: DimensionSpec) -> list[Column]:
    return [F.col(spec.source_key).alias(spec.key)] + [
        F.col(src).alias(out) for out, src in spec.columns
    ]


def dimension(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute tuples of the rows that carry an id (NULLs compare equal)."""
    return (
        raw.where(F.col(spec.source_key).isNotNull())
        .select(*_dimension_projection(spec))
        .distinct()
    )


def dim_customer(raw: DataFrame) -> DataFrame:
    return dimension(raw, CUSTOMER)


def dim_product(raw: DataFrame) -> DataFrame:
    return dimension(raw, PRODUCT)


def dim_seller(raw: DataFrame) -> DataFrame:
    return dimension(raw, SELLER)


def dim_date(raw: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date with its yyyymmdd key and calendar parts.

    Covers dates of every sale, including those the fact drops for a missing id.
    """
    d = F.col("full_date")
    return (
        raw.where(F.col("sale_date").isNotNull())
        .select(F.col("sale_date").alias("full_date"))
        .distinct()
        .select(
            d,
            date_key(d).alias("date_id"),
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.weekofyear(d).alias("week_of_year"),
        )
    )


def has_all_sale_keys() -> Column:
    """True for raw rows that carry customer, product, seller and date."""
    cond = F.lit(True)
    for key in SALE_KEYS:
        cond = cond & F.col(key).isNotNull()
    return cond


def fact_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that enter the fact, all columns kept, repeats kept."""
    return raw.where(has_all_sale_keys())


def fact_sales(raw: DataFrame) -> DataFrame:
    """One row per raw sale with all four keys present; measures are kept as stored.

    The date key is computed from the date, so no join to the date dimension is
    needed: both derive from the same raw column.
    """
    return fact_rows(raw).select(
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        F.col("sale_date").alias("full_date"),
        date_key("sale_date").alias("date_id"),
    )


def tuple_key(columns: list[str]) -> Column:
    """A surrogate key for an attribute tuple: SHA-256 of its JSON form.

    Field names are part of the JSON, so a NULL and an empty string differ and
    the key is the same on every run, partitioning and row order.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def dim_store(raw: DataFrame) -> DataFrame:
    """Distinct store attribute tuples over all raw rows, with a surrogate key."""
    return (
        raw.select(*STORE_COLUMNS)
        .distinct()
        .select(tuple_key(STORE_COLUMNS).alias("store_key"), *STORE_COLUMNS)
    )


def dim_supplier(raw: DataFrame) -> DataFrame:
    """Distinct supplier attribute tuples over all raw rows, with a surrogate key."""
    return (
        raw.select(*SUPPLIER_COLUMNS)
        .distinct()
        .select(tuple_key(SUPPLIER_COLUMNS).alias("supplier_key"), *SUPPLIER_COLUMNS)
    )


def fact_sales_extended(raw: DataFrame) -> DataFrame:
    """``fact_sales`` plus the store and supplier keys of each row.

    The keys are computed from the row's own attributes with the same function
    as the dimensions, so each row finds exactly one dimension row without a join.
    """
    base = fact_rows(raw)
    return base.select(
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        F.col("sale_date").alias("full_date"),
        date_key("sale_date").alias("date_id"),
        tuple_key(STORE_COLUMNS).alias("store_key"),
        tuple_key(SUPPLIER_COLUMNS).alias("supplier_key"),
    )


def conformed_dimension(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Exactly one row per id, with the attributes of the id's latest sale.

    Rows are compared by sale date (NULL lowest), then by the attribute tuple
    left to right (NULL lowest, strings by code point). Sales are first reduced to
    the latest date of each attribute tuple, which hashing does without a sort; only
    these few versions are then compared as structs.
    """
    attrs = spec.attribute_names
    return (
        raw.where(F.col(spec.source_key).isNotNull())
        .groupBy(*_dimension_projection(spec))
        .agg(F.max("sale_date").alias("last_sale"))
        .groupBy(spec.key)
        .agg(F.max(F.struct("last_sale", *attrs)).alias("latest"))
        .select(spec.key, *[F.col(f"latest.{a}").alias(a) for a in attrs])
    )


def conformed_dim_product(raw: DataFrame) -> DataFrame:
    return conformed_dimension(raw, PRODUCT)


def conformed_dim_customer(raw: DataFrame) -> DataFrame:
    return conformed_dimension(raw, CUSTOMER)


def dimension_history(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Slowly changing dimension (type 2): each attribute version of an id with the
    dates it was valid.

    A version's ``valid_from`` is its earliest sale date; it is valid until the day
    before the next version starts. Versions are first reduced to one row per
    (id, tuple) by aggregation, so the window only sees versions, never sales.
    """
    from pyspark.sql import Window

    attrs = spec.attribute_names
    versions = (
        raw.where(F.col(spec.source_key).isNotNull() & F.col("sale_date").isNotNull())
        .select(*_dimension_projection(spec), F.col("sale_date"))
        .groupBy(spec.key, *attrs)
        .agg(F.min("sale_date").alias("valid_from"))
    )
    order = [F.col("valid_from").asc()] + [F.col(a).asc_nulls_first() for a in attrs]
    w = Window.partitionBy(spec.key).orderBy(*order)
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        spec.key,
        *attrs,
        "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def dim_customer_history(raw: DataFrame) -> DataFrame:
    return dimension_history(raw, CUSTOMER)


def build_star(raw: DataFrame) -> dict[str, DataFrame]:
    """The five star tables, keyed by table name, as lazy DataFrames."""
    return {
        "dim_customer": dim_customer(raw),
        "dim_product": dim_product(raw),
        "dim_seller": dim_seller(raw),
        "dim_date": dim_date(raw),
        "fact_sales": fact_sales(raw),
    }
