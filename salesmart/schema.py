"""Declared layout of the raw sales table and the star schema built from it.

The raw table holds one row per sale line with 50 nullable columns that repeat
customer, seller, product, store and supplier attributes. The column list, the
Spark types and the character limits below are the declared table definition
(name, type, limit for ``character varying``), in ordinal order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw sales table: (column, declared type, character limit or None), in ordinal order.
RAW_COLUMNS: list[tuple[str, str, int | None]] = [
    ("id", "int", None),
    ("customer_first_name", "string", 100),
    ("customer_last_name", "string", 100),
    ("customer_age", "int", None),
    ("customer_email", "string", 200),
    ("customer_country", "string", 100),
    ("customer_postal_code", "string", 20),
    ("customer_pet_type", "string", 50),
    ("customer_pet_name", "string", 100),
    ("customer_pet_breed", "string", 100),
    ("seller_first_name", "string", 100),
    ("seller_last_name", "string", 100),
    ("seller_email", "string", 200),
    ("seller_country", "string", 100),
    ("seller_postal_code", "string", 20),
    ("product_name", "string", 200),
    ("product_category", "string", 100),
    ("product_price", "decimal(10,2)", None),
    ("product_quantity", "int", None),
    ("sale_date", "date", None),
    ("sale_customer_id", "int", None),
    ("sale_seller_id", "int", None),
    ("sale_product_id", "int", None),
    ("sale_quantity", "int", None),
    ("sale_total_price", "decimal(10,2)", None),
    ("store_name", "string", 200),
    ("store_location", "string", 200),
    ("store_city", "string", 100),
    ("store_state", "string", 50),
    ("store_country", "string", 100),
    ("store_phone", "string", 50),
    ("store_email", "string", 200),
    ("pet_category", "string", 50),
    ("product_weight", "decimal(10,2)", None),
    ("product_color", "string", 50),
    ("product_size", "string", 50),
    ("product_brand", "string", 100),
    ("product_material", "string", 100),
    ("product_description", "string", None),
    ("product_rating", "decimal(3,1)", None),
    ("product_reviews", "int", None),
    ("product_release_date", "date", None),
    ("product_expiry_date", "date", None),
    ("supplier_name", "string", 200),
    ("supplier_contact", "string", 200),
    ("supplier_email", "string", 200),
    ("supplier_phone", "string", 50),
    ("supplier_address", "string", None),
    ("supplier_city", "string", 100),
    ("supplier_country", "string", 100),
]

RAW_COLUMN_NAMES: list[str] = [name for name, _, _ in RAW_COLUMNS]

RAW_DDL: str = ", ".join(f"{name} {dtype}" for name, dtype, _ in RAW_COLUMNS)



def spark_type(declared: str) -> T.DataType:
    """Spark type of a declared column type: int, string, date or decimal(p,s)."""
    if declared == "int":
        return T.IntegerType()
    if declared == "string":
        return T.StringType()
    if declared == "date":
        return T.DateType()
    if declared.startswith("decimal(") and declared.endswith(")"):
        precision, scale = declared[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unsupported declared type {declared!r}")


RAW_SCHEMA: T.StructType = T.StructType(
    [T.StructField(name, spark_type(dtype), True) for name, dtype, _ in RAW_COLUMNS]
)

SALE_KEYS: list[str] = ["sale_customer_id", "sale_product_id", "sale_seller_id", "sale_date"]


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension carved out of the raw table.

    ``key`` is the output id column and ``source_key`` the raw column it comes
    from; ``columns`` maps output attribute names to raw columns, in output order.
    """

    name: str
    key: str
    source_key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def attribute_names(self) -> list[str]:
        return [out for out, _ in self.columns]

    @property
    def output_names(self) -> list[str]:
        return [self.key, *self.attribute_names]


def _prefixed(prefix: str, names: list[str]) -> tuple[tuple[str, str], ...]:
    return tuple((n, f"{prefix}_{n}") for n in names)


CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_id",
    source_key="sale_customer_id",
    columns=_prefixed(
        "customer",
        ["first_name", "last_name", "age", "email", "country", "postal_code",
         "pet_type", "pet_name", "pet_breed"],
    ),
)

PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_id",
    source_key="sale_product_id",
    columns=_prefixed(
        "product",
        ["name", "category", "price", "brand", "color", "size", "material", "weight",
         "rating", "reviews", "release_date", "expiry_date"],
    ),
)

SELLER = DimensionSpec(
    name="dim_seller",
    key="seller_id",
    source_key="sale_seller_id",
    columns=_prefixed("seller", ["first_name", "last_name", "email", "country", "postal_code"]),
)

ENTITY_DIMENSIONS: tuple[DimensionSpec, ...] = (CUSTOMER, PRODUCT, SELLER)

# Store and supplier attributes: the raw table has no id for either, so the
# whole attribute tuple is the identity.
STORE_COLUMNS: list[str] = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_COLUMNS: list[str] = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

STAR_TABLES: list[str] = ["dim_customer", "dim_product", "dim_seller", "dim_date", "fact_sales"]

# The 18 published report tables.
REPORT_NAMES: list[str] = [
    "top_products", "revenue_by_category", "product_rating",
    "top_customers", "customers_country", "avg_check_cust",
    "monthly_sales", "yearly_sales", "avg_monthly",
    "top_stores", "sales_city", "avg_check_store",
    "top_suppliers", "avg_price_supp", "supplier_country",
    "high_low_rating", "rating_correlation", "most_reviewed",
]
