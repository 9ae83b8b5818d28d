"""Plain SQL statements of the star tables and star-level checks over the raw
table ``mock_data``, written for DuckDB, as independent checks of the
DataFrame builders."""

from __future__ import annotations

from salesmart.operators.reports_sql import STAR_CTES

_ALL_KEYS = (
    "sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL "
    "AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL"
)

CUSTOMER_VERSIONS = f"WITH {STAR_CTES} SELECT * FROM dim_customer"

PRODUCT_VERSIONS = f"WITH {STAR_CTES} SELECT * FROM dim_product"

SELLER_VERSIONS = """
SELECT DISTINCT sale_seller_id AS seller_id, seller_first_name AS first_name,
       seller_last_name AS last_name, seller_email AS email, seller_country AS country,
       seller_postal_code AS postal_code
FROM mock_data WHERE sale_seller_id IS NOT NULL
"""

SALE_DATES = """
SELECT full_date,
       CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year
FROM (SELECT DISTINCT sale_date AS full_date FROM mock_data WHERE sale_date IS NOT NULL)
"""

SALES_WITH_ALL_KEYS = f"""
SELECT sale_customer_id AS customer_id, sale_product_id AS product_id, sale_seller_id AS seller_id,
       sale_quantity AS quantity, sale_total_price AS total_price, sale_date AS full_date,
       CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id
FROM mock_data WHERE {_ALL_KEYS}
"""

STAR_TABLE_ROWS = f"""
SELECT * FROM (
    SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({CUSTOMER_VERSIONS})
    UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM ({SALE_DATES})
    UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM ({PRODUCT_VERSIONS})
    UNION ALL SELECT 'dim_seller', CAST(count(*) AS BIGINT) FROM ({SELLER_VERSIONS})
    UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM mock_data WHERE {_ALL_KEYS}
) ORDER BY table_name
"""

_CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
_PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_brand", "product_color",
    "product_size", "product_material", "product_weight", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
]


def _latest_per_id(id_col: str, key: str, attrs: list[str], prefix: str) -> str:
    order = ", ".join([f"{a} DESC NULLS LAST" for a in attrs])
    cols = ", ".join(f"{a} AS {a[len(prefix) + 1:]}" for a in attrs)
    return f"""
SELECT {id_col} AS {key}, {cols} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {id_col} ORDER BY sale_date DESC NULLS LAST, {order}) AS rn
    FROM mock_data WHERE {id_col} IS NOT NULL
) WHERE rn = 1
"""


LATEST_PRODUCT_ATTRIBUTES = _latest_per_id("sale_product_id", "product_id", _PRODUCT_ATTRS, "product")
LATEST_CUSTOMER_ATTRIBUTES = _latest_per_id(
    "sale_customer_id", "customer_id", _CUSTOMER_ATTRS, "customer"
)

STORE_TUPLES = """
SELECT DISTINCT store_name, store_location, store_city, store_state, store_country,
       store_phone, store_email
FROM mock_data
"""

SUPPLIER_TUPLES = """
SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone,
       supplier_address, supplier_city, supplier_country
FROM mock_data
"""

CUSTOMER_VERSION_HISTORY = f"""
WITH v AS (
    SELECT sale_customer_id AS customer_id,
           customer_first_name AS first_name, customer_last_name AS last_name,
           customer_age AS age, customer_email AS email, customer_country AS country,
           customer_postal_code AS postal_code, customer_pet_type AS pet_type,
           customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
           min(sale_date) AS valid_from
    FROM mock_data WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), o AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY customer_id ORDER BY valid_from,
        first_name NULLS FIRST, last_name NULLS FIRST, age NULLS FIRST, email NULLS FIRST,
        country NULLS FIRST, postal_code NULLS FIRST, pet_type NULLS FIRST,
        pet_name NULLS FIRST, pet_breed NULLS FIRST) AS next_from
    FROM v
)
SELECT customer_id, first_name, last_name, age, email, country, postal_code, pet_type,
       pet_name, pet_breed, valid_from,
       CAST(next_from - INTERVAL 1 DAY AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM o
"""
