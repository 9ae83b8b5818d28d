"""Plain SQL statements of what each report computes, over the raw table
``mock_data``, written for DuckDB.

They restate the report definitions without Spark and serve as independent
checks of the DataFrame code. Decimal averages are rounded with exact integer
arithmetic (half-up to 6 places, then to 2), because DuckDB's ``avg`` of a
decimal is a double.
"""

from __future__ import annotations


def _half_up(numerator: str, denominator: str) -> str:
    """SQL for numerator / denominator rounded half-up to an integer, any signs."""
    return (
        f"(CASE WHEN ({numerator}) >= 0 "
        f"THEN (2 * ({numerator}) + ({denominator})) // (2 * ({denominator})) "
        f"ELSE -((2 * -({numerator}) + ({denominator})) // (2 * ({denominator}))) END)"
    )


def mean_money_sql(col: str) -> str:
    """Mean of a decimal(10,2) column rounded half-up to 6 places, then to 2, as decimal(11,2)."""
    micro = _half_up(f"CAST(sum({col}) * 1000000 AS HUGEINT)", f"count({col})")
    cents = _half_up(micro, "10000")
    return f"CAST(CASE WHEN count({col}) > 0 THEN {cents} / 100 END AS DECIMAL(11,2))"


def mean_rating_sql(col: str) -> str:
    """Mean of a decimal(3,1) column rounded half-up to 5 places, as decimal(7,5)."""
    units = _half_up(f"CAST(sum({col}) * 100000 AS HUGEINT)", f"count({col})")
    return f"CAST(CASE WHEN count({col}) > 0 THEN {units} / 100000 END AS DECIMAL(7,5))"


# Common table expressions: the fact and the versioned dimensions.
STAR_CTES = """
fact_sales AS (
    SELECT sale_customer_id AS customer_id, sale_product_id AS product_id,
           sale_seller_id AS seller_id, sale_quantity AS quantity,
           sale_total_price AS total_price, sale_date AS full_date
    FROM mock_data
    WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL
      AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL
),
dim_product AS (
    SELECT DISTINCT sale_product_id AS product_id, product_name AS name,
           product_category AS category, product_price AS price, product_brand AS brand,
           product_color AS color, product_size AS size, product_material AS material,
           product_weight AS weight, product_rating AS rating, product_reviews AS reviews,
           product_release_date AS release_date, product_expiry_date AS expiry_date
    FROM mock_data WHERE sale_product_id IS NOT NULL
),
dim_customer AS (
    SELECT DISTINCT sale_customer_id AS customer_id, customer_first_name AS first_name,
           customer_last_name AS last_name, customer_age AS age, customer_email AS email,
           customer_country AS country, customer_postal_code AS postal_code,
           customer_pet_type AS pet_type, customer_pet_name AS pet_name,
           customer_pet_breed AS pet_breed
    FROM mock_data WHERE sale_customer_id IS NOT NULL
)
"""

UNITS_BY_PRODUCT_NAME = f"""
WITH {STAR_CTES}
SELECT p.name, CAST(sum(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.name
ORDER BY total_sold DESC NULLS LAST, p.name ASC NULLS LAST
LIMIT 10
"""

REVENUE_BY_PRODUCT_CATEGORY = f"""
WITH {STAR_CTES}
SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category ASC NULLS LAST
"""

RATING_AND_REVIEWS_BY_PRODUCT_NAME = f"""
WITH {STAR_CTES}
SELECT name, {mean_rating_sql("rating")} AS avg_rating,
       CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM dim_product
GROUP BY name
ORDER BY avg_rating DESC NULLS LAST, name ASC NULLS LAST
"""

SPEND_BY_CUSTOMER_NAME = f"""
WITH {STAR_CTES}
SELECT c.first_name, c.last_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_spent
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.first_name ASC NULLS LAST, c.last_name ASC NULLS LAST
LIMIT 10
"""

CUSTOMER_VERSIONS_BY_COUNTRY = f"""
WITH {STAR_CTES}
SELECT country, CAST(count(*) AS BIGINT) AS customer_count
FROM dim_customer
GROUP BY country
ORDER BY customer_count DESC NULLS LAST, country ASC NULLS LAST
"""

_AVG_CHECK_BY_CUSTOMER_NAME = f"""
WITH {STAR_CTES}
SELECT c.first_name, c.last_name, {mean_money_sql("f.total_price")} AS avg_check
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.first_name, c.last_name
ORDER BY avg_check DESC NULLS LAST, c.first_name ASC NULLS LAST, c.last_name ASC NULLS LAST
"""

AVG_CHECK_BY_CUSTOMER_NAME_TOP50 = _AVG_CHECK_BY_CUSTOMER_NAME + "LIMIT 50\n"
AVG_CHECK_BY_CUSTOMER_NAME = _AVG_CHECK_BY_CUSTOMER_NAME

REVENUE_AND_SALES_BY_MONTH = f"""
WITH {STAR_CTES}
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_orders
FROM fact_sales
GROUP BY 1, 2
ORDER BY 1, 2
"""

REVENUE_AND_SALES_BY_YEAR = f"""
WITH {STAR_CTES}
SELECT CAST(year(full_date) AS INTEGER) AS year,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_orders
FROM fact_sales
GROUP BY 1
ORDER BY 1
"""

AVG_ORDER_VALUE_BY_MONTH = f"""
WITH {STAR_CTES}
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       {mean_money_sql("total_price")} AS avg_order_value
FROM fact_sales
GROUP BY 1, 2
ORDER BY 1, 2
"""

REVENUE_BY_STORE_TOP5 = """
SELECT store_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM mock_data
GROUP BY store_name
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS LAST
LIMIT 5
"""

REVENUE_BY_STORE_CITY_COUNTRY = """
SELECT store_city, store_country, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM mock_data
GROUP BY store_city, store_country
ORDER BY total_revenue DESC NULLS LAST, store_city ASC NULLS LAST, store_country ASC NULLS LAST
"""

_AVG_CHECK_BY_STORE = f"""
SELECT store_name, {mean_money_sql("sale_total_price")} AS avg_check
FROM mock_data
GROUP BY store_name
ORDER BY avg_check DESC NULLS LAST, store_name ASC NULLS LAST
"""

AVG_CHECK_BY_STORE_TOP20 = _AVG_CHECK_BY_STORE + "LIMIT 20\n"
AVG_CHECK_BY_STORE = _AVG_CHECK_BY_STORE

REVENUE_BY_SUPPLIER_TOP5 = """
SELECT supplier_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM mock_data
GROUP BY supplier_name
ORDER BY total_revenue DESC NULLS LAST, supplier_name ASC NULLS LAST
LIMIT 5
"""

_AVG_PRICE_BY_SUPPLIER = f"""
SELECT supplier_name, {mean_money_sql("product_price")} AS avg_price
FROM mock_data
GROUP BY supplier_name
ORDER BY avg_price DESC NULLS LAST, supplier_name ASC NULLS LAST
"""

AVG_PRICE_BY_SUPPLIER_TOP20 = _AVG_PRICE_BY_SUPPLIER + "LIMIT 20\n"
AVG_PRICE_BY_SUPPLIER = _AVG_PRICE_BY_SUPPLIER

REVENUE_BY_SUPPLIER_COUNTRY = """
SELECT supplier_country, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM mock_data
GROUP BY supplier_country
ORDER BY total_revenue DESC NULLS LAST, supplier_country ASC NULLS LAST
"""

PRODUCTS_AT_RATING_EXTREMES = f"""
WITH {STAR_CTES},
ext AS (SELECT max(rating) AS hi, min(rating) AS lo FROM dim_product)
SELECT p.name, p.rating,
       CASE WHEN p.rating = ext.hi THEN 'highest' ELSE 'lowest' END AS rating_type
FROM dim_product p, ext
WHERE p.rating = ext.hi OR p.rating = ext.lo
"""

RATING_REVIEWS_CORRELATION_NULL_AS_ZERO = f"""
WITH {STAR_CTES},
xy AS (SELECT CAST(coalesce(rating, 0) AS DOUBLE) AS x, CAST(coalesce(reviews, 0) AS DOUBLE) AS y
       FROM dim_product)
SELECT coalesce(CASE WHEN stddev_pop(x) * stddev_pop(y) <> 0
                     THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END,
                CAST('NaN' AS DOUBLE)) AS correlation_coefficient
FROM xy
"""

REVIEWS_BY_PRODUCT_NAME_TOP20 = f"""
WITH {STAR_CTES}
SELECT name, CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM dim_product
GROUP BY name
ORDER BY total_reviews DESC NULLS LAST, name ASC NULLS LAST
LIMIT 20
"""

RAW_ROWS = "SELECT CAST(count(*) AS BIGINT) AS rows FROM mock_data"

REVENUE_BY_CATEGORY_OF_LATEST_PRODUCT_VERSION = """
WITH f AS (
    SELECT sale_product_id AS product_id, sale_total_price AS total_price FROM mock_data
    WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL
      AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL),
latest AS (
    SELECT product_id, category FROM (
        SELECT sale_product_id AS product_id, product_category AS category,
               row_number() OVER (PARTITION BY sale_product_id ORDER BY sale_date DESC NULLS LAST,
                   product_name DESC NULLS LAST, product_category DESC NULLS LAST,
                   product_price DESC NULLS LAST, product_brand DESC NULLS LAST,
                   product_color DESC NULLS LAST, product_size DESC NULLS LAST,
                   product_material DESC NULLS LAST, product_weight DESC NULLS LAST,
                   product_rating DESC NULLS LAST, product_reviews DESC NULLS LAST,
                   product_release_date DESC NULLS LAST, product_expiry_date DESC NULLS LAST) AS rn
        FROM mock_data WHERE sale_product_id IS NOT NULL) WHERE rn = 1)
SELECT latest.category, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM f JOIN latest USING (product_id)
GROUP BY latest.category
ORDER BY total_revenue DESC NULLS LAST, latest.category ASC NULLS LAST
"""

REVENUE_BY_STORE_OF_KEYED_SALES_TOP5 = """
SELECT store_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM mock_data
WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL
  AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_name
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS LAST
LIMIT 5
"""

REVENUE_BY_SELLER_NAME_TOP10 = f"""
WITH {STAR_CTES},
dim_seller AS (
    SELECT DISTINCT sale_seller_id AS seller_id, seller_first_name AS first_name,
           seller_last_name AS last_name, seller_email AS email, seller_country AS country,
           seller_postal_code AS postal_code
    FROM mock_data WHERE sale_seller_id IS NOT NULL)
SELECT s.first_name, s.last_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_seller s USING (seller_id)
GROUP BY s.first_name, s.last_name
ORDER BY total_revenue DESC NULLS LAST, s.first_name ASC NULLS LAST, s.last_name ASC NULLS LAST
LIMIT 10
"""
