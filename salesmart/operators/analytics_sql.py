"""Plain SQL statements of the sales analyses and audits over the raw table
``mock_data`` (and its catalog ``source_columns``), written for DuckDB, as
independent checks of the DataFrame code."""

from __future__ import annotations

from salesmart.operators.reports_sql import STAR_CTES, mean_money_sql
from salesmart.operators.spelling import NAME_COLUMNS
from salesmart.schema import RAW_COLUMNS

_ALL_KEYS = (
    "sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL "
    "AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL"
)

STORE_SCORECARD = f"""
WITH total AS (SELECT sum(sale_total_price) AS t FROM mock_data)
SELECT store_name, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue,
       {mean_money_sql("sale_total_price")} AS avg_check,
       CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS customers,
       CASE WHEN any_value(total.t) <> 0
            THEN CAST(sum(sale_total_price) AS DOUBLE) / CAST(any_value(total.t) AS DOUBLE) END
           AS revenue_share
FROM mock_data, total
GROUP BY store_name
"""

SUPPLIER_SCORECARD = """
SELECT supplier_name, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT sale_product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT store_country) AS BIGINT) AS store_countries
FROM mock_data
GROUP BY supplier_name
"""

TOP3_PRODUCT_NAMES_PER_CATEGORY = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, name, total_sold FROM (
    SELECT category, name, total_sold,
           row_number() OVER (PARTITION BY category
                              ORDER BY total_sold DESC NULLS LAST, name ASC NULLS LAST) AS rank
    FROM (SELECT product_category AS category, product_name AS name,
                 CAST(sum(sale_quantity) AS BIGINT) AS total_sold
          FROM mock_data WHERE {_ALL_KEYS} GROUP BY 1, 2)
) WHERE rank <= 3
"""

REVENUE_ROLLUP_YEAR_CATEGORY = f"""
SELECT CASE GROUPING(y, product_category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year'
            ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, product_category AS category,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS sales
FROM (SELECT year(sale_date) AS y, product_category, sale_total_price
      FROM mock_data WHERE {_ALL_KEYS})
GROUP BY ROLLUP (y, product_category)
"""

REVENUE_BY_ISO_WEEK = f"""
SELECT CAST(isoyear(sale_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(sale_date) AS INTEGER) AS iso_week,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_orders
FROM mock_data WHERE {_ALL_KEYS}
GROUP BY 1, 2
"""

DAILY_REVENUE_DENSE = f"""
WITH f AS (SELECT sale_date, sale_total_price FROM mock_data WHERE {_ALL_KEYS}),
days AS (SELECT CAST(d AS DATE) AS sale_date
         FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM f),
              generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
daily AS (SELECT sale_date, sum(sale_total_price) AS revenue, count(*) AS orders
          FROM f GROUP BY sale_date)
SELECT days.sale_date,
       CAST(CASE WHEN daily.orders IS NULL THEN 0 ELSE daily.revenue END AS DECIMAL(20,2))
           AS total_revenue,
       CAST(coalesce(daily.orders, 0) AS BIGINT) AS total_orders
FROM days LEFT JOIN daily USING (sale_date)
"""

REVENUE_YEAR_TO_DATE = f"""
WITH m AS (
    SELECT year(sale_date) AS year, month(sale_date) AS month, sum(sale_total_price) AS r
    FROM mock_data WHERE {_ALL_KEYS} GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(r AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(r) OVER (PARTITION BY year ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
           AS ytd_revenue
FROM m
"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT sale_customer_id AS c, CAST(date_trunc('month', sale_date) AS DATE) AS m
    FROM mock_data WHERE {_ALL_KEYS}),
cohort AS (SELECT c, min(m) AS cm FROM active GROUP BY c),
size AS (SELECT cm, count(*) AS n FROM cohort GROUP BY cm)
SELECT cohort.cm AS cohort_month,
       CAST(date_diff('month', cohort.cm, active.m) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(any_value(size.n) AS BIGINT) AS cohort_size,
       CAST(count(*) AS DOUBLE) / any_value(size.n) AS retention
FROM active JOIN cohort USING (c) JOIN size ON size.cm = cohort.cm
GROUP BY 1, 2
"""

CROSS_BORDER_SALES = """
SELECT lower(trim(customer_country)) = lower(trim(store_country)) AS same_country,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM mock_data
WHERE customer_country IS NOT NULL AND store_country IS NOT NULL
GROUP BY 1
"""

PET_CATEGORY_SALES = """
SELECT pet_category, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM mock_data
GROUP BY pet_category
ORDER BY revenue DESC NULLS LAST, pet_category ASC NULLS LAST
"""

PRICE_BAND_SALES = """
SELECT CASE WHEN product_price IS NULL THEN 'unknown'
            WHEN product_price < 10 THEN 'under_10'
            WHEN product_price < 25 THEN '10_to_25'
            WHEN product_price < 50 THEN '25_to_50'
            WHEN product_price < 100 THEN '50_to_100'
            ELSE '100_plus' END AS price_band,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM mock_data
GROUP BY 1
"""

EXPIRED_PRODUCT_SALES = f"""
SELECT sale_product_id AS product_id, CAST(count(*) AS BIGINT) AS expired_sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM mock_data
WHERE {_ALL_KEYS} AND product_expiry_date IS NOT NULL AND product_expiry_date < sale_date
GROUP BY 1
"""

SELLER_PERFORMANCE = f"""
SELECT sale_seller_id AS seller_id, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS customers
FROM mock_data WHERE {_ALL_KEYS}
GROUP BY 1
"""

PRODUCT_PERFORMANCE = f"""
SELECT sale_product_id AS product_id, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS customers,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM mock_data WHERE {_ALL_KEYS}
GROUP BY 1
"""

CUSTOMER_LIFETIME = f"""
SELECT sale_customer_id AS customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_spent,
       {mean_money_sql("sale_total_price")} AS avg_check,
       CAST(count(DISTINCT sale_product_id) AS BIGINT) AS products
FROM mock_data WHERE {_ALL_KEYS}
GROUP BY 1
"""

RFM_SCORES = f"""
WITH per AS (
    SELECT sale_customer_id AS customer_id, max(sale_date) AS last_sale,
           count(*) AS frequency,
           CAST(sum(coalesce(sale_total_price, 0)) AS DECIMAL(20,2)) AS monetary
    FROM mock_data WHERE {_ALL_KEYS} GROUP BY 1),
g AS (SELECT max(last_sale) AS latest, count(*) AS n FROM per),
pos AS (
    SELECT per.*, CAST(date_diff('day', last_sale, latest) AS INTEGER) AS recency_days, n,
           row_number() OVER (ORDER BY date_diff('day', last_sale, latest) DESC, customer_id) AS pr,
           row_number() OVER (ORDER BY frequency, customer_id) AS pf,
           row_number() OVER (ORDER BY monetary, customer_id) AS pm
    FROM per, g)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + (5 * (pr - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (pf - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (pm - 1)) // n AS INTEGER) AS m_score
FROM pos
"""

REVENUE_PERIOD_COMPARISON = f"""
WITH m AS (
    SELECT year(sale_date) AS year, month(sale_date) AS month,
           year(sale_date) * 12 + month(sale_date) - 1 AS idx,
           CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM mock_data WHERE {_ALL_KEYS} GROUP BY 1, 2, 3)
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, m.total_revenue,
       p.total_revenue AS prev_month_revenue, y.total_revenue AS prev_year_revenue,
       CASE WHEN p.total_revenue <> 0 THEN 100 * (CAST(m.total_revenue AS DOUBLE)
            - CAST(p.total_revenue AS DOUBLE)) / CAST(p.total_revenue AS DOUBLE) END AS mom_pct,
       CASE WHEN y.total_revenue <> 0 THEN 100 * (CAST(m.total_revenue AS DOUBLE)
            - CAST(y.total_revenue AS DOUBLE)) / CAST(y.total_revenue AS DOUBLE) END AS yoy_pct
FROM m LEFT JOIN m p ON p.idx = m.idx - 1 LEFT JOIN m y ON y.idx = m.idx - 12
"""

RATING_UNITS_CORRELATION = f"""
WITH {STAR_CTES},
r AS (SELECT product_id, avg(CAST(rating AS DOUBLE)) AS rating FROM dim_product GROUP BY 1),
u AS (SELECT product_id, sum(quantity) AS units FROM fact_sales GROUP BY 1),
xy AS (SELECT CAST(rating AS DOUBLE) AS x, CAST(units AS DOUBLE) AS y FROM r JOIN u USING (product_id)
       WHERE rating IS NOT NULL AND units IS NOT NULL)
SELECT coalesce(CASE WHEN stddev_pop(x) * stddev_pop(y) <> 0
                     THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END,
                CAST('NaN' AS DOUBLE)) AS correlation_coefficient
FROM xy
"""

RATING_REVIEWS_CORRELATION_PAIRWISE = f"""
WITH {STAR_CTES},
xy AS (SELECT CAST(rating AS DOUBLE) AS x, CAST(reviews AS DOUBLE) AS y FROM dim_product
       WHERE rating IS NOT NULL AND reviews IS NOT NULL)
SELECT CASE WHEN stddev_pop(x) * stddev_pop(y) <> 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation_coefficient
FROM xy
"""


def _profile_part(name: str, dtype: str) -> str:
    longest = f"max(length({name}))" if dtype == "string" else "NULL"
    return (
        f"SELECT '{name}' AS column_name, CAST(count(*) - count({name}) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_count, "
        f"CAST({longest} AS INTEGER) AS max_length FROM mock_data"
    )


RAW_COLUMN_PROFILE = (
    "SELECT s.column_name, CAST(s.ordinal_position AS INTEGER) AS ordinal_position, "
    "p.null_count, p.distinct_count, p.max_length FROM source_columns s JOIN ("
    + "\nUNION ALL\n".join(_profile_part(n, t) for n, t, _ in RAW_COLUMNS)
    + ") p USING (column_name)"
)

_RAW_NAMES = ", ".join(n for n, _, _ in RAW_COLUMNS)

REPEATED_RAW_ROWS = f"""
SELECT {_RAW_NAMES}, CAST(count(*) AS BIGINT) AS copies
FROM mock_data GROUP BY ALL HAVING count(*) > 1
"""

FACT_DROPPED_ROWS = """
SELECT * FROM (
    SELECT 'no_customer' AS reason, CAST(count(*) AS BIGINT) AS rows,
           CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue
    FROM mock_data WHERE sale_customer_id IS NULL
    UNION ALL SELECT 'no_product', count(*), sum(sale_total_price) FROM mock_data
    WHERE sale_product_id IS NULL
    UNION ALL SELECT 'no_seller', count(*), sum(sale_total_price) FROM mock_data
    WHERE sale_seller_id IS NULL
    UNION ALL SELECT 'no_date', count(*), sum(sale_total_price) FROM mock_data
    WHERE sale_date IS NULL
) WHERE rows > 0
"""

DIMENSION_KEY_CONFLICTS = f"""
WITH {STAR_CTES},
dim_seller AS (
    SELECT DISTINCT sale_seller_id AS seller_id, seller_first_name, seller_last_name,
           seller_email, seller_country, seller_postal_code
    FROM mock_data WHERE sale_seller_id IS NOT NULL),
v AS (
    SELECT 'customer' AS dimension, customer_id AS id, count(*) AS versions FROM dim_customer GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(*) FROM dim_product GROUP BY 2
    UNION ALL SELECT 'seller', seller_id, count(*) FROM dim_seller GROUP BY 2),
f AS (
    SELECT 'customer' AS dimension, customer_id AS id, count(*) AS n FROM fact_sales GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(*) FROM fact_sales GROUP BY 2
    UNION ALL SELECT 'seller', seller_id, count(*) FROM fact_sales GROUP BY 2)
SELECT v.dimension, CAST(v.id AS INTEGER) AS id, CAST(v.versions AS BIGINT) AS versions,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows
FROM v LEFT JOIN f USING (dimension, id)
WHERE v.versions > 1
"""

COPIED_FILE_DELIVERIES = """
SELECT file_name, original_file_name FROM (
    SELECT file_name,
           first_value(file_name) OVER w AS original_file_name,
           row_number() OVER w AS copy_no
    FROM landing_files WHERE file_name LIKE '%.csv'
    WINDOW w AS (PARTITION BY content ORDER BY modified_at ASC NULLS LAST, file_name ASC NULLS LAST)
) WHERE copy_no > 1
"""


BEST_PARTNERS_OF_PRODUCTS = f"""
WITH bought AS (SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p FROM mock_data WHERE {_ALL_KEYS}),
buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT a.p, b.p AS q, count(*) AS customers FROM bought a JOIN bought b ON a.c = b.c AND a.p <> b.p GROUP BY a.p, b.p)
SELECT p AS product_id, CAST(row_number() OVER (PARTITION BY p ORDER BY customers DESC, q) AS INTEGER) AS rank,
       q AS other_product_id, customers,
       CAST(customers * (SELECT count(DISTINCT c) FROM bought) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x USING (p) JOIN buyers y ON y.p = q
QUALIFY rank <= 5
"""

PRODUCTS_TO_OFFER = f"""
WITH partners AS ({BEST_PARTNERS_OF_PRODUCTS}),
bought AS (SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p FROM mock_data WHERE {_ALL_KEYS}),
candidates AS (
    SELECT c, other_product_id AS q, count(*) AS support, CAST(sum(customers) AS BIGINT) AS shared_buyers
    FROM bought JOIN partners ON p = product_id GROUP BY c, other_product_id)
SELECT c AS customer_id, CAST(row_number() OVER (PARTITION BY c ORDER BY support DESC, shared_buyers DESC, q) AS INTEGER) AS rank,
       q AS product_id, support, shared_buyers
FROM candidates ANTI JOIN bought ON bought.c = candidates.c AND bought.p = q
QUALIFY rank <= 5
"""

REVENUE_TREND_AND_SEASON = f"""
WITH f AS (SELECT year(sale_date) * 12 + month(sale_date) - 1 AS m, sale_total_price AS r FROM mock_data WHERE {_ALL_KEYS}),
series AS (
    SELECT g.m, CAST(coalesce(sum(r), 0) AS DECIMAL(20,2)) AS total
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM f) g LEFT JOIN f USING (m) GROUP BY g.m),
trends AS (
    SELECT a.m, a.total, CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(a.m - b.m) = 6 THEN 0.5 ELSE 1 END * CAST(b.total AS DOUBLE)) / 12 END AS trend
    FROM series a JOIN series b ON abs(a.m - b.m) <= 6 GROUP BY a.m, a.total),
levels AS (SELECT m % 12 AS s, avg(CAST(total AS DOUBLE) / trend) AS level FROM trends WHERE trend <> 0 GROUP BY 1),
seasons AS (SELECT s, level / (SELECT avg(level) FROM levels) AS season FROM levels WHERE (SELECT count(*) FROM levels) = 12)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, total AS total_revenue, trend,
       season AS season_index, CASE WHEN season <> 0 THEN CAST(total AS DOUBLE) / season END AS adjusted_revenue
FROM trends LEFT JOIN seasons ON s = m % 12
"""


def _one_spelling(column: str) -> str:
    return f"""
    (SELECT lower(v) AS name, min_by(v, (-n, v)) AS best
     FROM (SELECT trim({column}, ' ') AS v, count(*) AS n FROM mock_data WHERE {column} IS NOT NULL GROUP BY 1) GROUP BY 1) AS {column}_names
    ON {column}_names.name = lower(trim(mock_data.{column}, ' '))"""


ONE_SPELLING_PER_NAME = (
    "SELECT "
    + ", ".join(f"{c}_names.best AS {c}" if c in NAME_COLUMNS else f"mock_data.{c}" for c, _, _ in RAW_COLUMNS)
    + " FROM mock_data LEFT JOIN "
    + " LEFT JOIN ".join(map(_one_spelling, NAME_COLUMNS))
)
