"""The 18 published sales reports and their subject marts.

Reports that the star feeds take the fact and a dimension; store and supplier
reports read the raw table, so they also count sales that the fact drops for a
missing key. Names are the grouping identity, so namesakes merge.

Joins of the fact to an entity dimension are many-to-many when an id has
several attribute versions; each sale then counts once per version. To keep
that result while shrinking the join, the fact is first aggregated to one row
per id (sum, and count where an average is needed) and only those rows join
the dimension. The hot id of a skewed fact is collapsed by map-side partial
aggregation before any shuffle.

Every ordered report breaks ties by its group keys ascending with NULLs last,
so a top-k cut is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import (
    AVERAGE_TYPE,
    REVENUE_TYPE,
    mean_from_parts,
    money_mean,
    money_sum,
)
from salesmart.functions.stats import pearson_or_nan


def _desc(col: str) -> Column:
    return F.col(col).desc_nulls_last()


def _asc(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def _ordered(df: DataFrame, measure: str, keys: list[str], limit: int | None = None) -> DataFrame:
    out = df.orderBy(_desc(measure), *[_asc(k) for k in keys])
    return out.limit(limit) if limit is not None else out


def _fact_per_id(fact: DataFrame, key: str, measure: str, with_count: bool = False) -> DataFrame:
    aggs = [F.sum(measure).alias("part_sum")]
    if with_count:
        aggs.append(F.count(measure).alias("part_count"))
    return fact.groupBy(key).agg(*aggs)


def _joined_sum(
    fact: DataFrame, dim: DataFrame, key: str, measure: str, keys: list[str], out: str, out_type: str
) -> DataFrame:
    per_id = _fact_per_id(fact, key, measure)
    return (
        dim.select(key, *keys)
        .join(per_id, key, "inner")
        .groupBy(*keys)
        .agg(F.sum("part_sum").cast(out_type).alias(out))
    )


def _joined_mean(
    fact: DataFrame, dim: DataFrame, key: str, measure: str, keys: list[str], out: str
) -> DataFrame:
    per_id = _fact_per_id(fact, key, measure, with_count=True)
    grouped = (
        dim.select(key, *keys)
        .join(per_id, key, "inner")
        .groupBy(*keys)
        .agg(F.sum("part_sum").alias("total"), F.sum("part_count").alias("n"))
    )
    return grouped.select(*keys, mean_from_parts("total", "n").alias(out))


# Products mart ---------------------------------------------------------------


def top_products(fact: DataFrame, dim_product: DataFrame, limit: int | None = 10) -> DataFrame:
    """Product names by units sold over fact joined to every product version."""
    df = _joined_sum(fact, dim_product, "product_id", "quantity", ["name"], "total_sold", "bigint")
    return _ordered(df, "total_sold", ["name"], limit)


def revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per product category over fact joined to every product version."""
    df = _joined_sum(
        fact, dim_product, "product_id", "total_price", ["category"], "total_revenue", REVENUE_TYPE
    )
    return _ordered(df, "total_revenue", ["category"])


def product_rating(dim_product: DataFrame) -> DataFrame:
    """Mean rating (5 places) and total reviews per product name over versions."""
    df = dim_product.groupBy("name").agg(
        F.avg("rating").cast("decimal(7,5)").alias("avg_rating"),
        F.sum("reviews").cast("bigint").alias("total_reviews"),
    )
    return _ordered(df, "avg_rating", ["name"])


# Customers mart --------------------------------------------------------------


def top_customers(fact: DataFrame, dim_customer: DataFrame, limit: int | None = 10) -> DataFrame:
    """Customer names by total spent over fact joined to every customer version."""
    keys = ["first_name", "last_name"]
    df = _joined_sum(
        fact, dim_customer, "customer_id", "total_price", keys, "total_spent", REVENUE_TYPE
    )
    return _ordered(df, "total_spent", keys, limit)


def customers_country(dim_customer: DataFrame) -> DataFrame:
    """Customer dimension rows (versions) per country."""
    df = dim_customer.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))
    return _ordered(df, "customer_count", ["country"])


def avg_check_cust(fact: DataFrame, dim_customer: DataFrame, limit: int | None = 50) -> DataFrame:
    """Customer names by mean sale total over fact joined to every customer version."""
    keys = ["first_name", "last_name"]
    df = _joined_mean(fact, dim_customer, "customer_id", "total_price", keys, "avg_check")
    return _ordered(df, "avg_check", keys, limit)


# Time mart -------------------------------------------------------------------


def _by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.year("full_date").alias("year"), F.month("full_date").alias("month")
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue and number of sales per calendar month; months without sales have no row."""
    return _by_month(fact).agg(
        money_sum("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    ).orderBy("year", "month")


def yearly_sales(fact: DataFrame) -> DataFrame:
    """Revenue and number of sales per calendar year."""
    return (
        fact.groupBy(F.year("full_date").alias("year"))
        .agg(money_sum("total_price").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
        .orderBy("year")
    )


def avg_monthly(fact: DataFrame) -> DataFrame:
    """Mean sale total per calendar month."""
    return _by_month(fact).agg(money_mean("total_price").alias("avg_order_value")).orderBy(
        "year", "month"
    )


# Stores mart (raw table) -----------------------------------------------------


def top_stores(raw: DataFrame, limit: int | None = 5) -> DataFrame:
    df = raw.groupBy("store_name").agg(money_sum("sale_total_price").alias("total_revenue"))
    return _ordered(df, "total_revenue", ["store_name"], limit)


def sales_city(raw: DataFrame) -> DataFrame:
    keys = ["store_city", "store_country"]
    df = raw.groupBy(*keys).agg(money_sum("sale_total_price").alias("total_revenue"))
    return _ordered(df, "total_revenue", keys)


def avg_check_store(raw: DataFrame, limit: int | None = 20) -> DataFrame:
    df = raw.groupBy("store_name").agg(money_mean("sale_total_price").alias("avg_check"))
    return _ordered(df, "avg_check", ["store_name"], limit)


# Suppliers mart (raw table) --------------------------------------------------


def top_suppliers(raw: DataFrame, limit: int | None = 5) -> DataFrame:
    df = raw.groupBy("supplier_name").agg(money_sum("sale_total_price").alias("total_revenue"))
    return _ordered(df, "total_revenue", ["supplier_name"], limit)


def avg_price_supp(raw: DataFrame, limit: int | None = 20) -> DataFrame:
    """Mean list price over a supplier's sale rows, so often-sold products weigh more."""
    df = raw.groupBy("supplier_name").agg(money_mean("product_price").alias("avg_price"))
    return _ordered(df, "avg_price", ["supplier_name"], limit)


def supplier_country(raw: DataFrame) -> DataFrame:
    df = raw.groupBy("supplier_country").agg(money_sum("sale_total_price").alias("total_revenue"))
    return _ordered(df, "total_revenue", ["supplier_country"])


# Quality mart ----------------------------------------------------------------


def high_low_rating(dim_product: DataFrame) -> DataFrame:
    """Product dimension rows at the highest or the lowest non-NULL rating.

    The two extremes are scalar subqueries, computed once and used as literals;
    when they are equal every such row appears once, as 'highest'.
    """
    extremes = dim_product.agg(F.max("rating").alias("hi"), F.min("rating").alias("lo"))
    hi = extremes.select("hi").scalar()
    lo = extremes.select("lo").scalar()
    rating = F.col("rating")
    return dim_product.where((rating == hi) | (rating == lo)).select(
        "name",
        rating,
        F.when(rating == hi, F.lit("highest")).otherwise(F.lit("lowest")).alias("rating_type"),
    )


def rating_correlation(dim_product: DataFrame) -> DataFrame:
    """Pearson correlation of rating and review count with NULL read as 0; NaN if undefined."""
    return dim_product.agg(
        pearson_or_nan(F.coalesce(F.col("rating"), F.lit(0)), F.coalesce(F.col("reviews"), F.lit(0)))
        .alias("correlation_coefficient")
    )


def most_reviewed(dim_product: DataFrame, limit: int | None = 20) -> DataFrame:
    df = dim_product.groupBy("name").agg(F.sum("reviews").cast("bigint").alias("total_reviews"))
    return _ordered(df, "total_reviews", ["name"], limit)


# Star-only variants ------------------------------------------------------------


def revenue_by_category_conformed(fact: DataFrame, conformed_product: DataFrame) -> DataFrame:
    """Revenue per product category with each product id counted once, under the
    category of its latest sale; category totals add up to the fact's revenue."""
    df = _joined_sum(fact, conformed_product, "product_id", "total_price", ["category"],
                     "total_revenue", REVENUE_TYPE)
    return _ordered(df, "total_revenue", ["category"])


def top_sellers(fact: DataFrame, dim_seller: DataFrame, limit: int | None = 10) -> DataFrame:
    """Seller names by revenue over the fact joined to every seller version, like
    the customer reports; the seller dimension has no published report otherwise."""
    keys = ["first_name", "last_name"]
    df = _joined_sum(fact, dim_seller, "seller_id", "total_price", keys, "total_revenue", REVENUE_TYPE)
    return _ordered(df, "total_revenue", keys, limit)


def top_stores_from_star(fact_extended: DataFrame, dim_store: DataFrame, limit: int | None = 5) -> DataFrame:
    """Top store names by revenue from the extended fact and the store dimension,
    so only sales with all four keys count (unlike ``top_stores`` over raw rows)."""
    per_store = fact_extended.groupBy("store_key").agg(F.sum("total_price").alias("part_sum"))
    df = (
        dim_store.select("store_key", "store_name").join(per_store, "store_key")
        .groupBy("store_name").agg(F.sum("part_sum").cast(REVENUE_TYPE).alias("total_revenue"))
    )
    return _ordered(df, "total_revenue", ["store_name"], limit)


# Registry --------------------------------------------------------------------

# Sort order of each ordered report: (measure sorted descending with NULLs last
# or None, group keys sorted ascending with NULLs last).
REPORT_ORDER: dict[str, tuple[str | None, list[str]]] = {
    "top_products": ("total_sold", ["name"]),
    "revenue_by_category": ("total_revenue", ["category"]),
    "product_rating": ("avg_rating", ["name"]),
    "top_customers": ("total_spent", ["first_name", "last_name"]),
    "customers_country": ("customer_count", ["country"]),
    "avg_check_cust": ("avg_check", ["first_name", "last_name"]),
    "monthly_sales": (None, ["year", "month"]),
    "yearly_sales": (None, ["year"]),
    "avg_monthly": (None, ["year", "month"]),
    "top_stores": ("total_revenue", ["store_name"]),
    "sales_city": ("total_revenue", ["store_city", "store_country"]),
    "avg_check_store": ("avg_check", ["store_name"]),
    "top_suppliers": ("total_revenue", ["supplier_name"]),
    "avg_price_supp": ("avg_price", ["supplier_name"]),
    "supplier_country": ("total_revenue", ["supplier_country"]),
    "most_reviewed": ("total_reviews", ["name"]),
}


def sort_report(name: str, df: DataFrame) -> DataFrame:
    """Apply a report's own order to its rows, e.g. after reading a stored copy."""
    if name not in REPORT_ORDER:
        return df
    measure, keys = REPORT_ORDER[name]
    order = ([_desc(measure)] if measure else []) + [_asc(k) for k in keys]
    return df.orderBy(*order)

ReportBuilder = Callable[[dict[str, DataFrame]], DataFrame]

# Each report takes the inputs dict: the five star tables plus "raw".
REPORTS: dict[str, ReportBuilder] = {
    "top_products": lambda t: top_products(t["fact_sales"], t["dim_product"]),
    "revenue_by_category": lambda t: revenue_by_category(t["fact_sales"], t["dim_product"]),
    "product_rating": lambda t: product_rating(t["dim_product"]),
    "top_customers": lambda t: top_customers(t["fact_sales"], t["dim_customer"]),
    "customers_country": lambda t: customers_country(t["dim_customer"]),
    "avg_check_cust": lambda t: avg_check_cust(t["fact_sales"], t["dim_customer"]),
    "monthly_sales": lambda t: monthly_sales(t["fact_sales"]),
    "yearly_sales": lambda t: yearly_sales(t["fact_sales"]),
    "avg_monthly": lambda t: avg_monthly(t["fact_sales"]),
    "top_stores": lambda t: top_stores(t["raw"]),
    "sales_city": lambda t: sales_city(t["raw"]),
    "avg_check_store": lambda t: avg_check_store(t["raw"]),
    "top_suppliers": lambda t: top_suppliers(t["raw"]),
    "avg_price_supp": lambda t: avg_price_supp(t["raw"]),
    "supplier_country": lambda t: supplier_country(t["raw"]),
    "high_low_rating": lambda t: high_low_rating(t["dim_product"]),
    "rating_correlation": lambda t: rating_correlation(t["dim_product"]),
    "most_reviewed": lambda t: most_reviewed(t["dim_product"]),
}

# Report order of each subject mart.
MARTS: dict[str, list[str]] = {
    "products": ["top_products", "revenue_by_category", "product_rating"],
    "customers": ["top_customers", "customers_country", "avg_check_cust"],
    "time": ["monthly_sales", "yearly_sales", "avg_monthly"],
    "stores": ["top_stores", "sales_city", "avg_check_store"],
    "suppliers": ["top_suppliers", "avg_price_supp", "supplier_country"],
    "quality": ["high_low_rating", "rating_correlation", "most_reviewed"],
}

# Column order of each mart table.
MART_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "products": [("name", "string"), ("total_sold", "bigint"), ("category", "string"),
                 ("total_revenue", REVENUE_TYPE), ("avg_rating", "decimal(7,5)"),
                 ("total_reviews", "bigint")],
    "customers": [("first_name", "string"), ("last_name", "string"),
                  ("total_spent", REVENUE_TYPE), ("country", "string"),
                  ("customer_count", "bigint"), ("avg_check", AVERAGE_TYPE)],
    "time": [("year", "int"), ("month", "int"), ("total_revenue", REVENUE_TYPE),
             ("total_orders", "bigint"), ("avg_order_value", AVERAGE_TYPE)],
    "stores": [("store_name", "string"), ("total_revenue", REVENUE_TYPE),
               ("store_city", "string"), ("store_country", "string"),
               ("avg_check", AVERAGE_TYPE)],
    "suppliers": [("supplier_name", "string"), ("total_revenue", REVENUE_TYPE),
                  ("avg_price", AVERAGE_TYPE), ("supplier_country", "string")],
    "quality": [("name", "string"), ("rating", "decimal(3,1)"), ("rating_type", "string"),
                ("correlation_coefficient", "double"), ("total_reviews", "bigint")],
}


def mart(subject: str, reports: dict[str, DataFrame]) -> DataFrame:
    """One subject table: the union of its three reports, each row tagged with its
    report name; columns a report lacks are NULL."""
    columns = MART_COLUMNS[subject]
    parts = []
    for name in MARTS[subject]:
        df = reports[name]
        present = set(df.columns)
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                *[
                    (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                    for c, t in columns
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_reports(tables: dict[str, DataFrame], names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazy report DataFrames by name from the star tables and the raw table."""
    return {n: REPORTS[n](tables) for n in (names or list(REPORTS))}


# Shared aggregation for the whole report job ----------------------------------


def fact_rollup(fact: DataFrame) -> DataFrame:
    """One pass over the fact giving its totals per product id, per customer id and
    per calendar month (grouping sets), tagged by ``level``.

    Seven reports need only these totals, so a report job scans the fact once.
    """
    rolled = fact.groupingSets(
        [["product_id"], ["customer_id"], ["year", "month"]],
        "product_id", "customer_id",
        F.year("full_date").alias("year"), F.month("full_date").alias("month"),
    ).agg(
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
        F.count(F.lit(1)).alias("sales"),
        F.grouping("product_id").alias("g_product"),
        F.grouping("customer_id").alias("g_customer"),
    )
    level = (
        F.when(F.col("g_product") == 0, F.lit("product"))
        .when(F.col("g_customer") == 0, F.lit("customer"))
        .otherwise(F.lit("month"))
    )
    return rolled.select(level.alias("level"), "product_id", "customer_id", "year", "month",
                         "units", "revenue", "priced", "sales")


RAW_LEVELS = {
    "store": ["store_name"],
    "city": ["store_city", "store_country"],
    "supplier": ["supplier_name"],
    "supplier_country": ["supplier_country"],
}


def raw_rollup(raw: DataFrame) -> DataFrame:
    """One pass over the raw table giving revenue and list-price totals per store,
    store city, supplier and supplier country (grouping sets), tagged by ``level``.

    A NULL name is a group of its own; ``grouping`` tells it from a subtotal.
    """
    cols = ["store_name", "store_city", "store_country", "supplier_name", "supplier_country"]
    rolled = raw.groupingSets([RAW_LEVELS[k] for k in RAW_LEVELS], *cols).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count("sale_total_price").alias("priced"),
        F.sum("product_price").alias("list_total"),
        F.count("product_price").alias("listed"),
        *[F.grouping(c).alias(f"g_{c}") for c in cols],
    )
    level = F.lit(None).cast("string")
    for name, keys in reversed(list(RAW_LEVELS.items())):
        present = F.lit(True)
        for c in cols:
            present = present & (F.col(f"g_{c}") == (0 if c in keys else 1))
        level = F.when(present, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), *cols, "revenue", "priced", "list_total", "listed")


def build_reports_shared(tables: dict[str, DataFrame], fact_totals: DataFrame,
                         raw_totals: DataFrame) -> dict[str, DataFrame]:
    """The 18 reports, with the fact and raw-table reports derived from the shared
    rollups (``fact_rollup``, ``raw_rollup``) instead of their own scans."""
    by_product = fact_totals.where(F.col("level") == "product")
    by_customer = fact_totals.where(F.col("level") == "customer")
    by_month = fact_totals.where(F.col("level") == "month")
    dim_product, dim_customer = tables["dim_product"], tables["dim_customer"]

    def joined(dim, per_id, key, keys, measure, out, out_type):
        return (
            dim.select(key, *keys).join(per_id.select(key, F.col(measure).alias("part")), key)
            .groupBy(*keys).agg(F.sum("part").cast(out_type).alias(out))
        )

    def joined_mean(dim, per_id, key, keys, out):
        grouped = (
            dim.select(key, *keys).join(per_id.select(key, "revenue", "priced"), key)
            .groupBy(*keys).agg(F.sum("revenue").alias("total"), F.sum("priced").alias("n"))
        )
        return grouped.select(*keys, mean_from_parts("total", "n").alias(out))

    def raw_level(level, keys):
        return raw_totals.where(F.col("level") == level).select(*keys, "revenue", "priced", "list_total", "listed")

    months = by_month.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "revenue", "priced", "sales",
    )
    shared = {
        "top_products": _ordered(joined(dim_product, by_product, "product_id", ["name"], "units",
                                        "total_sold", "bigint"), "total_sold", ["name"], 10),
        "revenue_by_category": _ordered(joined(dim_product, by_product, "product_id", ["category"],
                                               "revenue", "total_revenue", REVENUE_TYPE),
                                        "total_revenue", ["category"]),
        "top_customers": _ordered(joined(dim_customer, by_customer, "customer_id",
                                         ["first_name", "last_name"], "revenue", "total_spent", REVENUE_TYPE),
                                  "total_spent", ["first_name", "last_name"], 10),
        "avg_check_cust": _ordered(joined_mean(dim_customer, by_customer, "customer_id",
                                               ["first_name", "last_name"], "avg_check"),
                                   "avg_check", ["first_name", "last_name"], 50),
        "monthly_sales": months.select(
            "year", "month", F.col("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            F.col("sales").alias("total_orders"),
        ).orderBy("year", "month"),
        "yearly_sales": months.groupBy("year").agg(
            F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            F.sum("sales").cast("bigint").alias("total_orders"),
        ).orderBy("year"),
        "avg_monthly": months.select(
            "year", "month", mean_from_parts("revenue", "priced").alias("avg_order_value")
        ).orderBy("year", "month"),
        "top_stores": _ordered(raw_level("store", ["store_name"]).select(
            "store_name", F.col("revenue").cast(REVENUE_TYPE).alias("total_revenue")),
            "total_revenue", ["store_name"], 5),
        "sales_city": _ordered(raw_level("city", ["store_city", "store_country"]).select(
            "store_city", "store_country", F.col("revenue").cast(REVENUE_TYPE).alias("total_revenue")),
            "total_revenue", ["store_city", "store_country"]),
        "avg_check_store": _ordered(raw_level("store", ["store_name"]).select(
            "store_name", mean_from_parts("revenue", "priced").alias("avg_check")),
            "avg_check", ["store_name"], 20),
        "top_suppliers": _ordered(raw_level("supplier", ["supplier_name"]).select(
            "supplier_name", F.col("revenue").cast(REVENUE_TYPE).alias("total_revenue")),
            "total_revenue", ["supplier_name"], 5),
        "avg_price_supp": _ordered(raw_level("supplier", ["supplier_name"]).select(
            "supplier_name", mean_from_parts("list_total", "listed").alias("avg_price")),
            "avg_price", ["supplier_name"], 20),
        "supplier_country": _ordered(raw_level("supplier_country", ["supplier_country"]).select(
            "supplier_country", F.col("revenue").cast(REVENUE_TYPE).alias("total_revenue")),
            "total_revenue", ["supplier_country"]),
    }
    for name in ("product_rating", "customers_country", "high_low_rating", "rating_correlation",
                 "most_reviewed"):
        shared[name] = REPORTS[name](tables)
    return {n: shared[n] for n in REPORTS}
