"""Sales analyses beyond the published reports.

Scorecards, rankings within groups, calendar views, cohorts, segment scores
and correlations. Analyses of the fact aggregate it directly by its own ids,
with no dimension join, so attribute versions never multiply rows. Analyses
over "all raw rows" keep sales that the fact drops for a missing key.

Aggregations are partial-then-final, so a hot key (a product with a tenth of
all sales, a store with a third) is reduced map-side before any shuffle.
Windows only ever run over aggregated rows partitioned by a group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import iso_week, iso_year, month_index, month_start
from salesmart.functions.lineage import reliable_checkpoint
from salesmart.functions.money import REVENUE_TYPE, money_mean, money_sum, price_band
from salesmart.functions.ranking import global_positions
from salesmart.functions.stats import pearson, pearson_or_nan
from salesmart.operators.star import fact_rows


def _rows() -> Column:
    return F.count(F.lit(1))


# Scorecards --------------------------------------------------------------------


def store_scorecard(raw: DataFrame) -> DataFrame:
    """Per store name: sales, revenue, average check, distinct customers and share
    of all revenue. The grand total is a scalar subquery, computed once."""
    total = raw.agg(F.sum("sale_total_price").alias("t")).scalar()
    per_store = raw.groupBy("store_name").agg(
        _rows().alias("sales"),
        money_sum("sale_total_price").alias("revenue"),
        money_mean("sale_total_price").alias("avg_check"),
        F.countDistinct("sale_customer_id").alias("customers"),
    )
    share = F.when(total != 0, F.try_divide(F.col("revenue").cast("double"), total.cast("double")))
    return per_store.select("store_name", "sales", "revenue", "avg_check", "customers",
                            share.alias("revenue_share"))


def supplier_scorecard(raw: DataFrame) -> DataFrame:
    """Per supplier name: sales, units, revenue, distinct products and store countries."""
    return raw.groupBy("supplier_name").agg(
        _rows().alias("sales"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        money_sum("sale_total_price").alias("revenue"),
        F.countDistinct("sale_product_id").alias("products"),
        F.countDistinct("store_country").alias("store_countries"),
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller id of the fact: sales, units, revenue and distinct customers."""
    return fact.groupBy("seller_id").agg(
        _rows().alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_price").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Per product id of the fact: sales, units, revenue, buyers, first and last sale."""
    return fact.groupBy("product_id").agg(
        _rows().alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_price").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("full_date").alias("first_sale"),
        F.max("full_date").alias("last_sale"),
    )


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """Per customer id of the fact: first and last purchase, sales, spend, average
    check and distinct products."""
    return fact.groupBy("customer_id").agg(
        F.min("full_date").alias("first_sale"),
        F.max("full_date").alias("last_sale"),
        _rows().alias("sales"),
        money_sum("total_price").alias("total_spent"),
        money_mean("total_price").alias("avg_check"),
        F.countDistinct("product_id").alias("products"),
    )


# Product and category views ------------------------------------------------------


def top_products_by_category(raw: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling product names of each category over the fact's rows, with
    the attributes recorded on each sale row. Ranks run 1..k without gaps.

    The rank filter lets Spark insert a partial window group limit before the
    shuffle, so each map task sends at most k names per category, however many
    products a category holds.
    """
    totals = fact_rows(raw).groupBy(
        F.col("product_category").alias("category"), F.col("product_name").alias("name")
    ).agg(F.sum("sale_quantity").cast("bigint").alias("total_sold"))
    w = Window.partitionBy("category").orderBy(
        F.col("total_sold").desc_nulls_last(), F.col("name").asc_nulls_last()
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "name", "total_sold")
    )


def revenue_rollup_year_category(raw: DataFrame) -> DataFrame:
    """Revenue and sales per (year, category), per year and overall, from one
    ``rollup``; ``grouping_id`` tells a subtotal from a NULL category."""
    rows = fact_rows(raw).select(
        F.year("sale_date").alias("year"), F.col("product_category").alias("category"),
        "sale_total_price",
    )
    rolled = rows.rollup("year", "category").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        _rows().alias("sales"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("year_category"))
        .when(F.col("gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), F.col("year").cast("int"), "category",
                         "total_revenue", "sales")


def pet_category_sales(raw: DataFrame) -> DataFrame:
    """Sales, units and revenue per pet category over all raw rows, by revenue."""
    return (
        raw.groupBy("pet_category")
        .agg(
            _rows().alias("sales"),
            F.sum("sale_quantity").cast("bigint").alias("units"),
            money_sum("sale_total_price").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("pet_category").asc_nulls_last())
    )


def price_band_distribution(raw: DataFrame) -> DataFrame:
    """Sales, units and revenue per list-price band over all raw rows."""
    return raw.groupBy(price_band("product_price").alias("price_band")).agg(
        _rows().alias("sales"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        money_sum("sale_total_price").alias("revenue"),
    )


def expired_product_sales(raw: DataFrame) -> DataFrame:
    """Per product id: fact rows sold after the expiry date recorded on the row."""
    expired = fact_rows(raw).where(
        F.col("product_expiry_date").isNotNull() & (F.col("product_expiry_date") < F.col("sale_date"))
    )
    return expired.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        _rows().alias("expired_sales"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        money_sum("sale_total_price").alias("revenue"),
    )


def cross_border_sales(raw: DataFrame) -> DataFrame:
    """Sales and revenue split by whether customer and store country match, ignoring
    case and outer blanks; rows missing either country are left out."""
    both = raw.where(F.col("customer_country").isNotNull() & F.col("store_country").isNotNull())
    same = F.lower(F.trim("customer_country")) == F.lower(F.trim("store_country"))
    return both.groupBy(same.alias("same_country")).agg(
        _rows().alias("sales"), money_sum("sale_total_price").alias("revenue")
    )


# Calendar views ------------------------------------------------------------------


def weekly_sales(fact: DataFrame) -> DataFrame:
    """Revenue and sales per ISO week, keyed by ISO week-numbering year."""
    return fact.groupBy(
        iso_year("full_date").alias("iso_year"), iso_week("full_date").alias("iso_week")
    ).agg(money_sum("total_price").alias("total_revenue"), _rows().alias("total_orders"))


def daily_sales_dense(fact: DataFrame) -> DataFrame:
    """Revenue and sales for every day from the first to the last sale date.

    The calendar is generated from the two bounds (its size is the date span,
    not the data volume) and left-joined to the daily totals; days without
    sales get 0 orders and 0.00 revenue.
    """
    daily = fact.groupBy(F.col("full_date").alias("sale_date")).agg(
        money_sum("total_price").alias("revenue"), _rows().alias("orders")
    )
    calendar = fact.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_date")
    )
    joined = calendar.join(daily, "sale_date", "left")
    return joined.select(
        "sale_date",
        F.when(F.col("orders").isNull(), F.lit(0).cast(REVENUE_TYPE))
        .otherwise(F.col("revenue"))
        .alias("total_revenue"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
    )


def _monthly_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.year("full_date").alias("year"), F.month("full_date").alias("month")
    ).agg(money_sum("total_price").alias("total_revenue"))


def cumulative_revenue_ytd(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the running total since January of the same year."""
    monthly = _monthly_revenue(fact)
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "total_revenue", F.sum("total_revenue").over(w).cast(REVENUE_TYPE).alias("ytd_revenue")
    )


def _pct_change(cur: str, prev: str) -> Column:
    c = F.col(cur).cast("double")
    p = F.col(prev).cast("double")
    return F.when(p != 0, F.try_divide((c - p) * 100.0, p))


def revenue_period_comparison(fact: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month and the same month a
    year before, with percentage changes. A missing month gives NULL (it is not
    the previous row), so the months are matched by calendar index, not by lag."""
    monthly = _monthly_revenue(fact).withColumn("idx", month_index("year", "month"))
    prev_month = monthly.select(
        (F.col("idx") + 1).alias("idx"), F.col("total_revenue").alias("prev_month_revenue")
    )
    prev_year = monthly.select(
        (F.col("idx") + 12).alias("idx"), F.col("total_revenue").alias("prev_year_revenue")
    )
    joined = monthly.join(prev_month, "idx", "left").join(prev_year, "idx", "left")
    return joined.select(
        "year", "month", "total_revenue", "prev_month_revenue", "prev_year_revenue",
        _pct_change("total_revenue", "prev_month_revenue").alias("mom_pct"),
        _pct_change("total_revenue", "prev_year_revenue").alias("yoy_pct"),
    )


# Customers -----------------------------------------------------------------------


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers first buying in a month, how many buy in each later month.

    Works on distinct (customer, month) pairs, so a heavy buyer is one row per
    month; both sides of the join are keyed by customer id.
    """
    active = fact.select("customer_id", month_start("full_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_rows().alias("cohort_size"))
    offsets = active.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(
        _rows().alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def rfm_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every customer id.

    Scores come from each customer's position p (from 1) among n customers:
    ``1 + floor(5 * (p - 1) / n)``, sorting recency descending and frequency and
    monetary value ascending, ties by id, so 5 is best for all three. Positions
    are computed with distributed sorts (see ``global_positions``).
    """
    latest = fact.agg(F.max("full_date")).scalar()
    per_customer = fact.groupBy("customer_id").agg(
        F.max("full_date").alias("last_sale"),
        _rows().alias("frequency"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0))).cast(REVENUE_TYPE).alias("monetary"),
    ).select(
        "customer_id",
        F.datediff(latest, F.col("last_sale")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    per_customer = reliable_checkpoint(per_customer)
    n = per_customer.count()
    cid = F.col("customer_id").asc()
    positions = {
        "r": global_positions(per_customer, [F.col("recency_days").desc(), cid], "customer_id"),
        "f": global_positions(per_customer, [F.col("frequency").asc(), cid], "customer_id"),
        "m": global_positions(per_customer, [F.col("monetary").asc(), cid], "customer_id"),
    }
    out = per_customer
    for tag, pos in positions.items():
        score = (F.floor(F.lit(5) * (F.col("position") - 1) / F.lit(max(n, 1))) + 1).cast("int")
        out = out.join(pos.select("customer_id", score.alias(f"{tag}_score")), "customer_id")
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


# Correlations ----------------------------------------------------------------------


def rating_sales_correlation(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pearson correlation of a product's mean rating (over its versions) and its
    units sold, one pair per product id; both sides are aggregated to one row per
    id before they meet, so versions never multiply sales. NaN when undefined."""
    ratings = dim_product.groupBy("product_id").agg(F.avg(F.col("rating").cast("double")).alias("rating"))
    units = fact.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    pairs = ratings.join(units, "product_id").where(
        F.col("rating").isNotNull() & F.col("units").isNotNull()
    )
    return pairs.agg(pearson_or_nan("rating", "units").alias("correlation_coefficient"))


def rating_correlation_pairwise(dim_product: DataFrame) -> DataFrame:
    """Pearson correlation of rating and review count over product versions where
    both are present; NULL when undefined."""
    both = dim_product.where(F.col("rating").isNotNull() & F.col("reviews").isNotNull())
    return both.agg(pearson("rating", "reviews").alias("correlation_coefficient"))


# Seasons ---------------------------------------------------------------------------


def sales_seasonality(fact: DataFrame) -> DataFrame:
    """Every month's revenue split into trend and season.

    The trend is a moving average over a year, centred on the month. Revenue over trend,
    averaged per month of the year and scaled to a mean of 1, is the season's index; revenue
    over index is adjusted for the season. The calendar has no gaps: months
    without sales count as 0. Windows run over one row per month.
    """
    monthly = _monthly_revenue(fact).select(month_index("year", "month").alias("idx"), "total_revenue")
    months = monthly.agg(F.min("idx").alias("first"), F.max("idx").alias("last")).where("first IS NOT NULL")
    calendar = months.select(F.explode(F.sequence("first", "last")).alias("idx"))
    series = calendar.join(monthly, "idx", "left").withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0)).cast(REVENUE_TYPE))
    order = Window.orderBy("idx")
    ends = F.lag("total_revenue", 6).over(order) + F.lead("total_revenue", 6).over(order)
    between = F.sum("total_revenue").over(order.rowsBetween(-5, 5))
    series = series.withColumn("trend", (ends.cast("double") / 2 + between.cast("double")) / 12).withColumn("season", F.col("idx") % 12)
    ratio = F.when(F.col("trend") != 0, F.try_divide(F.col("total_revenue").cast("double"), "trend"))
    seasons = series.groupBy("season").agg(F.avg(ratio).alias("level")).where("level IS NOT NULL")
    every = Window.partitionBy()
    seasons = seasons.select("season", F.when(F.count(F.lit(1)).over(every) == 12, F.try_divide("level", F.avg("level").over(every))).alias("season_index"))
    return series.join(seasons, "season", "left").select(
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.col("season") + 1).cast("int").alias("month"),
        "total_revenue",
        "trend",
        "season_index",
        F.when(F.col("season_index") != 0, F.try_divide(F.col("total_revenue").cast("double"), "season_index")).alias("adjusted_revenue"),
    )
