"""Decimal money arithmetic that keeps results exact and reproducible.

Averages of money are rounded twice, half-up: first to 6 places (the scale of
Spark's decimal average), then to 2. Keeping the sum and the count separate
lets an average be computed after pre-aggregating below a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(20,2)"
AVERAGE_TYPE = "decimal(11,2)"


def money_sum(col: str | Column) -> Column:
    """Sum of a decimal(10,2) money column as decimal(20,2); NULL if all inputs are NULL."""
    return F.sum(col).cast(REVENUE_TYPE)


def money_mean(col: str | Column) -> Column:
    """Mean of non-NULL values, rounded half-up to 6 places and then to 2."""
    return F.round(F.avg(col), 2).cast(AVERAGE_TYPE)


def mean_from_parts(total: str | Column, count: str | Column) -> Column:
    """Mean from a decimal total and a non-NULL count, rounded like ``money_mean``.

    ``total`` is a sum of money values and ``count`` the number of values in it,
    so partial sums and counts from a pre-aggregation can be combined first.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    exact = total.cast("decimal(20,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(exact.cast("decimal(14,6)"), 2)).cast(AVERAGE_TYPE)


# List-price bands: (label, exclusive upper bound), lowest first; prices at or
# above the last bound fall in "100_plus" and NULL prices in "unknown".
PRICE_BANDS: list[tuple[str, str]] = [
    ("under_10", "10.00"),
    ("10_to_25", "25.00"),
    ("25_to_50", "50.00"),
    ("50_to_100", "100.00"),
]


def price_band(col: str | Column) -> Column:
    """Label a list price with its band; each lower bound belongs to its band."""
    price = F.col(col) if isinstance(col, str) else col
    expr = F.when(price.isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        expr = expr.when(price < F.lit(upper).cast("decimal(10,2)"), F.lit(label))
    return expr.otherwise(F.lit("100_plus"))
