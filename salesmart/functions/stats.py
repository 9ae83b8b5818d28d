"""Statistical aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as population covariance over the product of population
    standard deviations, computed on doubles.

    Gives NULL instead of raising when there are no rows or either side is
    constant, with ANSI mode on or off.
    """
    xd = (F.col(x) if isinstance(x, str) else x).cast("double")
    yd = (F.col(y) if isinstance(y, str) else y).cast("double")
    return F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))


def pearson_or_nan(x: str | Column, y: str | Column) -> Column:
    """``pearson`` with an undefined result reported as NaN."""
    return F.coalesce(pearson(x, y), F.lit(float("nan")))
