"""One spelling per name in the raw table.

Names that differ only in case or in blanks around them are the same shop, city or product, but
reports count them apart. Every name gets its most frequent spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import stored

NAME_COLUMNS = (
    "product_name",
    "product_category",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "store_name",
    "store_city",
    "store_country",
    "supplier_name",
    "supplier_country",
)
#: Corrections that may be sent to every executor, at some 200 bytes each.
BROADCAST_CORRECTIONS = 200_000


def corrections(raw: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """Spellings to replace: rows (name_column, spelling, best), both without outer blanks.

    All columns are counted in one scan. The most frequent spelling wins, ties go to the
    smallest by code point.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name_column"), F.trim(c).alias("spelling")) for c in columns]))
    counts = raw.select(cells.alias("cell")).select("cell.*").where("spelling IS NOT NULL").groupBy("name_column", "spelling").agg(F.count(F.lit(1)).alias("n"))
    name = F.lower("spelling").alias("name")
    best = counts.groupBy("name_column", name).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("spelling").alias("best"))).alias("top"))
    return (
        counts.withColumn("name", name)
        .join(best, ["name_column", "name"])
        .where(F.col("spelling") != F.col("top.best"))
        .select("name_column", "spelling", "top.best")
    )


def _looked_up(raw: DataFrame, wrong: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace names by broadcasting each column's corrections."""
    for c in columns:
        own = wrong.where(F.col("name_column") == c).select(F.col("spelling").alias("_spelling"), "best")
        raw = raw.withColumn(c, F.trim(c)).join(F.broadcast(own), F.col(c) == F.col("_spelling"), "left").withColumn(c, F.coalesce("best", c)).drop("_spelling", "best")
    return raw


def _joined_by_cell(raw: DataFrame, wrong: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace names by shuffling only the cells, whatever the number of corrections.

    Cells meet their corrections in one join for all columns; what is found comes back to its
    row by the row's number, which no other row has.
    """
    rows = stored(raw.withColumn("_row", F.monotonically_increasing_id()))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name_column"), F.trim(c).alias("spelling")) for c in columns]))
    found = rows.select("_row", cells.alias("cell")).select("_row", "cell.*").join(wrong, ["name_column", "spelling"])
    new = found.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("name_column", "best"))).alias("_new"))
    names = {c: F.coalesce(F.col("_new")[c], F.trim(c)) for c in columns}
    return rows.join(new, "_row", "left").withColumns(names).drop("_row", "_new")


def standardised_names(raw: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """``raw`` with one spelling per name in each of the columns; all other columns stay.

    Blanks around a name are removed. NULL stays NULL, and a text of blanks becomes empty.
    Doing it again changes nothing.
    """
    wrong = stored(corrections(raw, columns))
    replace = _looked_up if wrong.count() <= BROADCAST_CORRECTIONS else _joined_by_cell
    return replace(raw, wrong, columns).select(raw.columns)
