"""Products that the same customers buy.

Pairs of products are counted per buyer, and a buyer of n products has n * (n - 1) / 2 of
them. So that no task gets all pairs of one heavy buyer, their products are dealt into baskets of
bounded size, and every two baskets meet in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.lineage import stored

#: Products in a basket, on average. Two baskets give some 65,000 pairs.
BASKET = 256


def shared_buyers(bought: DataFrame) -> DataFrame:
    """Pairs of products with how many customers bought both: rows (a, b, customers), a below b.

    ``bought`` has one row per customer_id and product_id.
    """
    sizes = bought.groupBy("customer_id").agg(F.floor((F.count(F.lit(1)) - 1) / BASKET).alias("last"))
    part = F.pmod(F.xxhash64("product_id"), F.col("last") + 1).alias("part")
    baskets = bought.join(sizes, "customer_id").groupBy("customer_id", "last", part).agg(F.collect_list("product_id").alias("products"))
    low = baskets.select("customer_id", F.col("part").alias("low"), F.explode(F.sequence("part", "last")).alias("high"), F.explode("products").alias("a"))
    high = baskets.select("customer_id", F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("low"), F.col("part").alias("high"), F.col("products").alias("others"))
    pairs = low.join(high, ["customer_id", "low", "high"]).select("a", F.explode("others").alias("b"), (F.col("low") == F.col("high")).alias("one_basket"))
    # Within one basket every pair occurs in both orders.
    return (
        pairs.where((F.col("a") < F.col("b")) | ((F.col("a") > F.col("b")) & ~F.col("one_basket")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def also_bought_products(fact: DataFrame, partners: int = 5) -> DataFrame:
    """For every product, the ``partners`` others that share the most buyers with it.

    ``lift`` compares the shared buyers with how many there would be if the two
    products were bought independently; above 1 they go together.
    """
    bought = stored(fact.select("customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    pairs = shared_buyers(bought)
    orders = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")]
    best = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    ranked = (
        pairs.select(F.explode(F.array(*orders)).alias("pair"), "customers")
        .select("pair.*", "customers")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= partners)
    )
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    expected = F.col("buyers").cast("double") * F.col("other_buyers")
    return (
        ranked.join(buyers, "product_id")
        .join(others, "other_product_id")
        .select("product_id", "rank", "other_product_id", "customers", (F.col("customers").cast("double") * everyone / expected).alias("lift"))
    )


def customer_recommendations(fact: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products for every customer: partners of what they bought, without what they have.

    Products that many of the customer's own point to come first, then those that
    share more buyers with them.
    """
    bought = stored(fact.select("customer_id", "product_id").distinct())
    partners = also_bought_products(fact).select("product_id", "other_product_id", "customers")
    candidates = (
        bought.join(partners, "product_id")
        .groupBy("customer_id", F.col("other_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("support"), F.sum("customers").alias("shared_buyers"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("support"), F.desc("shared_buyers"), "product_id")
    return (
        candidates.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("customer_id", "rank", "product_id", "support", "shared_buyers")
    )
