"""Products whose buyers overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import cut_lineage

TOP = 10
# A person's products are paired in blocks of about so many, each pair of blocks in a group of its own.
BLOCK_PRODUCTS = 128


def product_recommendations(orders: DataFrame, items: DataFrame, customers: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ten others with the most similar buyers: those of both over those of either.

    Only persons who bought two products or more make pairs, and one with very many
    products makes them in many tasks. Pairs with one common buyer are left out.
    """
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", F.col("customer_unique_id").alias("person"))
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id").distinct()
    products = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    bought = delivered.join(products, "order_id").join(persons.distinct(), "customer_id").select("person", "product_id").distinct()
    bought = cut_lineage(bought)

    many = bought.groupBy("person").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = bought.join(many, "person").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = dealt.select("person", "product_id", "own", other)
    first = spread.select("person", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("a"))
    second = spread.select("person", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b"))
    together = first.join(second, ["person", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers")).where("shared_buyers > 1")

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    of = lambda c: buyers.select(F.col("product_id").alias(c), F.col("buyers").alias(f"buyers_{c}"))
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers")
    pairs = together.join(of("a"), "a").join(of("b"), "b").withColumn("similarity", F.col("shared_buyers") / either)
    way = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("recommended_product_id"))
    both = pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"), "shared_buyers", "similarity").select("way.*", "shared_buyers", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("shared_buyers"), "recommended_product_id")
    ranked = both.withColumn("recommendation_rank", F.row_number().over(best)).where(F.col("recommendation_rank") <= TOP)
    return ranked.select("product_id", "recommendation_rank", "recommended_product_id", "shared_buyers", "similarity")
