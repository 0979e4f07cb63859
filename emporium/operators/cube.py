"""Sales totals for every combination of month, category and customer state."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import money_sum
from emporium.operators.marts import delivered
from emporium.session import cut_lineage

# Each dimension with the column that marks its use.
DIMENSIONS = {"by_month": "purchase_month", "by_category": "product_category_name", "by_state": "customer_state"}


def order_customers(orders: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Per delivered order, the largest non-NULL value of each customer attribute, on its own."""
    buyers = delivered(orders).select("order_id", "customer_id").distinct()
    return buyers.join(customers.select("customer_id", *attributes), "customer_id").groupBy("order_id").agg(*[F.max(a).alias(a) for a in attributes])


def sales_cube(fct_order_items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered items, orders, customers, revenue and profit for each subset of the three dimensions.

    Sums are taken for full combinations first and then for the subsets. Orders and persons are
    counted by gathering the distinct cells of each, of which there are no more than the cube
    has rows. So no step holds more than one row for each order, however many subsets there are.
    """
    dimensions = DIMENSIONS.values()
    buyers = order_customers(orders, customers, "customer_state", "customer_unique_id")
    items = delivered(fct_order_items).join(buyers, "order_id", "left")
    money = [money_sum("net_revenue").alias("net_revenue"), money_sum("gross_profit").alias("gross_profit")]
    # Read three times below.
    sold = cut_lineage(
        items.groupBy("order_id", "customer_unique_id", *dimensions).agg(
            F.count(F.lit(1)).alias("items_sold"), money_sum("net_item_revenue").alias("net_revenue"), money_sum("gross_profit").alias("gross_profit")
        )
    )
    subsets = [
        F.struct(*[F.lit(u).alias(by) for by, u in zip(DIMENSIONS, used)], *[F.when(F.lit(u == 1), F.col(d)).alias(d) for d, u in zip(dimensions, used)])
        for used in product((0, 1), repeat=len(DIMENSIONS))
    ]
    keys = [*DIMENSIONS, *dimensions]

    def distinct(key: str, name: str) -> DataFrame:
        """Per cell, the distinct non-NULL values of ``key``."""
        cells = F.flatten(F.array(*[F.collect_set(s) for s in subsets]))
        found = sold.where(F.col(key).isNotNull()).groupBy(key).agg(cells.alias("cells"))
        return found.select(F.inline("cells")).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    sums = sold.groupBy(*dimensions).agg(F.sum("items_sold").alias("items_sold"), *money)
    sums = sums.select("items_sold", "net_revenue", "gross_profit", F.inline(F.array(*subsets)))
    parts = [sums, distinct("order_id", "orders_count"), distinct("customer_unique_id", "customers_count")]
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items_sold", "orders_count", "customers_count")]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*keys).agg(*counts, *money)
    return totals.select(*keys, "items_sold", "orders_count", "customers_count", "net_revenue", "gross_profit")
