"""Staging layer: typed raw rows with derived columns.

Staging never filters, deduplicates or repairs rows; it only adds the
columns later layers need. The two rollups (payments and geolocation) are
aggregated to their key here, so the marts can join them one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    COORD,
    MONEY,
    age_band,
    elapsed_days,
    flag,
    month_start,
)


def stg_orders(orders: DataFrame) -> DataFrame:
    """Order rows with purchase day and month and delivered/canceled flags.

    The flags test the status exactly: 'Delivered' or 'delivered ' are
    neither delivered nor canceled.
    """
    ts = F.col("order_purchase_timestamp")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        ts.cast("date").alias("purchase_date"),
        month_start(ts).alias("purchase_month"),
        flag(F.col("order_status") == "delivered").alias("is_delivered"),
        flag(F.col("order_status") == "canceled").alias("is_canceled"),
    )


def _with_after(df: DataFrame, after: str, name: str, expr) -> DataFrame:
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(expr.alias(name))
    return df.select(*cols)


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customer records with ``customer_age_group`` placed after the age."""
    return _with_after(customers, "customer_age", "customer_age_group", age_band("customer_age"))


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Seller rows with ``seller_age_group`` placed after the contact's age."""
    return _with_after(sellers, "seller_contact_age", "seller_age_group", age_band("seller_contact_age"))


def stg_order_items(items: DataFrame) -> DataFrame:
    """Item rows priced per unit.

    Discount and net revenue are each rounded on their own, so for
    10.05 at 10% they are 1.01 and 9.05. Net revenue is never derived by
    subtracting the rounded discount.
    """
    price, rate = F.col("price"), F.col("discount_rate")
    return items.select(
        "*",
        F.round(price * rate, 2).cast(MONEY).alias("discount_amount"),
        F.round(price * (F.lit(1).cast("decimal(1,0)") - rate), 2).cast(MONEY).alias("net_item_revenue"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Product listings with weight in kilograms and volume in cubic centimetres."""
    thousand = F.lit(1000).cast("decimal(4,0)")
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return products.select(
        "*",
        F.round(F.col("product_weight_g") / thousand, 2).cast(MONEY).alias("product_weight_kg"),
        F.round(volume, 2).cast(MONEY).alias("product_volume_cm3"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payment parts rolled up to one row per order."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_parts_count"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_payment_value"),
        F.max("payment_installments").alias("max_payment_installments"),
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a has-comment flag and the answer time in days.

    Only the space character counts as blank: a message of a tab or a line
    break is a comment. The title is ignored.
    """
    msg = F.col("review_comment_message")
    has_comment = msg.isNotNull() & (F.btrim(msg, F.lit(" ")) != F.lit(""))
    return reviews.select(
        "*",
        flag(has_comment).alias("has_review_comment"),
        elapsed_days("review_creation_date", "review_answer_timestamp").alias("review_answer_days"),
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: exact mean coordinates and the smallest city and state.

    City and state are chosen independently, so the pair need not occur in
    one row. Means divide the exact decimal sum by the count.
    """

    def mean8(c: str):
        total = F.sum(c).cast("decimal(24,8)")
        n = F.count(c).cast("decimal(12,0)")
        return F.round(F.try_divide(total, n), 8).cast(COORD)

    return geolocation.groupBy("zip_code_prefix").agg(
        mean8("geolocation_lat").alias("avg_lat"),
        mean8("geolocation_lng").alias("avg_lng"),
        F.min("geolocation_city").alias("geolocation_city"),
        F.min("geolocation_state").alias("geolocation_state"),
    )
