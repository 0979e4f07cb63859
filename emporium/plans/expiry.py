"""Removing the personal data of people who have long stopped buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import cut_lineage
from emporium.sources.store import replace_tables

KEEP_DAYS = 1095
PERSONAL = ("customer_name", "customer_gender", "customer_age", "customer_zip_code_prefix", "customer_city")
REVIEW_TEXTS = ("review_comment_title", "review_comment_message")


def _cleared(df: DataFrame, columns: tuple[str, ...], when: Column) -> DataFrame:
    return df.withColumns({c: F.when(~when, F.col(c)) for c in columns})


def personal_data_expiry(orders: DataFrame, customers: DataFrame, reviews: DataFrame, target: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Store copies of ``customers`` and ``order_reviews`` without the personal data of expired persons; return the former.

    A person expires when none of their orders was placed in the last ``keep_days`` days
    before the latest purchase. Ids, states and segments stay, and so does every row, so
    sales and retention figures do not change. The review of an order that also belongs to
    someone who has not expired stays as well. The given tables are only read.
    """
    # A record without a person id stands for a person of its own.
    person = F.struct(F.col("customer_unique_id").isNotNull().alias("known"), F.coalesce("customer_unique_id", "customer_id").alias("id"))
    owned = customers.withColumn("_person", person)
    day = F.col("order_purchase_timestamp").cast("date")
    latest = orders.agg(F.max(day)).scalar()
    recent = orders.where(day >= F.date_sub(latest, keep_days)).select("customer_id").distinct()
    active = cut_lineage(owned.join(recent, "customer_id", "left_semi").select("_person").distinct().withColumn("_active", F.lit(True)))
    expired = F.col("_active").isNull()
    marked = owned.join(active, "_person", "left")

    # An order is cleared if it has an owner and no owner is active.
    owners = marked.groupBy("customer_id").agg(F.max("_active").alias("_active"))
    gone = orders.select("order_id", "customer_id").join(owners, "customer_id").groupBy("order_id").agg(F.max("_active").alias("_active"))
    gone = gone.where(expired).select("order_id", F.lit(True).alias("_gone"))
    of_gone = F.col("_gone").isNotNull()
    stored = replace_tables({
        f"{target}/customers": _cleared(marked, PERSONAL, expired).select(*customers.columns),
        f"{target}/order_reviews": _cleared(reviews.join(gone, "order_id", "left"), REVIEW_TEXTS, of_gone).select(*reviews.columns),
    })
    return stored[f"{target}/customers"]
