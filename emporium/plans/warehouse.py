"""The layered warehouse: raw -> staging -> marts, built lazily from one load.

A ``Warehouse`` holds the eight raw DataFrames and derives every staging
and mart relation on first use. Each relation is defined once, so every
metric built from the same warehouse shares one plan per relation, and
Spark's exchange reuse removes repeated scans within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import marts, staging
from emporium.sources.raw import RawTables

STAGING_RELATIONS = (
    "stg_orders", "stg_customers", "stg_order_items", "stg_products",
    "stg_sellers", "stg_order_payments", "stg_order_reviews", "stg_geolocation",
)
MART_RELATIONS = ("fct_orders", "fct_order_items", "dim_date", "fct_customer_value", "fct_cohort_retention")


class Warehouse:
    """Staging and mart relations over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "Warehouse":
        return cls(RawTables.read(spark, data_dir, fmt))

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.shop_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocation)

    # marts
    @cached_property
    def order_items_agg(self) -> DataFrame:
        return marts.order_items_agg(self.stg_order_items)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(
            self.stg_orders, self.stg_customers, self.order_items_agg,
            self.stg_order_payments, self.stg_order_reviews,
        )

    @cached_property
    def customer_orders(self) -> DataFrame:
        return marts.customer_orders(self.stg_orders, self.stg_customers)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.stg_orders, self.stg_products, self.stg_sellers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stg_orders)

    @cached_property
    def fct_customer_value(self) -> DataFrame:
        return marts.fct_customer_value(self.fct_orders)

    @cached_property
    def customer_months(self) -> DataFrame:
        return marts.customer_months(self.customer_orders)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return marts.customer_cohorts(self.customer_orders)

    @cached_property
    def cohort_activity(self) -> DataFrame:
        return marts.cohort_activity(self.customer_orders)

    @cached_property
    def fct_cohort_retention(self) -> DataFrame:
        return marts.fct_cohort_retention(self.cohort_activity)

    def relation(self, name: str) -> DataFrame:
        """A staging or mart relation by name."""
        if name not in STAGING_RELATIONS + MART_RELATIONS + (
            "order_items_agg", "customer_months", "customer_cohorts", "cohort_activity"
        ):
            raise KeyError(name)
        return getattr(self, name)
