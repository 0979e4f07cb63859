"""Declared schemas, grain keys and join keys of the eight raw export tables.

Every column is nullable and no key is enforced: the raw layer stores the
exports exactly as they arrive, and the quality reports measure how far they
are from their documented grain.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "timestamp_ntz": TimestampNTZType(),
    "money": DecimalType(12, 2),
    "rate": DecimalType(8, 4),
    "coord": DecimalType(12, 8),
}

# Columns of each raw table, in order, with their declared types.
RAW_COLUMNS = {
    "shop_orders": [
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"), ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"), ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ],
    "order_items": [
        ("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"), ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"), ("price", "money"), ("freight_value", "money"),
        ("discount_rate", "rate"),
    ],
    "order_payments": [
        ("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
        ("payment_installments", "int"), ("payment_value", "money"),
    ],
    "order_reviews": [
        ("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"), ("review_answer_timestamp", "timestamp_ntz"),
    ],
    "customers": [
        ("customer_id", "string"), ("customer_unique_id", "string"), ("customer_name", "string"),
        ("customer_gender", "string"), ("customer_age", "int"), ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"), ("customer_state", "string"), ("customer_segment", "string"),
    ],
    "products": [
        ("product_id", "string"), ("product_category_name", "string"), ("product_name", "string"),
        ("product_brand", "string"), ("product_weight_g", "money"), ("product_length_cm", "money"),
        ("product_height_cm", "money"), ("product_width_cm", "money"), ("cost", "money"), ("price", "money"),
    ],
    "sellers": [
        ("seller_id", "string"), ("seller_company_name", "string"), ("seller_contact_name", "string"),
        ("seller_contact_gender", "string"), ("seller_contact_age", "int"), ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"), ("seller_state", "string"),
    ],
    "geolocation": [
        ("zip_code_prefix", "string"), ("geolocation_lat", "coord"), ("geolocation_lng", "coord"),
        ("geolocation_city", "string"), ("geolocation_state", "string"),
    ],
}

RAW_TABLES = tuple(RAW_COLUMNS)

RAW_SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(c, _TYPES[t], True) for c, t in cols]) for name, cols in RAW_COLUMNS.items()
}

# The documented grain of each table (what one row should stand for).
GRAIN_KEYS = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# The key each table is laid out by for co-located rollups and joins. The
# four order-keyed tables share one layout so that joining or aggregating
# them on order_id needs no exchange.
LAYOUT_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "geolocation": "zip_code_prefix",
}
