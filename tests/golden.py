"""A tiny hand-checked shop, small enough to verify every figure by hand.

All names, ids and values are made up for the tests. Columns not given are NULL.
"""

import datetime as dt
from decimal import Decimal

from emporium.sources.raw import RawTables
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def dec(s):
    return Decimal(s) if s is not None else None


GOLDEN = {
    "customers": [
        dict(customer_id="c1", customer_unique_id="u1", customer_age=17, customer_state="CA", customer_segment="consumer"),
        dict(customer_id="c2", customer_unique_id="u1", customer_age=55, customer_state="NY", customer_segment="business"),
        dict(customer_id="c3", customer_unique_id="u2", customer_age=24, customer_state="TX", customer_segment="consumer"),
        dict(customer_id="c4", customer_unique_id="u3", customer_age=None, customer_state="TX", customer_segment="consumer"),
        dict(customer_id="c5", customer_unique_id=None, customer_age=35, customer_state="WA", customer_segment="business"),
    ],
    "shop_orders": [
        dict(order_id="o1", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=ts("2023-12-31 23:59:59"), order_approved_at=ts("2023-12-31 23:59:59")),
        dict(order_id="o2", customer_id="c2", order_status="delivered",
             order_purchase_timestamp=ts("2024-02-29 10:00:00"), order_approved_at=ts("2024-02-29 09:00:00")),
        dict(order_id="o3", customer_id="c2", order_status="delivered", order_purchase_timestamp=ts("2024-02-01 00:00:00")),
        dict(order_id="o4", customer_id="c3", order_status="delivered", order_purchase_timestamp=ts("2023-12-05 12:00:00")),
        dict(order_id="o5", customer_id="c3", order_status="canceled", order_purchase_timestamp=ts("2024-01-10 12:00:00")),
        dict(order_id="o6", customer_id="c4", order_status="shipped", order_purchase_timestamp=ts("2024-01-15 12:00:00")),
        dict(order_id="o7", customer_id="c5", order_status="delivered", order_purchase_timestamp=ts("2024-02-10 12:00:00")),
        dict(order_id="o8", customer_id="c9", order_status="delivered", order_purchase_timestamp=ts("2024-02-11 12:00:00")),
    ],
    "order_items": [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=dec("10.05"), freight_value=dec("1.00"), discount_rate=dec("0.10")),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", price=dec("100.00"), freight_value=dec("5.00"), discount_rate=dec("0")),
        dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s1", price=dec("50.00"), freight_value=dec("2.00"), discount_rate=dec("0")),
        dict(order_id="o4", order_item_id=1, product_id="p1", seller_id="s2", price=dec("20.00"), freight_value=dec("0.00"), discount_rate=dec("0.25")),
        dict(order_id="o4", order_item_id=2, product_id="p1", seller_id="s1", price=dec("20.00"), freight_value=dec("0.00"), discount_rate=dec("0.25")),
        dict(order_id="o5", order_item_id=1, product_id="p2", seller_id="s1", price=dec("80.00"), freight_value=dec("4.00"), discount_rate=dec("0")),
        dict(order_id="o7", order_item_id=1, product_id="p2", seller_id="s9", price=dec("50.00"), freight_value=dec("-1.00"), discount_rate=dec("0")),
        dict(order_id="o8", order_item_id=None, product_id="p9", seller_id="s1", price=dec("30.00"), freight_value=None, discount_rate=None),
    ],
    "products": [
        dict(product_id="p1", product_category_name="toys", product_weight_g=dec("1005"), cost=dec("4.00"), price=dec("20.00")),
        dict(product_id="p2", product_category_name="electronics", product_weight_g=dec("250"), cost=dec("70.00"), price=dec("100.00")),
    ],
    "sellers": [dict(seller_id="s1", seller_contact_age=18), dict(seller_id="s2", seller_contact_age=54)],
    "order_payments": [
        dict(order_id="o1", payment_sequential=1, payment_installments=1, payment_value=dec("15.05")),
        dict(order_id="o1", payment_sequential=2, payment_installments=6, payment_value=dec("100.00")),
        dict(order_id="o9", payment_sequential=1, payment_installments=1, payment_value=dec("0.00")),
    ],
    "order_reviews": [
        dict(review_id="r1", order_id="o1", review_comment_message="good",
             review_creation_date=ts("2024-03-10 00:00:00"), review_answer_timestamp=ts("2024-03-11 12:00:00")),
        dict(review_id="r2", order_id="o4", review_comment_message="  ",
             review_creation_date=ts("2024-01-01 00:00:00"), review_answer_timestamp=ts("2024-01-01 00:07:12")),
    ],
    "geolocation": [
        dict(zip_code_prefix="00501", geolocation_lat=dec("40.00000001"), geolocation_lng=dec("-73.00000001"),
             geolocation_city="albany", geolocation_state="NY"),
        dict(zip_code_prefix="00501", geolocation_lat=dec("40.00000002"), geolocation_lng=dec("-73.00000002"),
             geolocation_city="boston", geolocation_state="MA"),
    ],
}


def make_raw(spark, tables: dict) -> RawTables:
    """Raw tables with the declared schemas from partial row dicts; missing tables are empty."""
    out = {}
    for name in RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        out[name] = spark.createDataFrame(rows, schema)
    return RawTables.from_mapping(out)
