"""How far items travel, and how far they would have to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.cube import order_customers
from emporium.operators.marts import delivered
from emporium.session import cut_lineage

EARTH_RADIUS_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two places, structs of ``lat`` and ``lng`` in radians (haversine formula)."""
    across = lambda part: F.pow(F.sin((b[part] - a[part]) / 2), 2)
    h = across("lat") + F.cos(a["lat"]) * F.cos(b["lat"]) * across("lng")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def regional_shipping_distance(fct_order_items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Per customer state: delivered items, their mean freight and distance, and the distance from the nearest seller of the product.

    Items are first counted per product and pair of zip prefixes. Distances are worked out for
    those pairs only, and a product's sellers are a list of places, never longer than the list
    of zip prefixes.
    """
    buyers = order_customers(orders, customers, "customer_state", "customer_zip_code_prefix")
    origins = sellers.groupBy("seller_id").agg(F.max("seller_zip_code_prefix").alias("seller_zip_code_prefix"))
    place = F.struct(F.radians(F.col("avg_lat").cast("double")).alias("lat"), F.radians(F.col("avg_lng").cast("double")).alias("lng"))
    places = stg_geolocation.where(F.col("avg_lat").isNotNull() & F.col("avg_lng").isNotNull())
    at = lambda side: places.select(F.col("zip_code_prefix").alias(f"{side}_zip_code_prefix"), place.alias(f"{side}_place"))

    items = delivered(fct_order_items).select("order_id", "product_id", "seller_id", "freight_value")
    routes = items.join(buyers, "order_id", "left").join(origins, "seller_id", "left").groupBy(
        "customer_state", "product_id", "customer_zip_code_prefix", "seller_zip_code_prefix"
    ).agg(F.count(F.lit(1)).alias("items"), F.count("freight_value").alias("charged"), F.sum("freight_value").alias("freight"))
    routes = cut_lineage(routes.join(at("customer"), "customer_zip_code_prefix", "left").join(at("seller"), "seller_zip_code_prefix", "left"))

    offered = routes.where(F.col("product_id").isNotNull() & F.col("seller_place").isNotNull()).groupBy("product_id").agg(F.collect_set("seller_place").alias("offers"))
    wanted = routes.where(F.col("customer_place").isNotNull()).select("product_id", "customer_zip_code_prefix", "customer_place").distinct()
    from_nearest = F.array_min(F.transform("offers", lambda offer: distance_km(offer, F.col("customer_place"))))
    nearest = wanted.join(offered, "product_id").select("product_id", "customer_zip_code_prefix", from_nearest.alias("nearest_km"))

    located = F.col("nearest_km").isNotNull() & F.col("seller_place").isNotNull()
    of_located = lambda c: F.sum(F.when(located, c))
    count = F.coalesce(of_located(F.col("items")), F.lit(0))
    mean_km = lambda km: F.try_divide(of_located(km * F.col("items")), count)
    return routes.join(nearest, ["product_id", "customer_zip_code_prefix"], "left").groupBy("customer_state").agg(
        F.sum("items").alias("items_sold"),
        count.alias("located_items"),
        F.try_divide(of_located(F.col("freight")).cast("double"), of_located(F.col("charged"))).alias("avg_freight"),
        mean_km(distance_km(F.col("seller_place"), F.col("customer_place"))).alias("avg_distance_km"),
        mean_km(F.col("nearest_km")).alias("avg_nearest_km"),
    )
