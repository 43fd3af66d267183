"""Reports that follow each order once, whatever the number of times it landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import trim_spaces, whole_days_between

EARTH_RADIUS_KM = 6371


def seller_delivery_performance(latest_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per seller: delivered orders, share delivered late, mean delivery days.

    ``latest_orders`` are staged orders, one row each.  An order counts once
    per seller, so lines are reduced to (order, seller) pairs before the join.
    """
    delivered = latest_orders.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
    pairs = stg_order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    known = F.count("was_late")
    return pairs.join(delivered.select("order_id", "was_late", "delivery_days"), "order_id").groupBy("seller_id").agg(
        F.count("*").alias("delivered_orders"),
        F.when(known > 0, F.count_if("was_late") / known).alias("late_share"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def customer_lifetime_value(stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame, stg_order_payments: DataFrame) -> DataFrame:
    """Per person: orders, their value and payments, first and last purchase.

    Lines and payments are summed per order, and orders reduced to one row per
    person, before they meet; an order that landed again adds nothing.
    """
    people = stg_customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    orders = stg_orders.join(people, "customer_id").groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_ts").alias("first"), F.max("order_purchase_ts").alias("last"))
    lines = stg_order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_value"))
    payments = stg_order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_value"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)

    return orders.join(lines, "order_id", "left").join(payments, "order_id", "left").groupBy("customer_unique_id").agg(
        F.count("*").alias("orders"), total("order_value"), total("payment_value"),
        F.min("first").alias("first_purchase_ts"), F.max("last").alias("last_purchase_ts"),
    )


def missing_orders_report(orders: DataFrame, order_items: DataFrame, order_payments: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Orders whose lines, payments or reviews landed without a header; all from the landing tables.

    The three tables are stacked, so one aggregation counts each on its own.
    """
    value, limit = F.lit(None).cast("decimal(18,4)"), F.lit(None).cast("timestamp_ntz")
    stacked = (
        order_items.select("order_id", F.lit("item").alias("kind"), value.alias("value"), F.col("shipping_limit_date").alias("limit"))
        .unionByName(order_payments.select("order_id", F.lit("payment").alias("kind"), F.col("payment_value").alias("value"), limit.alias("limit")))
        .unionByName(order_reviews.select("order_id", F.lit("review").alias("kind"), value.alias("value"), limit.alias("limit")))
    ).where(F.col("order_id").isNotNull())
    per_order = stacked.groupBy("order_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in ("item", "payment", "review")],
        F.sum("value").cast("decimal(28,4)").alias("payment_value"), F.min("limit").alias("first_shipping_limit"),
    )
    return per_order.join(orders.select("order_id"), "order_id", "left_anti")


def products_bought_together(stg_order_items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance they do.

    Orders are reduced to their distinct products first; pairs are summed
    map-side as they arise, so a popular pair is never gathered.
    """
    held = stg_order_items.select("order_id", "product_id").distinct()
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = stg_order_items.agg(F.count_distinct("order_id").alias("n"))
    a, b = held.toDF("order_id", "product_a"), held.toDF("order_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counted = pairs.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.crossJoin(total).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))  # total: one row


def _zip(column: str) -> Column:
    """A zip prefix without padding, its lost leading zeros restored."""
    text = trim_spaces(F.col(column))
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def shipment_distances(latest_orders: DataFrame, stg_order_items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per order and seller: great-circle distance between their zips, freight and delivery days.

    ``latest_orders`` are landed orders, one row each.  Geolocation is reduced
    to one place per zip before any join.
    """
    places = geolocation.where(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()).groupBy(_zip("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg(F.col("geolocation_lat").cast("double")).alias("lat"), F.avg(F.col("geolocation_lng").cast("double")).alias("lng"))

    def placed(party: DataFrame, name: str) -> DataFrame:
        zips = party.select(f"{name}_id", _zip(f"{name}_zip_code_prefix").alias("zip"))
        return zips.join(places, "zip").select(f"{name}_id", F.radians("lat").alias(f"{name}_lat"), F.radians("lng").alias(f"{name}_lng"))

    orders = latest_orders.select("order_id", "customer_id", whole_days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))
    parts = stg_order_items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id").agg(F.sum("freight_value").cast("decimal(22,2)").alias("freight_value"))
    rows = parts.join(orders.join(placed(customers, "customer"), "customer_id", "left"), "order_id").join(placed(sellers, "seller"), "seller_id", "left")
    across = F.pow(F.sin((F.col("customer_lat") - F.col("seller_lat")) / 2), 2)
    along = F.cos("customer_lat") * F.cos("seller_lat") * F.pow(F.sin((F.col("customer_lng") - F.col("seller_lng")) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(across + along > 1, 1.0).otherwise(across + along)))
    return rows.select("order_id", "seller_id", distance.alias("distance_km"), "freight_value", "delivery_days")
