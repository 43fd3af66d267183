"""Staging models: typed, cleaned views over the landing tables.

Each model is a narrow projection and filter of one landing table (products
also look up their English category), so it runs without a shuffle and its
filters reach the Parquet scan.  No staging model deduplicates; rows that
fail a predicate are dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import (
    lower_trimmed,
    title_case,
    to_money,
    trim_spaces,
    upper_trimmed,
    whole_days_between,
)

UNKNOWN = "unknown"


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with an id; zip trimmed, city trimmed and title-cased, state trimmed and upper-cased."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        trim_spaces("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        title_case("customer_city").alias("customer_city"),
        upper_trimmed("customer_state").alias("customer_state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with an id, cleaned the same way as customers."""
    return sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        trim_spaces("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        title_case("seller_city").alias("seller_city"),
        upper_trimmed("seller_state").alias("seller_state"),
    )


def stg_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Products with an id, their English category, and zero sizes as NULL.

    The category is matched exactly (case and spaces matter) against the
    translation table.  Translation names are unique (their load gate
    enforces it); reducing the table to one row per name states that to the
    optimizer, which can then drop the lookup entirely from plans that never
    read the English name.  A missing raw or English name becomes 'unknown'.
    """
    names = translations.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )
    joined = products.where(F.col("product_id").isNotNull()).join(
        names, on="product_category_name", how="left"
    )

    def size(c: str):
        v = F.col(c).cast("decimal(38,18)")
        return F.when(v != 0, v).alias(c)

    return joined.select(
        "product_id",
        F.coalesce("product_category_name", F.lit(UNKNOWN)).alias("product_category_name"),
        F.coalesce("product_category_name_english", F.lit(UNKNOWN)).alias("product_category_name_english"),
        size("product_weight_g"),
        size("product_length_cm"),
        size("product_height_cm"),
        size("product_width_cm"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Order headers with ids; status normalised; whole delivery days and a late flag derived."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        lower_trimmed("order_status").alias("order_status"),
        purchase.alias("order_purchase_ts"),
        F.col("order_approved_at").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").alias("order_delivered_carrier_ts"),
        delivered.alias("order_delivered_customer_ts"),
        estimated.alias("order_estimated_delivery_ts"),
        whole_days_between(purchase, delivered).alias("delivery_days"),
        (delivered > estimated).alias("was_late"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Lines with order, product and a price >= 0 (checked before rounding); typed numbers and money."""
    return items.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("price") >= 0)
    ).select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_ts"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payments of a known order with a value >= 0 before rounding; type normalised."""
    return payments.where(F.col("order_id").isNotNull() & (F.col("payment_value") >= 0)).select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        lower_trimmed("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews of a known order whose score is an integer from 1 to 5.

    Non-integer score text such as '5.0' fails the job (ANSI cast) rather
    than silently dropping the review.
    """
    score = F.col("review_score").cast("int")
    return reviews.where(F.col("order_id").isNotNull() & score.between(1, 5)).select(
        "review_id",
        "order_id",
        score.alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").alias("review_creation_ts"),
        F.col("review_answer_timestamp").alias("review_answer_ts"),
    )
