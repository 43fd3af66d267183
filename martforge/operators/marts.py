"""Intermediate model, order rollups, dimensions and facts of the star schema.

Plan shape: the three rollups are aggregated per ``order_id`` *before* they
are joined to the orders (aggregate-before-join keeps sums from fanning out
and lets Spark combine partial aggregates map-side), and all of them share
the ``order_id`` hash partitioning, so the order fact joins them without
re-shuffling the rollups.  Dimension keys are looked up with equi-joins on the
natural id; Spark broadcasts a dimension only when its measured size is under
the broadcast threshold and otherwise sort-merge joins it, splitting skewed
partitions (a hot seller) at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import date_key, interval_hours, surrogate_key, to_total
from martforge.operators.skew import salted_lookup


def int_order_items_enriched(items: DataFrame, orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each staged line joined (inner) to its staged order.

    Lines of unstaged orders drop out; a line of an order staged k times
    appears k times.  ``item_total_value`` is price + freight, NULL when
    freight is NULL.  ``extra`` order columns are carried along.
    """
    header = orders.select("order_id", "customer_id", "order_status", "order_purchase_ts", *extra)
    return items.join(header, on="order_id", how="inner").select(
        *extra,
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_status",
        "order_purchase_ts",
        "price",
        "freight_value",
        to_total(F.col("price") + F.col("freight_value")).alias("item_total_value"),
        "shipping_limit_ts",
    )


def order_item_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with enriched lines: line count and exact sums of price, freight and line total.

    The enriched lines repeat an order's lines once per staged version, so
    the totals equal the sums over the order's staged lines times the number
    of staged versions k.  Lines are summed per order first (combined
    map-side, before any shuffle) and only then joined to the version counts,
    so raw lines never take part in a join.  Sums skip NULLs and stay NULL
    when every value is NULL; a line with NULL freight adds its price to the
    merchandise value but nothing to the order value.
    """
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.sum(to_total(F.col("price") + F.col("freight_value"))).alias("total"),
    )
    versions = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    k = F.col("k")
    return per_order.join(versions, on="order_id", how="inner").select(
        "order_id",
        (F.col("lines") * k).alias("item_count"),
        to_total(F.col("price") * k).alias("merchandise_value"),
        to_total(F.col("freight") * k).alias("freight_value"),
        to_total(F.col("total") * k).alias("order_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: exact total paid and number of staged payments (orphans included)."""
    return payments.groupBy("order_id").agg(
        to_total(F.sum("payment_value")).alias("payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: mean staged review score as double (orphans included)."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").cast("double").alias("avg_review_score"))


def _dimension(staged: DataFrame, key_name: str, natural_id: str) -> DataFrame:
    return staged.select(surrogate_key(natural_id).alias(key_name), *staged.columns)


def dim_customers(stg: DataFrame) -> DataFrame:
    """Staged customers plus ``customer_key``, the hash of ``customer_id``."""
    return _dimension(stg, "customer_key", "customer_id")


def dim_products(stg: DataFrame) -> DataFrame:
    """Staged products plus ``product_key``, the hash of ``product_id``."""
    return _dimension(stg, "product_key", "product_id")


def dim_sellers(stg: DataFrame) -> DataFrame:
    """Staged sellers plus ``seller_key``, the hash of ``seller_id``."""
    return _dimension(stg, "seller_key", "seller_id")


def date_spine(spark: SparkSession, start: _dt.date | str, today: _dt.date | str) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``today`` plus one year.

    An empty range gives no rows.  The spine depends only on its two bounds,
    never on data volume; it is generated by one ``sequence`` on executors.
    """
    lo = F.lit(str(start)).cast("date")
    hi = F.date_sub(F.add_months(F.lit(str(today)).cast("date"), 12), 1)
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("date_day"))


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each spine day.

    Weekday counts from Sunday = 0; month and day names are English and
    space-padded to nine characters; ``iso_week`` is the ISO-8601 week.
    """
    d = F.col("date_day")
    return spine.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("iso_week"),
    )


def _looked_up(rows: DataFrame, dim: DataFrame, natural_id: str, columns: tuple[str, ...], hot: list | None = None, spread_by: list[str] | None = None) -> DataFrame:
    """``rows`` with ``columns`` of their dimension row; without columns there is no join at all.

    Spark can't know that a dimension's id is unique, so it would keep a join
    that nobody reads from.  ``known_<id>`` is the id itself where the
    dimension has it.
    """
    if not columns:
        return rows
    wanted = [F.col(natural_id).alias(c) if c == f"known_{natural_id}" else F.col(c) for c in columns]
    return salted_lookup(rows, dim.select(natural_id, *wanted), natural_id, hot or [], spread_by=spread_by)


def fact_orders(
    orders: DataFrame,
    customers_dim: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customer: tuple[str, ...] = ("customer_key",),
) -> DataFrame:
    """One row per staged order with its customer key, date key and rollups.

    Missing counts and sums become 0; a missing mean score stays NULL.
    ``customer`` names the customer columns to carry.
    """
    with_rollups = (
        orders.join(order_item_totals(items, orders), on="order_id", how="left")
        .join(payment_totals(payments), on="order_id", how="left")
        .join(review_summary(reviews), on="order_id", how="left")
    )
    joined = _looked_up(with_rollups, customers_dim, "customer_id", customer)
    zero_total = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        *customer,
        "order_status",
        date_key("order_purchase_ts").alias("order_purchase_date_key"),
        "order_purchase_ts",
        "order_approved_ts",
        "order_delivered_carrier_ts",
        "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
        "delivery_days",
        "was_late",
        F.coalesce("item_count", F.lit(0).cast("long")).alias("item_count"),
        F.coalesce("merchandise_value", zero_total).alias("merchandise_value"),
        F.coalesce("freight_value", zero_total).alias("freight_value"),
        F.coalesce("order_value", zero_total).alias("order_value"),
        F.coalesce("payment_value", zero_total).alias("payment_value"),
        F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"),
        "avg_review_score",
    )


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    sellers_dim: DataFrame,
    hot_products: list | None = None,
    hot_sellers: list | None = None,
    customer: tuple[str, ...] = ("customer_key",),
    product: tuple[str, ...] = ("product_key",),
    seller: tuple[str, ...] = ("seller_key",),
) -> DataFrame:
    """One row per enriched line (``int_order_items_enriched``) with customer, product, seller and date keys.

    Keys come from the dimensions, so an id without a dimension row gets a
    NULL key rather than a hash of the orphan id.  The customer key depends
    only on the order, so it is looked up on the order headers before they
    meet the lines: the largest table is shuffled by order, product and
    seller, never by customer.  Lines of hot products and sellers (see
    ``martforge.operators.skew``) are spread over salted partitions.
    ``customer``, ``product`` and ``seller`` name the dimension columns to
    carry; a report that needs other attributes, or none, asks for those.
    """
    enriched = int_order_items_enriched(items, _looked_up(orders, customers_dim, "customer_id", customer), extra=customer)
    line = ["order_id", "order_item_id", "order_purchase_ts"]
    with_products = _looked_up(enriched, products_dim, "product_id", product, hot_products, line)
    joined = _looked_up(with_products, sellers_dim, "seller_id", seller, hot_sellers, line)
    return joined.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        *customer,
        *product,
        *seller,
        date_key("order_purchase_ts").alias("order_purchase_date_key"),
        "order_status",
        "price",
        "freight_value",
        "item_total_value",
    )


def _order_header(orders: DataFrame, customers_dim: DataFrame, customer: tuple[str, ...]) -> DataFrame:
    header = orders.select("order_id", "customer_id", "order_purchase_ts")
    return _looked_up(header, customers_dim, "customer_id", customer).select(
        "order_id", *customer, date_key("order_purchase_ts").alias("order_purchase_date_key")
    )


def fact_payments(
    payments: DataFrame, orders: DataFrame, customers_dim: DataFrame, customer: tuple[str, ...] = ("customer_key",)
) -> DataFrame:
    """One row per staged payment per matching staged order; orphan payments kept with NULL keys."""
    joined = payments.join(_order_header(orders, customers_dim, customer), on="order_id", how="left")
    return joined.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_key"),
        "order_id",
        "payment_sequential",
        *customer,
        "order_purchase_date_key",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def fact_reviews(reviews: DataFrame, orders: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """One row per staged review per matching staged order, with comment flag and answer time."""
    joined = reviews.join(_order_header(orders, customers_dim, ("customer_key",)), on="order_id", how="left")
    return joined.select(
        surrogate_key("review_id").alias("review_key"),
        "review_id",
        "order_id",
        "customer_key",
        "order_purchase_date_key",
        "review_score",
        F.col("review_comment_message").isNotNull().alias("has_comment"),
        "review_creation_ts",
        "review_answer_ts",
        interval_hours("review_creation_ts", "review_answer_ts").alias("response_time_hours"),
    )
