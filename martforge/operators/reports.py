"""Analytical reports over the star schema and the landing tables.

Each report aggregates as early as the semantics allow (partial aggregation
happens map-side before any shuffle) and takes facts that carry the dimension
attributes it reads, and no others, so no lookup is made twice or in vain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import interval_hours, month_from_date_key, month_start, trim_spaces, upper_trimmed
from martforge.operators.model_tests import RECONCILIATION_TOLERANCE, UNRECONCILED_STATUSES

# Accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def _purchase_month(df: DataFrame) -> DataFrame:
    return df.withColumn("purchase_month", month_from_date_key("order_purchase_date_key"))


def _exact_mean(col: str):
    """Mean of a decimal column as double, from its exact sum."""
    return (F.sum(col).cast("double") / F.count(col)).alias(col)


def revenue_late_rate_by_state_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue and late-delivery rate per customer state and purchase month.

    ``orders`` is the order fact with ``customer_state``.
    """
    late = F.count_if(F.col("was_late"))
    known = F.count("was_late")
    return _purchase_month(orders).groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value").cast("decimal(28,2)").alias("revenue"),
        late.alias("late_orders"),
        F.when(known > 0, late / known).alias("late_rate"),
    )


def seller_scorecard(lines: DataFrame) -> DataFrame:
    """Per seller key: lines, distinct orders, merchandise and freight value, mean price.

    ``lines`` is the line-item fact with ``seller_key``, ``known_seller_id`` (the
    dimension's seller id) and ``seller_state``; lines of unknown sellers form
    one row.  Partial sums keep the hot seller's lines in the tasks that read them.
    """
    return lines.groupBy("seller_key", F.col("known_seller_id").alias("seller_id"), "seller_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("price").cast("decimal(22,2)").alias("merchandise_value"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight_value"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )


def seller_customer_state_flows(lines: DataFrame) -> DataFrame:
    """Lines and merchandise value from each seller state to each customer state.

    ``lines`` is the line-item fact with ``seller_state`` and ``customer_state``.
    """
    out = lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(22,2)").alias("merchandise_value"),
    )
    return out.withColumn("same_state", F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)))


def category_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and merchandise value per English category and purchase month.

    ``lines`` is the line-item fact with ``product_category_name_english``.
    """
    return _purchase_month(lines).groupBy(F.col("product_category_name_english").alias("category"), "purchase_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("price").cast("decimal(22,2)").alias("merchandise_value"),
    )


def payment_mix_by_month(fact_payments: DataFrame) -> DataFrame:
    """Payment count, amount and mean installments per payment type and purchase month."""
    return _purchase_month(fact_payments).groupBy("payment_type", "purchase_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(22,2)").alias("amount"),
        F.avg("payment_installments").cast("double").alias("avg_installments"),
    )


def review_score_by_lateness(fact_orders: DataFrame) -> DataFrame:
    """Mean review score and share of low scores for late, on-time and undetermined deliveries."""
    scored = fact_orders.where(F.col("avg_review_score").isNotNull())
    return scored.groupBy("was_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("avg_review_score").alias("mean_score"),
        (F.count_if(F.col("avg_review_score") <= 2) / F.count(F.lit(1))).alias("low_score_share"),
    )


def _orders_with_people(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    people = stg_customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return stg_orders.join(people, on="customer_id", how="inner")


def repeat_buyers(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """People with two or more distinct orders, with first and last purchase times."""
    rows = _orders_with_people(stg_orders, stg_customers)
    per_person = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_ts").alias("first_purchase_ts"),
        F.max("order_purchase_ts").alias("last_purchase_ts"),
    )
    return per_person.where(F.col("orders") >= 2)


def distinct_buyers_by_month_approx(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Estimated distinct people and exact distinct orders per purchase month.

    The estimate is a HyperLogLog++ sketch (relative standard deviation 1%),
    merged map-side, so no task ever holds a month's distinct people.  The
    sketch and the exact order count are separate aggregates joined on the
    month: in one aggregate, Spark's exact-distinct rewrite would keep a
    sketch for every (month, order) pair.
    """
    rows = _orders_with_people(stg_orders, stg_customers).withColumn("purchase_month", month_start("order_purchase_ts"))
    buyers = rows.groupBy("purchase_month").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("buyers")
    )
    orders = rows.groupBy("purchase_month").agg(F.count_distinct("order_id").alias("orders"))
    return buyers.join(orders, on="purchase_month", how="inner")


def _delivered(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    delivered = stg_orders.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
    return delivered.join(stg_customers.select("customer_id", "customer_state"), on="customer_id", how="left")


def delivery_performance_by_state(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days, negative durations and late deliveries per customer state."""
    return _delivered(stg_orders, stg_customers).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(F.col("delivery_days") < 0).alias("negative_days"),
        F.count_if(F.col("was_late")).alias("late_orders"),
    )


def delivery_days_quantiles(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    Greenwald-Khanna summaries (``percentile_approx``) are built per task and
    merged, with rank error at most n / 10000.
    """
    q = F.percentile_approx("delivery_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = _delivered(stg_orders, stg_customers).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q")
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def order_status_by_month(stg_orders: DataFrame) -> DataFrame:
    """Staged order rows and distinct orders per purchase month and status."""
    rows = stg_orders.withColumn("purchase_month", month_start("order_purchase_ts"))
    return rows.groupBy("purchase_month", "order_status").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("distinct_orders")
    )


def resent_orders_report(landed_orders: DataFrame) -> DataFrame:
    """Orders landed more than once: versions, distinct purchase times, first/last load and status."""
    per_order = landed_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("order_purchase_timestamp").alias("distinct_purchase_times"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.min_by("order_status", "_loaded_at").alias("first_status"),
        F.max_by("order_status", "_loaded_at").alias("last_status"),
    )
    return per_order.where(F.col("versions") >= 2)


def untranslated_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Raw categories of products that have no exact translation, with product counts."""
    names = translations.select("product_category_name")
    return (
        products.where(F.col("product_category_name").isNotNull())
        .join(names, on="product_category_name", how="left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def _reconciled(fact_orders: DataFrame) -> DataFrame:
    status = F.col("order_status")
    return _purchase_month(fact_orders).where(status.isNotNull() & ~status.isin(*UNRECONCILED_STATUSES))


def reconciliation_by_month(fact_orders: DataFrame) -> DataFrame:
    """Per purchase month: checked orders, reconciliation failures and their total gap."""
    diff = F.abs(F.col("order_value") - F.col("payment_value"))
    failing = diff > F.lit(RECONCILIATION_TOLERANCE)
    return _reconciled(fact_orders).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(failing).alias("failures"),
        F.coalesce(F.sum(F.when(failing, diff)), F.lit(0)).cast("decimal(28,2)").alias("gap_total"),
    )


def monthly_cohort_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """People active in each month after their first purchase month, per first-purchase cohort.

    A person is a non-NULL ``customer_unique_id``; active means at least one
    staged order bought in that month.  Activity is reduced to distinct
    (person, month) pairs before it meets the cohorts, so a very active
    person adds at most one row per month to the join.
    """
    rows = _orders_with_people(stg_orders, stg_customers).select(
        "customer_unique_id", month_start("order_purchase_ts").alias("month")
    )
    activity = rows.distinct()
    cohorts = activity.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    def months(c):
        return F.year(c) * 12 + F.month(c)

    active = (
        activity.join(cohorts, on="customer_unique_id", how="inner")
        .select("cohort_month", (months(F.col("month")) - months(F.col("cohort_month"))).cast("int").alias("months_since_first"))
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count(F.lit(1)).alias("active_people"))
    )
    return active.join(sizes, on="cohort_month", how="inner").select(
        "cohort_month",
        "months_since_first",
        "active_people",
        "cohort_size",
        (F.col("active_people") / F.col("cohort_size")).alias("retention"),
    )


def order_fulfillment_funnel_by_month(stg_orders: DataFrame) -> DataFrame:
    """Per purchase month: staged order rows reaching approval, carrier and customer, and the mean hours
    between those steps (over rows where both times are known; signed)."""
    purchase, approved = F.col("order_purchase_ts"), F.col("order_approved_ts")
    carrier, delivered = F.col("order_delivered_carrier_ts"), F.col("order_delivered_customer_ts")
    return stg_orders.withColumn("purchase_month", month_start("order_purchase_ts")).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count(approved).alias("approved"),
        F.count(carrier).alias("handed_to_carrier"),
        F.count(delivered).alias("delivered"),
        F.avg(interval_hours(purchase, approved)).alias("avg_hours_to_approval"),
        F.avg(interval_hours(approved, carrier)).alias("avg_hours_approval_to_carrier"),
        F.avg(interval_hours(carrier, delivered)).alias("avg_hours_carrier_to_customer"),
    )


def geolocation_zip_summary(geolocation: DataFrame) -> DataFrame:
    """Per trimmed zip prefix: rows, exact repeat rows, distinct cleaned states, mean coordinates.

    Exact repeats are rows equal in every source column to an earlier row
    (rows minus distinct rows).  Means skip NULL coordinates and are taken
    from exact decimal sums.
    """
    cols = [c for c in geolocation.columns if c != "_loaded_at"]
    rows = geolocation.select(*cols).withColumn("zip_prefix", trim_spaces("geolocation_zip_code_prefix"))
    return rows.groupBy("zip_prefix").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("exact_repeats"),
        F.count_distinct(upper_trimmed("geolocation_state")).alias("states"),
        (F.sum("geolocation_lat").cast("double") / F.count("geolocation_lat")).alias("avg_lat"),
        (F.sum("geolocation_lng").cast("double") / F.count("geolocation_lng")).alias("avg_lng"),
    )


TOP_PRODUCTS = 10


def top_products_by_category(lines: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` best-selling products of each English category by merchandise value.

    ``lines`` is the line-item fact with ``product_key``, ``known_product_id``
    (the dimension's product id) and ``product_category_name_english``.  Lines
    are summed per product first; products are ranked within their category by
    merchandise value (highest first, NULL last, ties by product id).  The rank
    filter lets Spark keep only the top ``k`` per category in each task before
    the shuffle, so a category with very many products is never sorted in one
    task.
    """
    product, category = F.col("known_product_id").alias("product_id"), F.col("product_category_name_english").alias("category")
    rows = lines.where(F.col("product_key").isNotNull()).groupBy(product, category).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("price").cast("decimal(22,2)").alias("merchandise_value"),
    )
    order = Window.partitionBy("category").orderBy(F.desc_nulls_last("merchandise_value"), F.asc("product_id"))
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "category", "rank", "product_id", "lines", "distinct_orders", "merchandise_value"
    )
