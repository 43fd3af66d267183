"""Publish the models under lasting names in Spark's catalog.

Other sessions find the staging models in schema ``staging``, the enriched lines
in ``intermediate`` and the dimensions and facts in ``marts``.  The first two
are views, which work on the landing tables as they are when read; the marts are
tables as they were when built.  Facts are bucketed and sorted by order id, so
joining two of them moves no rows.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.models import DIMENSIONS, FACTS, INTERMEDIATE_MODELS, STAGING_MODELS, StarSchema
from martforge.session import configure, job_folder

SCHEMA_OF = (
    dict.fromkeys(STAGING_MODELS, "staging") | dict.fromkeys(INTERMEDIATE_MODELS, "intermediate") | dict.fromkeys(DIMENSIONS + FACTS, "marts"))


class NamedLanding(Protocol):
    def table(self, table: str) -> DataFrame: ...

    def relation(self, table: str) -> str:
        """What stands for the table in a FROM clause."""


def _title(column: str) -> str:
    """Trimmed, in lower case, with a capital after whatever is neither letter nor digit."""
    return rf"""array_join(transform(split(lower(trim(BOTH ' ' FROM {column})), r'(?<=[^\p{{L}}\p{{Nd}}])'),
                w -> concat(upper(substring(w, 1, 1)), substring(w, 2))), '')"""


def view_sql(landing: NamedLanding) -> dict[str, str]:
    """The staging and intermediate models as Spark SQL over the landing tables."""
    def size(column: str) -> str:
        return f"nullif(CAST({column} AS DECIMAL(38,18)), 0) AS {column}"

    return {
        "stg_customers": f"""
            SELECT customer_id, customer_unique_id, trim(BOTH ' ' FROM customer_zip_code_prefix) AS customer_zip_code_prefix,
                   {_title('customer_city')} AS customer_city, upper(trim(BOTH ' ' FROM customer_state)) AS customer_state
            FROM {landing.relation('customers')} WHERE customer_id IS NOT NULL""",
        "stg_sellers": f"""
            SELECT seller_id, trim(BOTH ' ' FROM seller_zip_code_prefix) AS seller_zip_code_prefix,
                   {_title('seller_city')} AS seller_city, upper(trim(BOTH ' ' FROM seller_state)) AS seller_state
            FROM {landing.relation('sellers')} WHERE seller_id IS NOT NULL""",
        "stg_products": f"""
            SELECT product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
                   coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
                   {size('product_weight_g')}, {size('product_length_cm')}, {size('product_height_cm')}, {size('product_width_cm')}
            FROM {landing.relation('products')} p
            LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
                       FROM {landing.relation('product_category_name_translation')} GROUP BY product_category_name) t
              ON p.product_category_name = t.product_category_name
            WHERE product_id IS NOT NULL""",
        "stg_orders": f"""
            SELECT order_id, customer_id, lower(trim(BOTH ' ' FROM order_status)) AS order_status,
                   order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts,
                   order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts,
                   order_estimated_delivery_date AS order_estimated_delivery_ts,
                   CAST(extract(DAY FROM order_delivered_customer_date - order_purchase_timestamp) AS INT) AS delivery_days,
                   order_delivered_customer_date > order_estimated_delivery_date AS was_late
            FROM {landing.relation('orders')} WHERE order_id IS NOT NULL AND customer_id IS NOT NULL""",
        "stg_order_items": f"""
            SELECT order_id, CAST(order_item_id AS INT) AS order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts,
                   CAST(round(price, 2) AS DECIMAL(12,2)) AS price, CAST(round(freight_value, 2) AS DECIMAL(12,2)) AS freight_value
            FROM {landing.relation('order_items')} WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0""",
        "stg_order_payments": f"""
            SELECT order_id, CAST(payment_sequential AS INT) AS payment_sequential, lower(trim(BOTH ' ' FROM payment_type)) AS payment_type,
                   CAST(payment_installments AS INT) AS payment_installments, CAST(round(payment_value, 2) AS DECIMAL(12,2)) AS payment_value
            FROM {landing.relation('order_payments')} WHERE order_id IS NOT NULL AND payment_value >= 0""",
        "stg_order_reviews": f"""
            SELECT review_id, order_id, CAST(review_score AS INT) AS review_score, review_comment_title, review_comment_message,
                   review_creation_date AS review_creation_ts, review_answer_timestamp AS review_answer_ts
            FROM {landing.relation('order_reviews')} WHERE order_id IS NOT NULL AND CAST(review_score AS INT) BETWEEN 1 AND 5""",
        "int_order_items_enriched": """
            SELECT i.order_id, order_item_id, product_id, seller_id, customer_id, order_status, order_purchase_ts, price, freight_value,
                   CAST(price + freight_value AS DECIMAL(18,2)) AS item_total_value, shipping_limit_ts
            FROM staging.stg_order_items i JOIN staging.stg_orders o ON i.order_id = o.order_id""",
    }


def _save(spark: SparkSession, name: str, rows: DataFrame, buckets: int) -> DataFrame:
    """Write a mart to a new folder, then let its name stand for it; readers of the old folder aren't disturbed."""
    table = f"{SCHEMA_OF[name]}.{name}"
    writer = rows.write
    if name in FACTS:
        writer = rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
    writer.mode("overwrite").option("path", job_folder(spark, f"marts-{name}")).saveAsTable(table)
    return spark.table(table)


def publish_by_name(spark: SparkSession, landing: NamedLanding, today, buckets: int | None = None) -> None:
    """Create or replace all sixteen names; ``buckets`` is how many files a fact has, by default one for each shuffle partition."""
    for schema in dict.fromkeys(SCHEMA_OF.values()):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, text in view_sql(landing).items():
        spark.sql(f"CREATE OR REPLACE VIEW {SCHEMA_OF[name]}.{name} AS {text}")
    models = StarSchema(spark, landing, today=today)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in DIMENSIONS + FACTS:
        models.use_stored(name, _save(spark, name, models.model(name), buckets))


def named_models(spark: SparkSession) -> DataFrame:
    """(schema_name, model, kind, rows) of every published model, as a session of its own sees it."""
    reader = configure(spark.newSession())
    found = []
    for model, schema in SCHEMA_OF.items():
        kind = "view" if reader.catalog.getTable(f"{schema}.{model}").tableType == "VIEW" else "table"
        found.append((schema, model, kind, reader.table(f"{schema}.{model}").count()))
    return spark.createDataFrame(found, "schema_name string, model string, kind string, rows bigint")
