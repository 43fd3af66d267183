"""Publish the sixteen models and evaluate the declared model tests.

Staging and intermediate models are published as temporary views; the eight
marts are written as tables that replace their previous contents, dimensions
first, and the facts read the stored dimensions back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators import model_tests as mt
from martforge.plans.models import DIMENSIONS, FACTS, INTERMEDIATE_MODELS, STAGING_MODELS, StarSchema
from martforge.plans.warehouse import Warehouse
from martforge.schemas import ORDER_STATUSES, PAYMENT_TYPES


def publish_star_schema(wh: Warehouse, schema: StarSchema) -> None:
    """Publish every model.

    Every model is also registered as a temporary view under its name, the
    marts as views over their stored tables, so the star schema can be
    queried with SQL in the same session.
    """
    for name in STAGING_MODELS + INTERMEDIATE_MODELS:
        schema.model(name).createOrReplaceTempView(name)
    # Dimensions are written together, then the facts (which read the stored
    # dimensions back) together; each group runs as concurrent Spark jobs.
    for group in (DIMENSIONS, FACTS):
        frames = {name: schema.model(name) for name in group}
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            for f in [pool.submit(wh.mart(name).replace, frames[name]) for name in group]:
                f.result()
        for name in group:
            stored = wh.mart(name).read()
            schema.use_stored(name, stored)
            stored.createOrReplaceTempView(name)


def build_star_schema(wh: Warehouse, schema: StarSchema) -> DataFrame:
    """Publish every model; one row per model with its row count."""
    publish_star_schema(wh, schema)
    counts = [
        schema.model(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
        for name in STAGING_MODELS + INTERMEDIATE_MODELS + DIMENSIONS + FACTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Declared tests: (model, columns).
NOT_NULL_TESTS = [
    ("stg_customers", ["customer_id", "customer_unique_id", "customer_state"]),
    ("stg_sellers", ["seller_id"]),
    ("stg_products", ["product_id", "product_category_name_english"]),
    ("stg_orders", ["order_id", "customer_id"]),
    ("stg_order_items", ["order_id", "product_id"]),
    ("stg_order_payments", ["order_id"]),
    ("stg_order_reviews", ["review_id", "order_id"]),
    ("dim_date", ["date_key", "calendar_date"]),
    ("dim_customers", ["customer_key", "customer_id"]),
    ("dim_products", ["product_key", "product_id"]),
    ("dim_sellers", ["seller_key", "seller_id"]),
    ("fact_orders", ["order_key", "order_id", "customer_key"]),
    ("fact_order_items", ["order_item_key"]),
    ("fact_payments", ["payment_key"]),
    ("fact_reviews", ["review_key"]),
]
UNIQUE_TESTS = [
    ("stg_customers", "customer_id"),
    ("stg_sellers", "seller_id"),
    ("stg_products", "product_id"),
    ("stg_orders", "order_id"),
    ("dim_date", "date_key"),
    ("dim_date", "calendar_date"),
    ("dim_customers", "customer_key"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_key"),
    ("dim_sellers", "seller_id"),
    ("fact_orders", "order_key"),
    ("fact_orders", "order_id"),
    ("fact_order_items", "order_item_key"),
    ("fact_payments", "payment_key"),
    ("fact_reviews", "review_key"),
]
ACCEPTED_VALUES_TESTS = [
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_payments", "payment_type", PAYMENT_TYPES),
]
RELATIONSHIP_TESTS = [
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_order_payments", "order_id", "stg_orders"),
    ("stg_order_reviews", "order_id", "stg_orders"),
    ("fact_orders", "customer_key", "dim_customers"),
    ("fact_order_items", "product_key", "dim_products"),
    ("fact_order_items", "seller_key", "dim_sellers"),
]
RANGE_TESTS = [
    ("stg_order_items", "price", 0, None),
    ("stg_order_reviews", "review_score", 1, 5),
    ("fact_orders", "order_value", 0, None),
    ("fact_payments", "payment_value", 0, None),
    ("fact_reviews", "review_score", 1, 5),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_not_null(schema: StarSchema) -> DataFrame:
    return _union([mt.not_null_failures(schema.model(m), m, cols) for m, cols in NOT_NULL_TESTS])


def test_unique(schema: StarSchema) -> DataFrame:
    return _union([mt.unique_failures(schema.model(m), m, c) for m, c in UNIQUE_TESTS])


def test_accepted_values(schema: StarSchema) -> DataFrame:
    return _union([mt.accepted_values_failures(schema.model(m), m, c, v) for m, c, v in ACCEPTED_VALUES_TESTS])


def test_relationships(schema: StarSchema) -> DataFrame:
    return _union(
        [mt.relationship_failures(schema.model(m), m, c, schema.model(p), p) for m, c, p in RELATIONSHIP_TESTS]
    )


def test_accepted_range(schema: StarSchema) -> DataFrame:
    return _union([mt.accepted_range_failures(schema.model(m), m, c, lo, hi) for m, c, lo, hi in RANGE_TESTS])


def _row_tests(schema: StarSchema) -> DataFrame:
    """Not-null, range and business-rule tests, one scan per model.

    Each of these counts offending rows of one model, so all of a model's
    counts come from a single aggregate.
    """
    per_model: dict[str, list[tuple[str, str | None, F.Column]]] = {}
    for m, cols in NOT_NULL_TESTS:
        for c in cols:
            per_model.setdefault(m, []).append((f"not_null_{m}_{c}", c, F.col(c).isNull()))
    for m, c, lo, hi in RANGE_TESTS:
        bad = F.col(c) < F.lit(lo)
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        per_model.setdefault(m, []).append((f"accepted_range_{m}_{c}", c, bad))
    per_model.setdefault("fact_orders", []).append(
        ("assert_order_value_matches_payments", None, mt.reconciliation_failure())
    )
    parts = []
    for m, tests in per_model.items():
        counts = schema.model(m).agg(*[F.count_if(cond).alias(f"t{i}") for i, (_, _, cond) in enumerate(tests)])
        rows = [
            F.struct(
                F.lit(name).alias("test_name"),
                F.lit(m).alias("model"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"t{i}").cast("long").alias("failures"),
            )
            for i, (name, col, _) in enumerate(tests)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return _union(parts)


def test_report(schema: StarSchema) -> DataFrame:
    """All 60 declared tests: name, model, column, failures and pass/fail."""

    def named(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.concat_ws("_", F.lit(kind), "model", "column_name").alias("test_name"), "model", "column_name", "failures"
        )

    out = _union(
        [
            _row_tests(schema),
            named(test_unique(schema), "unique"),
            named(test_accepted_values(schema).drop("bad_values"), "accepted_values"),
            named(test_relationships(schema).drop("parent"), "relationships"),
        ]
    )
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
