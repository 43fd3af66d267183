"""Landing and control table schemas, and the load spec of every source.

Landing tables are deliberately loose: identifiers, zip prefixes, scores and
sequence numbers stay text so that nothing (leading zeros, padding) is lost on
the way in; cleaning happens in staging.  Money and sizes are kept as
``decimal(38,18)``, Spark's widest exact decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
NUM = T.DecimalType(38, 18)
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


LANDING_SCHEMAS: dict[str, T.StructType] = {
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", S),
        ("product_description_lenght", S), ("product_photos_qty", S),
        ("product_weight_g", NUM), ("product_length_cm", NUM), ("product_height_cm", NUM),
        ("product_width_cm", NUM),
    ),
    "product_category_name_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", NUM), ("geolocation_lng", NUM),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", S), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", NUM), ("freight_value", NUM),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", S), ("payment_type", S),
        ("payment_installments", INT), ("payment_value", NUM),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
}

LOADED_AT = "_loaded_at"


def landing_schema(table: str) -> T.StructType:
    """The stored landing schema: the source columns plus the load stamp."""
    return T.StructType(LANDING_SCHEMAS[table].fields + [T.StructField(LOADED_AT, TS, True)])


# Order statuses the source system may send, and the payment types staging accepts.
ORDER_STATUSES = [
    "delivered", "shipped", "processing", "canceled", "invoiced", "unavailable", "created", "approved",
]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


@dataclass(frozen=True)
class LoadSpec:
    """How one source is gated before it may replace or extend its landing table."""

    table: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    min_rows: int | None = 1
    accepted: tuple[str, tuple[str, ...]] | None = None
    incremental_column: str | None = None

    @property
    def source_table(self) -> str:
        return f"raw.{self.table}"

    @property
    def check_count(self) -> int:
        """How many check results one gate of this source records."""
        return len(self.not_null) + bool(self.unique) + (self.min_rows is not None) + bool(self.accepted)


ORDERS_SPEC = LoadSpec(
    "orders",
    not_null=("order_id", "customer_id", "order_purchase_timestamp"),
    unique=("order_id",),
    min_rows=None,
    accepted=("order_status", tuple(ORDER_STATUSES)),
    incremental_column="order_purchase_timestamp",
)

# The eight sources that are replaced whole on every load, in load order.
FULL_REFRESH_SPECS: list[LoadSpec] = [
    LoadSpec("customers", not_null=("customer_id",), unique=("customer_id",)),
    LoadSpec("sellers", not_null=("seller_id",), unique=("seller_id",)),
    LoadSpec("products", not_null=("product_id",), unique=("product_id",)),
    LoadSpec("product_category_name_translation", unique=("product_category_name",)),
    LoadSpec("geolocation"),
    LoadSpec("order_items", not_null=("order_id", "product_id"), unique=("order_id", "order_item_id")),
    LoadSpec("order_payments", not_null=("order_id",), unique=("order_id", "payment_sequential")),
    LoadSpec("order_reviews", not_null=("order_id",), unique=("review_id",)),
]

ALL_SPECS: list[LoadSpec] = [ORDERS_SPEC] + FULL_REFRESH_SPECS
SPECS_BY_TABLE: dict[str, LoadSpec] = {s.table: s for s in ALL_SPECS}

# Control tables.
WATERMARK_SCHEMA = _schema(
    ("source_table", S), ("watermark_column", S), ("last_watermark_value", TS),
    ("last_run_at", TS), ("last_run_row_count", LONG), ("last_run_status", S), ("seq", LONG),
)
AUDIT_SCHEMA = _schema(
    ("id", LONG), ("source_table", S), ("run_started_at", TS), ("run_finished_at", TS),
    ("rows_extracted", LONG), ("rows_loaded", LONG), ("rows_rejected", LONG), ("status", S),
    ("error_message", S),
)
DQ_RESULT_SCHEMA = _schema(
    ("check_name", S), ("table_name", S), ("passed", BOOL), ("failed_rows", LONG), ("details", S),
    ("check_seq", INT),
)
DQ_LOG_SCHEMA = _schema(
    ("id", LONG), ("check_name", S), ("table_name", S), ("run_at", TS), ("passed", BOOL),
    ("failed_rows", LONG), ("details", S),
)

WATERMARK_EPOCH = "1970-01-01 00:00:00"
