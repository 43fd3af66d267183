"""The sixteen models of the warehouse, wired from any source of landing tables.

``StarSchema`` builds every model lazily from an object with a
``table(name)`` method (an exported landing zone, or the warehouse's own
raw layer).  Models are plain DataFrames; nothing runs until a report or a
write asks for rows.  Marts may be swapped for their stored copies with
``use_stored`` so that facts and reports read the published dimensions.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import marts, skew, staging

DEFAULT_CALENDAR_START = "2023-01-01"

STAGING_MODELS = [
    "stg_customers",
    "stg_sellers",
    "stg_products",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
]
INTERMEDIATE_MODELS = ["int_order_items_enriched"]
DIMENSIONS = ["dim_customers", "dim_products", "dim_sellers", "dim_date"]
FACTS = ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews"]
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + DIMENSIONS + FACTS


class LandingTables(Protocol):
    def table(self, table: str) -> DataFrame: ...


class StarSchema:
    """Lazily built models over one set of landing tables."""

    def __init__(
        self,
        spark: SparkSession,
        landing: LandingTables,
        calendar_start: str | _dt.date = DEFAULT_CALENDAR_START,
        today: str | _dt.date | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.calendar_start = calendar_start
        self.today = today or _dt.date.today()
        self._stored: dict[str, DataFrame] = {}
        self._hot: dict[tuple[str, ...], dict[str, list]] = {}

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Read ``name`` from its published copy from now on."""
        self._stored[name] = df

    def model(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        return getattr(self, name)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.landing.table("customers"))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.landing.table("sellers"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(
            self.landing.table("products"), self.landing.table("product_category_name_translation")
        )

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.landing.table("orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.landing.table("order_items"))

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.landing.table("order_payments"))

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.landing.table("order_reviews"))

    # intermediate
    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return marts.int_order_items_enriched(self.stg_order_items, self.stg_orders)

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(marts.date_spine(self.spark, self.calendar_start, self.today))

    # facts (read dimensions through ``model`` so stored copies are used when published)
    def order_rows(self, customer: tuple[str, ...] = ()) -> DataFrame:
        """The order fact with the given customer columns, by default none."""
        return marts.fact_orders(
            self.stg_orders, self.model("dim_customers"), self.stg_order_items, self.stg_order_payments, self.stg_order_reviews, customer)

    def line_items(self, customer: tuple[str, ...] = (), product: tuple[str, ...] = (), seller: tuple[str, ...] = ()) -> DataFrame:
        """The line-item fact with the given columns of each dimension, by default none."""
        wanted = [c for c, columns in (("product_id", product), ("seller_id", seller)) if columns]
        hot = self.hot_line_keys(tuple(wanted)) if wanted else {}
        return marts.fact_order_items(
            self.stg_order_items, self.stg_orders, self.model("dim_customers"), self.model("dim_products"), self.model("dim_sellers"),
            hot.get("product_id"), hot.get("seller_id"), customer, product, seller)

    def hot_line_keys(self, columns: tuple[str, ...]) -> dict[str, list]:
        """Ids that hold a large share of the lines, from a sample; they only steer plans."""
        if columns not in self._hot:
            self._hot[columns] = skew.hot_keys_by_column(self.landing.table("order_items"), list(columns))
        return self._hot[columns]

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.order_rows(("customer_key",))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.line_items(("customer_key",), ("product_key",), ("seller_key",))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return marts.fact_payments(self.stg_order_payments, self.stg_orders, self.model("dim_customers"))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return marts.fact_reviews(self.stg_order_reviews, self.stg_orders, self.model("dim_customers"))
