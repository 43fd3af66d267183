"""An exported landing zone: one Parquet file (or folder) per landing table.

An export names the orders table ``shop_orders`` and the category
translations ``category_translation``; every other table keeps its landing
name.  Tables are read by column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import LANDING_SCHEMAS, LOADED_AT

# Landing table name -> file name in an exported landing zone.
LANDING_FILES = {
    "orders": "shop_orders",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "product_category_name_translation": "category_translation",
    "geolocation": "geolocation",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
}


class LandingZone:
    """Landing tables as they were exported to a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def file(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, table: str) -> DataFrame:
        """The landing table ``table`` with its source columns and ``_loaded_at``."""
        df = self.spark.read.parquet(self.file(LANDING_FILES[table]))
        cols = [f.name for f in LANDING_SCHEMAS[table].fields] + [LOADED_AT]
        return df.select(*cols)

    def relation(self, table: str) -> str:
        """The landing table ``table`` in a FROM clause; its files are listed anew by every query."""
        return f"parquet.`{self.file(LANDING_FILES[table])}`"

    def raw(self, name: str) -> DataFrame:
        """Any other file of the export by its own name (for example the load audit log)."""
        return self.spark.read.parquet(self.file(name))


def source_batch(landed: DataFrame) -> DataFrame:
    """A landed table as the source batch it came from: its rows without the load stamp."""
    return landed.drop(LOADED_AT)
