"""Source freshness: how old is the newest load stamp of each landing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import interval_hours

WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50


def freshness(table_name: str, landed: DataFrame, now: Column) -> DataFrame:
    """One row: newest ``_loaded_at``, its age in hours at ``now``, and pass/warn/error.

    Ages up to 26 h pass, up to 50 h warn, beyond that (or an empty table) error.
    """
    newest = landed.agg(F.max("_loaded_at").alias("max_loaded_at"))
    age = interval_hours(F.col("max_loaded_at"), now)
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= WARN_AFTER_HOURS, "pass")
        .when(F.col("age_hours") <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return newest.select(F.lit(table_name).alias("table_name"), "max_loaded_at", age.alias("age_hours")).withColumn(
        "status", status
    )
