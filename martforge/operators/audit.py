"""Operations reports over the load audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import month_start
from martforge.functions.temporal import interval_seconds


def run_summary(audit: DataFrame, now: Column) -> DataFrame:
    """Load runs started in the hour before ``now``, latest finish first, unfinished runs on top."""
    recent = audit.where(F.col("run_started_at") > now - F.expr("INTERVAL 1 HOUR"))
    return recent.orderBy(F.col("run_finished_at").desc_nulls_first()).select(
        "source_table", "rows_loaded", "status", "run_finished_at"
    )


def load_history_by_table(audit: DataFrame) -> DataFrame:
    """Monthly runs per source table: outcomes, rows loaded and rejected, longest run in minutes."""
    minutes = interval_seconds(F.col("run_finished_at") - F.col("run_started_at")).cast("double") / F.lit(60.0)
    rows = audit.withColumn("run_month", month_start("run_started_at"))
    return rows.groupBy("source_table", "run_month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status").isNull()).alias("unfinished"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        F.max(F.when(F.col("run_finished_at").isNotNull(), minutes)).alias("max_minutes"),
    )


def gate_failure_breakdown(audit: DataFrame) -> DataFrame:
    """Per source table and check: failed runs naming the check, first and last such run."""
    failed = audit.where((F.col("status") == "failed") & F.col("error_message").isNotNull())
    names = F.array_distinct(
        F.transform(F.split("error_message", "; "), lambda part: F.substring_index(part, ": ", 1))
    )
    per_check = failed.select("source_table", "run_started_at", F.explode(names).alias("check_name"))
    return per_check.groupBy("source_table", "check_name").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.min("run_started_at").alias("first_failed_at"),
        F.max("run_started_at").alias("last_failed_at"),
    )
