"""Named jobs that write: loads, the star schema, published marts, the latest-order
table, the order stream and the load replay.

Each takes a Spark session and the folder of a landing-zone export, which
stands for the source files (every landing table's rows without their load
stamp).  Each run writes into its own new warehouse folder under the
cluster's shared folder (see ``martforge.session.job_folder``) and returns
what it wrote or reported.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import month_from_date_key, ntz
from martforge.plans import loading, queries
from martforge.plans.catalog import named_models, publish_by_name
from martforge.plans.daily import daily_run
from martforge.plans.history import add_to_history, orders_history as _history
from martforge.plans.models import StarSchema
from martforge.plans.promises import learn, order_traits, promised
from martforge.plans.queries import DEFAULT_NOW, default_today, schema_over
from martforge.plans.replay import replay_incremental
from martforge.plans.star_build import (
    build_star_schema as _build,
    publish_star_schema,
    test_accepted_range as _range,
    test_accepted_values as _values,
    test_not_null as _not_null,
    test_relationships as _relationships,
    test_report as _report,
    test_unique as _unique,
)
from martforge.plans.upsert import latest_orders, latest_versions, merge_latest
from martforge.plans.warehouse import Warehouse
from martforge.schemas import DQ_RESULT_SCHEMA, FULL_REFRESH_SPECS, LANDING_SCHEMAS, ORDERS_SPEC, WATERMARK_SCHEMA, landing_schema
from martforge.session import configure, job_folder
from martforge.sources.landing import LANDING_FILES, LandingZone, source_batch
from martforge.streaming.orders_stream import ingest_order_files


def _setup(spark: SparkSession, landing_dir: str, name: str) -> tuple[Warehouse, LandingZone]:
    configure(spark)
    return Warehouse(spark, job_folder(spark, name)), LandingZone(spark, landing_dir)


def sources_from(zone: LandingZone) -> dict[str, DataFrame]:
    """Every landing table of an export as the source file it stands for."""
    return {t: source_batch(zone.table(t)) for t in LANDING_SCHEMAS}


# ---- loads -----------------------------------------------------------------------------
def load_full_refresh(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Gate and replace each of the eight full-refresh tables on its own; one audit row each."""
    wh, zone = _setup(spark, landing_dir, "load_full_refresh")
    outcomes = [loading.load_full_refresh(wh, s, source_batch(zone.table(s.table)), now) for s in FULL_REFRESH_SPECS]
    return loading.outcomes_frame(spark, [o for o in outcomes if o is not None])


def _orders_outcome(spark, outcome: loading.LoadOutcome, cols: list[str]) -> DataFrame:
    schema = (
        "watermark_before timestamp_ntz, watermark_after timestamp_ntz, source_table string, rows_extracted bigint, "
        "rows_loaded bigint, rows_rejected bigint, status string, error_message string"
    )
    row = (
        outcome.watermark_before,
        outcome.watermark_after,
        outcome.source_table,
        outcome.rows_extracted,
        outcome.rows_loaded,
        outcome.rows_rejected,
        outcome.status,
        outcome.error_message,
    )
    return spark.createDataFrame([row], schema).select(*cols)


def load_orders_incremental(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Incremental order load into a warehouse without state (watermark seeded at the epoch)."""
    wh, zone = _setup(spark, landing_dir, "load_orders_incremental")
    outcome = loading.load_orders_incremental(wh, source_batch(zone.table("orders")), now)
    cols = ["watermark_before", "watermark_after", "source_table", "rows_extracted", "rows_loaded", "rows_rejected", "status", "error_message"]
    return _orders_outcome(spark, outcome, cols)


def load_orders_backfill(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Backfill of all order history; ``watermark_after`` is NULL when the watermark did not change."""
    wh, zone = _setup(spark, landing_dir, "load_orders_backfill")
    outcome = loading.load_orders_incremental(wh, source_batch(zone.table("orders")), now, full_refresh=True)
    if outcome.watermark_after == outcome.watermark_before:
        outcome.watermark_after = None
    cols = ["watermark_after", "source_table", "rows_extracted", "rows_loaded", "rows_rejected", "status", "error_message"]
    return _orders_outcome(spark, outcome, cols)


def load_orders_quarantine(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Reload all order history, good rows only; the rows set aside, with the checks they failed."""
    wh, zone = _setup(spark, landing_dir, "load_orders_quarantine")
    return loading.load_orders_quarantine(wh, zone.table("orders").withColumnRenamed("_loaded_at", "arrived_at"), now)[1].select(
        "order_id", "arrived_at", "customer_id", "order_status", "order_purchase_timestamp", "failed_checks")


def _adopted(spark: SparkSession, landing_dir: str, name: str) -> tuple[Warehouse, LandingZone]:
    """A warehouse whose raw layer starts as the export left it, with the watermark at
    the newest landed purchase time."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    wh = Warehouse(spark, job_folder(spark, name), zone)
    newest = zone.table("orders").agg(F.max(ORDERS_SPEC.incremental_column)).first()[0]
    seed = loading.current_watermark(wh)
    if newest is not None:
        row = seed.asDict()
        row.update(last_watermark_value=newest, seq=int(seed["seq"]) + 1)
        wh.watermarks.append(spark.createDataFrame([Row(**row)], WATERMARK_SCHEMA))
    return wh, zone


def load_all_sources(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW, full_refresh: bool = False) -> DataFrame:
    """The daily load over an adopted warehouse: orders, then the eight full refreshes."""
    wh, zone = _adopted(spark, landing_dir, "load_all_sources")
    outcomes, failed = loading.load_all(wh, sources_from(zone), now, full_refresh=full_refresh)
    return loading.outcomes_frame(spark, outcomes, run_failed=failed)


def watermark_filter(spark: SparkSession, landing_dir: str, watermark: str | None = None) -> DataFrame:
    """Order rows bought strictly after ``watermark`` (all rows when it is absent)."""
    configure(spark)
    orders = source_batch(LandingZone(spark, landing_dir).table("orders"))
    return loading.watermark_filter(orders, watermark, ORDERS_SPEC.incremental_column)


def batch_high_watermark(spark: SparkSession, landing_dir: str, watermark: str | None = None) -> DataFrame:
    """Size and newest purchase time of the batch after ``watermark``."""
    return loading.batch_high_watermark(
        watermark_filter(spark, landing_dir, watermark), ORDERS_SPEC.incremental_column
    )


def watermark_state(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The orders watermark state after one incremental load into a warehouse without state."""
    wh, zone = _setup(spark, landing_dir, "watermark_state")
    loading.load_orders_incremental(wh, source_batch(zone.table("orders")), now)
    state = loading.current_watermark(wh)
    return spark.createDataFrame([state], WATERMARK_SCHEMA).drop("seq")


def dq_suite(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """All pre-load check results for the nine sources, appended to the check-results table."""
    wh, _ = _setup(spark, landing_dir, "dq_suite")
    results = sorted(queries.dq_suite(spark, landing_dir).collect(), key=lambda r: (r["table_name"], r["check_seq"]))
    loading.log_checks(wh, results, loading.as_datetime(now))
    return spark.createDataFrame(results, DQ_RESULT_SCHEMA)


# ---- the star schema ---------------------------------------------------------------------
def build_star_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish all sixteen models (views and replaced tables); one row per model with its rows."""
    wh, zone = _setup(spark, landing_dir, "build_star_schema")
    return _build(wh, StarSchema(spark, zone, today=default_today()))


def warehouse_by_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish all sixteen models under lasting names; one row per model, as another session finds it."""
    configure(spark)
    publish_by_name(spark, LandingZone(spark, landing_dir), default_today())
    return named_models(spark)


def _published(spark: SparkSession, landing_dir: str, name: str) -> StarSchema:
    """The models with their marts published, for tests that read each fact several times."""
    wh, zone = _setup(spark, landing_dir, name)
    schema = StarSchema(spark, zone, today=default_today())
    publish_star_schema(wh, schema)
    return schema


def test_not_null(spark, landing_dir):
    """Model test: rows with NULL in each declared required column."""
    return _not_null(schema_over(spark, landing_dir))


def test_unique(spark, landing_dir):
    """Model test: values occurring more than once in each declared unique column."""
    return _unique(_published(spark, landing_dir, "test_unique"))


def test_accepted_values(spark, landing_dir):
    """Model test: distinct values outside the allowed lists, with the values."""
    return _values(schema_over(spark, landing_dir))


def test_relationships(spark, landing_dir):
    """Model test: child rows whose reference has no parent row."""
    return _relationships(_published(spark, landing_dir, "test_relationships"))


def test_accepted_range(spark, landing_dir):
    """Model test: rows outside the declared numeric bounds."""
    return _range(schema_over(spark, landing_dir))


def test_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the star schema, then evaluate all 60 declared tests against it."""
    return _report(_published(spark, landing_dir, "test_report"))


def _publish(spark, landing_dir, name: str) -> DataFrame:
    wh, zone = _setup(spark, landing_dir, name)
    table = wh.mart(name)
    table.replace(StarSchema(spark, zone, today=default_today()).model(name))
    return table.read()


def dim_customers(spark, landing_dir):
    """Publish the customer dimension (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "dim_customers")


def dim_products(spark, landing_dir):
    """Publish the product dimension (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "dim_products")


def dim_sellers(spark, landing_dir):
    """Publish the seller dimension (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "dim_sellers")


def fact_orders(spark, landing_dir):
    """Publish the order fact (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "fact_orders")


def fact_order_items(spark, landing_dir):
    """Publish the line-item fact (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "fact_order_items")


def fact_payments(spark, landing_dir):
    """Publish the payment fact (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "fact_payments")


def fact_reviews(spark, landing_dir):
    """Publish the review fact (replacing the table) and read it back."""
    return _publish(spark, landing_dir, "fact_reviews")


def partitioned_item_fact_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The line-item fact written as a table split by purchase month, read back."""
    wh, zone = _setup(spark, landing_dir, "partitioned_item_fact_write")
    fact = StarSchema(spark, zone, today=default_today()).fact_order_items
    with_month = fact.withColumn("purchase_month", month_from_date_key("order_purchase_date_key"))
    table = wh.mart("fact_order_items_by_month")
    table.replace(cluster_for_partitioned_write(with_month, "purchase_month"), partition_by=("purchase_month",))
    return table.read()


def cluster_for_partitioned_write(df: DataFrame, column: str) -> DataFrame:
    """Group rows by ``column`` before a partitioned write, so each task writes few folders.

    The rebalance hint lets adaptive execution split a month holding a large
    share of the rows over several tasks and merge small months, so no task
    writes a small file into every month and no month is written by one task.
    """
    return df.hint("rebalance", column)


# ---- latest versions, stream, replay, daily run ------------------------------------------------
def _yearly_loads(landed: DataFrame) -> list[DataFrame]:
    """Landed rows by the year of their load stamp, oldest first; a range of stamps reaches the scan."""
    years = [r[0] for r in landed.select(F.year("_loaded_at").alias("y")).distinct().orderBy("y").collect()]
    return [landed.where((F.col("_loaded_at") >= ntz(f"{y}-01-01")) & (F.col("_loaded_at") < ntz(f"{y + 1}-01-01"))) for y in years]


def orders_latest_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed orders, one batch per load year in stamp order, into a latest-version table."""
    wh, zone = _setup(spark, landing_dir, "orders_latest_upsert")
    landed = zone.table("orders")
    target = latest_orders(spark, f"{wh.root}/marts/orders_latest")
    for load in _yearly_loads(landed):
        merge_latest(target, load)
    return target.read()


def orders_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each order with the time it was valid, kept up load by load."""
    wh, zone = _setup(spark, landing_dir, "orders_history")
    history = _history(spark, f"{wh.root}/marts/orders_history")
    for load in _yearly_loads(zone.table("orders")):
        add_to_history(history, load)
    return history.read()


def promised_delivery_days(spark: SparkSession, landing_dir: str, start: str = "2025-07-01 00:00:00") -> DataFrame:
    """Days to promise for each order bought from ``start`` on, learned from what had arrived by then."""
    zone = LandingZone(spark, landing_dir)
    orders = latest_versions(zone.table("orders"))
    traits = order_traits(orders, schema_over(spark, landing_dir).stg_order_items, *[zone.table(t) for t in ("customers", "sellers", "geolocation")])
    learned = learn(orders, traits, start)
    new = orders.where(F.col("order_purchase_timestamp") >= ntz(start)).select("order_id")
    return promised(traits.join(new, "order_id", "left_semi"), learned)


def orders_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the exported order files into a new landing table; return its source columns."""
    wh, zone = _setup(spark, landing_dir, "orders_stream_ingest")
    return ingest_order_files(spark, zone.file(LANDING_FILES["orders"]), wh, f"{wh.root}/_stream_checkpoint")


def daily_incremental_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replay the daily incremental loads over the landed order history; one row per run."""
    wh, zone = _setup(spark, landing_dir, "daily_incremental_replay")
    runs, landed = replay_incremental(zone.table("orders"))
    wh.raw_table("orders").land(landed.select(*landing_schema("orders").fieldNames()), "replay")
    report = wh.meta("replay_runs")
    report.replace(runs)
    stored = report.read()
    seed = loading.current_watermark(wh)
    wh.watermarks.append(replay_state_rows(stored, seed))
    return stored


def replay_state_rows(runs: DataFrame, seed: Row) -> DataFrame:
    """One watermark state row per run that loaded rows, numbered after ``seed``."""
    loaded = runs.where((F.col("status") == "success") & (F.col("rows_loaded") > 0))
    order = Window.orderBy("run_at")
    return loaded.select(
        F.lit(seed["source_table"]).alias("source_table"),
        F.lit(seed["watermark_column"]).alias("watermark_column"),
        F.col("watermark_after").alias("last_watermark_value"),
        F.col("run_at").alias("last_run_at"),
        F.col("rows_loaded").alias("last_run_row_count"),
        F.lit("success").alias("last_run_status"),
        (F.lit(int(seed["seq"])) + F.row_number().over(order)).cast("long").alias("seq"),
    )


def daily_elt_run(spark: SparkSession, landing_dir: str, now: str = DEFAULT_NOW, full_refresh: bool = False) -> DataFrame:
    """The scheduled run as of ``now`` over an adopted warehouse: load, freshness, build, test, summary."""
    wh, zone = _adopted(spark, landing_dir, "daily_elt_run")
    today = _dt.datetime.fromisoformat(now).date()
    return daily_run(spark, wh, sources_from(zone), now, today, full_refresh=full_refresh)
