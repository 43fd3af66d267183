"""Named queries over an exported landing zone.

Every function here takes a Spark session and the folder of a landing-zone
export and returns a DataFrame; it configures the session (UTC, ANSI, AQE)
first.  Parameters that a scheduler would pass (the "now" of a run, the
stored watermark) default to the values documented on each function.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import ntz
from martforge.operators import audit, freshness, marts, operations, order_reports, quality, reports, staging
from martforge.operators.model_tests import reconcile_order_payments as _reconcile
from martforge.plans.models import StarSchema
from martforge.plans.upsert import latest_versions
from martforge.schemas import ALL_SPECS
from martforge.session import configure
from martforge.sources.landing import LandingZone, source_batch

# The as-of time of the daily run these queries describe by default.
DEFAULT_NOW = "2026-01-02 06:00:00"


def default_today() -> _dt.date:
    """The date of the default run time, which ends the calendar spine a year later."""
    return _dt.datetime.fromisoformat(DEFAULT_NOW).date()


def schema_over(spark: SparkSession, landing_dir: str) -> StarSchema:
    """All models, built lazily over the landing-zone export in ``landing_dir``."""
    configure(spark)
    return StarSchema(spark, LandingZone(spark, landing_dir), today=default_today())


# ---- staging, intermediate, rollups ----------------------------------------
def stg_customers(spark, landing_dir):
    """Customers with an id; zip, city and state text tidied."""
    return schema_over(spark, landing_dir).stg_customers


def stg_sellers(spark, landing_dir):
    """Sellers with an id, cleaned like customers."""
    return schema_over(spark, landing_dir).stg_sellers


def stg_products(spark, landing_dir):
    """Products with an id, their English category, and zero sizes as NULL."""
    return schema_over(spark, landing_dir).stg_products


def stg_orders(spark, landing_dir):
    """Order headers with ids; status normalised, whole delivery days and a late flag."""
    return schema_over(spark, landing_dir).stg_orders


def stg_order_items(spark, landing_dir):
    """Order lines with order, product and a non-negative price; typed line numbers and money."""
    return schema_over(spark, landing_dir).stg_order_items


def stg_order_payments(spark, landing_dir):
    """Non-negative payments of known orders; type normalised, sequence and money typed."""
    return schema_over(spark, landing_dir).stg_order_payments


def stg_order_reviews(spark, landing_dir):
    """Reviews of known orders with an integer score from 1 to 5."""
    return schema_over(spark, landing_dir).stg_order_reviews


def int_order_items_enriched(spark, landing_dir):
    """Each staged line with its staged order's customer, status, purchase time and line total."""
    return schema_over(spark, landing_dir).int_order_items_enriched


def fact_orders_frame(spark, landing_dir):
    """The order fact computed on the fly (not published)."""
    return schema_over(spark, landing_dir).fact_orders


def order_item_totals(spark, landing_dir):
    """Per order: line count and sums of price, freight and line total over enriched lines."""
    s = schema_over(spark, landing_dir)
    return marts.order_item_totals(s.stg_order_items, s.stg_orders)


def payment_totals(spark, landing_dir):
    """Per order: total staged payment amount and number of payments."""
    return marts.payment_totals(schema_over(spark, landing_dir).stg_order_payments)


def review_summary(spark, landing_dir):
    """Per order: mean staged review score."""
    return marts.review_summary(schema_over(spark, landing_dir).stg_order_reviews)


# ---- reports -----------------------------------------------------------------
def revenue_late_rate_by_state_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, revenue and late-delivery rate by customer state and purchase month."""
    return reports.revenue_late_rate_by_state_month(schema_over(spark, landing_dir).order_rows(("customer_state",)))


def seller_scorecard(spark, landing_dir):
    """Per seller: lines, distinct orders, merchandise and freight value, mean price."""
    return reports.seller_scorecard(schema_over(spark, landing_dir).line_items(seller=("seller_key", "known_seller_id", "seller_state")))


def seller_customer_state_flows(spark, landing_dir):
    """Lines and merchandise value from each seller state to each customer state."""
    return reports.seller_customer_state_flows(schema_over(spark, landing_dir).line_items(customer=("customer_state",), seller=("seller_state",)))


def category_revenue_by_month(spark, landing_dir):
    """Lines, distinct orders and merchandise value by English category and purchase month."""
    return reports.category_revenue_by_month(schema_over(spark, landing_dir).line_items(product=("product_category_name_english",)))


def top_products_by_category(spark, landing_dir):
    """The ten best-selling products of each English category."""
    return reports.top_products_by_category(
        schema_over(spark, landing_dir).line_items(product=("product_key", "known_product_id", "product_category_name_english")))


def payment_mix_by_month(spark, landing_dir):
    """Payment count, amount and mean installments by payment type and purchase month."""
    s = schema_over(spark, landing_dir)
    return reports.payment_mix_by_month(marts.fact_payments(s.stg_order_payments, s.stg_orders, s.dim_customers, customer=()))


def review_score_by_lateness(spark, landing_dir):
    """Review scores of late, on-time and undetermined deliveries."""
    return reports.review_score_by_lateness(schema_over(spark, landing_dir).order_rows())


def repeat_buyers(spark, landing_dir):
    """People with two or more distinct orders, with first and last purchase times."""
    s = schema_over(spark, landing_dir)
    return reports.repeat_buyers(s.stg_orders, s.stg_customers)


def distinct_buyers_by_month_approx(spark, landing_dir):
    """Estimated distinct people (within 5%) and exact distinct orders per purchase month."""
    s = schema_over(spark, landing_dir)
    return reports.distinct_buyers_by_month_approx(s.stg_orders, s.stg_customers)


def delivery_performance_by_state(spark, landing_dir):
    """Delivered orders, mean delivery days, negative durations and late deliveries per state."""
    s = schema_over(spark, landing_dir)
    return reports.delivery_performance_by_state(s.stg_orders, s.stg_customers)


def delivery_days_quantiles(spark, landing_dir):
    """Approximate median and 90th percentile of delivery days per customer state."""
    s = schema_over(spark, landing_dir)
    return reports.delivery_days_quantiles(s.stg_orders, s.stg_customers)


def order_status_by_month(spark, landing_dir):
    """Staged order rows and distinct orders by purchase month and status."""
    return reports.order_status_by_month(schema_over(spark, landing_dir).stg_orders)


def monthly_cohort_retention(spark, landing_dir):
    """Active people per month since their first purchase month, per cohort."""
    s = schema_over(spark, landing_dir)
    return reports.monthly_cohort_retention(s.stg_orders, s.stg_customers)


def order_fulfillment_funnel_by_month(spark, landing_dir):
    """Order rows reaching approval, carrier and customer per month, with mean step hours."""
    return reports.order_fulfillment_funnel_by_month(schema_over(spark, landing_dir).stg_orders)


def geolocation_zip_summary(spark, landing_dir):
    """Per zip prefix: rows, exact repeats, distinct states and mean coordinates."""
    configure(spark)
    return reports.geolocation_zip_summary(LandingZone(spark, landing_dir).table("geolocation"))


def resent_orders_report(spark, landing_dir):
    """Orders landed more than once, with how their versions differ."""
    configure(spark)
    return reports.resent_orders_report(LandingZone(spark, landing_dir).table("orders"))


def untranslated_categories(spark, landing_dir):
    """Raw product categories without an English translation, with product counts."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    return reports.untranslated_categories(zone.table("products"), zone.table("product_category_name_translation"))


def reconcile_order_payments(spark, landing_dir):
    """Orders whose item value and payments differ by more than 1.00."""
    return _reconcile(schema_over(spark, landing_dir).order_rows())


def reconciliation_by_month(spark, landing_dir):
    """Per purchase month: checked orders, reconciliation failures and their total gap."""
    return reports.reconciliation_by_month(schema_over(spark, landing_dir).order_rows())


def _latest_orders(spark, landing_dir) -> DataFrame:
    return latest_versions(LandingZone(spark, landing_dir).table("orders"))


def seller_delivery_performance(spark, landing_dir):
    """Per seller: delivered orders, share delivered late and mean delivery days, each order once."""
    s = schema_over(spark, landing_dir)
    return order_reports.seller_delivery_performance(staging.stg_orders(_latest_orders(spark, landing_dir)), s.stg_order_items)


def customer_lifetime_value(spark, landing_dir):
    """Per person: orders, their total value and payments, first and last purchase."""
    s = schema_over(spark, landing_dir)
    return order_reports.customer_lifetime_value(s.stg_orders, s.stg_customers, s.stg_order_items, s.stg_order_payments)


def missing_orders_report(spark, landing_dir):
    """Orders whose lines, payments or reviews landed but whose header never did."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    return order_reports.missing_orders_report(*[zone.table(t) for t in ("orders", "order_items", "order_payments", "order_reviews")])


def products_bought_together(spark, landing_dir):
    """Pairs of products bought in the same order, how often, and how much more often than chance."""
    return order_reports.products_bought_together(schema_over(spark, landing_dir).stg_order_items)


def shipment_distances(spark, landing_dir):
    """How far each seller's part of an order travelled, with its freight and delivery days."""
    s = schema_over(spark, landing_dir)
    zone = LandingZone(spark, landing_dir)
    return order_reports.shipment_distances(_latest_orders(spark, landing_dir), s.stg_order_items, *[zone.table(t) for t in ("customers", "sellers", "geolocation")])


def daily_operations(spark, landing_dir):
    """Each calendar day: orders, their value, the 28-day value, and parcels on their way or overdue."""
    s = schema_over(spark, landing_dir)
    return operations.daily_operations(staging.stg_orders(_latest_orders(spark, landing_dir)), s.stg_order_items)


def rows_missing_from_facts(spark, landing_dir):
    """Landed lines, payments and reviews that no fact holds, with the reasons and the money involved."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    return operations.rows_missing_from_facts(*[zone.table(t) for t in ("orders", "order_items", "order_payments", "order_reviews")])


def review_words(spark, landing_dir):
    """Which words customers use more often in bad reviews than in others."""
    return operations.review_words(schema_over(spark, landing_dir).stg_order_reviews)


# ---- audit log reports --------------------------------------------------------
AUDIT_LOG_FILE = "load_audit_log"


def _audit_log(spark, landing_dir) -> DataFrame:
    configure(spark)
    return LandingZone(spark, landing_dir).raw(AUDIT_LOG_FILE)


def run_summary(spark, landing_dir, now: str | None = None):
    """Runs of the last hour.  ``now`` defaults to the newest run start in the log,
    so the report shows the most recent hour of recorded load activity."""
    log = _audit_log(spark, landing_dir)
    if now is None:
        latest = log.agg(F.max("run_started_at")).first()[0]
        now = latest.isoformat(sep=" ") if latest else DEFAULT_NOW
    return audit.run_summary(log, ntz(now))


def load_history_by_table(spark, landing_dir):
    """Monthly load runs per source table from the audit log."""
    return audit.load_history_by_table(_audit_log(spark, landing_dir))


def gate_failure_breakdown(spark, landing_dir):
    """Which pre-load checks rejected batches, per source table, from the audit log."""
    return audit.gate_failure_breakdown(_audit_log(spark, landing_dir))


# ---- freshness and pre-load checks over the landing tables ----------------------
def source_freshness(spark, landing_dir, now: str = DEFAULT_NOW):
    """Per landing table: newest load stamp, its age at ``now`` and pass/warn/error."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    parts = [freshness.freshness(spec.table, zone.table(spec.table), ntz(now)) for spec in ALL_SPECS]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_suite(spark, landing_dir, kinds: set[str] | None = None) -> DataFrame:
    """All pre-load check results (or those of ``kinds``), each landing table checked as one whole batch."""
    configure(spark)
    zone = LandingZone(spark, landing_dir)
    parts = [quality.check_batch(source_batch(zone.table(s.table)), s, kinds=kinds) for s in ALL_SPECS]
    return _union(parts)


def _suite_kind(spark, landing_dir, kind: str) -> DataFrame:
    return dq_suite(spark, landing_dir, kinds={kind}).drop("check_seq")


def dq_not_null(spark, landing_dir):
    """Pre-load not-null results for every declared required column of each source."""
    return _suite_kind(spark, landing_dir, "not_null")


def dq_unique(spark, landing_dir):
    """Pre-load uniqueness results: surplus rows on each source's declared key."""
    return _suite_kind(spark, landing_dir, "unique")


def dq_row_count_min(spark, landing_dir):
    """Pre-load size results: every full-refresh source must hold a row."""
    return _suite_kind(spark, landing_dir, "row_count_min")


def dq_accepted_values(spark, landing_dir):
    """Pre-load status result: order rows whose raw status is not allowed."""
    return _suite_kind(spark, landing_dir, "accepted_values")


def dq_gate(spark, landing_dir):
    """Per source: accept or reject the batch whole, with rejected rows and error text."""
    return quality.gate(dq_suite(spark, landing_dir))
