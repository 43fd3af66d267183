"""Names and types of every report's columns, which its readers rely on."""

from __future__ import annotations

import pytest

from martforge.plans import queries
from tests.conftest import data_dir

COLUMNS = {
    "category_revenue_by_month": "category string, purchase_month date, lines bigint, distinct_orders bigint, merchandise_value decimal(22,2)",
    "customer_lifetime_value": "customer_unique_id string, orders bigint, order_value decimal(28,2), payment_value decimal(28,2), first_purchase_ts timestamp_ntz, last_purchase_ts timestamp_ntz",
    "daily_operations": "calendar_date date, orders bigint, order_value decimal(28,2), value_28d decimal(28,2), in_transit bigint, overdue bigint",
    "delivery_days_quantiles": "customer_state string, delivered_orders bigint, p50_days int, p90_days int",
    "delivery_performance_by_state": "customer_state string, delivered_orders bigint, avg_delivery_days double, negative_days bigint, late_orders bigint",
    "distinct_buyers_by_month_approx": "purchase_month date, buyers double, orders bigint",
    "dq_accepted_values": "check_name string, table_name string, passed boolean, failed_rows bigint, details string",
    "dq_gate": "table_name string, passed boolean, rows_rejected bigint, error_message string",
    "dq_not_null": "check_name string, table_name string, passed boolean, failed_rows bigint, details string",
    "dq_row_count_min": "check_name string, table_name string, passed boolean, failed_rows bigint, details string",
    "dq_suite": "check_name string, table_name string, passed boolean, failed_rows bigint, details string, check_seq int",
    "dq_unique": "check_name string, table_name string, passed boolean, failed_rows bigint, details string",
    "gate_failure_breakdown": "source_table string, check_name string, failed_runs bigint, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz",
    "int_order_items_enriched": "order_id string, order_item_id int, product_id string, seller_id string, customer_id string, order_status string, order_purchase_ts timestamp_ntz, price decimal(12,2), freight_value decimal(12,2), item_total_value decimal(18,2), shipping_limit_ts timestamp_ntz",
    "load_history_by_table": "source_table string, run_month date, runs bigint, succeeded bigint, failed bigint, unfinished bigint, rows_loaded bigint, rows_rejected bigint, max_minutes double",
    "missing_orders_report": "order_id string, item_rows bigint, payment_rows bigint, review_rows bigint, payment_value decimal(28,4), first_shipping_limit timestamp_ntz",
    "order_item_totals": "order_id string, item_count bigint, merchandise_value decimal(18,2), freight_value decimal(18,2), order_value decimal(18,2)",
    "order_status_by_month": "purchase_month date, order_status string, order_rows bigint, distinct_orders bigint",
    "payment_mix_by_month": "payment_type string, purchase_month date, payments bigint, amount decimal(22,2), avg_installments double",
    "payment_totals": "order_id string, payment_value decimal(18,2), payment_count bigint",
    "products_bought_together": "product_a string, product_b string, orders_together bigint, orders_a bigint, orders_b bigint, lift double",
    "reconcile_order_payments": "order_id string, order_value decimal(18,2), payment_value decimal(18,2), diff decimal(18,2)",
    "reconciliation_by_month": "purchase_month date, checked bigint, failures bigint, gap_total decimal(28,2)",
    "repeat_buyers": "customer_unique_id string, orders bigint, first_purchase_ts timestamp_ntz, last_purchase_ts timestamp_ntz",
    "resent_orders_report": "order_id string, versions bigint, distinct_purchase_times bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, first_status string, last_status string",
    "revenue_late_rate_by_state_month": "customer_state string, purchase_month date, orders bigint, revenue decimal(28,2), late_orders bigint, late_rate double",
    "review_score_by_lateness": "was_late boolean, orders bigint, mean_score double, low_score_share double",
    "review_summary": "order_id string, avg_review_score double",
    "review_words": "word string, reviews bigint, low_reviews bigint, low_lift double",
    "rows_missing_from_facts": "table_name string, order_id string, record_id string, reasons string, amount decimal(18,4)",
    "run_summary": "source_table string, rows_loaded bigint, status string, run_finished_at timestamp_ntz",
    "seller_customer_state_flows": "seller_state string, customer_state string, lines bigint, merchandise_value decimal(22,2), same_state boolean",
    "seller_delivery_performance": "seller_id string, delivered_orders bigint, late_share double, avg_delivery_days double",
    "seller_scorecard": "seller_key string, seller_id string, seller_state string, lines bigint, distinct_orders bigint, merchandise_value decimal(22,2), freight_value decimal(22,2), avg_price double",
    "shipment_distances": "order_id string, seller_id string, distance_km double, freight_value decimal(22,2), delivery_days int",
    "source_freshness": "table_name string, max_loaded_at timestamp_ntz, age_hours double, status string",
    "stg_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    "stg_order_items": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_ts timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)",
    "stg_order_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)",
    "stg_order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_ts timestamp_ntz, review_answer_ts timestamp_ntz",
    "stg_orders": "order_id string, customer_id string, order_status string, order_purchase_ts timestamp_ntz, order_approved_ts timestamp_ntz, order_delivered_carrier_ts timestamp_ntz, order_delivered_customer_ts timestamp_ntz, order_estimated_delivery_ts timestamp_ntz, delivery_days int, was_late boolean",
    "stg_products": "product_id string, product_category_name string, product_category_name_english string, product_weight_g decimal(38,18), product_length_cm decimal(38,18), product_height_cm decimal(38,18), product_width_cm decimal(38,18)",
    "stg_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "untranslated_categories": "product_category_name string, products bigint",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, name):
    got = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert ", ".join(f"{c} {t}" for c, t in got.dtypes) == COLUMNS[name]
