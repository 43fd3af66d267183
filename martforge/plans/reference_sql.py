"""Reference SQL for the named queries, for DuckDB over an exported landing zone.

Each constant states, in plain SQL over the export's tables (registered as
views under their file names: shop_orders, customers, ...), what one named
query returns.  The test suite runs both and compares results; the SQL is
written from the model definitions, independently of the Spark plans.
Queries whose answer is approximate or that depend on write history have no
entry.
"""

from __future__ import annotations

from martforge.plans.star_build import (
    ACCEPTED_VALUES_TESTS,
    NOT_NULL_TESTS,
    RANGE_TESTS,
    RELATIONSHIP_TESTS,
    UNIQUE_TESTS,
)
from martforge.schemas import ALL_SPECS, ORDER_STATUSES
from martforge.sources.landing import LANDING_FILES

NULL_TEXT = "'_dbt_utils_surrogate_key_null_'"
AS_OF = "TIMESTAMP '2026-01-02 06:00:00'"
SPINE_LAST_DAY = "DATE '2027-01-01'"
_NA = r"[^\p{L}\p{Nd}]"


def _title(x: str) -> str:
    lead = f"regexp_extract(t, '^{_NA}*')"
    words = rf"regexp_extract_all(lower(trim({x}, ' ')), '{_NA}*[\p{{L}}\p{{Nd}}]*')"
    return (
        f"array_to_string(list_transform({words}, lambda t: {lead} || upper(substr(t, length({lead}) + 1, 1))"
        f" || substr(t, length({lead}) + 2)), '')"
    )


def _key(*cols: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), {NULL_TEXT})" for c in cols) + "))"


def _day_key(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


def _month_of_key(k: str) -> str:
    return f"make_date(CAST({k} // 10000 AS BIGINT), CAST(({k} // 100) % 100 AS BIGINT), 1)"


def _money(x: str, t: str = "DECIMAL(12,2)") -> str:
    return f"CAST(round({x}, 2) AS {t})"


_DAY_US = 86400000000
_HOUR_US = 3600000000.0

MODELS: dict[str, str] = {
    "stg_customers": f"""
        SELECT customer_id, customer_unique_id, trim(customer_zip_code_prefix, ' ') AS customer_zip_code_prefix,
               {_title('customer_city')} AS customer_city, upper(trim(customer_state, ' ')) AS customer_state
        FROM customers WHERE customer_id IS NOT NULL""",
    "stg_sellers": f"""
        SELECT seller_id, trim(seller_zip_code_prefix, ' ') AS seller_zip_code_prefix,
               {_title('seller_city')} AS seller_city, upper(trim(seller_state, ' ')) AS seller_state
        FROM sellers WHERE seller_id IS NOT NULL""",
    "stg_products": """
        SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
               coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
               nullif(CAST(p.product_weight_g AS DECIMAL(38,18)), 0) AS product_weight_g,
               nullif(CAST(p.product_length_cm AS DECIMAL(38,18)), 0) AS product_length_cm,
               nullif(CAST(p.product_height_cm AS DECIMAL(38,18)), 0) AS product_height_cm,
               nullif(CAST(p.product_width_cm AS DECIMAL(38,18)), 0) AS product_width_cm
        FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
        WHERE p.product_id IS NOT NULL""",
    "stg_orders": f"""
        SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
               order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts,
               order_delivered_carrier_date AS order_delivered_carrier_ts,
               order_delivered_customer_date AS order_delivered_customer_ts,
               order_estimated_delivery_date AS order_estimated_delivery_ts,
               CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // {_DAY_US} AS INTEGER)
                   AS delivery_days,
               order_delivered_customer_date > order_estimated_delivery_date AS was_late
        FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL""",
    "stg_order_items": f"""
        SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
               shipping_limit_date AS shipping_limit_ts, {_money('price')} AS price, {_money('freight_value')} AS freight_value
        FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0""",
    "stg_order_payments": f"""
        SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential,
               lower(trim(payment_type, ' ')) AS payment_type, CAST(payment_installments AS INTEGER) AS payment_installments,
               {_money('payment_value')} AS payment_value
        FROM order_payments WHERE order_id IS NOT NULL AND payment_value >= 0""",
    "stg_order_reviews": """
        SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score, review_comment_title,
               review_comment_message, review_creation_date AS review_creation_ts, review_answer_timestamp AS review_answer_ts
        FROM order_reviews WHERE order_id IS NOT NULL AND CAST(review_score AS INTEGER) BETWEEN 1 AND 5""",
    "int_order_items_enriched": """
        SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, o.order_status, o.order_purchase_ts,
               i.price, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS item_total_value, i.shipping_limit_ts
        FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id""",
    "order_item_totals": """
        SELECT order_id, count(*) AS item_count, CAST(sum(price) AS DECIMAL(18,2)) AS merchandise_value,
               CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_value, CAST(sum(item_total_value) AS DECIMAL(18,2)) AS order_value
        FROM int_order_items_enriched GROUP BY order_id""",
    "payment_totals": """
        SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS payment_value, count(*) AS payment_count
        FROM stg_order_payments GROUP BY order_id""",
    "review_summary": """
        SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS avg_review_score FROM stg_order_reviews GROUP BY order_id""",
    "dim_customers": f"SELECT {_key('customer_id')} AS customer_key, * FROM stg_customers",
    "dim_products": f"SELECT {_key('product_id')} AS product_key, * FROM stg_products",
    "dim_sellers": f"SELECT {_key('seller_id')} AS seller_key, * FROM stg_sellers",
    "dim_date": f"""
        SELECT {_day_key('d')} AS date_key, d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
               CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
               rpad(monthname(d), 9, ' ') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
               CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
               dayofweek(d) IN (0, 6) AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS iso_week
        FROM (SELECT CAST(s AS DATE) AS d FROM generate_series(DATE '2023-01-01', {SPINE_LAST_DAY}, INTERVAL 1 DAY) g(s))""",
    "fact_orders": f"""
        SELECT {_key('o.order_id')} AS order_key, o.order_id, c.customer_key, o.order_status,
               {_day_key('o.order_purchase_ts')} AS order_purchase_date_key, o.order_purchase_ts, o.order_approved_ts,
               o.order_delivered_carrier_ts, o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
               o.delivery_days, o.was_late, coalesce(i.item_count, 0) AS item_count,
               CAST(coalesce(i.merchandise_value, 0) AS DECIMAL(18,2)) AS merchandise_value,
               CAST(coalesce(i.freight_value, 0) AS DECIMAL(18,2)) AS freight_value,
               CAST(coalesce(i.order_value, 0) AS DECIMAL(18,2)) AS order_value,
               CAST(coalesce(p.payment_value, 0) AS DECIMAL(18,2)) AS payment_value,
               coalesce(p.payment_count, 0) AS payment_count, r.avg_review_score
        FROM stg_orders o
        LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
        LEFT JOIN order_item_totals i ON o.order_id = i.order_id
        LEFT JOIN payment_totals p ON o.order_id = p.order_id
        LEFT JOIN review_summary r ON o.order_id = r.order_id""",
    "fact_order_items": f"""
        SELECT {_key('e.order_id', 'e.order_item_id')} AS order_item_key, e.order_id, e.order_item_id, c.customer_key,
               p.product_key, s.seller_key, {_day_key('e.order_purchase_ts')} AS order_purchase_date_key, e.order_status,
               e.price, e.freight_value, e.item_total_value
        FROM int_order_items_enriched e
        LEFT JOIN dim_customers c ON e.customer_id = c.customer_id
        LEFT JOIN dim_products p ON e.product_id = p.product_id
        LEFT JOIN dim_sellers s ON e.seller_id = s.seller_id""",
    "fact_payments": f"""
        SELECT {_key('p.order_id', 'p.payment_sequential')} AS payment_key, p.order_id, p.payment_sequential, c.customer_key,
               {_day_key('o.order_purchase_ts')} AS order_purchase_date_key, p.payment_type, p.payment_installments, p.payment_value
        FROM stg_order_payments p
        LEFT JOIN stg_orders o ON p.order_id = o.order_id
        LEFT JOIN dim_customers c ON o.customer_id = c.customer_id""",
    "fact_reviews": f"""
        SELECT {_key('r.review_id')} AS review_key, r.review_id, r.order_id, c.customer_key,
               {_day_key('o.order_purchase_ts')} AS order_purchase_date_key, r.review_score,
               r.review_comment_message IS NOT NULL AS has_comment, r.review_creation_ts, r.review_answer_ts,
               (epoch_us(r.review_answer_ts) - epoch_us(r.review_creation_ts)) / {_HOUR_US} AS response_time_hours
        FROM stg_order_reviews r
        LEFT JOIN stg_orders o ON r.order_id = o.order_id
        LEFT JOIN dim_customers c ON o.customer_id = c.customer_id""",
}


def _with_models(body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in MODELS.items())
    return f"WITH {ctes}\n{body}"


def _model_query(name: str) -> str:
    return _with_models(f"SELECT * FROM {name}")


_LATE = "count(*) FILTER (WHERE f.was_late)"
_GAP = "abs(order_value - payment_value)"
_RECONCILED = "order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')"

REPORTS: dict[str, str] = {
    "revenue_late_rate_by_state_month": f"""
        SELECT c.customer_state, CAST(date_trunc('month', f.order_purchase_ts) AS DATE) AS purchase_month,
               count(*) AS orders, CAST(sum(f.order_value) AS DECIMAL(28,2)) AS revenue, {_LATE} AS late_orders,
               CASE WHEN count(f.was_late) > 0 THEN {_LATE} / count(f.was_late) END AS late_rate
        FROM fact_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""",
    "seller_scorecard": """
        SELECT f.seller_key, s.seller_id, s.seller_state, count(*) AS lines, count(DISTINCT f.order_id) AS distinct_orders,
               CAST(sum(f.price) AS DECIMAL(22,2)) AS merchandise_value, CAST(sum(f.freight_value) AS DECIMAL(22,2)) AS freight_value,
               CAST(avg(f.price) AS DOUBLE) AS avg_price
        FROM fact_order_items f LEFT JOIN dim_sellers s ON f.seller_key = s.seller_key GROUP BY 1, 2, 3""",
    "seller_customer_state_flows": """
        SELECT s.seller_state, c.customer_state, count(*) AS lines, CAST(sum(f.price) AS DECIMAL(22,2)) AS merchandise_value,
               coalesce(s.seller_state = c.customer_state, false) AS same_state
        FROM fact_order_items f LEFT JOIN dim_sellers s ON f.seller_key = s.seller_key
        LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""",
    "category_revenue_by_month": f"""
        SELECT p.product_category_name_english AS category, {_month_of_key('f.order_purchase_date_key')} AS purchase_month,
               count(*) AS lines, count(DISTINCT f.order_id) AS distinct_orders, CAST(sum(f.price) AS DECIMAL(22,2)) AS merchandise_value
        FROM fact_order_items f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2""",
    "top_products_by_category": """
        SELECT category, rank, product_id, lines, distinct_orders, merchandise_value FROM (
            SELECT p.product_category_name_english AS category, p.product_id, count(*) AS lines,
                   count(DISTINCT f.order_id) AS distinct_orders, CAST(sum(f.price) AS DECIMAL(22,2)) AS merchandise_value,
                   CAST(row_number() OVER (PARTITION BY p.product_category_name_english
                                           ORDER BY sum(f.price) DESC NULLS LAST, p.product_id ASC) AS INTEGER) AS rank
            FROM fact_order_items f JOIN dim_products p ON f.product_key = p.product_key
            GROUP BY p.product_key, p.product_id, p.product_category_name_english)
        WHERE rank <= 10""",
    "payment_mix_by_month": f"""
        SELECT payment_type, {_month_of_key('order_purchase_date_key')} AS purchase_month, count(*) AS payments,
               CAST(sum(payment_value) AS DECIMAL(22,2)) AS amount, CAST(avg(payment_installments) AS DOUBLE) AS avg_installments
        FROM fact_payments GROUP BY 1, 2""",
    "review_score_by_lateness": """
        SELECT was_late, count(*) AS orders, avg(avg_review_score) AS mean_score,
               (count(*) FILTER (WHERE avg_review_score <= 2)) / count(*) AS low_score_share
        FROM fact_orders WHERE avg_review_score IS NOT NULL GROUP BY was_late""",
    "repeat_buyers": """
        SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, min(o.order_purchase_ts) AS first_purchase_ts,
               max(o.order_purchase_ts) AS last_purchase_ts
        FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE c.customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 2""",
    "delivery_performance_by_state": """
        SELECT c.customer_state, count(*) AS delivered_orders, CAST(avg(o.delivery_days) AS DOUBLE) AS avg_delivery_days,
               count(*) FILTER (WHERE o.delivery_days < 0) AS negative_days, count(*) FILTER (WHERE o.was_late) AS late_orders
        FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND o.delivery_days IS NOT NULL GROUP BY 1""",
    "order_status_by_month": """
        SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month, order_status,
               count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders
        FROM stg_orders GROUP BY 1, 2""",
    "reconcile_order_payments": f"""
        SELECT order_id, order_value, payment_value, CAST({_GAP} AS DECIMAL(18,2)) AS diff
        FROM fact_orders WHERE {_RECONCILED} AND {_GAP} > 1.00""",
    "reconciliation_by_month": f"""
        SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month, count(*) AS checked,
               count(*) FILTER (WHERE {_GAP} > 1.00) AS failures,
               CAST(coalesce(sum({_GAP}) FILTER (WHERE {_GAP} > 1.00), 0) AS DECIMAL(28,2)) AS gap_total
        FROM fact_orders WHERE {_RECONCILED} GROUP BY 1""",
    "monthly_cohort_retention": """
        SELECT k.cohort_month,
               CAST((year(a.month) * 12 + month(a.month)) - (year(k.cohort_month) * 12 + month(k.cohort_month)) AS INTEGER)
                   AS months_since_first,
               count(*) AS active_people, any_value(z.cohort_size) AS cohort_size,
               count(*) / any_value(z.cohort_size) AS retention
        FROM (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS month
              FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
              WHERE c.customer_unique_id IS NOT NULL) a
        JOIN (SELECT c.customer_unique_id AS person, min(CAST(date_trunc('month', o.order_purchase_ts) AS DATE)) AS cohort_month
              FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
              WHERE c.customer_unique_id IS NOT NULL GROUP BY 1) k ON a.person = k.person
        JOIN (SELECT cohort_month, count(*) AS cohort_size
              FROM (SELECT c.customer_unique_id, min(CAST(date_trunc('month', o.order_purchase_ts) AS DATE)) AS cohort_month
                    FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
                    WHERE c.customer_unique_id IS NOT NULL GROUP BY 1) GROUP BY 1) z ON z.cohort_month = k.cohort_month
        GROUP BY 1, 2""",
    "order_fulfillment_funnel_by_month": f"""
        SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month, count(*) AS order_rows,
               count(order_approved_ts) AS approved, count(order_delivered_carrier_ts) AS handed_to_carrier,
               count(order_delivered_customer_ts) AS delivered,
               avg((epoch_us(order_approved_ts) - epoch_us(order_purchase_ts)) / {_HOUR_US}) AS avg_hours_to_approval,
               avg((epoch_us(order_delivered_carrier_ts) - epoch_us(order_approved_ts)) / {_HOUR_US})
                   AS avg_hours_approval_to_carrier,
               avg((epoch_us(order_delivered_customer_ts) - epoch_us(order_delivered_carrier_ts)) / {_HOUR_US})
                   AS avg_hours_carrier_to_customer
        FROM stg_orders GROUP BY 1""",
    "partitioned_item_fact_write": f"""
        SELECT *, {_month_of_key('order_purchase_date_key')} AS purchase_month FROM fact_order_items""",
}

_ORDER_COLUMNS = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"
)

STANDALONE: dict[str, str] = {
    "resent_orders_report": """
        SELECT order_id, count(*) AS versions, count(DISTINCT order_purchase_timestamp) AS distinct_purchase_times,
               min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
               arg_min_null(order_status, _loaded_at) AS first_status, arg_max_null(order_status, _loaded_at) AS last_status
        FROM shop_orders GROUP BY order_id HAVING count(*) >= 2""",
    "untranslated_categories": """
        SELECT p.product_category_name, count(*) AS products FROM products p
        WHERE p.product_category_name IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
        GROUP BY 1""",
    "run_summary": """
        SELECT source_table, rows_loaded, status, run_finished_at FROM load_audit_log
        WHERE run_started_at > (SELECT max(run_started_at) FROM load_audit_log) - INTERVAL 1 HOUR
        ORDER BY run_finished_at DESC NULLS FIRST""",
    "load_history_by_table": """
        SELECT source_table, CAST(date_trunc('month', run_started_at) AS DATE) AS run_month, count(*) AS runs,
               count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
               count(*) FILTER (WHERE status IS NULL) AS unfinished,
               CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
               CAST(coalesce(sum(rows_rejected), 0) AS BIGINT) AS rows_rejected,
               max((epoch_us(run_finished_at) - epoch_us(run_started_at)) / 60000000.0) AS max_minutes
        FROM load_audit_log GROUP BY 1, 2""",
    "gate_failure_breakdown": """
        WITH named AS (
            SELECT DISTINCT id, source_table, run_started_at, split_part(part, ': ', 1) AS check_name
            FROM (SELECT id, source_table, run_started_at, unnest(string_split(error_message, '; ')) AS part
                  FROM load_audit_log WHERE status = 'failed' AND error_message IS NOT NULL))
        SELECT source_table, check_name, count(*) AS failed_runs, min(run_started_at) AS first_failed_at,
               max(run_started_at) AS last_failed_at
        FROM named GROUP BY 1, 2""",
    "geolocation_zip_summary": """
        WITH g AS (
            SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
                   trim(geolocation_zip_code_prefix, ' ') AS zip_prefix
            FROM geolocation)
        SELECT t.zip_prefix, t.rows, t.rows - d.distinct_rows AS exact_repeats, t.states, t.avg_lat, t.avg_lng
        FROM (SELECT zip_prefix, count(*) AS rows, count(DISTINCT upper(trim(geolocation_state, ' '))) AS states,
                     CAST(sum(geolocation_lat) AS DOUBLE) / count(geolocation_lat) AS avg_lat,
                     CAST(sum(geolocation_lng) AS DOUBLE) / count(geolocation_lng) AS avg_lng
              FROM g GROUP BY zip_prefix) t
        JOIN (SELECT zip_prefix, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM g) GROUP BY zip_prefix) d
          ON t.zip_prefix IS NOT DISTINCT FROM d.zip_prefix""",
    "watermark_filter": f"SELECT {_ORDER_COLUMNS} FROM shop_orders",
    "batch_high_watermark": "SELECT max(order_purchase_timestamp) AS new_watermark, count(*) AS batch_rows FROM shop_orders",
    "orders_latest_upsert": f"""
        SELECT {_ORDER_COLUMNS}, _loaded_at FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1""",
    "load_orders_quarantine": f"""
        WITH checked AS (
            SELECT *, concat_ws('; ', CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
                                CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
                                CASE WHEN order_purchase_timestamp IS NULL THEN 'not_null:order_purchase_timestamp' END,
                                CASE WHEN order_status NOT IN {tuple(ORDER_STATUSES)} THEN 'accepted_values:order_status' END) AS failed
            FROM shop_orders),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id, failed = '' ORDER BY _loaded_at DESC) AS n FROM checked)
        SELECT order_id, _loaded_at, customer_id, order_status, order_purchase_timestamp,
               CASE WHEN failed = '' THEN 'unique:order_id' ELSE failed END AS failed_checks
        FROM ranked WHERE failed <> '' OR n > 1""",
    "orders_stream_ingest": f"SELECT {_ORDER_COLUMNS} FROM shop_orders",
}

STANDALONE["source_freshness"] = (
    "SELECT table_name, max_loaded_at, age_hours, CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 26 THEN 'pass' "
    "WHEN age_hours <= 50 THEN 'warn' ELSE 'error' END AS status FROM ("
    f"SELECT table_name, max_loaded_at, (epoch_us({AS_OF}) - epoch_us(max_loaded_at)) / {_HOUR_US} AS age_hours FROM ("
    + " UNION ALL ".join(
        f"SELECT '{s.table}' AS table_name, max(_loaded_at) AS max_loaded_at FROM {LANDING_FILES[s.table]}"
        for s in ALL_SPECS
    )
    + "))"
)


def _py_list(values) -> str:
    return str(list(values)).replace("'", "''")


def _gate_checks_sql(batches: dict[str, str] | None = None) -> str:
    """Every pre-load check over each export table taken as one batch (or the given batch queries)."""
    parts = []
    for spec in ALL_SPECS:
        name = spec.table
        src = f"({batches[spec.table]})" if batches and spec.table in batches else LANDING_FILES[spec.table]
        seq = 0
        for c in spec.not_null:
            seq += 1
            n = f"(SELECT count(*) FROM {src} b WHERE {c} IS NULL)"
            parts.append(f"SELECT 'not_null:{c}' AS check_name, '{name}' AS table_name, {n} AS failed_rows, "
                         f"CAST({n} AS VARCHAR) || ' null values in {c}' AS details, {seq} AS check_seq")
        if spec.unique:
            seq += 1
            key = ", ".join(spec.unique)
            n = f"(SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM {src} b GROUP BY {key}))"
            parts.append(f"SELECT 'unique:{'+'.join(spec.unique)}', '{name}', {n}, "
                         f"CAST({n} AS VARCHAR) || ' duplicate rows on {_py_list(spec.unique)}', {seq}")
        if spec.min_rows is not None:
            seq += 1
            rows = f"(SELECT count(*) FROM {src} b)"
            parts.append(f"SELECT 'row_count_min', '{name}', greatest({spec.min_rows} - {rows}, 0), "
                         f"CAST({rows} AS VARCHAR) || ' rows loaded, expected >= {spec.min_rows}', {seq}")
        if spec.accepted:
            seq += 1
            col, allowed = spec.accepted
            inlist = ", ".join(f"'{v}'" for v in allowed)
            n = f"(SELECT count(*) FROM {src} b WHERE {col} IS NOT NULL AND {col} NOT IN ({inlist}))"
            parts.append(f"SELECT 'accepted_values:{col}', '{name}', {n}, "
                         f"CAST({n} AS VARCHAR) || ' rows with {col} outside {_py_list(sorted(allowed))}', {seq}")
    union = " UNION ALL ".join(parts)
    return ("SELECT check_name, table_name, failed_rows = 0 AS passed, CAST(failed_rows AS BIGINT) AS failed_rows, details, "
            f"CAST(check_seq AS INTEGER) AS check_seq FROM ({union})")


DQ_SUITE = _gate_checks_sql()
STANDALONE["dq_suite"] = DQ_SUITE
for _q, _prefix in [("dq_not_null", "not_null:"), ("dq_unique", "unique:"), ("dq_row_count_min", "row_count_min"),
                    ("dq_accepted_values", "accepted_values:")]:
    STANDALONE[_q] = (f"SELECT check_name, table_name, passed, failed_rows, details FROM ({DQ_SUITE}) "
                      f"WHERE starts_with(check_name, '{_prefix}')")
STANDALONE["dq_gate"] = f"""
    SELECT table_name, bool_and(passed) AS passed,
           CAST(sum(CASE WHEN passed THEN 0 ELSE failed_rows END) AS BIGINT) AS rows_rejected,
           CASE WHEN bool_and(passed) THEN NULL
                ELSE string_agg(check_name || ': ' || details, '; ' ORDER BY check_seq) FILTER (WHERE NOT passed) END AS error_message
    FROM ({DQ_SUITE}) GROUP BY table_name"""


def _gate_sql(suite: str) -> str:
    return f"""
    SELECT table_name, bool_and(passed) AS passed,
           CAST(sum(CASE WHEN passed THEN 0 ELSE failed_rows END) AS BIGINT) AS rows_rejected,
           CASE WHEN bool_and(passed) THEN NULL
                ELSE string_agg(check_name || ': ' || details, '; ' ORDER BY check_seq) FILTER (WHERE NOT passed) END AS error_message
    FROM ({suite}) GROUP BY table_name"""


def _audit_rows_sql(gate: str, sizes: str) -> str:
    return f"""
    SELECT 'raw.' || g.table_name AS source_table, s.n AS rows_extracted,
           CASE WHEN g.passed THEN s.n ELSE 0 END AS rows_loaded, g.rows_rejected,
           CASE WHEN g.passed THEN 'success' ELSE 'failed' END AS status, g.error_message
    FROM ({gate}) g JOIN ({sizes}) s ON s.table_name = g.table_name"""


_SIZES = " UNION ALL ".join(
    f"SELECT '{s.table}' AS table_name, count(*) AS n FROM {LANDING_FILES[s.table]}" for s in ALL_SPECS
)
_FULL_REFRESH = (
    f"SELECT * FROM ({_audit_rows_sql(_gate_sql(DQ_SUITE), _SIZES)}) WHERE source_table <> 'raw.orders'"
)
_NEW_ORDERS = "SELECT * FROM shop_orders WHERE order_purchase_timestamp > TIMESTAMP '1970-01-01 00:00:00'"
_INCREMENTAL_GATE = _gate_sql(_gate_checks_sql({"orders": _NEW_ORDERS}))
_INCREMENTAL = f"""
    SELECT TIMESTAMP '1970-01-01 00:00:00' AS watermark_before,
           CASE WHEN g.passed AND b.n > 0 THEN b.w ELSE TIMESTAMP '1970-01-01 00:00:00' END AS watermark_after,
           'raw.orders' AS source_table, b.n AS rows_extracted, CASE WHEN g.passed THEN b.n ELSE 0 END AS rows_loaded,
           g.rows_rejected, CASE WHEN g.passed THEN 'success' ELSE 'failed' END AS status, g.error_message
    FROM ({_INCREMENTAL_GATE}) g, (SELECT count(*) AS n, max(order_purchase_timestamp) AS w FROM ({_NEW_ORDERS})) b
    WHERE g.table_name = 'orders'"""

_STATUS_LIST = ", ".join(f"'{v}'" for v in ORDER_STATUSES)
# One step per distinct load stamp: the batch is every row stamped up to the
# run and bought after the watermark the previous step left.
STANDALONE["daily_incremental_replay"] = f"""
    WITH RECURSIVE runs AS (
        SELECT t, row_number() OVER (ORDER BY t) AS i FROM (SELECT DISTINCT _loaded_at AS t FROM shop_orders)),
    steps(i, run_at, w, n, rejected) AS (
        SELECT CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP), TIMESTAMP '1970-01-01 00:00:00', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
        UNION ALL
        SELECT r.i, r.t, CASE WHEN b.rejected = 0 AND b.n > 0 THEN greatest(s.w, b.mx) ELSE s.w END, b.n, b.rejected
        FROM steps s JOIN runs r ON r.i = s.i + 1,
        LATERAL (
            SELECT count(*) AS n, max(order_purchase_timestamp) AS mx,
                   count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
                   + count(*) - (count(DISTINCT order_id) + CAST(count(*) FILTER (WHERE order_id IS NULL) > 0 AS INTEGER))
                   + count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ({_STATUS_LIST})) AS rejected
            FROM shop_orders o
            WHERE o._loaded_at <= r.t AND o.order_purchase_timestamp > s.w) b)
    SELECT run_at, w AS watermark_after, n AS rows_extracted, CASE WHEN rejected = 0 THEN n ELSE 0 END AS rows_loaded,
           CAST(rejected AS BIGINT) AS rows_rejected, CASE WHEN rejected = 0 THEN 'success' ELSE 'failed' END AS status
    FROM steps WHERE i > 0"""

STANDALONE["load_full_refresh"] = _FULL_REFRESH
STANDALONE["load_orders_incremental"] = _INCREMENTAL
STANDALONE["watermark_state"] = f"""
    SELECT 'raw.orders' AS source_table, 'order_purchase_timestamp' AS watermark_column,
           CASE WHEN status = 'success' AND rows_loaded > 0 THEN watermark_after ELSE TIMESTAMP '1970-01-01 00:00:00' END
               AS last_watermark_value,
           CASE WHEN status = 'success' AND rows_loaded > 0 THEN {AS_OF} END AS last_run_at,
           CASE WHEN status = 'success' AND rows_loaded > 0 THEN rows_loaded END AS last_run_row_count,
           CASE WHEN status = 'success' AND rows_loaded > 0 THEN 'success' END AS last_run_status
    FROM ({_INCREMENTAL})"""
STANDALONE["load_orders_backfill"] = f"""
    SELECT CASE WHEN g.passed AND b.n > 0 THEN b.w END AS watermark_after, 'raw.orders' AS source_table,
           b.n AS rows_extracted, CASE WHEN g.passed THEN b.n ELSE 0 END AS rows_loaded, g.rows_rejected,
           CASE WHEN g.passed THEN 'success' ELSE 'failed' END AS status, g.error_message
    FROM ({_gate_sql(DQ_SUITE)}) g, (SELECT count(*) AS n, max(order_purchase_timestamp) AS w FROM shop_orders) b
    WHERE g.table_name = 'orders'"""
STANDALONE["load_all_sources"] = f"""
    SELECT bool_or(status = 'failed') OVER () AS run_failed, * FROM (
        SELECT 'raw.orders' AS source_table, CAST(0 AS BIGINT) AS rows_extracted, CAST(0 AS BIGINT) AS rows_loaded,
               CAST(0 AS BIGINT) AS rows_rejected, 'success' AS status, CAST(NULL AS VARCHAR) AS error_message
        UNION ALL {_FULL_REFRESH})"""


def _tests() -> dict[str, str]:
    not_null = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
        for m, cols in NOT_NULL_TESTS for c in cols
    )
    unique = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1)) AS failures"
        for m, c in UNIQUE_TESTS
    )
    values = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(DISTINCT {c}) AS failures, "
        f"coalesce(list_sort(list(DISTINCT {c})), []::VARCHAR[]) AS bad_values FROM {m} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})"
        for m, c, allowed in ACCEPTED_VALUES_TESTS
    )
    rels = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, '{p}' AS parent, count(*) AS failures FROM {m} ch "
        f"WHERE ch.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{c} = ch.{c})"
        for m, c, p in RELATIONSHIP_TESTS
    )
    ranges = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} < {lo}"
        + (f" OR {c} > {hi}" if hi is not None else "")
        + f") AS failures FROM {m}"
        for m, c, lo, hi in RANGE_TESTS
    )
    report = " UNION ALL ".join(
        [
            f"SELECT 'not_null_' || model || '_' || column_name, model, column_name, failures FROM ({not_null})",
            f"SELECT 'unique_' || model || '_' || column_name, model, column_name, failures FROM ({unique})",
            f"SELECT 'accepted_values_' || model || '_' || column_name, model, column_name, failures FROM ({values})",
            f"SELECT 'relationships_' || model || '_' || column_name, model, column_name, failures FROM ({rels})",
            f"SELECT 'accepted_range_' || model || '_' || column_name, model, column_name, failures FROM ({ranges})",
            f"SELECT 'assert_order_value_matches_payments', 'fact_orders', NULL, count(*) FROM fact_orders "
            f"WHERE {_RECONCILED} AND {_GAP} > 1.00",
        ]
    )
    counts = " UNION ALL ".join(f"SELECT '{m}' AS model, count(*) AS rows FROM {m}" for m in MODELS if m not in
                                ("order_item_totals", "payment_totals", "review_summary"))
    return {
        "test_not_null": _with_models(not_null),
        "test_unique": _with_models(unique),
        "test_accepted_values": _with_models(values),
        "test_relationships": _with_models(rels),
        "test_accepted_range": _with_models(ranges),
        "test_report": _with_models(
            "SELECT test_name, model, column_name, CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({report}) t(test_name, model, column_name, failures)"
        ),
        "build_star_schema": _with_models(counts),
    }


_LATEST_ORDERS = "(SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1)"
_MOVING = ("order_delivered_carrier_date < d.ends AND (order_delivered_customer_date >= d.ends OR order_delivered_customer_date IS NULL "
           "AND lower(trim(order_status, ' ')) = 'shipped')")

STANDALONE["daily_operations"] = f"""
    WITH latest AS (SELECT * FROM {_LATEST_ORDERS}),
         priced AS (SELECT order_id, sum(CAST(round(price, 2) AS DECIMAL(12,2)) + CAST(round(freight_value, 2) AS DECIMAL(12,2))) AS value
                    FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0 GROUP BY 1),
         days AS (SELECT CAST(day AS DATE) AS day, day + INTERVAL 1 DAY AS ends FROM (SELECT unnest(generate_series(
                    date_trunc('day', min(order_purchase_timestamp))::TIMESTAMP, max(order_purchase_timestamp), INTERVAL 1 DAY)) AS day FROM latest)),
         sold AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS orders, sum(value) AS value FROM latest LEFT JOIN priced USING (order_id) GROUP BY 1),
         moving AS (SELECT d.day, count(*) AS n, count(*) FILTER (WHERE order_estimated_delivery_date < d.ends) AS overdue
                    FROM days d JOIN latest ON {_MOVING} GROUP BY 1)
    SELECT day, coalesce(orders, 0), CAST(coalesce(value, 0) AS DECIMAL(28,2)),
           CAST(sum(coalesce(value, 0)) OVER (ORDER BY day ROWS 27 PRECEDING) AS DECIMAL(28,2)), coalesce(n, 0), coalesce(overdue, 0)
    FROM days LEFT JOIN sold USING (day) LEFT JOIN moving USING (day)"""

STANDALONE["rows_missing_from_facts"] = """
    SELECT * FROM (
        SELECT 'order_items' AS table_name, order_id, CAST(order_item_id AS VARCHAR) AS record_id,
               concat_ws('; ', CASE WHEN price IS NULL THEN 'price missing' END, CASE WHEN price < 0 THEN 'price negative' END,
                         CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'order unknown' END) AS reasons,
               CAST(price AS DECIMAL(18,4)) AS amount FROM order_items i
        UNION ALL
        SELECT 'order_payments', order_id, CAST(payment_sequential AS VARCHAR),
               concat_ws('; ', CASE WHEN payment_value IS NULL THEN 'value missing' END, CASE WHEN payment_value < 0 THEN 'value negative' END),
               CAST(payment_value AS DECIMAL(18,4)) FROM order_payments
        UNION ALL
        SELECT 'order_reviews', order_id, review_id,
               CASE WHEN review_score IS NULL THEN 'score missing' WHEN NOT regexp_full_match(CAST(review_score AS VARCHAR), '[1-5]') THEN 'score invalid' ELSE '' END,
               NULL FROM order_reviews)
    WHERE reasons <> ''"""

STANDALONE["review_words"] = r"""
    WITH said AS (SELECT row_number() OVER () AS i, CAST(review_score AS INTEGER) <= 2 AS low,
                         nfc_normalize(lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''))) AS text
                  FROM order_reviews WHERE order_id IS NOT NULL AND CAST(review_score AS INTEGER) BETWEEN 1 AND 5
                    AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)),
         words AS (SELECT DISTINCT i, low, unnest(regexp_extract_all(text, '(?:\p{L}\p{M}*|\p{Nd})+')) AS word FROM said),
         total AS (SELECT count(*) AS n, count(*) FILTER (WHERE low) AS l FROM said)
    SELECT word, count(*), count(*) FILTER (WHERE low), CASE WHEN any_value(l) > 0 THEN (count(*) FILTER (WHERE low) / count(*)) / (any_value(l) / any_value(n)) END
    FROM words, total GROUP BY word"""

_ORDER_COLUMNS = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, "
                  "order_delivered_customer_date, order_estimated_delivery_date")

STANDALONE["orders_history"] = f"""
    WITH landed AS (SELECT {_ORDER_COLUMNS}, _loaded_at, row({_ORDER_COLUMNS}) AS now FROM shop_orders),
         begun AS (SELECT * FROM landed WINDOW w AS (PARTITION BY order_id ORDER BY _loaded_at)
                   QUALIFY row_number() OVER w = 1 OR now IS DISTINCT FROM lag(now) OVER w)
    SELECT {_ORDER_COLUMNS}, _loaded_at, lead(_loaded_at) OVER w, lead(_loaded_at) OVER w IS NULL FROM begun WINDOW w AS (PARTITION BY order_id ORDER BY _loaded_at)"""


def _daily_run(load_all: str, report: str) -> str:
    """The daily run at its default time over the export: after the load every refreshed
    table is fresh, so only the orders' newest stamp can age; tests see the same models."""
    return f"""
    WITH loaded AS (SELECT count(*) FILTER (WHERE status = 'failed') AS failed FROM ({load_all})),
         fresh AS (SELECT (epoch_us({AS_OF}) - epoch_us(max(_loaded_at))) / {_HOUR_US} AS age FROM shop_orders),
         tested AS (SELECT count(*) FILTER (WHERE status = 'fail') AS failing FROM ({report})),
         flags AS (SELECT l.failed, f.age, t.failing, l.failed = 0 AS load_ok,
                          l.failed = 0 AND f.age IS NOT NULL AND f.age <= 50 AS fresh_ok
                   FROM loaded l, fresh f, tested t)
    SELECT 'load' AS stage, CASE WHEN load_ok THEN 'success' ELSE 'failed' END AS status, CAST(failed AS BIGINT) AS failures FROM flags
    UNION ALL SELECT 'freshness', CASE WHEN NOT load_ok THEN 'skipped' WHEN NOT fresh_ok THEN 'failed'
                                       WHEN age > 26 THEN 'warn' ELSE 'success' END,
                     CAST(CASE WHEN load_ok AND NOT fresh_ok THEN 1 ELSE 0 END AS BIGINT) FROM flags
    UNION ALL SELECT 'build', CASE WHEN fresh_ok THEN 'success' ELSE 'skipped' END, CAST(0 AS BIGINT) FROM flags
    UNION ALL SELECT 'test', CASE WHEN NOT fresh_ok THEN 'skipped' WHEN failing > 0 THEN 'failed' ELSE 'success' END,
                     CAST(CASE WHEN fresh_ok THEN failing ELSE 0 END AS BIGINT) FROM flags
    UNION ALL SELECT 'summary', CASE WHEN fresh_ok AND failing = 0 THEN 'success' ELSE 'skipped' END, CAST(0 AS BIGINT) FROM flags"""


def reference_sql() -> dict[str, str]:
    """Named query -> DuckDB SQL stating its result."""
    out = {name: _model_query(name) for name in MODELS if name != "dim_date"}
    out.update({name: _with_models(body) for name, body in REPORTS.items()})
    out.update(STANDALONE)
    out.update(_tests())
    out["daily_elt_run"] = _daily_run(out["load_all_sources"], out["test_report"])
    return out
