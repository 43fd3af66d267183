"""Approximate reports within their stated bounds, and plan shape checks."""

from __future__ import annotations

import pytest

from martforge.operators import reports
from martforge.plans import queries
from tests.conftest import data_dir, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    con = duckdb_over(data_dir(scale))
    exact = dict(con.execute("""
        SELECT date_trunc('month', o.order_purchase_timestamp)::DATE, count(DISTINCT c.customer_unique_id)
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["purchase_month"]: r["buyers"] for r in queries.distinct_buyers_by_month_approx(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_quantiles_rank_bound(spark, scale):
    base = queries.schema_over(spark, data_dir(scale))
    rows = base.stg_orders.where("order_status = 'delivered' AND delivery_days IS NOT NULL").join(
        base.stg_customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select("customer_state", "delivery_days").collect()
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r["customer_state"], []).append(r["delivery_days"])
    got = {r["customer_state"]: r for r in queries.delivery_days_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["delivered_orders"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[state][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["revenue_late_rate_by_state_month", "seller_scorecard", "category_revenue_by_month", "dq_suite", "repeat_buyers"],
)
def test_no_python_or_cartesian_nodes(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_staging_filters_reach_the_scan(spark):
    plan = queries.stg_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan


def test_scan_reads_only_needed_columns(spark):
    df = queries.payment_totals(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "payment_installments" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_order_fact_shares_one_order_partitioning(spark):
    # Without broadcasts and run-time re-planning, the static plan shows every shuffle.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = queries.schema_over(spark, data_dir("sf0.001")).fact_orders
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # Orders, item sums, order versions, payments and reviews: one exchange each by
    # order id, all below joins that reuse it; then the customer lookup.
    assert plan.count("Exchange hashpartitioning(order_id") == 5
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert plan.count("Exchange") == 7


@pytest.fixture
def static_plans(spark):
    """Plans as for large tables: no broadcasts and no re-planning at run time."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}

    def plan(query) -> str:
        schema = queries.schema_over(spark, data_dir("sf0.001"))  # configures the session
        saved = {k: spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            return plan_text(query(schema))
        finally:
            for k, v in saved.items():
                spark.conf.set(k, v)

    return plan


def test_scorecard_looks_up_sellers_only(static_plans):
    plan = static_plans(lambda s: reports.seller_scorecard(s.line_items(seller=("seller_key", "known_seller_id", "seller_state"))))
    assert "hashpartitioning(seller_id" in plan
    assert "hashpartitioning(product_id" not in plan and "hashpartitioning(customer_id" not in plan


def test_revenue_by_state_looks_up_customers_once(static_plans):
    plan = static_plans(lambda s: reports.revenue_late_rate_by_state_month(s.order_rows(("customer_state",))))
    assert plan.count("Exchange hashpartitioning(customer_id") == 2  # the two sides of one join
    assert "customer_key" not in plan
