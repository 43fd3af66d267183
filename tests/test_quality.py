"""Pre-load gates and model tests, each with passing and failing input."""

from __future__ import annotations

from martforge.operators import model_tests as mt
from martforge.operators import quality
from martforge.schemas import ORDERS_SPEC, SPECS_BY_TABLE, LoadSpec
from tests.conftest import make_source


def results(df):
    return {r["check_name"]: r for r in df.collect()}


def test_unique_counts_surplus_rows_with_null_keys_equal(spark):
    batch = make_source(spark, "customers", [{"customer_id": k} for k in ["a", "a", "a", None, None]])
    r = results(quality.check_batch(batch, SPECS_BY_TABLE["customers"]))
    assert r["unique:customer_id"]["failed_rows"] == 3
    assert r["unique:customer_id"]["details"] == "3 duplicate rows on ['customer_id']"
    assert r["not_null:customer_id"]["failed_rows"] == 2
    assert r["row_count_min"]["passed"] is True


def test_composite_key_and_order(spark):
    batch = make_source(spark, "order_items", [
        {"order_id": "o", "order_item_id": "1", "product_id": "p"},
        {"order_id": "o", "order_item_id": "01", "product_id": "p"},
    ])
    rows = quality.check_batch(batch, SPECS_BY_TABLE["order_items"]).orderBy("check_seq").collect()
    assert [r["check_name"] for r in rows] == ["not_null:order_id", "not_null:product_id", "unique:order_id+order_item_id", "row_count_min"]
    assert all(r["passed"] for r in rows)


def test_accepted_values_counts_rows_case_sensitively(spark):
    batch = make_source(spark, "orders", [
        {"order_id": f"o{i}", "customer_id": "c", "order_purchase_timestamp": "2023-01-01 00:00:00", "order_status": s}
        for i, s in enumerate(["Delivered", "Delivered", None, "shipped"])
    ])
    r = results(quality.check_batch(batch, ORDERS_SPEC))
    bad = r["accepted_values:order_status"]
    assert (bad["passed"], bad["failed_rows"]) == (False, 2)
    assert bad["details"].startswith("2 rows with order_status outside ['approved', 'canceled'")
    assert "row_count_min" not in r


def test_missing_column_fails_with_batch_size(spark):
    batch = make_source(spark, "customers", [{"customer_id": str(i)} for i in range(5)]).drop("customer_id")
    r = results(quality.check_batch(batch, SPECS_BY_TABLE["customers"]))
    assert (r["not_null:customer_id"]["failed_rows"], r["not_null:customer_id"]["details"]) == (5, "column customer_id missing")
    assert r["unique:['customer_id']"]["details"] == "missing columns ['customer_id']"


def test_empty_batch(spark):
    batch = make_source(spark, "sellers", [])
    r = results(quality.check_batch(batch, SPECS_BY_TABLE["sellers"]))
    assert r["row_count_min"]["failed_rows"] == 1 and r["row_count_min"]["details"] == "0 rows loaded, expected >= 1"
    assert r["not_null:seller_id"]["passed"] and r["unique:seller_id"]["passed"]


def test_gate_joins_failures_in_check_order(spark):
    batch = make_source(spark, "order_payments", [{"order_id": None, "payment_sequential": "1"}] * 3)
    gate = quality.gate(quality.check_batch(batch, SPECS_BY_TABLE["order_payments"])).first()
    assert gate["passed"] is False and gate["rows_rejected"] == 5
    assert gate["error_message"] == (
        "not_null:order_id: 3 null values in order_id; "
        "unique:order_id+payment_sequential: 2 duplicate rows on ['order_id', 'payment_sequential']"
    )
    ok = quality.gate(quality.check_batch(make_source(spark, "geolocation", [{}]), LoadSpec("geolocation"))).first()
    assert (ok["passed"], ok["rows_rejected"], ok["error_message"]) == (True, 0, None)


def test_model_unique_counts_values(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", None, None, "b"]], "k string")
    assert mt.unique_failures(df, "m", "k").first()["failures"] == 1
    assert mt.not_null_failures(df, "m", ["k"]).first()["failures"] == 2


def test_model_accepted_values_lists_distinct(spark):
    df = spark.createDataFrame([(k,) for k in ["x", "x", None, "ok", "b"]], "k string")
    r = mt.accepted_values_failures(df, "m", "k", ["ok"]).first()
    assert (r["failures"], r["bad_values"]) == (2, ["b", "x"])


def test_relationships_count_every_orphan_row(spark):
    child = spark.createDataFrame([(k,) for k in ["a", "z", "z", None]], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert mt.relationship_failures(child, "c", "k", parent, "p").first()["failures"] == 2


def test_accepted_range(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 5, 6, None, -1]], "v int")
    assert mt.accepted_range_failures(df, "m", "v", 1, 5).first()["failures"] == 3
    assert mt.accepted_range_failures(df, "m", "v", 0).first()["failures"] == 1
