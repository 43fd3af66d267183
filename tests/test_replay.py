"""The set-based replay against a brute-force loop over the same runs."""

from __future__ import annotations

import datetime as dt

from martforge.plans.replay import replay_incremental
from martforge.schemas import ORDER_STATUSES
from tests.conftest import as_multiset, data_dir, make_landing


def brute_force(rows):
    """Run the daily loads one after another, exactly as the loader would."""
    runs = sorted({r["_loaded_at"] for r in rows})
    w = dt.datetime(1970, 1, 1)
    report, landed = [], []
    for t in runs:
        batch = [r for r in rows if r["_loaded_at"] <= t and r["order_purchase_timestamp"] is not None
                 and r["order_purchase_timestamp"] > w]
        nulls = [sum(1 for r in batch if r[c] is None) for c in ("order_id", "customer_id")]
        keys = [r["order_id"] for r in batch]
        dups = len(keys) - len(set(keys))
        bad = sum(1 for r in batch if r["order_status"] is not None and r["order_status"] not in ORDER_STATUSES)
        fails = [c for c in nulls + [dups, bad] if c > 0]
        if fails:
            report.append((t, w, len(batch), 0, sum(fails), "failed"))
            continue
        if batch:
            w = max(w, max(r["order_purchase_timestamp"] for r in batch))
            landed += [(r["order_id"], t) for r in batch]
        report.append((t, w, len(batch), len(batch), 0, "success"))
    return report, landed


def check(spark, history):
    runs, landed = replay_incremental(history)
    expected, expected_landed = brute_force([r.asDict() for r in history.collect()])
    assert as_multiset(runs.collect()) == as_multiset(expected)
    assert as_multiset(landed.select("order_id", "_loaded_at").collect()) == as_multiset(expected_landed)


def t(day, hour=3):
    return dt.datetime(2024, 1, day, hour)


def test_replay_with_twice_landed_batch_and_a_late_failure(spark):
    rows = [
        {"order_id": "a", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": t(1, 1), "_loaded_at": t(1)},
        {"order_id": "b", "customer_id": "c", "order_status": None, "order_purchase_timestamp": t(1, 2), "_loaded_at": t(1)},
        {"order_id": "a", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": t(1, 1), "_loaded_at": t(2)},
        {"order_id": "b", "customer_id": "c", "order_status": None, "order_purchase_timestamp": t(1, 2), "_loaded_at": t(2)},
        {"order_id": "a", "customer_id": "c", "order_status": "shipped", "order_purchase_timestamp": t(3, 1), "_loaded_at": t(4)},
        {"order_id": "x", "customer_id": "c", "order_status": "created", "order_purchase_timestamp": None, "_loaded_at": t(4)},
        {"order_id": "d", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": t(5, 1), "_loaded_at": t(5)},
        {"order_id": "d", "customer_id": "c", "order_status": "shipped", "order_purchase_timestamp": t(5, 2), "_loaded_at": t(5)},
        {"order_id": "e", "customer_id": "c", "order_status": "Delivered", "order_purchase_timestamp": t(6, 1), "_loaded_at": t(6)},
        {"order_id": "f", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": t(2, 1), "_loaded_at": t(7)},
    ]
    check(spark, make_landing(spark, "orders", rows))


def test_replay_all_passing(spark):
    rows = [
        {"order_id": f"o{i}", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": t(i, 1), "_loaded_at": t(i)}
        for i in range(1, 8)
    ]
    check(spark, make_landing(spark, "orders", rows))


def test_replay_matches_brute_force_on_test_tables(spark):
    for scale in ("sf0.001", "odd"):
        check(spark, spark.read.parquet(f"{data_dir(scale)}/shop_orders.parquet"))
