"""Order stream across restarts, latest-version merge, and CSV sources."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from martforge.plans.upsert import latest_orders, latest_versions, merge_latest
from martforge.plans.warehouse import Warehouse
from martforge.schemas import LANDING_SCHEMAS
from martforge.sources.csv import read_csv_source
from martforge.streaming.orders_stream import ingest_order_files, start_order_stream
from tests.conftest import as_multiset, data_dir, make_landing

COLS = LANDING_SCHEMAS["orders"].fieldNames()


def test_stream_restart_lands_each_row_once(spark, tmp_path):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet").select(*COLS)
    src = tmp_path / "incoming"
    src.mkdir()
    parts = orders.randomSplit([1.0, 1.0, 1.0], seed=7)

    def arrive(i):
        table = pa.Table.from_pandas(parts[i].toPandas(), preserve_index=False)
        pq.write_table(table, str(src / f"batch{i}.parquet"), coerce_timestamps="us")

    arrive(0)
    arrive(1)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    # First run lands the files present, one per micro-batch, then stops.
    q = start_order_stream(spark, str(src), wh, ckpt, max_files_per_trigger=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    arrive(2)
    landed = ingest_order_files(spark, str(src), wh, ckpt)
    assert as_multiset(landed.collect()) == as_multiset(orders.collect())
    again = ingest_order_files(spark, str(src), wh, ckpt)
    assert again.count() == orders.count()


def test_latest_version_merge_in_any_split(spark, tmp_path):
    rows = [
        {"order_id": "a", "order_status": "created", "order_purchase_timestamp": "2024-01-05 10:00:00", "_loaded_at": dt.datetime(2024, 1, 6)},
        {"order_id": "a", "order_status": "shipped", "order_purchase_timestamp": "2024-02-01 10:00:00", "_loaded_at": dt.datetime(2024, 2, 3)},
        {"order_id": "b", "order_status": None, "order_purchase_timestamp": None, "_loaded_at": dt.datetime(2024, 1, 20)},
        {"order_id": "b", "order_status": "delivered", "order_purchase_timestamp": "2023-12-30 10:00:00", "_loaded_at": dt.datetime(2024, 1, 1)},
        {"order_id": "c", "order_status": "delivered", "order_purchase_timestamp": "2023-11-30 10:00:00", "_loaded_at": dt.datetime(2024, 1, 1)},
    ]
    landed = make_landing(spark, "orders", rows)
    expected = as_multiset(latest_versions(landed).collect())
    assert expected == as_multiset(landed.where(F.col("order_status").isNull() | F.col("order_id").isin("c") | (F.col("order_status") == "shipped")).collect())
    for cut in (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 25)):
        target = latest_orders(spark, str(tmp_path / f"t{cut.day}"))
        merge_latest(target, landed.where(F.col("_loaded_at") <= cut))
        later = landed.where(F.col("_loaded_at") > cut)
        merge_latest(target, later)
        merge_latest(target, later)
        assert as_multiset(target.read().collect()) == expected


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    base = [
        {"order_id": f"o{m}", "order_status": "delivered", "order_purchase_timestamp": f"2024-0{m}-10 10:00:00",
         "_loaded_at": dt.datetime(2024, 6, 1)}
        for m in range(1, 6)
    ]
    target = latest_orders(spark, str(tmp_path / "t"))
    merge_latest(target, make_landing(spark, "orders", base))

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("part-*")}

    before = files()
    # A re-sent version of the March order moves it to May.
    resent = [{"order_id": "o3", "order_status": "shipped", "order_purchase_timestamp": "2024-05-20 10:00:00",
               "_loaded_at": dt.datetime(2024, 6, 2)}]
    touched = merge_latest(target, make_landing(spark, "orders", resent))
    assert sorted(touched) == ["2024-03", "2024-05"]
    changed = {p.parent.name for p, _ in before.items() ^ files().items()}
    assert changed == {"_part=2024-03", "_part=2024-05"}
    assert {r["order_id"]: r["order_status"] for r in target.read().collect()}["o3"] == "shipped"
    assert target.read().count() == 5


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        # Made-up review text with quotes, CR LF, accents, padding and empty text.
        {"review_id": "r1", "order_id": "o1", "review_score": "05", "review_comment_title": "",
         "review_comment_message": 'Produto "ótimo",\r\nchegou  ', "review_creation_date": "2024-01-01 00:00:00"},
        {"review_id": "r2", "order_id": "o2", "review_score": None, "review_comment_title": " a ",
         "review_comment_message": None, "review_answer_timestamp": "2024-01-02 03:04:05.123456"},
    ]
    src = make_landing(spark, "order_reviews", rows).drop("_loaded_at")
    path = str(tmp_path / "order_reviews")
    (src.select(*reversed(src.columns)).repartition(2).write.option("header", "true").option("escape", '"')
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    back = read_csv_source(spark, path, "order_reviews")
    assert back.columns == src.columns
    assert as_multiset(back.collect()) == as_multiset(src.collect())
    assert os.path.isdir(path)


def test_csv_files_with_different_column_orders(spark, tmp_path):
    rows = [{"seller_id": f"s{i}", "seller_zip_code_prefix": f"0{i}123", "seller_city": None if i == 2 else " x "} for i in range(4)]
    src = make_landing(spark, "sellers", rows).drop("_loaded_at")
    folder = tmp_path / "sellers"
    for i, cols in enumerate([src.columns, list(reversed(src.columns))]):
        part = src.where(F.col("seller_id").isin([f"s{2 * i}", f"s{2 * i + 1}"])).select(*cols)
        part.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(str(folder / f"w{i}"))
    # Gather both writes' part files into one folder, as files would arrive.
    flat = tmp_path / "flat"
    flat.mkdir()
    for i in range(2):
        for f in (folder / f"w{i}").glob("part-*"):
            (flat / f"{i}-{f.name}").write_bytes(f.read_bytes())
    back = read_csv_source(spark, str(flat), "sellers")
    assert as_multiset(back.collect()) == as_multiset(src.collect())
