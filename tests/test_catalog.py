"""Models published under lasting names, as other sessions see them."""

from __future__ import annotations

import pytest

from martforge.plans import loading
from martforge.plans.catalog import SCHEMA_OF, named_models, publish_by_name
from martforge.plans.models import StarSchema
from martforge.plans.warehouse import Warehouse
from martforge.schemas import SPECS_BY_TABLE
from martforge.session import configure
from martforge.sources.landing import LandingZone
from tests.conftest import data_dir, make_source

TODAY = "2026-01-02"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_another_session_reads_every_model(spark, scale):
    zone = LandingZone(spark, data_dir(scale))
    for _ in range(2):  # publishing again replaces and never doubles
        publish_by_name(spark, zone, TODAY, buckets=4)
    models, other = StarSchema(spark, zone, today=TODAY), configure(spark.newSession())
    assert not other.catalog.tableExists("stg_orders")
    for name, schema in SCHEMA_OF.items():
        expected = models.model(name)
        expected.createOrReplaceGlobalTempView("expected")
        found, wanted = other.table(f"{schema}.{name}"), other.table("global_temp.expected")
        assert found.schema.simpleString() == wanted.schema.simpleString(), name
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty(), name
    kinds = {(r.schema_name, r.kind) for r in named_models(spark).collect()}
    assert kinds == {("staging", "view"), ("intermediate", "view"), ("marts", "table")}


def test_joined_facts_move_no_rows(spark):
    publish_by_name(spark, LandingZone(spark, data_dir("sf0.001")), TODAY, buckets=4)
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = session.sql("SELECT * FROM marts.fact_orders JOIN marts.fact_payments USING (order_id)")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_views_follow_the_landing_tables_and_tables_stay(spark, tmp_path):
    """Over a warehouse's own tables, through loads, a backfill included."""
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def order(n):
        return {"order_id": f"o{n}", "customer_id": "c", "order_status": "created", "order_purchase_timestamp": f"2025-01-0{n} 00:00:00"}

    for table in SPECS_BY_TABLE:
        if table == "orders":
            loading.load_orders_incremental(wh, make_source(spark, table, [order(1)]), "2025-02-01 00:00:00")
        else:
            wh.raw_table(table).land(spark.createDataFrame([], wh.raw_table(table).schema), "all", history=1)
            wh.raw_table(table).empty(1)
    publish_by_name(spark, wh, TODAY, buckets=2)
    loading.load_orders_incremental(wh, make_source(spark, "orders", [order(1), order(2)]), "2025-02-02 00:00:00")
    assert spark.table("staging.stg_orders").count() == 2 and spark.table("marts.fact_orders").count() == 1
    loading.load_orders_incremental(wh, make_source(spark, "orders", [order(3)]), "2025-02-03 00:00:00", full_refresh=True)
    assert [r.order_id for r in spark.table("staging.stg_orders").collect()] == ["o3"]
