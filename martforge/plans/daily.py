"""The scheduled end-to-end run: load, freshness, build, test, summary.

Each stage runs only when the stages before it passed (a freshness warning
does not stop the run, an error does).  There is no catch-up of missed days:
one call is one run as of ``now``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import ntz
from martforge.operators import audit
from martforge.operators.freshness import freshness
from martforge.plans.loading import load_all
from martforge.plans.models import StarSchema
from martforge.plans.star_build import publish_star_schema, test_report
from martforge.plans.warehouse import Warehouse
from martforge.schemas import ALL_SPECS


def warehouse_freshness(wh: Warehouse, now) -> DataFrame:
    parts = [freshness(spec.table, wh.table(spec.table), ntz(now)) for spec in ALL_SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_run(
    spark: SparkSession,
    wh: Warehouse,
    sources: dict[str, DataFrame | None],
    now,
    today,
    full_refresh: bool = False,
) -> DataFrame:
    """Run every stage in order; one row per stage with its status and failure count."""
    report: list[tuple[str, str, int]] = []
    go = True

    outcomes, failed = load_all(wh, sources, now, full_refresh=full_refresh)
    n_failed = sum(1 for o in outcomes if o.status != "success")
    report.append(("load", "failed" if failed else "success", n_failed))
    go = not failed

    if go:
        fresh = warehouse_freshness(wh, now).collect()
        errors = sum(1 for r in fresh if r["status"] == "error")
        warns = sum(1 for r in fresh if r["status"] == "warn")
        report.append(("freshness", "failed" if errors else ("warn" if warns else "success"), errors))
        go = errors == 0
    else:
        report.append(("freshness", "skipped", 0))

    schema = StarSchema(spark, wh, today=today)
    if go:
        publish_star_schema(wh, schema)
        report.append(("build", "success", 0))
    else:
        report.append(("build", "skipped", 0))

    if go:
        failing = test_report(schema).where(F.col("status") == "fail").count()
        report.append(("test", "failed" if failing else "success", failing))
        go = failing == 0
    else:
        report.append(("test", "skipped", 0))

    if go:
        audit.run_summary(wh.audit_log.read(), ntz(now)).createOrReplaceTempView("run_summary")
        report.append(("summary", "success", 0))
    else:
        report.append(("summary", "skipped", 0))

    return spark.createDataFrame(report, "stage string, status string, failures bigint")
