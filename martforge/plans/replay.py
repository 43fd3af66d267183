"""Replay the daily incremental order loads over a landed history, as one set-based job.

Run ``t`` (one per distinct load stamp) sees every row stamped at or before
``t`` and loads those bought strictly after the watermark the previous run
left.  Instead of looping over runs, the replay uses two facts:

* While every run passes its gates, the watermark before run ``t`` is the
  running maximum purchase time of all earlier runs, so run ``t``'s batch is
  exactly the rows stamped ``t`` that are newer than that maximum.  Gate
  counts per run then come from one grouped aggregate.
* Every gate count can only grow when rows are added to a batch.  Once run
  ``f`` fails, the watermark stops moving and each later batch contains the
  failed one, so every later run fails too, with cumulative counts that are
  running sums over the runs.

So the replay costs two aggregations over the history, whatever the number
of runs, and only per-run summaries (one row per run) are ever ordered in a
single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import ntz
from martforge.schemas import ORDER_STATUSES, WATERMARK_EPOCH

PURCHASE = "order_purchase_timestamp"
RUN = "_loaded_at"


def _run_order() -> Window:
    return Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _gate_columns() -> dict:
    status = F.col("order_status")
    return {
        "n": F.count(F.lit(1)),
        "null_order_id": F.count_if(F.col("order_id").isNull()),
        "null_customer_id": F.count_if(F.col("customer_id").isNull()),
        "bad_status": F.count_if(status.isNotNull() & ~status.isin(*ORDER_STATUSES)),
    }


def _rejected(n_dups: F.Column) -> F.Column:
    counts = [F.col("null_order_id"), F.col("null_customer_id"), n_dups, F.col("bad_status")]
    return sum((F.when(c > 0, c).otherwise(F.lit(0)) for c in counts), F.lit(0)).cast("long")


def replay_incremental(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay daily incremental loads over ``history`` (landed orders with their stamps).

    Returns the run report (run_at, watermark_after, rows_extracted,
    rows_loaded, rows_rejected, status) and the rows the replay lands,
    stamped with the run that loaded them.
    """
    epoch = ntz(WATERMARK_EPOCH)
    rows = history.where(F.col(PURCHASE).isNotNull())

    # Optimistic watermarks: running maximum purchase time over earlier runs.
    per_run = history.groupBy(RUN).agg(F.max(PURCHASE).alias("run_max"))
    runs = per_run.select(
        RUN,
        F.coalesce(F.max("run_max").over(_run_order().rowsBetween(Window.unboundedPreceding, -1)), epoch).alias("w_before"),
    ).withColumn("w_before", F.greatest("w_before", epoch))

    batch = rows.join(runs, on=RUN, how="inner").where(F.col(PURCHASE) > F.col("w_before"))
    by_key = batch.groupBy(RUN, "order_id").agg(*[v.alias(k) for k, v in _gate_columns().items()])
    stats = by_key.groupBy(RUN).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") - 1).alias("dups"),
        F.sum("null_order_id").alias("null_order_id"),
        F.sum("null_customer_id").alias("null_customer_id"),
        F.sum("bad_status").alias("bad_status"),
    )
    optimistic = runs.join(stats, on=RUN, how="left").na.fill(
        0, ["n", "dups", "null_order_id", "null_customer_id", "bad_status"]
    )
    failed = (F.col("dups") > 0) | (F.col("null_order_id") > 0) | (F.col("null_customer_id") > 0) | (F.col("bad_status") > 0)
    first_failure = optimistic.where(failed).agg(F.min(RUN).alias("f"), F.min_by("w_before", RUN).alias("w_f")).first()

    batch_max = batch.groupBy(RUN).agg(F.max(PURCHASE).alias("batch_max"))
    passing = optimistic.join(batch_max, on=RUN, how="left").select(
        F.col(RUN).alias("run_at"),
        F.coalesce(F.greatest("w_before", "batch_max"), F.col("w_before")).alias("watermark_after"),
        F.col("n").cast("long").alias("rows_extracted"),
        F.col("n").cast("long").alias("rows_loaded"),
        F.lit(0).cast("long").alias("rows_rejected"),
        F.lit("success").alias("status"),
    )
    landed = batch.drop("w_before")
    if first_failure is None or first_failure["f"] is None:
        return passing, landed

    f, w_f = first_failure["f"], first_failure["w_f"]
    f_lit, w_lit = ntz(f), ntz(w_f)
    passing = passing.where(F.col("run_at") < f_lit)
    landed = landed.where(F.col(RUN) < f_lit)

    # From run f on, the batch is every row stamped up to t and newer than w_f.
    stuck = rows.where(F.col(PURCHASE) > w_lit)
    later_runs = per_run.where(F.col(RUN) >= f_lit).select(RUN)
    arrivals = stuck.groupBy(RUN).agg(*[v.alias(k) for k, v in _gate_columns().items()])
    first_seen = stuck.groupBy("order_id").agg(F.min(RUN).alias(RUN)).groupBy(RUN).agg(F.count(F.lit(1)).alias("new_keys"))
    cum = (
        per_run.select(RUN)
        .join(arrivals, on=RUN, how="left")
        .join(first_seen, on=RUN, how="left")
        .na.fill(0, ["n", "null_order_id", "null_customer_id", "bad_status", "new_keys"])
    )
    w = _run_order()
    cum = cum.select(
        RUN,
        *[F.sum(c).over(w).alias(c) for c in ["n", "null_order_id", "null_customer_id", "bad_status", "new_keys"]],
    ).join(later_runs, on=RUN, how="inner")
    failing = cum.select(
        F.col(RUN).alias("run_at"),
        w_lit.alias("watermark_after"),
        F.col("n").cast("long").alias("rows_extracted"),
        F.lit(0).cast("long").alias("rows_loaded"),
        _rejected(F.col("n") - F.col("new_keys")).alias("rows_rejected"),
        F.lit("failed").alias("status"),
    )
    return passing.unionByName(failing), landed
