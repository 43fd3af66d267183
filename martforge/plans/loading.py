"""Gated loads into the landing layer, with audit trail and watermark state.

* ``load_full_refresh`` gates a whole source and, if it passes, replaces its
  landing table; a failed gate keeps the previous contents.
* ``load_orders_incremental`` keeps only orders bought strictly after the
  stored watermark, gates that batch, appends it and advances the watermark.
  The gate reads only the checked columns of a source; the rest is read once,
  by the write.
* Each load of orders is numbered after the state that it starts from and lands
  as a partition of that number.  If it stops before the new state is saved, the
  next load has the same number, so it replaces what had landed.
* ``load_orders_incremental(..., full_refresh=True)`` is the backfill: all
  history is gated and replaces the table, and the watermark is reset.  The
  number says which state belongs to a history, so a stop before the state is
  saved doesn't make the next load start from the old watermark.
* ``load_all`` runs orders first, then the eight full refreshes; every gate
  decides alone, a load that raises is audited as failed like any other, and
  the run fails if any load failed.

Only the few check-result rows and one (count, max) row reach the driver;
data rows stay on the executors.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from martforge.functions import ntz
from martforge.operators import quality
from martforge.plans.warehouse import Warehouse
from martforge.schemas import (
    AUDIT_SCHEMA,
    DQ_LOG_SCHEMA,
    FULL_REFRESH_SPECS,
    LANDING_SCHEMAS,
    ORDERS_SPEC,
    WATERMARK_EPOCH,
    WATERMARK_SCHEMA,
    LoadSpec,
)
from martforge.sources.conform import conform
from martforge.sources.csv import read_csv_source
from martforge.sources.files import FileSystem


@dataclass
class LoadOutcome:
    """The audit values of one attempted load (plus the orders watermark)."""

    source_table: str
    rows_extracted: int
    rows_loaded: int
    rows_rejected: int
    status: str
    error_message: str | None
    watermark_before: _dt.datetime | None = None
    watermark_after: _dt.datetime | None = None


def as_datetime(now: str | _dt.datetime) -> _dt.datetime:
    return now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))


def watermark_filter(batch: DataFrame, watermark: _dt.datetime | str | None, column: str) -> DataFrame:
    """Rows whose ``column`` is strictly after ``watermark``; every row when there is none.

    NULL times drop out whenever a watermark is given.  The comparison is
    on a zone-less literal, so it is pushed down to the Parquet scan.
    """
    if watermark is None:
        return batch
    return batch.where(F.col(column) > ntz(watermark))


def batch_high_watermark(batch: DataFrame, column: str) -> DataFrame:
    """One row: the newest ``column`` value (NULL when empty) and the row count."""
    return batch.agg(F.max(column).alias("new_watermark"), F.count(F.lit(1)).alias("batch_rows"))


# ---- state ---------------------------------------------------------------------------
def current_watermark(wh: Warehouse, source_table: str = "raw.orders") -> Row:
    """The latest state row of ``source_table``, seeding the epoch row when there is none."""
    state = wh.watermarks
    if state.exists():
        rows = (
            state.read()
            .where(F.col("source_table") == source_table)
            .agg(F.max_by(F.struct(*[c for c in WATERMARK_SCHEMA.fieldNames()]), "seq").alias("s"))
            .first()
        )
        if rows and rows["s"] is not None:
            return rows["s"]
    seed = Row(
        source_table=source_table,
        watermark_column=ORDERS_SPEC.incremental_column,
        last_watermark_value=_dt.datetime.fromisoformat(WATERMARK_EPOCH),
        last_run_at=None,
        last_run_row_count=None,
        last_run_status=None,
        seq=1,
    )
    state.append(wh.spark.createDataFrame([seed], WATERMARK_SCHEMA))
    return seed


def _save_watermark(wh: Warehouse, prior: Row, value: _dt.datetime, now: _dt.datetime, rows: int) -> None:
    row = Row(
        source_table=prior["source_table"],
        watermark_column=prior["watermark_column"],
        last_watermark_value=value,
        last_run_at=now,
        last_run_row_count=rows,
        last_run_status="success",
        seq=int(prior["seq"]) + 1,
    )
    wh.watermarks.append(wh.spark.createDataFrame([row], WATERMARK_SCHEMA))


def _recovered_watermark(wh: Warehouse, state: Row, now: _dt.datetime) -> Row:
    """``state``, or the one that a backfill would have saved if it hadn't stopped after landing its rows."""
    orders = wh.raw_table(ORDERS_SPEC.table)
    if orders.newest_history() <= state["seq"]:
        return state
    done = batch_high_watermark(orders.read(), ORDERS_SPEC.incremental_column).first()
    _save_watermark(wh, state, done["new_watermark"] or state["last_watermark_value"], now, int(done["batch_rows"]))
    return current_watermark(wh, state["source_table"])


# ---- logs ------------------------------------------------------------------------------
def log_checks(wh: Warehouse, results: list[Row], run_at: _dt.datetime, first: int | None = None) -> None:
    if first is None:
        first = wh.take_ids(wh.dq_results, len(results))
    rows = [
        Row(
            id=first + i,
            check_name=r["check_name"],
            table_name=r["table_name"],
            run_at=run_at,
            passed=r["passed"],
            failed_rows=r["failed_rows"],
            details=r["details"],
        )
        for i, r in enumerate(results)
    ]
    if rows:
        wh.dq_results.append(wh.spark.createDataFrame(rows, DQ_LOG_SCHEMA))


def _audit(wh: Warehouse, outcome: LoadOutcome, started: _dt.datetime, elapsed: float, row_id: int | None = None) -> None:
    row = Row(
        id=row_id if row_id is not None else wh.take_ids(wh.audit_log, 1),
        source_table=outcome.source_table,
        run_started_at=started,
        run_finished_at=started + _dt.timedelta(seconds=elapsed),
        rows_extracted=outcome.rows_extracted,
        rows_loaded=outcome.rows_loaded,
        rows_rejected=outcome.rows_rejected,
        status=outcome.status,
        error_message=outcome.error_message,
    )
    wh.audit_log.append(wh.spark.createDataFrame([row], AUDIT_SCHEMA))


def _gate(batch: DataFrame, spec: LoadSpec, present: list[str]) -> tuple[list[Row], int, bool, int, str | None]:
    """Run every check of ``batch`` in one pass; decide the gate from the few result rows.

    ``present`` are the columns the source itself carried; a declared column
    it lacked fails its check even though the conformed batch holds it as NULL.
    """
    checked = quality.check_batch(batch, spec, with_size=True, present=present)
    results = sorted(checked.collect(), key=lambda r: r["check_seq"])
    rows = int(results[0]["batch_rows"]) if results else int(batch.count())
    failed = [r for r in results if not r["passed"]]
    rejected = sum(int(r["failed_rows"]) for r in failed)
    message = "; ".join(f"{r['check_name']}: {r['details']}" for r in failed) or None
    return results, rows, not failed, rejected, message


# ---- loads -----------------------------------------------------------------------------
def load_full_refresh(
    wh: Warehouse, spec: LoadSpec, source: DataFrame | None, now, ids: tuple[int, int] | None = None
) -> LoadOutcome | None:
    """Gate ``source`` and replace ``raw.<table>`` with it if every check passes.

    A missing source (``None``) is skipped as a success and writes no audit
    row.  ``ids`` are pre-reserved (audit id, first check-result id).
    """
    if source is None:
        return None
    audit_id, first_check_id = ids if ids else (None, None)
    started = as_datetime(now)
    clock = time.monotonic()
    batch = conform(source, spec.table, ntz(started))
    results, rows, passed, rejected, message = _gate(batch, spec, source.columns)
    log_checks(wh, results, started, first_check_id)
    if not passed:
        outcome = LoadOutcome(spec.source_table, rows, 0, rejected, "failed", message)
    else:
        wh.raw_table(spec.table).land(batch, "all", history=1)  # its only partition
        outcome = LoadOutcome(spec.source_table, rows, rows, 0, "success", None)
    _audit(wh, outcome, started, time.monotonic() - clock, audit_id)
    return outcome


def load_orders_incremental(
    wh: Warehouse, source: DataFrame | None, now, full_refresh: bool = False, stop_after_append: bool = False
) -> LoadOutcome | None:
    """Load orders newer than the stored watermark (or, with ``full_refresh``, all of them).

    ``stop_after_append`` ends the run right after the append, before state
    and audit are written, the way a crash there would.
    """
    if source is None:
        return None
    spec = ORDERS_SPEC
    started = as_datetime(now)
    clock = time.monotonic()
    state = _recovered_watermark(wh, current_watermark(wh, spec.source_table), started)
    before = state["last_watermark_value"]
    column = spec.incremental_column
    batch = conform(source, spec.table, ntz(started))
    if not full_refresh:
        batch = watermark_filter(batch, before, column)
    results, rows, passed, rejected, message = _gate(batch, spec, source.columns)
    log_checks(wh, results, started)
    if not passed:
        outcome = LoadOutcome(spec.source_table, rows, 0, rejected, "failed", message, before, before)
        _audit(wh, outcome, started, time.monotonic() - clock)
        return outcome

    table, number, after = wh.raw_table(spec.table), int(state["seq"]) + 1, before
    if rows > 0:
        written = Observation("written")  # gathered by the write itself
        observed = batch.observe(written, F.max(column).alias("watermark"))
        table.land(observed, str(number), history=number if full_refresh else None)
        after = written.get["watermark"]
    elif full_refresh:
        table.empty(number)
    if stop_after_append:
        return None
    if rows > 0 or full_refresh:
        _save_watermark(wh, state, after, started, rows)
    outcome = LoadOutcome(spec.source_table, rows, rows, 0, "success", None, before, after)
    _audit(wh, outcome, started, time.monotonic() - clock)
    return outcome


def load_orders_quarantine(wh: Warehouse, source: DataFrame, now) -> tuple[LoadOutcome, DataFrame]:
    """A backfill that sets bad rows aside instead of rejecting the batch.

    ``source`` holds all order history and, as ``arrived_at``, when each row
    came.  Good rows replace ``raw.orders``: one per order id, the last to
    arrive.  All others go to the quarantine table, with the checks they failed.
    The audit row says 'partial' if there are any.  Returns the outcome and the
    rows set aside.
    """
    spec, started, clock = ORDERS_SPEC, as_datetime(now), time.monotonic()
    state = _recovered_watermark(wh, current_watermark(wh, spec.source_table), started)
    number = int(state["seq"]) + 1
    judged = wh.meta(f"judged_orders/{number}")
    judged.replace(quality.row_verdicts(source, spec, "arrived_at"))
    rows = judged.read()
    good, bad = rows.where("failed_checks IS NULL"), rows.where("failed_checks IS NOT NULL")
    results, extracted, _, _, message = _gate(rows.drop("arrived_at", "failed_checks"), spec, source.columns)
    log_checks(wh, results, started)

    aside = wh.quarantine(spec.table)
    rejected = bad.count()
    if rejected:
        aside.land(bad, str(number))
    table = wh.raw_table(spec.table)
    if extracted > rejected:
        table.land(conform(good.drop("arrived_at", "failed_checks"), spec.table, ntz(started)), str(number), history=number)
    else:
        table.empty(number)
    high = batch_high_watermark(good, spec.incremental_column).first()["new_watermark"] or state["last_watermark_value"]
    _save_watermark(wh, state, high, started, extracted - rejected)
    outcome = LoadOutcome(
        spec.source_table, extracted, extracted - rejected, rejected, "partial" if rejected else "success", message,
        state["last_watermark_value"], high)
    _audit(wh, outcome, started, time.monotonic() - clock)
    return outcome, bad


def sync_orders(wh: Warehouse, source: DataFrame, now) -> tuple[LoadOutcome, DataFrame]:
    """Land what incremental loads missed: orders that came late, and later changes to landed ones.

    ``source`` holds each order once, as it is now.  Orders that ``raw.orders``
    lacks ('missing') or holds with other values ('changed') form the batch,
    whatever the watermark.  If it passes the gate, it lands whole, and changed
    rows replace the stored ones; all others keep their load stamp.  An order that
    ``raw.orders`` holds several times and that changed fails the gate.  Returns
    the outcome and the landed rows with their ``change``.

    The batch is stored before anything lands.  A run that stops is put right by
    running again: what has landed is no longer missing, and the watermark is
    taken from the table.
    """
    spec, started, clock = ORDERS_SPEC, as_datetime(now), time.monotonic()
    state = _recovered_watermark(wh, current_watermark(wh, spec.source_table), started)
    table, before, number = wh.raw_table(spec.table), state["last_watermark_value"], int(state["seq"]) + 1
    names = LANDING_SCHEMAS[spec.table].fieldNames()
    stored = table.read().select(F.col("order_id").alias("_id"), F.struct(*names).alias("_stored"))
    matched = source.select(*names).join(stored, F.col("order_id") == F.col("_id"), "left")
    change = F.when(F.col("_id").isNull(), "missing").when(~F.col("_stored").eqNullSafe(F.struct(*names)), "changed")
    compared = wh.meta(f"order_changes/{uuid.uuid4().hex}")
    compared.replace(matched.select(change.alias("change"), *names).where("change IS NOT NULL"))
    changes = compared.read()

    results, rows, passed, rejected, message = _gate(changes.drop("change"), spec, source.columns)
    log_checks(wh, results, started)
    if not passed:
        outcome = LoadOutcome(spec.source_table, rows, 0, rejected, "failed", message, before, before)
        _audit(wh, outcome, started, time.monotonic() - clock)
        return outcome, changes.limit(0)
    if rows:
        table.amend(conform(changes.drop("change"), spec.table, ntz(started)), "order_id", f"sync-{number}")
    high = batch_high_watermark(table.read(), spec.incremental_column).first()["new_watermark"]
    after = max(before, high) if high else before
    if rows or after > before:
        _save_watermark(wh, state, after, started, rows)
    outcome = LoadOutcome(spec.source_table, rows, rows, 0, "success", None, before, after)
    _audit(wh, outcome, started, time.monotonic() - clock)
    return outcome, changes


def _attempt(wh: Warehouse, spec: LoadSpec, now, audit_id: int | None, load: Callable[[], LoadOutcome | None]) -> LoadOutcome | None:
    """The outcome of ``load``; if it raises, a failed one with the error's text, audited."""
    clock = time.monotonic()
    try:
        return load()
    except Exception as error:  # whatever is wrong with one source must not keep the others from loading
        outcome = LoadOutcome(spec.source_table, 0, 0, 0, "failed", f"{type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}")
        _audit(wh, outcome, as_datetime(now), time.monotonic() - clock, audit_id)
        return outcome


#: A source table, or a function that opens it when its turn comes.
Source = DataFrame | Callable[[], DataFrame]


def _opened(source: Source | None) -> DataFrame | None:
    return source() if callable(source) else source


def _refresh(wh: Warehouse, spec: LoadSpec, source: Source, now, ids: tuple[int, int]) -> LoadOutcome | None:
    return load_full_refresh(wh, spec, _opened(source), now, ids)


def load_all(
    wh: Warehouse,
    sources: dict[str, Source | None],
    now,
    full_refresh: bool = False,
    parallelism: int = 4,
) -> tuple[list[LoadOutcome], bool]:
    """Orders first (incremental, or backfill with ``full_refresh``), then the eight full refreshes.

    The eight refreshes are independent, so they are submitted as concurrent
    Spark jobs (``parallelism`` at a time) and share the cluster; their audit
    and check-result ids are reserved up front in load order, so the logs read
    the same as a sequential run.  Returns the outcomes of the attempted loads
    and whether the run failed.
    """
    outcomes = [_attempt(wh, ORDERS_SPEC, now, None, lambda: load_orders_incremental(wh, _opened(sources.get("orders")), now, full_refresh=full_refresh))]
    present = [s for s in FULL_REFRESH_SPECS if sources.get(s.table) is not None]
    ids = {s.table: (wh.take_ids(wh.audit_log, 1), wh.take_ids(wh.dq_results, s.check_count)) for s in present}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(_attempt, wh, s, now, ids[s.table][0], partial(_refresh, wh, s, sources[s.table], now, ids[s.table]))
            for s in present
        ]
        outcomes += [f.result() for f in futures]
    done = [o for o in outcomes if o is not None]
    return done, any(o.status != "success" for o in done)


def load_csv_sources(wh: Warehouse, csv_root: str, now) -> DataFrame:
    """One gated load from the CSV folders ``<csv_root>/<table>/``: each source lands whole or not at all.

    Returns the audit values of every source read, and ``landed_rows``, what
    its landing table then holds.  A folder that does not exist is skipped; one
    that can't be read fails alone.
    """
    fs, root = FileSystem(wh.spark), csv_root.rstrip("/")
    sources = {t: partial(read_csv_source, wh.spark, f"{root}/{t}", t) for t in LANDING_SCHEMAS if fs.exists(f"{root}/{t}")}
    outcomes, _ = load_all(wh, sources, now)
    counts = [(o.source_table, wh.table(o.source_table.removeprefix("raw.")).count()) for o in outcomes]
    landed = wh.spark.createDataFrame(counts, "source_table string, landed_rows bigint")
    return outcomes_frame(wh.spark, outcomes).join(landed, "source_table")


def land_csv_sources(wh: Warehouse, csv_root: str, now) -> DataFrame:
    """Land every source folder ``<csv_root>/<table>/`` as its landing table, stamped ``now``.

    Each table is replaced whole; a folder that does not exist is skipped.
    Returns one row per landed table with its row count.
    """
    fs = FileSystem(wh.spark)
    counts = []
    for table in LANDING_SCHEMAS:
        folder = f"{csv_root.rstrip('/')}/{table}"
        if not fs.exists(folder):
            continue
        target = wh.raw_table(table)
        target.land(read_csv_source(wh.spark, folder, table).withColumn("_loaded_at", ntz(now)), "all", history=1)
        counts.append((table, target.read().count()))
    return wh.spark.createDataFrame(counts, "table_name string, rows_landed bigint")


def outcomes_frame(spark: SparkSession, outcomes: list[LoadOutcome], run_failed: bool | None = None) -> DataFrame:
    """Audit values of load outcomes as a DataFrame (a handful of rows)."""
    cols = "source_table string, rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, status string, error_message string"
    rows = [
        {k: v for k, v in asdict(o).items() if k not in ("watermark_before", "watermark_after")} for o in outcomes
    ]
    df = spark.createDataFrame(rows, cols)
    if run_failed is not None:
        df = df.select(F.lit(run_failed).alias("run_failed"), *df.columns)
    return df
