"""Pre-load data-quality gates.

A batch is checked before it may replace or extend its landing table:
required columns not NULL, a unique key within the batch, a minimum size and,
for orders, the raw status in the allowed set.  Every check of a batch is
evaluated in one pass: the batch is grouped by its unique key (map-side
partial aggregation keeps a hot key from landing in one task), and the null
and status counts ride along as partial sums, so a single shuffle yields all
results.  Any failed check rejects the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.schemas import DQ_RESULT_SCHEMA, LoadSpec


def _py_list(values) -> str:
    """Render names the way the audit log has always shown them: ['a', 'b']."""
    return str(list(values))


def _result(name: str, table: str, failed: Column, details: Column, seq: int) -> Column:
    failed = failed.cast("long")
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        (failed == 0).alias("passed"),
        failed.alias("failed_rows"),
        details.alias("details"),
        F.lit(seq).cast("int").alias("check_seq"),
    )


def check_batch(
    batch: DataFrame,
    spec: LoadSpec,
    table_name: str | None = None,
    with_size: bool = False,
    present: list[str] | None = None,
    kinds: set[str] | None = None,
) -> DataFrame:
    """All gate results for one batch, numbered by ``check_seq`` in run order.

    Run order: not-null columns as declared, then the unique key, then the
    minimum size (or, for orders, the accepted statuses).  A declared column
    absent from the batch fails its check with the batch size as count.
    ``with_size`` adds the batch row count as ``batch_rows`` to every result.
    ``present`` names the columns the source file really had (by default the
    batch's own columns), for batches already conformed to the landing table.
    ``kinds`` limits the results to some check kinds (not_null, unique,
    row_count_min, accepted_values); without the unique check no shuffle is
    needed.  ``check_seq`` keeps its full-suite numbering either way.
    """
    table = table_name or spec.table
    present = set(batch.columns if present is None else present)
    wanted = kinds or {"not_null", "unique", "row_count_min", "accepted_values"}
    key = list(spec.unique)
    key_ok = bool(key) and all(c in present for c in key) and "unique" in wanted

    # Per-row indicator counts that are summed after grouping on the key.
    partial = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(spec.not_null):
        if c in present:
            partial.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
    if spec.accepted and spec.accepted[0] in present:
        col, allowed = spec.accepted
        partial.append(F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).alias("_bad"))

    if key_ok:
        grouped = batch.groupBy(*key).agg(*partial)
        totals = grouped.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in grouped.columns if c.startswith("_")],
            F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("_dups"),
        )
    else:
        totals = batch.agg(*partial)

    n = F.col("_rows")
    results: list[Column] = []
    seq = 0
    for i, c in enumerate(spec.not_null):
        seq += 1
        name = f"not_null:{c}"
        if "not_null" not in wanted:
            continue
        if c in present:
            cnt = F.col(f"_null{i}")
            results.append(_result(name, table, cnt, F.concat(cnt.cast("string"), F.lit(f" null values in {c}")), seq))
        else:
            results.append(_result(name, table, n, F.lit(f"column {c} missing"), seq))
    if key:
        seq += 1
    if key and "unique" in wanted:
        if key_ok:
            cnt = F.col("_dups")
            details = F.concat(cnt.cast("string"), F.lit(f" duplicate rows on {_py_list(key)}"))
            results.append(_result("unique:" + "+".join(key), table, cnt, details, seq))
        else:
            missing = [c for c in key if c not in present]
            results.append(_result(f"unique:{_py_list(key)}", table, n, F.lit(f"missing columns {_py_list(missing)}"), seq))
    if spec.min_rows is not None:
        seq += 1
    if spec.min_rows is not None and "row_count_min" in wanted:
        short = F.greatest(F.lit(spec.min_rows) - n, F.lit(0))
        details = F.concat(n.cast("string"), F.lit(f" rows loaded, expected >= {spec.min_rows}"))
        results.append(_result("row_count_min", table, short, details, seq))
    if spec.accepted:
        seq += 1
    if spec.accepted and "accepted_values" in wanted:
        col, allowed = spec.accepted
        name = f"accepted_values:{col}"
        if col in present:
            cnt = F.col("_bad")
            details = F.concat(cnt.cast("string"), F.lit(f" rows with {col} outside {_py_list(sorted(allowed))}"))
            results.append(_result(name, table, cnt, details, seq))
        else:
            results.append(_result(name, table, n, F.lit(f"column {col} missing"), seq))

    if not results:
        return batch.sparkSession.createDataFrame([], DQ_RESULT_SCHEMA)
    out = totals.select(F.inline(F.array(*results)), n.cast("long").alias("batch_rows"))
    cols = [F.col(f.name).cast(f.dataType) for f in DQ_RESULT_SCHEMA.fields]
    return out.select(*cols, "batch_rows") if with_size else out.select(*cols)


def row_verdicts(batch: DataFrame, spec: LoadSpec, newest_by: str) -> DataFrame:
    """``batch`` with ``failed_checks``: the names of the checks that a row fails, joined by '; ', NULL for a good row.

    Among rows that pass everything else, the one with the greatest ``newest_by``
    of each unique key is good and the others fail the unique check.  Rows that
    tie are told apart by their other columns, so the order of rows doesn't matter.
    """
    names = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null]
    if spec.accepted:
        column, allowed = spec.accepted
        names.append((f"accepted_values:{column}", F.col(column).isNotNull() & ~F.col(column).isin(*allowed)))
    checked = batch.withColumn("failed_checks", F.concat_ws("; ", *[F.when(bad, F.lit(name)) for name, bad in names]))
    good, bad = checked.where("failed_checks = ''"), checked.where("failed_checks <> ''")
    first = Window.partitionBy(*spec.unique).orderBy(F.desc(newest_by), *[F.col(c) for c in batch.columns])
    repeated = F.when(F.row_number().over(first) > 1, F.lit("unique:" + "+".join(spec.unique)))
    return good.withColumn("failed_checks", repeated).unionByName(bad)


def gate(results: DataFrame) -> DataFrame:
    """Per batch: accept or reject it whole.

    ``rows_rejected`` sums the counts of the failed checks (a row can count
    twice); ``error_message`` joins '{check_name}: {details}' of the failed
    checks with '; ' in check order, NULL when the batch passed.
    """
    failed = ~F.col("passed")
    msg = F.when(failed, F.struct("check_seq", F.concat_ws(": ", "check_name", "details").alias("text")))
    agg = results.groupBy("table_name").agg(
        F.bool_and("passed").alias("passed"),
        F.sum(F.when(failed, F.col("failed_rows")).otherwise(F.lit(0))).cast("long").alias("rows_rejected"),
        F.array_sort(F.collect_list(msg)).alias("_failures"),
    )
    return agg.select(
        "table_name",
        "passed",
        "rows_rejected",
        F.when(~F.col("passed"), F.array_join(F.transform("_failures", lambda s: s["text"]), "; ")).alias(
            "error_message"
        ),
    )
