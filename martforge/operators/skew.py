"""Lookups that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a seller with a
third of all order lines would make one task do a third of the join.  The
lookup here finds such hot keys from a small sample of the big side and
spreads only their rows over ``buckets`` salted partitions; the matching
dimension rows are copied once per bucket.  Other keys join as usual.

The hot-key list is bounded by construction: at most ``1 / share`` values can
each hold ``share`` of the rows.  Detection only steers the plan; the join
result is the same whatever keys it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.01
DEFAULT_SAMPLE = 0.02
DEFAULT_BUCKETS = 32
LEAST_COUNT = 50
_SALT = "_salt"


def hot_keys(df: DataFrame, column: str, share: float = DEFAULT_SHARE, fraction: float = DEFAULT_SAMPLE, seed: int = 11) -> list:
    """Values of ``column`` estimated (from a sample) to hold at least ``share`` of the non-NULL rows."""
    return hot_keys_by_column(df, [column], share, fraction, seed)[column]


def hot_keys_by_column(
    df: DataFrame, columns: list[str], share: float = DEFAULT_SHARE, fraction: float = DEFAULT_SAMPLE, seed: int = 11
) -> dict[str, list]:
    """Hot values of several columns of one table, from one sample and in one job.

    A value is hot if it holds at least ``share`` of its column's sampled
    non-NULL values and occurs ``LEAST_COUNT`` times among them; below that a
    share says nothing, and the table is too small to need salting.  Shares add
    up to one, so at most 1 / share values per column can pass.
    """
    pairs = df.select(*columns).sample(fraction=fraction, seed=seed).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull())
    totals = pairs.groupBy("c").agg(F.count("*").alias("total"))
    counts = pairs.groupBy("c", "v").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    out: dict[str, list] = {c: [] for c in columns}
    for r in counts.join(totals, "c").where(F.col("n") >= F.col("total") * share).collect():
        out[r["c"]].append(r["v"])
    return out


def salted_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    hot: list,
    buckets: int = DEFAULT_BUCKETS,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """``fact`` left-joined to ``dim`` on ``on``, with the rows of ``hot`` keys spread over ``buckets``.

    ``spread_by`` are fact columns whose hash picks a row's bucket (all fact
    columns by default), so a recomputed task puts every row in the same
    bucket again.
    """
    if not hot:
        return fact.join(dim, on=on, how="left")
    is_hot = F.col(on).isin(*hot)
    cols = spread_by or fact.columns
    salt = F.when(is_hot, F.pmod(F.xxhash64(*cols), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_fact = fact.withColumn(_SALT, salt)
    salted_dim = dim.withColumn(_SALT, F.explode(spread))
    return salted_fact.join(salted_dim, on=[on, _SALT], how="left").drop(_SALT)
