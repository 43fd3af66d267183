"""Keys take little room, both stored and while they are compared."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from martforge.operators import model_tests as mt
from martforge.plans.warehouse import Warehouse


def test_keys_are_stored_in_about_half_their_length(spark, tmp_path):
    keys = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("key"))
    table = Warehouse(spark, str(tmp_path)).mart("keys")
    table.replace(keys)
    size = sum(len(open(f, "rb").read()) for f in glob.glob(f"{table.path}/*.parquet"))
    assert size < 20_000 * 22
    assert table.read().exceptAll(keys).isEmpty()


def test_values_that_only_look_alike_as_hex_are_not_repeats(spark):
    values = ["ab01", "AB01", "aB01", "0ab", "ab", "", "x", "x", "cd", "cd", "cd", "CD", "CD", None, None]
    df = spark.createDataFrame([(v,) for v in values], "key string")
    assert mt.unique_failures(df, "m", "key").first().failures == 3
