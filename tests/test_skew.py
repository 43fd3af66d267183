"""Hot-key detection and salted lookups against a plain join."""

from __future__ import annotations

from martforge.operators.skew import hot_keys, salted_lookup
from tests.conftest import as_multiset


def lines(spark):
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 50}")) for i in range(3000)]
    return spark.createDataFrame(rows, "line int, k string")


def test_hot_keys_finds_a_third_of_rows(spark):
    keys = hot_keys(lines(spark), "k", share=0.05, fraction=0.5)
    assert "hot" in keys and len(keys) <= 20


def test_salted_lookup_equals_plain_join(spark):
    fact = lines(spark)
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(40)], "k string, v string")
    plain = fact.join(dim, "k", "left")
    for hot in ([], ["hot"], ["hot", "k1", "missing"]):
        salted = salted_lookup(fact, dim, "k", hot, buckets=8, spread_by=["line"])
        assert sorted(salted.columns) == sorted(plain.columns)
        assert as_multiset(salted.select(*plain.columns).collect()) == as_multiset(plain.collect())


def test_small_tables_have_no_hot_keys(spark):
    rows = spark.createDataFrame([(f"k{i % 40}",) for i in range(800)], "k string")
    assert hot_keys(rows, "k") == []
    assert hot_keys(rows, "k", share=0.01, fraction=0.9) == []


def test_hot_keys_of_several_columns_in_one_sample(spark):
    from martforge.operators.skew import hot_keys_by_column

    rows = [(f"p{i % 40}" if i % 2 else "P", "S" if i % 3 == 0 else f"s{i % 90}", None) for i in range(4000)]
    df = spark.createDataFrame(rows, "product_id string, seller_id string, empty string")
    hot = hot_keys_by_column(df, ["product_id", "seller_id", "empty"], share=0.2, fraction=0.5)
    assert hot["product_id"] == ["P"] and hot["seller_id"] == ["S"] and hot["empty"] == []
