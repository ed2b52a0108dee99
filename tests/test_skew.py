"""Balanced joins give the same rows as plain joins."""

import pytest

from tessel.operators.skew import balanced_join, key_salts


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_key_hot_on_both_sides(spark, how):
    # Key 7 is hot on both sides, key 3 on the small side only; nulls and unmatched keys included.
    big = spark.createDataFrame([(7 if i % 3 else i % 11, i) for i in range(900)] + [(None, -1), (99, 1)], "k bigint, a bigint")
    small = spark.createDataFrame([(7, i) for i in range(80)] + [(3, i) for i in range(900)] + [(None, 9), (50, 1)],
                                  "k bigint, b bigint")
    salts = {r["k"]: max(r["_left"], r["_right"]) for r in key_salts(big, small, "k", how).collect()}
    assert salts[7] > 1
    want = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
    assert sorted(map(tuple, balanced_join(big, small, "k", how).collect()), key=str) == want


def test_empty_sides(spark):
    rows = spark.createDataFrame([(1, 2)], "k bigint, a bigint")
    other = rows.withColumnRenamed("a", "b")
    assert balanced_join(rows.limit(0), other, "k").count() == 0
    assert balanced_join(rows, other.limit(0), "k", "left").count() == 1
