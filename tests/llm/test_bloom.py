"""Tests for Bloom filter accuracy and for the equivalence of prefiltered and regular joins."""

import pytest

from hoopcast.llm.bloom import BloomFilter, attach_to_few
from hoopcast.operators.skew import Lookup


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(5_000), ["id"], 5_000)
    df = spark.range(105_000)
    matched_ids = {row.id for row in bloom_filter.admitted(df).collect()}
    assert matched_ids >= set(range(5_000)) and len(matched_ids) < 6_000
    assert bloom_filter.refused(df).count() == 105_000 - len(matched_ids)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_undersized_filter_does_not_change_join_result(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr("hoopcast.llm.bloom.MAX_WORDS", 3)
    df = spark.range(900).selectExpr("nullif(if(id % 3 = 0, 0, id), 7) AS key", "id")
    lookup_df = spark.range(0, 900, 10).selectExpr("id AS key", "-id AS value")
    joined_df = attach_to_few(df, Lookup.of(lookup_df, "key"), how)
    assert (
        joined_df.orderBy("id").collect()
        == df.join(lookup_df, "key", how).orderBy("id").collect()
    )
