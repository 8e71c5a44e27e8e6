"""Test importance weights against reference n-gram counts, and the Gumbel top-k distribution."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopcast.llm.queries import IS_HELD_OUT, importance_sample, read_table
from hoopcast.llm.resampling import (
    fit_log_ratios,
    sample_gumbel_top_k,
    hash_ngrams,
    compute_importance_weights,
)
from hoopcast.llm.words import TokenizedChunk
from tests.llm import plain


def test_word_hashes_are_equal_only_for_equal_words():
    words = ["a", "b", "ab", "été", "abcdefgh", "abcdefghi", "12345678abcdefghABCDEFGX"]
    words += ["12345678abcdefgxabcdefgh", "z" * 999, "z" * 1000]
    chunk = TokenizedChunk.of(
        pa.array(["", " ".join(words), "", "…".join(words).upper() + "!", "a"])[1:]
    )
    assert list(chunk.counts) == [10, 0, 10, 1]
    hashes = list(chunk.hashes())
    assert len(set(hashes)) == 10 and hashes == hashes[:10] * 2 + hashes[:1]


def test_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    rng, n_buckets = random.Random(9), 64
    raw_texts = [plain.generate_text(rng, rng.randrange(30), 40) for _ in range(30)]

    def count_buckets(texts):
        ngrams = [
            g for text in texts for g in (*zip(text.split()), *pairwise(text.split()))
        ]
        return Counter(
            hash_ngrams(pa.array([" ".join(g)]), n_buckets)[0][-1] for g in ngrams
        )

    raw_counts = count_buckets(raw_texts)
    target_counts = count_buckets(raw_texts[:8])

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + n_buckets)
        target_prob = (target_counts[bucket] + n_buckets * raw_prob) / (
            target_counts.total() + n_buckets
        )
        return math.log(target_prob / raw_prob)

    docs = plain.documents(spark, enumerate(raw_texts))
    weights = compute_importance_weights(
        docs, fit_log_ratios(docs.where("doc_id < 8"), docs, n_buckets)
    )
    expected = [
        sum(n * log_ratio(bucket) for bucket, n in count_buckets([text]).items())
        for text in raw_texts
    ]
    assert [row.log_weight for row in sorted(weights.collect())] == pytest.approx(
        expected
    )


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    weights = spark.range(60_000).selectExpr(
        "id doc_id", "1 n_ngrams", "ln(1 + id % 3) log_weight"
    )
    sample = sample_gumbel_top_k(weights, k=1_800).toPandas().sort_values("draw")
    assert (
        list(sample.draw) == list(range(60_000))
        and sample.sample_key.is_monotonic_decreasing
    )
    selected_ids = sample.doc_id[sample.selected]
    assert Counter(selected_ids % 3) == pytest.approx({0: 300, 1: 600, 2: 900}, abs=60)

    def sample_ids(df, seed):
        return set(
            sample_gumbel_top_k(df, share=0.03, seed=seed)
            .where("selected")
            .toPandas()
            .doc_id
        )

    assert (
        sample_ids(weights.repartition(5), 0)
        == set(selected_ids)
        != sample_ids(weights, 1)
    )


def test_sample_matches_reference_gumbel_top_k(spark):
    def gumbel_key(row):
        hash_value = 42
        for value in (7, row.doc_id):
            hash_value = xxh64_intdigest(
                value.to_bytes(8, "little", signed=True), hash_value
            )
        return row.log_weight - math.log(-math.log(((hash_value >> 12) + 0.5) / 2**52))

    weights = spark.range(-500, 500).selectExpr(
        "id doc_id", "1 n_ngrams", "sin(id) log_weight"
    )
    expected = sorted(weights.collect(), key=gumbel_key, reverse=True)[:100]
    actual = (
        sample_gumbel_top_k(weights, k=100, seed=7)
        .where("selected")
        .orderBy("draw")
        .collect()
    )
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]


def test_handles_edge_case_rows_and_empty_target(spark):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (8, "long " * 400_000),
    ]
    docs = plain.documents(spark, rows)
    weights = compute_importance_weights(docs, fit_log_ratios(docs.limit(0), docs))
    sample = sample_gumbel_top_k(weights, k=7).collect()
    assert [row.log_weight for row in sample] == pytest.approx([0] * 10, abs=1e-6)
    assert sorted(row.doc_id for row in sample if not row.selected) == [0, 1, 2]


def test_sample_favors_high_quality_documents(spark, league_dir):
    labels = read_table(spark, league_dir, "labels")
    sample = importance_sample(spark, league_dir).join(labels, "doc_id").toPandas()
    assert sample.selected[sample.quality == 1].mean() > 0.95
    assert sample.selected[sample.quality == 0].mean() < 0.25


def test_sample_favors_high_quality_held_out_documents(spark, league_dir, tmp_path):
    source_dir = Path(league_dir).with_name("sf0.1")
    labels = read_table(spark, str(source_dir), "labels")
    labels.where(f"NOT {IS_HELD_OUT}").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    held_out_df = importance_sample(spark, str(tmp_path)).join(
        labels.where(IS_HELD_OUT), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(selected))")).collect()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.25
