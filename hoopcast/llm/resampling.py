"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Target
and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, with probability proportional to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.batches import (
    Columns,
    chunks,
    map_batches,
    map_chunks,
    columns_to_numpy,
)
from hoopcast.llm.tables import checkpoint_and_count, select_texts, with_position
from hoopcast.llm.words import TokenizedChunk, compute_ngram_hashes

NUM_BUCKETS = 1 << 16
# Average pseudo-count per bucket in the target model's prior, which follows the raw distribution.
PRIOR_PER_BUCKET = 1.0


def count_ngrams(docs: DataFrame, n_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the n-grams of all documents per hash bucket, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(n_buckets, np.int64)
        for chunk in chunks(batches):
            totals += np.bincount(
                hash_ngrams(chunk["text"], n_buckets)[0], minlength=n_buckets
            )
        nonzero_buckets = np.flatnonzero(totals)
        yield {"bucket": nonzero_buckets, "n": totals[nonzero_buckets]}

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_partition, "bucket int, n bigint"
    )
    total_counts = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n"))
    bucket_ids, bucket_counts = columns_to_numpy(total_counts.toArrow(), "bucket", "n")
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_ids] = bucket_counts
    return counts


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, n_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target distribution is smoothed towards the raw one, so an empty target gives ratios of one.
    """
    raw_counts = count_ngrams(raw_docs, n_buckets) + 1.0
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_ngrams(target_docs, n_buckets) + PRIOR_PER_BUCKET * n_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Compute each document's ``n_ngrams`` and ``log_weight``. Both are zero for empty or null text.

    Long texts are not truncated, and duplicate rows are weighted separately. Rows with a null id
    are skipped, other columns are ignored, and empty input returns no rows.
    """

    def compute_chunk_weights(chunk: pa.RecordBatch) -> Columns:
        bucket_ids, ngram_rows = hash_ngrams(chunk["text"], len(log_ratios))
        return {
            "doc_id": chunk["doc_id"],
            "n_ngrams": np.bincount(ngram_rows, minlength=len(chunk)),
            "log_weight": np.bincount(ngram_rows, log_ratios[bucket_ids], len(chunk)),
        }

    return map_chunks(
        select_texts(docs),
        compute_chunk_weights,
        "doc_id bigint, n_ngrams bigint, log_weight double",
    )


def sample_gumbel_top_k(
    weights: DataFrame,
    *,
    k: int | None = None,
    share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``k`` rows, or the fraction ``share``, of ``compute_importance_weights`` output.

    Returns all rows with their Gumbel-perturbed ``sample_key``, zero-based ``draw`` rank and
    ``selected`` flag. The noise is a hash of the seed and ``doc_id``, so task retries are
    deterministic. Texts without n-grams rank last, ties go to the lower id, duplicate rows are
    ranked separately, and a ``k`` larger than the row count selects every row.
    """
    if (k is None) == (share is None):
        raise ValueError("give either k or share")
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id), 12) + 0.5d) / {2**52}"
    )
    columns = ("doc_id", "n_ngrams", "log_weight")
    perturbed, n_rows = checkpoint_and_count(
        weights.selectExpr(
            *columns, f"log_weight - ln(-ln({uniform_sql})) AS sample_key"
        )
    )
    sample_size = round(share * n_rows) if k is None else k
    with_sort_keys = perturbed.selectExpr(
        "*", "n_ngrams = 0 AS is_empty", "-sample_key AS falling_key"
    )
    return with_position(
        with_sort_keys, ["is_empty", "falling_key", "doc_id"]
    ).selectExpr(
        *perturbed.columns, "position AS draw", f"position < {sample_size} AS selected"
    )


def hash_ngrams(chunk: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and row index of each unigram and bigram. Punctuation runs count as tokens."""
    tokens = TokenizedChunk.of(chunk, punctuation=True)
    hashes, rows = tokens.hashes(), tokens.rows()
    is_same_row = rows[:-1] == rows[1:]
    ngram_hashes = np.concatenate(
        [hashes, compute_ngram_hashes(hashes, 2)[is_same_row]]
    )
    return (ngram_hashes % np.uint64(n_buckets)).view(np.int64), np.concatenate(
        [rows, rows[1:][is_same_row]]
    )
