"""Test that operators that number, salt or partition rows are deterministic after shuffle loss."""

import pytest

from hoopcast.llm import queries
from hoopcast.llm.merkle import build_manifest, verify_documents
from tests.support import assert_same_rows, losing_shuffles


def manifest_proofs(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    return verify_documents(build_manifest(docs), docs.where("doc_id % 7 > 0")).drop(
        "proof"
    )


QUERIES = (
    manifest_proofs,
    queries.personal_data,
    queries.importance_sample,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.shard_manifest,
    queries.simhash_groups,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_loss(
    spark, sample_dir, as_if_large, query
):
    baseline = query(spark, sample_dir).toArrow()
    with losing_shuffles(spark):
        recovered = query(spark, sample_dir).toArrow()
    assert_same_rows(recovered, baseline)
