"""Tests for Merkle proof verification and manifest diffs. All rows are synthetic."""

from collections import Counter

import pytest

from hoopcast.llm import audits
from hoopcast.llm.audits import diff_manifests, verify_proofs
from hoopcast.llm.merkle import build_manifest, get_root_hash, verify_documents
from hoopcast.runtime import create_local_df
from tests.llm import plain
from tests.llm.test_merkle import SCHEMA, table

FAN_OUT = 4
ROWS = [
    (n, [None, "a", "b"][n % 3], "en", n, plain.EDGE_CASE_TEXTS[n % 8])
    for n in range(30)
]
ROWS += [(7, "copies", None, None, "again")] * 12 + [
    (None, "a", "", 0, "long é" * 200_000)
]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(table(spark, ROWS), fan_out=FAN_OUT).coalesce(2).checkpoint()


def expected_changes(old, new):
    added, removed = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((new, old), (old, new))
    )
    return Counter(
        (doc_id, added[doc_id], removed[doc_id]) for doc_id in added | removed
    )


def actual_changes(old, new):
    return Counter(map(tuple, diff_manifests(old, new).collect()))


def test_verifies_only_unmodified_rows_with_valid_proofs(spark, capsys):
    reference = plain.build_merkle_proofs(ROWS, FAN_OUT)
    row, _, root, proof = reference[0]
    (position, siblings), *parent_proof = proof
    bad_proofs = [
        [(bad_pos, siblings), *parent_proof]
        for bad_pos in (position + 1, -1, 2**31 - 1, None)
    ]
    bad_proofs += [
        None,
        [],
        parent_proof,
        [(position, None), *parent_proof],
        [None],
        reference[1][3],
    ]
    invalid = [(*row, bad_proof) for bad_proof in bad_proofs] + [
        (*row[:4], "forged", proof)
    ]
    valid = [(*row, proof) for row, _, _, proof in reference]
    schema = f"{SCHEMA}, proof array<struct<place: int, siblings: string>>"
    df = create_local_df(spark, valid + invalid, schema).selectExpr(
        "*", "1 AS leaf", "1 AS verified"
    )
    result_df = verify_proofs(df, root.upper())
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [row.verified for row in result_df.collect()] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert verify_proofs(df.limit(0), root).collect() == []


def test_manifest_proofs_verify_document_subset(spark, manifest):
    docs_df = table(spark, ROWS)
    proofs_df = verify_documents(manifest, docs_df).selectExpr(
        "doc_id", "proof AS evidence"
    )
    subset_df = docs_df.where("source = 'b'").join(proofs_df, "doc_id")
    result_df = verify_proofs(subset_df, get_root_hash(manifest), proof="evidence")
    assert [row.verified for row in result_df.collect()] == [True] * 10


def test_manifest_diff_matches_row_level_diff(spark, manifest, as_if_large):
    rows = [row for row in ROWS[1:-6] if row[1] != "b"]
    rows += [
        (2, "moved", *ROWS[2][2:]),
        (99, "a", None, None, None),
        (None,) * 5,
        ROWS[3],
    ]
    new_manifest = (
        build_manifest(table(spark, rows), fan_out=FAN_OUT).coalesce(2).checkpoint()
    )
    assert actual_changes(manifest, new_manifest) == expected_changes(ROWS, rows)


def test_diff_traverses_single_path_for_one_modified_row(spark, manifest, monkeypatch):
    def netted_spy(hashes):
        diff = original_netted(hashes)
        row_counts.append(diff.table.count())
        return diff

    rows = [(*row[:4], "altered") if row[0] == 13 else row for row in ROWS]
    new_manifest = (
        build_manifest(table(spark, rows), fan_out=FAN_OUT).coalesce(2).checkpoint()
    )
    row_counts, original_netted = [], audits._netted
    monkeypatch.setattr(audits, "_netted", netted_spy)
    assert diff_manifests(manifest, new_manifest).collect() == [(13, 1, 1)]
    assert row_counts == [2] * 4


def test_diff_handles_identical_and_empty_manifests(spark, manifest):
    empty_df = manifest.limit(0)
    assert not actual_changes(manifest, manifest) and not actual_changes(
        empty_df, empty_df
    )
    assert actual_changes(empty_df, manifest) == expected_changes([], ROWS)
