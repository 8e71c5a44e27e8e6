"""Test Merkle manifests and proofs against a pure-Python reference. All rows are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from hoopcast.llm.merkle import build_manifest, get_root_hash, verify_documents
from hoopcast.runtime import session_settings, create_local_df
from tests.llm import plain

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
CLASHING_COLUMNS = (*plain.CLASHING_COLUMNS, "hash", "parent", "place", "tree", "leaf")


def table(spark, rows):
    docs = create_local_df(spark, rows, SCHEMA).repartition(3)
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def check_proofs(spark, rows, rows_to_verify, replacements, fan_out=16):
    """Compare proofs with the reference; ``replacements`` maps rows to new values (None if deleted)."""
    manifest = build_manifest(table(spark, rows), fan_out=fan_out)
    expected = []
    for row, subroot, root, proof in plain.build_merkle_proofs(rows, fan_out):
        candidate = replacements.get(row, row)
        computed_root = candidate and plain.compute_root_from_proof(
            plain.leaf_hash(candidate), proof
        )
        expected.append(
            (
                row[0],
                plain.leaf_hash(row),
                subroot,
                root,
                proof,
                computed_root,
                candidate == row,
            )
        )
    actual = verify_documents(manifest, table(spark, rows_to_verify)).collect()
    assert sorted(actual, key=lambda row: row[4]) == sorted(
        expected, key=lambda row: row[4]
    )
    assert get_root_hash(manifest) == (expected[0][3] if rows else None)


def test_boundary_source_sizes_with_modified_and_missing_rows(spark):
    rng = random.Random(33)
    sizes = {None: 2, "": 1, "B": 16, "a": 17, "\uffff": 1, "🙂": 257}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, source, rng.choice(["en", None]), rng.choice([-1, None]), text)
        for doc_id, source, text in zip(
            rng.sample(range(-500, 500), len(sources)),
            sources,
            plain.EDGE_CASE_TEXTS * 40,
        )
    ]
    rows.append((2**62, "a", "-", 0, "long é" * 500_000))
    replacements = {
        row: (*row[:4], "" if row[4] is None else row[4][:-1] + "!")
        for row in rows[::7]
    }
    replacements |= {rows[2]: None, rows[3]: (rows[3][0], "moved", *rows[3][2:])}
    rows_to_verify = [
        candidate for row in rows if (candidate := replacements.get(row, row))
    ]
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "5"}):
        check_proofs(
            spark,
            rows,
            [*rows_to_verify, (777, "new", None, None, "added")],
            replacements,
        )


def test_skewed_source_and_duplicate_ids(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.merkle._MIN_SLICE_LEAVES", 4)
    rows = [(n, "hot" if n % 2 else f"s{n % 10}", "en", n, "text") for n in range(30)]
    rows += [(5, "hot", "en", 0, "again")] * 9 + [
        (None, "hot", None, n, "no id") for n in (1, 2)
    ]
    modified_rows = [(5, "hot", "en", 5, text) for text in ("one", "other")]
    replacements = {
        rows[5]: min(modified_rows, key=plain.leaf_hash),
        rows[-1]: (None,) * 5,
    }
    rows_to_verify = (
        [row for row in rows if row not in replacements] + modified_rows + [(None,) * 5]
    )
    check_proofs(spark, rows, rows_to_verify, replacements, fan_out=3)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_empty_single_row_and_single_source_inputs(spark, n_rows):
    rows = [(n, "only", "en", 1, "x") for n in range(n_rows)]
    check_proofs(spark, rows, rows, {})


def test_stored_manifest_is_verified_with_recursive_cte(spark, tmp_path, capsys):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "string(id % 2) AS site", "'x' AS body"
    )
    fields = ("doc_id", "body")
    build_manifest(docs, fields, source="site").write.parquet(
        str(tmp_path / "manifest")
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    nodes = {row.node: row for row in manifest.collect()}
    assert len(nodes) == 40 + 2 * 3 + 1
    for node in (row for row in nodes.values() if row.parent):
        assert nodes[node.parent].children[32 * node.place :][:32] == node.hash

    modified_df = docs.withColumn("body", F.expr("if(doc_id = 7, 'X', body)"))
    failed_df = verify_documents(manifest, modified_df, fields).where("NOT verified")
    failed_df.explain()
    assert "UnionLoop" in capsys.readouterr().out
    assert [row.doc_id for row in failed_df.collect()] == [7]
