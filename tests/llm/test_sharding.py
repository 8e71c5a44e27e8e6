"""Test the shard directory against recursive bucket splitting, and the write/read round trip."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopcast.llm.sharding import (
    assign_shards,
    build_directory,
    find_documents,
    read_shards,
    write_shards,
)
from tests.llm import plain

SHARD_SIZE_LIMIT = 2_000
# Row size in bytes excluding the text: the ID plus the extra columns.
ROW_BYTES = 8 + sum(map(len, plain.CLASHING_COLUMNS))


def reference_shards(rows, shard_id=1):
    """Return the document IDs per shard, splitting each oversized bucket on its next hash bit."""
    n_bytes = sum(ROW_BYTES + len((text or "").encode()) for _, text in rows)
    if n_bytes <= SHARD_SIZE_LIMIT or len({doc_id for doc_id, _ in rows}) == 1:
        return {shard_id: sorted(doc_id for doc_id, _ in rows)}
    children = ([], [])
    for row in rows:
        id_hash = xxh64_intdigest(row[0].to_bytes(8, "little", signed=True), 42)
        children[id_hash >> (64 - shard_id.bit_length()) & 1].append(row)
    return reference_shards(children[0], 2 * shard_id) | reference_shards(
        children[1], 2 * shard_id + 1
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    text_at_limit = "é" * 500 + "x" * (SHARD_SIZE_LIMIT - ROW_BYTES - 1_000)
    texts = [
        *plain.EDGE_CASE_TEXTS,
        text_at_limit,
        *("x" * rng.randrange(120) for _ in range(600)),
    ]
    return [*enumerate(texts, start=-3), *[(900, "again" * 100)] * 5]


def test_splits_only_oversized_buckets_and_round_trips_rows(spark, rows, tmp_path):
    docs_df = plain.documents(spark, [*rows, (None, "no id")]).selectExpr(
        "*", "'old' AS shard_id"
    )
    directory = build_directory(docs_df, SHARD_SIZE_LIMIT)
    expected = reference_shards(rows)
    shards = directory.shards.collect()
    assert sorted(row[:3] for row in shards) == [
        (shard_id, shard_id.bit_length() - 1, len(ids))
        for shard_id, ids in sorted(expected.items())
    ]
    balanced_depth = (
        sum(row.n_bytes for row in shards) // SHARD_SIZE_LIMIT
    ).bit_length()
    assert max(row.depth for row in shards) > balanced_depth + 3
    assert min(row.depth for row in shards) == directory.index_bits
    oversized_bytes = sorted(row.n_bytes for row in shards if row.oversized)
    assert oversized_bytes == [2_500 + 5 * ROW_BYTES, 5_000 + ROW_BYTES]

    write_shards(docs_df, directory, str(tmp_path))
    written_df = read_shards(spark, str(tmp_path))
    assignments = sorted(written_df.select("shard_id", "doc_id").collect())
    assert assignments == [
        (shard_id, doc_id)
        for shard_id, ids in sorted(expected.items())
        for doc_id in ids
    ]
    assert docs_df.drop("shard_id").exceptAll(written_df.drop("shard_id")).count() == 1
    assert len(written_df.inputFiles()) == sum(map(bool, expected.values()))

    matched_df = find_documents(spark, str(tmp_path), [0, 900])
    assert sorted(row.text for row in matched_df.collect()) == ["again" * 100] * 5 + [
        "one"
    ]
    assert len(matched_df.inputFiles()) == 2


def test_shard_size_includes_all_columns(spark):
    docs_df = spark.range(40).selectExpr(
        *(
            "id AS doc_id",
            "'x' AS text",
            "repeat('é', 450) AS html",
            "int(NULL) AS nothing",
        ),
        "array(struct(X'0102', 1), NULL) AS nested",
        "map('key', array('a', 'bc')) AS labels",
    )
    sizes = [
        row.n_bytes
        for row in build_directory(docs_df, SHARD_SIZE_LIMIT).shards.collect()
    ]
    assert sum(sizes) == 40 * (8 + 1 + 900 + 10 + 6) and max(sizes) <= SHARD_SIZE_LIMIT


def test_corpus_growth_moves_rows_only_to_descendant_shards(spark, rows):
    def get_shard_assignments(condition):
        docs_df = plain.documents(spark, rows[9:-5])
        directory = build_directory(docs_df.where(condition), SHARD_SIZE_LIMIT)
        return dict(
            assign_shards(docs_df, directory).select("doc_id", "shard_id").collect()
        )

    before = get_shard_assignments("doc_id < 450")
    after = get_shard_assignments("true")
    assert before.keys() == after.keys()
    assert all(f"{after[n]:b}".startswith(f"{before[n]:b}") for n in before)
    assert 0 < sum(before[n] == after[n] for n in before) < len(before)


@pytest.mark.parametrize(
    "doc_id, hot_rows", [("id", 0), ("if(id % 3 = 0, 0, id)", 1_000)]
)
def test_single_shuffle_colocates_shards_and_spreads_hot_key(
    spark, as_if_large, capsys, doc_id, hot_rows
):
    docs_df = spark.range(3_000, numPartitions=16).selectExpr(
        f"{doc_id} AS doc_id", "'same' AS text"
    )
    assigned_df = assign_shards(
        docs_df, build_directory(docs_df, SHARD_SIZE_LIMIT), gather=True
    )
    assigned_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in node and "document#" in node for node in plan_nodes) == 1

    partition_counts_df = assigned_df.groupBy(
        "shard_id", F.spark_partition_id()
    ).count()
    shard_stats = (
        partition_counts_df.groupBy("shard_id")
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert sum(n_rows for *_, n_rows in shard_stats) == 3_000
    assert (
        sum(n_rows for _, n_partitions, n_rows in shard_stats if n_partitions > 1)
        == hot_rows
    )


def test_empty_table_has_one_empty_shard(spark):
    shards_df = build_directory(plain.documents(spark, [])).shards
    assert shards_df.collect() == [(1, 0, 0, 0, False, None)]
