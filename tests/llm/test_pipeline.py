"""Test the pipeline end to end on synthetic cases, and every query on empty tables."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from hoopcast.llm import queries
from hoopcast.runtime import create_local_df
from tests.llm import plain

SCHEMAS = {
    queries.license_labels: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean, item_ids array<bigint>, "
    "score double, question_overlap double, answer_overlap double",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.importance_sample: "doc_id bigint, n_ngrams bigint, log_weight double, "
    "sample_key double, draw bigint, selected boolean",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.shard_manifest: "doc_id bigint, shard_id bigint, hash_prefix string, n_bytes bigint, "
    "text_crc32 bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, score double",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string, n_term bigint, sanitised_sha256 string",
}
SCHEMAS[corpus_pipeline.run] = SCHEMAS[queries.packed_pieces] + ", ids binary"


def write_data_folder(spark, folder, docs=(), labels=(), items=()):
    tables = {
        "documents": plain.documents(spark, docs).selectExpr(
            "*", "bigint(length(text)) n_chars"
        ),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(23)

    def random_text(n_words=120):
        return plain.generate_text(rng, n_words, 10**6)

    # Synthetic cases: low-quality text, a near-duplicate, a shared passage and a benchmark leak.
    passage = f"[{random_text(70)}]"
    item = random_text(25)
    unique_parts = (random_text() + "1", "2" + random_text())
    texts = {n: random_text() for n in range(30)} | {
        n: random_text().replace(" ", "$$ ") for n in range(30, 45)
    }
    texts |= {
        50: texts[0].upper(),
        51: unique_parts[0] + passage,
        52: passage + unique_parts[1],
    }
    texts |= {
        53: f"{random_text()} {item}",
        **dict(enumerate(plain.EDGE_CASE_TEXTS, start=60)),
    }
    labels = [(n, int(n < 30), 0) for n in range(10, 40)]
    rows = [*texts.items(), (1, texts[1]), (None, random_text())]
    data_dir = write_data_folder(spark, tmp_path, rows, labels, [(0, item), (1, None)])

    docs = source_df = queries.read_table(spark, data_dir, "documents")
    extra_ids_by_stage = [[1, 50, 51, 52, 53], [51, 52, 53], [51, 52, 53], [51, 52]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.dtypes == source_df.dtypes
        assert sorted(r.doc_id for r in docs.collect()) == sorted(
            [*range(30), *extra_ids]
        )
    texts |= dict(zip((51, 52), unique_parts))
    assert all(
        (r.text, r.n_chars) == (texts[r.doc_id], len(r.text)) for r in docs.collect()
    )

    def collect_token_ids(pieces):
        ids_by_document = defaultdict(bytes)
        for piece in sorted(pieces.collect()):
            ids_by_document[piece.doc_id] += piece.ids
        return ids_by_document

    assert collect_token_ids(corpus_pipeline.run(spark, data_dir)) == collect_token_ids(
        queries.tokenize_with_default_vocabulary(docs)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("quality_rules", [9, 9]),
        ("simhash_near_dedup", [0, 3, 4, 5, 6, 7, 9]),
        ("suffix_array_dedup", [0, 1, 2, 3, 4, 5, 6]),
        ("benchmark_decontamination", [*range(8), 9, 9]),
        ("packing", [*range(8), 9, 9]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, empty_dir, name, wanted):
    duplicate_row = (9, plain.generate_text(random.Random(24), 80))
    docs = plain.documents(
        spark,
        [*enumerate(plain.EDGE_CASE_TEXTS), duplicate_row, duplicate_row, (None, "x")],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_dir)
    assert sorted(row.doc_id for row in result.collect()) == wanted


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == SCHEMAS[query]
    assert result.collect() == []
