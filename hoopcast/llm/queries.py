"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.decontamination import find_matches, flag_documents
from hoopcast.llm.identifiers import IDENTIFIER_KINDS
from hoopcast.llm.licenses import scan_licenses
from hoopcast.llm.packing import tokenize_and_split, pack_pieces
from hoopcast.llm.quality import fit_quality_model, score_quality
from hoopcast.llm.repeats import remove_duplicate_substrings
from hoopcast.llm.resampling import (
    fit_log_ratios,
    sample_gumbel_top_k,
    compute_importance_weights,
)
from hoopcast.llm.revisits import resolve_revisits
from hoopcast.llm.sanitising import TERM_KIND, find_revealing_terms, sanitise
from hoopcast.llm.sharding import build_directory, read_shards, write_shards
from hoopcast.llm.simhash import find_near_duplicate_groups
from hoopcast.llm.tables import get_consistent_labels
from hoopcast.llm.tokenizing import Vocabulary
from hoopcast.llm.toxicity import fit_toxicity_model, score_toxicity
from hoopcast.llm.warc import parse_records
from hoopcast.operators.skew import Lookup
from hoopcast.runtime import new_scratch_folder
from hoopcast.sources.filesystem import literal

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Holdout split: a third of the documents, whose labels are excluded from toxicity model training.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def build_revisit_report(raw_records: DataFrame) -> DataFrame:
    """Return each not-modified revisit in the WARC records, with a digest of its resolved payload."""
    return resolve_revisits(parse_records(raw_records)).selectExpr(
        *("record_id", "url", "captured_at", "outcome", "validator"),
        *("response_id", "response_at", "status"),
        r"array_join(transform(headers, h -> h.name || ': ' || h.value), '\n') AS headers",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by notice text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_documents(
        docs, find_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout split's labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    scores = score_toxicity(docs, fit_toxicity_model(docs, train_labels))
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is selected for the training sample.

    The target corpus is the documents labelled good. The sampling fraction is the fraction of
    labelled documents that are good, or 1 if no documents are labelled.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = Lookup.of(
        get_consistent_labels(read_table(spark, data_dir, "labels"), "quality"),
        "doc_id",
    )
    good_fraction = labels.table.agg(F.expr("coalesce(avg(label), 1)")).first()[0]
    target_docs = docs.join(labels.where("label = 1").hinted(), "doc_id", "left_semi")
    return sample_gumbel_top_k(
        compute_importance_weights(docs, fit_log_ratios(target_docs, docs)),
        share=good_fraction,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenised document piece in the packed training sequences."""
    return pack_pieces(
        tokenize_with_default_vocabulary(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def tokenize_with_default_vocabulary(docs: DataFrame) -> DataFrame:
    """Tokenise documents with the default vocabulary into pieces, with a checksum of their ``ids``."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_OF_DOCUMENT_ID, by_word=True)
    return tokenize_and_split(docs, vocabulary)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of duplicate text in each document and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to shared scratch storage, and list each shard's contents."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_folder(spark, "corpus")
    write_shards(docs, build_directory(docs), output_dir)
    return read_shards(spark, output_dir).selectExpr(
        "doc_id",
        "shard_id",
        "substring(bin(shard_id), 2) AS hash_prefix",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "crc32(coalesce(text, '')) AS text_crc32",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifiers and revealing terms, and a digest of its sanitised text."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    docs = read_table(spark, data_dir, "documents")
    identifier_spans_sql = f"filter(spans, s -> s.kind != '{TERM_KIND}')"
    return sanitise(docs, find_revealing_terms(docs)).selectExpr(
        "doc_id",
        *(count_spans_sql(kind.name) for kind in IDENTIFIER_KINDS),
        f"sha2({format_spans_sql(identifier_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(TERM_KIND),
        "sha2(sanitised, 256) AS sanitised_sha256",
    )
