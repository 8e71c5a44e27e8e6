"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous one. That output is written to shared storage and
read back, so losing an executor recomputes at most part of one stage.

Every stage skips rows with a null ``doc_id``, processes long texts without truncation, and returns
an empty result for empty input. All stages except the last pass extra columns through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hoopcast.llm.decontamination import drop_contaminated, find_matches
from hoopcast.llm.packing import assemble_sequences, pack_pieces
from hoopcast.llm.quality import fit_quality_model, filter_by_quality
from hoopcast.llm.queries import read_table, tokenize_with_default_vocabulary
from hoopcast.llm.repeats import deduplicate_substrings
from hoopcast.llm.simhash import keep_one_per_group, find_near_duplicate_groups
from hoopcast.runtime import build_session, new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty or null texts and null ids.

    The model is trained on the labelled documents in ``sf_dir``. Duplicate rows are kept or dropped
    together.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(*training_tables))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Texts with no words, including empty and null texts, form one group, and duplicate rows collapse
    to one. Different texts that share an id are evaluated independently; ties within a group are
    broken by the lowest hash.
    """
    return keep_one_per_group(docs, find_near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty.

    Shorter texts, including empty and null texts, pass through unchanged. A duplicate row counts as
    a second occurrence.
    """
    return deduplicate_substrings(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item.

    Empty and null texts are kept, duplicate rows are kept or dropped together, and different texts
    that share an id are evaluated independently.
    """
    return drop_contaminated(
        docs, find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 2048-token sequences, one row of ``ids`` per piece.

    An empty or null text yields only the end token. Duplicate rows are each packed.
    """
    return pack_pieces(tokenize_with_default_vocabulary(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    scratch_dir = new_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="where the sequences go; must not exist yet")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.data_dir)
    assemble_sequences(pieces).write.parquet(arguments.output_dir)
