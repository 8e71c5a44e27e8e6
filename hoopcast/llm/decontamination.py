"""Benchmark decontamination: find training documents that leak benchmark items.

The items are indexed with BM25, and every passage of every document is used as a query. Passages
overlap by 50% and are twice as long as an index entry, so a quoted entry is always fully contained
in one of them. BM25 ignores word order, so each retrieved item is then verified by the n-gram
overlap of its question and answer with the document (see ``leaks``).

The index is broadcast, so documents are read and tokenized once and never shuffled. A large
benchmark is split into size-bounded shards that share global collection statistics. The driver and
each task hold at most one shard in Python memory at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.batches import (
    Columns,
    chunks,
    map_batches,
    map_chunks,
    columns_to_numpy,
)
from hoopcast.llm.bm25 import CollectionStats
from hoopcast.llm.leaks import ITEM_SCHEMA, LeakCriteria, LeakSearcher, parse_items
from hoopcast.llm.tables import (
    TEXT_KEY,
    keyed_texts,
    checkpoint_rows,
    to_valid_utf8,
    exclude_by_text_key,
)
from hoopcast.llm.words import TokenizedChunk
from hoopcast.operators.skew import Lookup, join_lookups
from hoopcast.runtime import measured, create_local_df

MAX_INDEX_WORDS = 1_000_000

_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, first_word bigint, score double, "
    "question_overlap double, answer_overlap double, leaked boolean"
)


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    leak: LeakCriteria = LeakCriteria(),
    question: str = "text",
    answer: str | None = None,
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return one row per document and retrieved item, with overlaps and a ``leaked`` flag.

    ``items`` must have an ``item_id`` and the columns named by ``question`` and ``answer``. If an
    item has no answer, the last quarter of its words is used instead, as in a completion task.
    Every item with at least one word is indexed. In scripts written without spaces, each character
    counts as a word.

    ``score`` is the score of the best passage, which starts at ``first_word``; ties go to the
    earliest passage. Thresholds are inclusive. Duplicate items count once, duplicate documents each
    produce their own rows, and empty or null documents produce none. ``max_index_words`` only
    limits the size of an index shard and never affects the result.

    Long texts and items are not truncated. Documents without an id are skipped, extra columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    parsed_items = _parse_items(items, question, answer, leak)
    shards = [
        spark.sparkContext.broadcast(s)
        for s in _build_searchers(parsed_items, leak, max_index_words)
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches):
            words = TokenizedChunk.of(chunk["text"], by_character=True)
            hashes = words.hashes()
            for shard in shards:
                matches = (
                    shard.value if len(shards) == 1 else _load_broadcast_uncached(shard)
                ).search(words, hashes)
                yield matches | {
                    name: chunk[name].take(matches["row"]) for name in TEXT_KEY
                }

    if not shards:
        return create_local_df(spark, [], _MATCH_SCHEMA)
    return checkpoint_rows(
        map_batches(keyed_texts(docs), search_partition, _MATCH_SCHEMA)
    )


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag, leaked ``item_ids`` and metrics.

    The score and overlaps are the maxima over the document's leaked items, or 0 if it is clean.
    Different texts that share an id are evaluated separately.
    """
    metric_cols = ("score", "question_overlap", "answer_overlap")
    leaks = (
        matches.where("leaked")
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    return join_lookups(
        keyed_texts(docs).drop("text"), Lookup.of(leaks, *TEXT_KEY)
    ).selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        *(f"coalesce({name}, 0d) AS {name}" for name in metric_cols),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose own text leaks an item, preserving all columns."""
    contaminated_keys = matches.where("leaked").select(*TEXT_KEY).distinct()
    return exclude_by_text_key(docs, Lookup.of(contaminated_keys, *TEXT_KEY))


def _parse_items(
    items: DataFrame, question: str, answer: str | None, leak: LeakCriteria
) -> DataFrame:
    """Parse the distinct, non-empty items into ``ITEM_SCHEMA`` rows and add a ``digest`` column."""
    question_text = to_valid_utf8(F.col(question))
    full_text = (
        F.concat_ws(" ", question_text, to_valid_utf8(F.col(answer)))
        if answer
        else question_text
    )
    item_id = F.col("item_id").cast("bigint").alias("item_id")
    distinct_items = items.select(
        item_id, question_text.alias("question"), full_text.alias("text")
    ).distinct()
    return (
        map_chunks(distinct_items, partial(parse_items, leak=leak), ITEM_SCHEMA)
        .where("size(words) > 0")
        .withColumn("digest", F.expr("shiftrightunsigned(xxhash64(item_id, words), 1)"))
    )


def _build_searchers(
    items: DataFrame, leak: LeakCriteria, max_words: int
) -> Iterator[LeakSearcher]:
    """Yield one searcher per shard of items. Duplicate entries count once in the statistics."""
    items, metrics = measured(items, words="sum(size(words))")
    if not metrics["words"]:
        return
    entries = items.selectExpr("explode(entries) AS entry").distinct()
    n_entries, mean_words = entries.selectExpr("count(*)", "avg(size(entry))").first()
    terms = entries.selectExpr("explode(array_distinct(entry)) AS term")
    frequencies = checkpoint_rows(terms.groupBy("term").count())
    for shard in _partition_items(items, metrics["words"], max_words):
        shard_terms = shard.selectExpr("explode(words) AS term").distinct()
        shard_frequencies = (
            frequencies.join(shard_terms, "term", "left_semi").toArrow().sort_by("term")
        )
        collection_stats = CollectionStats(
            n_entries, mean_words, partial(_lookup_frequencies, shard_frequencies)
        )
        yield LeakSearcher(shard.toArrow().sort_by("digest"), collection_stats, leak)


def _lookup_frequencies(known: pa.Table, hashes: np.ndarray) -> np.ndarray:
    terms, counts = columns_to_numpy(known, "term", "count")
    return counts[terms.searchsorted(hashes.view(np.int64))]


def _partition_items(
    items: DataFrame, n_words: int, max_words: int, divisor: int = 1
) -> Iterator[DataFrame]:
    """Recursively bucket items by digest until each shard fits ``max_words`` or is one item."""
    if n_words <= max_words:
        yield items
        return
    n_buckets = math.ceil(1.1 * n_words / max_words)
    bucket_expr = f"digest DIV {divisor} % {n_buckets}"
    bucket_sizes = items.groupBy(F.expr(bucket_expr)).agg(
        F.expr("sum(size(words))"), F.expr("min(digest) = max(digest)")
    )
    for bucket, shard_words, is_single_item in sorted(bucket_sizes.collect()):
        shard = items.where(f"{bucket_expr} = {bucket}")
        yield from (
            [shard]
            if is_single_item
            else _partition_items(shard, shard_words, max_words, divisor * n_buckets)
        )


def _load_broadcast_uncached(shard: Broadcast) -> LeakSearcher:
    """Load a shard from the executor's disk; ``value`` would cache it for the worker's lifetime."""
    path = getattr(shard, "_path", None)
    return shard.load_from_path(path) if path else shard.value
