"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes only need sorting on their first ``window`` bytes: those that tie are exactly the
duplicate windows. The sort is a distributed most-significant-digit (MSD) radix sort:

1. A suffix's leading digit is its window's minimizer, or anchor (``suffixes.split_by_minimizer``),
   which determines its bucket. Adjacent suffixes share it, so they are shuffled as one segment
   (``stretches`` in the signatures below) rather than individually.
2. Buckets are counted before any text is shuffled. A single-segment bucket is already sorted, which
   covers most of a corpus. Only the bytes of the other buckets are fetched and shuffled.
3. Tasks sort their buckets on the actual bytes (``suffixes.sort_suffixes``). Hashes are only used
   for partitioning, so collisions cannot change the result.
4. A skewed bucket, e.g. from a line shared by a third of all documents, is sorted in parts. Each
   part forwards one suffix per group of equal suffixes to another round with longer anchors.

Texts are keyed by their SHA-256. Identical texts are deduplicated before the sort, and a text is
shuffled only if a Bloom filter indicates that it may have bytes to fetch or remove.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.arrays import mark_run_starts, expand_runs, get_bytes_and_offsets
from hoopcast.llm.batches import (
    Columns,
    chunks,
    map_batches,
    map_chunks,
    map_groups,
    columns_to_numpy,
    make_text_udf,
)
from hoopcast.llm.bloom import BloomFilter, attach_to_few
from hoopcast.llm.suffixes import split_by_minimizer, sort_suffixes
from hoopcast.llm.tables import checkpoint_rows, checkpoint_and_count
from hoopcast.operators.skew import HotKeys, Lookup, counted_hot_keys, salted_join

WINDOW_BYTES = 200
MAX_BUCKET_BYTES = 64 << 10

# The first 128 bits of a text's SHA-256.
_TEXT_KEY = ["digest_high", "digest_low"]
# A fragment is a slice of a text's ``bytes`` starting at offset ``origin``; initially the whole text.
_FRAGMENT_KEY = [*_TEXT_KEY, "origin"]
_FRAGMENT_KEY_SCHEMA = "digest_high bigint, digest_low bigint, origin int"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_BUCKET_KEY = ["anchor", "part"]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that occurs more than once.

    Returns each document's ``n_bytes``, its maximal removed ``spans`` as ``[start, end)`` ranges,
    and the ``kept`` bytes. All occurrences are removed, including the first. Matches may overlap or
    be in the same document, but never cross document boundaries. Texts shorter than a window,
    including empty and null ones, are unchanged. A duplicate row counts as another occurrence of its
    text and gets its own output row. ``max_bucket_bytes`` only limits the work per task and never
    changes the result.

    Long texts are not truncated. Rows with a null id are skipped, other columns are ignored, and
    empty input returns no rows.
    """
    hashed_docs = _with_text_digest(docs.select("doc_id", "text"))
    deduped = _remove_spans(
        hashed_docs,
        *_find_duplicate_spans(hashed_docs, window, max_bucket_bytes),
        False,
    )
    return deduped.selectExpr(
        "doc_id", "bigint(length(bytes)) AS n_bytes", "cut.spans", "cut.kept"
    )


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Apply ``remove_duplicate_substrings`` to the ``text`` of ``docs``, preserving all columns.

    A character is removed entirely if any of its bytes is, and ``length_column`` is set to the
    remaining character count. A document reduced to whitespace or nothing is dropped, and one with
    nothing removed is returned unchanged.
    """
    hashed_docs = _with_text_digest(docs)
    deduped = _remove_spans(
        hashed_docs, *_find_duplicate_spans(hashed_docs, window, max_bucket_bytes), True
    )
    text = F.col("cut.kept").cast("string")
    updated_document = F.col("document").withField("text", text)
    if length_column:
        length_type = docs.schema[length_column].dataType
        updated_document = updated_document.withField(
            length_column, F.length(text).cast(length_type)
        )
    document = F.when(F.size("cut.spans") > 0, updated_document).otherwise(
        F.col("document")
    )
    return (
        deduped.where("NOT cut.emptied")
        .select(document.alias("document"))
        .select("document.*")
    )


def _with_text_digest(docs: DataFrame) -> DataFrame:
    digest_exprs = (
        f"bigint(conv(substring(digest, {pos}, 16), 16, -10))" for pos in (1, 17)
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .selectExpr("sha2(coalesce(text, ''), 256) AS digest", "struct(*) AS document")
        .selectExpr(*digest_exprs, "bigint(document.doc_id)", "document")
        .toDF(*_TEXT_KEY, "doc_id", "document")
    )


def _with_bytes(hashed_docs: DataFrame) -> DataFrame:
    return hashed_docs.selectExpr("*", "binary(coalesce(document.text, '')) AS bytes")


def _find_duplicate_spans(
    hashed_docs: DataFrame, window: int, max_bucket_bytes: int
) -> tuple[DataFrame, HotKeys]:
    """Return possibly overlapping ``[origin, end)`` spans that cover all duplicate windows.

    Also returns the hot keys: texts with a very large number of copies.
    """
    if window < 1 or max_bucket_bytes < 8 * window:
        raise ValueError(
            "a window needs at least one byte, and a bucket room for eight windows"
        )
    fragments = _with_bytes(hashed_docs).selectExpr(*_TEXT_KEY, "0 AS origin", "bytes")
    keys = _TEXT_KEY
    segments, n_segments = _compute_segments(fragments, window, window // 4 + 1)
    duplicate_texts = Lookup.of(
        segments.groupBy(*_TEXT_KEY)
        .agg(
            *to_columns(
                "count_if(start = 0) AS count",
                "min(row_id) AS first_row_id",
                f"max(start + n_windows) + {window - 1} AS end",
            )
        )
        .where("count > 1"),
        *_TEXT_KEY,
    )
    span_dfs = [duplicate_texts.table.selectExpr(*_TEXT_KEY, "0 AS origin", "end")]
    segments = attach_to_few(segments, duplicate_texts).where(
        "row_id = coalesce(first_row_id, row_id)"
    )

    # The loop terminates: once the anchor is the whole window, each part forwards a single suffix.
    for next_anchor_bytes in chain([window - window // 8], repeat(window)):
        candidates, n_candidates = _find_candidate_fragments(
            segments, n_segments, window, max_bucket_bytes
        )
        fetched = _fetch_segment_bytes(
            fragments, candidates, n_candidates, keys, window
        )
        schema = f"{_FRAGMENT_KEY_SCHEMA}, end int, bytes binary"
        results = map_groups(
            fetched,
            _BUCKET_KEY,
            partial(_find_duplicates_in_buckets, window=window),
            schema,
        )
        results, n_forwarded = checkpoint_and_count(results, "bytes IS NOT NULL")
        span_dfs.append(results.where("bytes IS NULL").drop("bytes"))
        if not n_forwarded:
            break
        fragments = results.where("bytes IS NOT NULL").drop("end")
        keys = _FRAGMENT_KEY
        segments, n_segments = _compute_segments(fragments, window, next_anchor_bytes)
    return reduce(DataFrame.union, span_dfs), counted_hot_keys(
        duplicate_texts.table, _TEXT_KEY
    )


def _compute_segments(
    fragments: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, int]:
    """Split fragments by minimizer and return the segments, without their bytes, and their count."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "bytes"):
            blocks = list(
                split_by_minimizer(
                    *get_bytes_and_offsets(chunk["bytes"]), window, anchor_bytes
                )
            )
            if blocks:
                segments = {
                    name: np.concatenate([b[name] for b in blocks])
                    for name in blocks[0]
                }
                yield segments | {
                    n: chunk[n].take(segments["row"])
                    for n in (*_FRAGMENT_KEY, "row_id")
                }

    with_row_id = fragments.selectExpr("*", "monotonically_increasing_id() AS row_id")
    schema = f"{_FRAGMENT_KEY_SCHEMA}, row_id bigint, start int, n_windows int, anchor bigint, recurs boolean"
    return checkpoint_and_count(map_batches(with_row_id, split_batches, schema))


def _find_candidate_fragments(
    stretches: DataFrame, total: int, window: int, max_bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return the fragments that may contain duplicates (segments in ``wanted``) and their count."""
    n_parts_sql = (
        f"int(ceil(sum(n_windows + {window - 1}) / {max_bucket_bytes})) AS n_parts"
    )
    buckets = checkpoint_rows(
        stretches.groupBy("anchor")
        .agg(*to_columns("count(*) AS count", "any(recurs) AS recurs", n_parts_sql))
        .where("count > 1 OR recurs")
        .selectExpr(
            "anchor", "count", "int(least(n_parts, ceil(count / 4))) AS n_parts"
        )
    )
    hot_keys = counted_hot_keys(buckets, ["anchor"], total)
    segments = stretches.select(*_FRAGMENT_KEY, "start", "n_windows", "anchor")
    part_sql = "int(pmod(xxhash64(digest_low, origin + start), n_parts)) AS part"
    segments_sql = f"collect_list(struct(start, n_windows, anchor, {part_sql}, n_parts > 1 AS crowded))"
    candidates = salted_join(
        segments, buckets, ["anchor"], "inner", hot_keys
    ).repartition(*_FRAGMENT_KEY)
    return checkpoint_and_count(
        candidates.groupBy(*_FRAGMENT_KEY).agg(*to_columns(f"{segments_sql} AS wanted"))
    )


def _fetch_segment_bytes(
    fragments: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    keys: Sequence[str],
    window: int,
) -> DataFrame:
    """Return the ``wanted`` segments as fragments with their bucket key, once per distinct text."""

    def slice_segments(chunk: pa.RecordBatch) -> Columns:
        segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        row, _ = expand_runs(chunk["wanted"].value_lengths().to_numpy())
        start, n_windows = columns_to_numpy(segments, "start", "n_windows")
        slices = _slice_fragments(
            chunk, row, start, start + n_windows + window - 1, with_bytes=True
        )
        return slices | {name: segments[name] for name in (*_BUCKET_KEY, "crowded")}

    prefiltered = (
        BloomFilter.of(candidates, keys, n_candidates)
        .admitted(fragments)
        .dropDuplicates(keys)
    )
    schema = f"{_FRAGMENT_KEY_SCHEMA}, bytes binary, anchor bigint, part int, crowded boolean"
    return map_chunks(
        prefiltered.join(candidates.select(*keys, "wanted"), keys),
        slice_segments,
        schema,
        "bytes",
    )


def _find_duplicates_in_buckets(stretches: pa.RecordBatch, window: int) -> Columns:
    """Return the duplicate spans in a batch of complete buckets, plus fragments for the next round."""
    bucket_ids = np.cumsum(mark_run_starts(*columns_to_numpy(stretches, *_BUCKET_KEY)))
    # Deduplicate identical segments within a bucket so that only the first occurrence is sorted.
    content_ids = pc.dictionary_encode(stretches["bytes"]).indices.to_numpy()
    _, first_rows, inverse, counts = np.unique_all(
        bucket_ids * len(stretches) + content_ids
    )
    data, offsets = get_bytes_and_offsets(stretches["bytes"].take(first_rows))
    unique_idx, start = expand_runs(np.diff(offsets) - window + 1)
    row = first_rows[unique_idx]
    order, is_group_start = sort_suffixes(
        data, offsets[unique_idx] + start, mark_run_starts(bucket_ids[row]), window
    )

    is_duplicate, is_representative = np.empty((2, len(order)), bool)
    is_duplicate[order] = ~(is_group_start & np.append(is_group_start[1:], True))
    is_representative[order] = is_group_start
    (is_skewed,) = columns_to_numpy(stretches, "crowded")
    duplicate_rows = np.flatnonzero(counts[inverse] > 1)
    lengths = pc.binary_length(stretches["bytes"]).to_numpy()

    def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        boundaries = np.append(np.flatnonzero(mark_run_starts(row, mask)), len(row))
        first = boundaries[:-1][mask[boundaries[:-1]]]
        last = boundaries[1:][mask[boundaries[:-1]]] - 1
        return row[first], start[first], start[last] + window

    results = (
        _slice_fragments(
            stretches,
            duplicate_rows,
            np.zeros_like(duplicate_rows),
            lengths[duplicate_rows],
        ),
        _slice_fragments(
            stretches, *mask_to_ranges(is_duplicate & (counts[unique_idx] == 1))
        ),
        _slice_fragments(
            stretches,
            *mask_to_ranges(is_representative & is_skewed[row]),
            with_bytes=True,
        ),
    )
    return {
        name: pa.concat_arrays([result[name] for result in results])
        for name in results[0]
    }


def _slice_fragments(
    fragments: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    with_bytes: bool = False,
) -> dict[str, pa.Array]:
    """Convert fragment-relative ranges to text offsets, optionally including their bytes."""
    content = pa.nulls(len(row), pa.binary())
    if with_bytes:
        data, offsets = get_bytes_and_offsets(fragments["bytes"])
        data, ranges = data.tobytes(), np.stack([start, end]) + offsets[row]
        content = pa.array(
            [data[low:high] for low, high in zip(*ranges.tolist())], pa.binary()
        )
    origin = fragments["origin"].to_numpy()[row].astype(np.int64)
    columns = {
        "origin": pa.array(origin + start),
        "end": pa.array(origin + end),
        "bytes": content,
    }
    return columns | {name: fragments[name].take(row) for name in _TEXT_KEY}


def _remove_spans(
    hashed_docs: DataFrame, spans: DataFrame, hot: HotKeys, align_to_chars: bool
) -> DataFrame:
    """Add each text's ``bytes`` and a ``cut`` struct: merged spans, kept bytes and ``emptied`` flag."""

    def remove_from_chunk(chunk: pa.Array, span_lists: pa.Array) -> Columns:
        data, offsets = get_bytes_and_offsets(chunk)
        row, _ = expand_runs(span_lists.value_lengths().fill_null(0).to_numpy())
        start, end = (
            offsets[row] + field.to_numpy() for field in span_lists.flatten().flatten()
        )
        if align_to_chars:
            start, end = _expand_to_char_boundaries(
                data, start, end, offsets[row], offsets[row + 1]
            )
        end = np.maximum.accumulate(end)
        is_span_start = mark_run_starts(row) | (start > np.roll(end, 1))
        row, start, end = (
            row[is_span_start],
            start[is_span_start],
            end[np.roll(is_span_start, -1)],
        )

        kept_bytes = chunk.to_pylist()
        span_offsets = np.searchsorted(row, np.arange(len(chunk) + 1))
        is_emptied = np.zeros(len(chunk), bool)
        for i in np.unique(row):
            span_slice = slice(span_offsets[i], span_offsets[i + 1])
            gaps = zip(
                [offsets[i], *end[span_slice]],
                [*start[span_slice], offsets[i + 1]],
                strict=True,
            )
            kept_bytes[i] = b"".join(data[low:high] for low, high in gaps)
            is_emptied[i] = not kept_bytes[i].strip()
        merged_spans = pa.record_batch(
            {"start": start - offsets[row], "end": end - offsets[row]}
        )
        merged_span_lists = pa.ListArray.from_arrays(
            span_offsets, merged_spans.to_struct_array()
        )
        return {"spans": merged_span_lists, "kept": kept_bytes, "emptied": is_emptied}

    agg_columns = to_columns("sort_array(collect_set(struct(origin, end))) AS found")
    spans_by_text, n_texts = checkpoint_and_count(
        spans.groupBy(*_TEXT_KEY).agg(*agg_columns)
    )
    bloom_filter = BloomFilter.of(spans_by_text, _TEXT_KEY, n_texts)
    joined = _with_bytes(
        salted_join(
            bloom_filter.admitted(hashed_docs), spans_by_text, _TEXT_KEY, hot=hot
        )
    )
    remove_udf = make_text_udf(
        remove_from_chunk, f"spans {_SPANS_TYPE}, kept binary, emptied boolean"
    )
    unchanged_sql = f"struct(CAST(array() AS {_SPANS_TYPE}) AS spans, bytes AS kept, false AS emptied) AS cut"
    unchanged = _with_bytes(bloom_filter.refused(hashed_docs)).selectExpr(
        "*", unchanged_sql
    )
    return (
        joined.withColumn("cut", remove_udf("bytes", "found"))
        .drop("found")
        .unionByName(unchanged)
    )


def _expand_to_char_boundaries(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    text_start: np.ndarray,
    text_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, staying within the bounds of their texts."""
    is_continuation = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        start = start - (is_continuation[start] & (start > text_start))
        end = end + (is_continuation[end] & (end < text_end))
    return start, end
