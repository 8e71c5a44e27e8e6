"""Split CSV files into records in parallel, with exact handling of multiline quoted fields.

A record ends at LF, CRLF or CR, except inside a quoted field, where line endings are preserved.
Only a field's first character can open a quote. A task that starts mid-file therefore cannot tell
whether it is inside a quoted field, which is why Spark's own reader uses one task per such file.

This module models the parser as a state machine with two states at each line ending: inside or
outside a quote. Chunks of consecutive lines (identified by the ``run`` column) are evaluated in
parallel from both start states to get their state transitions. A prefix scan over these two bits
per chunk then resolves each chunk's actual start state. Chunks are split into records in place,
and records that cross chunk boundaries are reassembled from their fragments.

Chunks are built by the task that reads their lines, so the text is not shuffled. Files in which no
line leaves a quote open skip state resolution, and their chunks are not staged to disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions import csv_text
from hoopcast.functions.expressions import to_columns, string_literal
from hoopcast.operators.skew import Lookup, join_lookups, counted_hot_keys
from hoopcast.runtime import (
    build_small_files_session,
    rebind_to_session,
    materialize,
    measured,
    new_scratch_folder,
)
from hoopcast.sources import filesystem

LINES_PER_RUN = 1_000

# Identifies a file split, the part of a file read by a single task.
BLOCK_KEY = ("file_path", "block_start")

_CHUNK_KEY = (*BLOCK_KEY, "run")
_FILE_ORDER_WINDOW = "OVER (PARTITION BY file_path ORDER BY block_start, run)"
_SAMPLED_BYTES = 64 * 1024
# Prepend a quote so that a chunk is parsed as if it started inside a quoted field.
_RESUMED_QUOTE_EXPR = """'"' || text"""
# Chunk rows are large, so keep row groups small to limit how many are read at once.
_CHUNK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "64"}


class UnreadableInputError(ValueError):
    """Raised when an input file has no header or contains a line that cannot be parsed."""


class Records(NamedTuple):
    """The non-empty records of a set of files.

    Attributes:
        rows: The ``file_path`` and ``line_text`` of every record, unordered.
        headers: The first record of each non-empty ``file_path``, as ``header_text``.
    """

    rows: DataFrame
    headers: DataFrame


class RecordChunks(NamedTuple):
    """Like ``Records``, but each row holds the ``text`` of any number of complete records."""

    runs: DataFrame
    headers: DataFrame


def read_records(spark: SparkSession, path: str) -> Records:
    """Read files with ``read_record_runs`` and explode the chunks into one row per record."""
    chunks_df, headers_df = read_record_runs(spark, path)
    explode_expr = f"explode({csv_text.split_records('text')}) AS line_text"
    return Records(chunks_df.selectExpr("file_path", explode_expr), headers_df)


def read_record_runs(spark: SparkSession, path: str) -> RecordChunks:
    """Read a CSV file or folder as chunks of complete records, which may span multiple lines.

    Raises:
        UnreadableInputError: If there are no records, or a file ends inside a quoted field.
    """
    line_end = _infer_line_separator(spark, path)
    chunks_df = _group_lines_into_chunks(read_lines(spark, path, line_end), line_end)
    files_df, counts = measured(
        _summarize_files(chunks_df, line_end),
        files="count(*)",
        spanning="count_if(spans_lines)",
    )
    if not counts["files"]:
        raise UnreadableInputError(f"{path}: missing_column: there is no header")
    if not counts["spanning"]:
        return _extract_single_line_records(chunks_df, files_df)
    if counts["spanning"] == counts["files"]:
        return _extract_multiline_records(chunks_df, line_end)

    multiline_lookup = Lookup.of(
        files_df.where("spans_lines").select("file_path"), "file_path"
    )
    hot_keys = (
        {}
        if multiline_lookup.fits_broadcast
        else counted_hot_keys(files_df, ["file_path"])
    )
    single_line_df, multiline_df = (
        join_lookups(chunks_df, multiline_lookup, how=how, find_hot=lambda: hot_keys)
        for how in ("left_anti", "inner")
    )
    results = _extract_single_line_records(
        single_line_df, files_df.where("NOT spans_lines")
    ), _extract_multiline_records(multiline_df, line_end)
    return RecordChunks(*map(DataFrame.union, *results))


def read_numbered_records(spark: SparkSession, path: str) -> Records:
    """Like ``read_records``, but add the 1-based physical line on which each record starts.

    Rows get ``line_number`` and headers get ``header_line``. Malformed input does not raise. A
    record with an unclosed quote would consume the rest of its file, so it is returned with null
    text and the number of the line on which that quote opens.
    """
    line_end = _infer_line_separator(spark, path)
    chunks_df = _with_quote_transitions(
        _group_lines_into_chunks(read_lines(spark, path, line_end), line_end)
    )
    chunks_df = chunks_df.withColumn("text", F.concat("text", F.lit(line_end)))
    position_lookup = Lookup.of(
        _compute_chunk_positions(chunks_df, line_end), *_CHUNK_KEY
    )
    pieces_expr = csv_text.split_records_keep_ends(
        f"if(starts_inside, {_RESUMED_QUOTE_EXPR}, text)"
    )
    split_df = (
        chunks_df.join(position_lookup.hinted(), list(_CHUNK_KEY))
        .selectExpr("*", f"{pieces_expr} AS pieces")
        .selectExpr(
            "*",
            "element_at(pieces, -1) AS last_piece",
            f"first_line + n_ends - {csv_text.count_line_ends('last_piece')} AS tail_line",
        )
    )
    # Pad with an empty element per continuation line, so array index equals line offset in the chunk.
    padded_expr = f"array_prepend(array_repeat('', {csv_text.count_line_ends('piece')} - 1), piece)"
    by_line_expr = f"if(size(pieces) = n_ends, pieces, flatten(transform(pieces, piece -> {padded_expr})))"
    record_expr = f"struct(first_line + index AS line_number, {_strip_line_end_sql('piece')} AS line_text)"
    complete_expr = f"""filter(transform({by_line_expr}, (piece, index) -> {record_expr}), each ->
        each.line_text != '' AND each.line_number
            BETWEEN first_line + int(starts_inside) AND tail_line - int(ends_inside))"""
    cross_chunk_df = materialize(_number_cross_chunk_records(split_df))
    first_records_df = split_df.selectExpr(
        "file_path", f"inline(slice({complete_expr}, 1, 1))"
    )
    header_aggs = to_columns(
        "min(line_number) AS header_line", "min_by(line_text, line_number) header_text"
    )
    return Records(
        cross_chunk_df.union(
            split_df.selectExpr("file_path", f"inline({complete_expr})")
        ),
        materialize(
            cross_chunk_df.union(first_records_df)
            .groupBy("file_path")
            .agg(*header_aggs)
        ),
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], line_end: str = "\n"
) -> DataFrame:
    """Read each ``line_text`` with its ``BLOCK_KEY`` and a ``line_id`` increasing within the block.

    Only the ``line_end`` separator and a byte order mark at the start of a file are stripped.
    """
    lines_df = (
        build_small_files_session(spark)
        .read.text(paths, lineSep=line_end)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS line_id",
            "make_valid_utf8(value) AS line_text",
        )
    )
    return rebind_to_session(lines_df, spark)


def read_raw_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read each ``line`` as bytes, in order, omitting the file path, which is often much longer.

    ``opening`` is a hash of the file path in a file's first block, and 0 in all other blocks.
    """
    lines_df = (
        build_small_files_session(spark)
        .read.text(path, lineSep=line_end)
        .selectExpr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening",
            "binary(value) AS line",
        )
    )
    return rebind_to_session(lines_df, spark)


def read_leading_bytes(spark: SparkSession, path: str) -> bytes:
    """Return a sample of bytes from the start of the largest file."""
    files_df = build_small_files_session(spark).read.format("binaryFile").load(path)
    largest_file = files_df.orderBy(F.desc("length"), "path").select("path").first()
    return (
        filesystem.read_bytes(spark, largest_file.path, _SAMPLED_BYTES)
        if largest_file
        else b""
    )


def detect_line_separator(sample: bytes) -> str:
    """Return LF, or CR if the ``read_leading_bytes`` sample contains CR but no LF.

    Both yield the same records, but a file that lacks the separator is read by a single task.
    """
    return "\r" if b"\r" in sample and b"\n" not in sample else "\n"


def _infer_line_separator(spark: SparkSession, path: str) -> str:
    return detect_line_separator(read_leading_bytes(spark, path))


def _summarize_files(chunks_df: DataFrame, line_end: str) -> DataFrame:
    """Return each non-empty file's header, chunk ``count`` and whether any record spans lines."""
    lines_expr = f"split(text, {string_literal(line_end)})"
    has_open_quote = (
        f"exists({lines_expr}, line -> {csv_text.ends_inside_quote('line')})"
    )
    return (
        chunks_df.where(r"text RLIKE r'[^\r\n]'")
        .selectExpr(
            *_CHUNK_KEY,
            f"{csv_text.extract_first_record('text')} AS first_text",
            f"""contains(text, '"') AND {has_open_quote} AS spans_lines""",
        )
        .groupBy("file_path")
        .agg(
            *to_columns(
                "min_by(first_text, struct(block_start, run)) AS header_text",
                "count(*) AS count",
                "any(spans_lines) AS spans_lines",
            )
        )
    )


def _extract_single_line_records(
    chunks_df: DataFrame, files_df: DataFrame
) -> RecordChunks:
    """Extract records from files that have no multiline quoted fields."""
    return RecordChunks(
        chunks_df.select("file_path", "text"),
        files_df.select("file_path", "header_text"),
    )


def _extract_multiline_records(chunks_df: DataFrame, line_end: str) -> RecordChunks:
    """Extract records from files that may have multiline quoted fields."""
    chunks_df = _with_quote_transitions(chunks_df)
    state_lookup = Lookup.of(
        _resolve_quote_states(chunks_df).where("starts_inside OR ends_inside"),
        *_CHUNK_KEY,
    )
    if (
        unclosed_row := state_lookup.table.where("ends_inside AND is_last")
        .orderBy("file_path")
        .first()
    ):
        line_number = _find_unclosed_quote_line(
            chunks_df.where(F.col("file_path") == unclosed_row.file_path), line_end
        )
        reason = (
            f"open_quote: the quote that opens on line {line_number} is never closed"
        )
        raise UnreadableInputError(f"{unclosed_row.file_path}: {reason}")

    pieces_expr = csv_text.split_records(
        f"if(starts_inside, {_RESUMED_QUOTE_EXPR}, text)"
    )
    num_complete_expr = (
        "greatest(size(pieces) - int(starts_inside) - int(ends_inside), 0)"
    )
    complete_expr = f"slice(pieces, 1 + int(starts_inside), {num_complete_expr})"
    split_df = (
        chunks_df.join(state_lookup.hinted(), list(_CHUNK_KEY), "left")
        .fillna(False, ["starts_inside", "ends_inside"])
        .selectExpr("*", f"{pieces_expr} AS pieces")
    )
    boundaries_df = materialize(
        split_df.selectExpr(
            *(
                *_CHUNK_KEY,
                "entering",
                "leaving",
                f"get({complete_expr}, 0) AS first_whole",
            ),
            "if(starts_inside, substring(pieces[0], 2), NULL) AS head",
            "if(ends_inside AND leaving > entering, element_at(pieces, -1), NULL) AS tail",
        )
    )
    cross_chunk_df = (
        boundaries_df.selectExpr(
            *_CHUNK_KEY, "stack(2, entering, head, leaving, tail) AS (record, fragment)"
        )
        .where("fragment IS NOT NULL")
        .groupBy("file_path", "record")
        .agg(
            *to_columns(
                "min(struct(block_start, run, true AS is_tail)) AS position",
                f"{_concat_lines_sql('fragment', 'block_start, run', line_end)} AS line_text",
            )
        )
        .drop("record")
    )
    first_records_df = boundaries_df.where("first_whole IS NOT NULL").selectExpr(
        "file_path", "struct(block_start, run, false AS is_tail)", "first_whole"
    )
    header_aggs = to_columns("min_by(line_text, position) AS header_text")
    within_chunk_df = split_df.selectExpr(
        "file_path", rf"array_join({complete_expr}, '\n') AS text"
    )
    return RecordChunks(
        within_chunk_df.union(cross_chunk_df.drop("position")),
        materialize(
            cross_chunk_df.union(first_records_df)
            .groupBy("file_path")
            .agg(*header_aggs)
        ),
    )


def _group_lines_into_chunks(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Concatenate ``read_lines`` rows into ``text`` chunks; ``run`` is the first ``line_id``."""
    schema = (
        "file_path string, block_start bigint, run bigint, text string, n_lines bigint"
    )
    return lines_df.mapInArrow(
        partial(_concat_adjacent_lines, line_end, LINES_PER_RUN), schema
    )


def _concat_adjacent_lines(
    line_end: str, lines_per_run: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_new_block = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in BLOCK_KEY)
        )
        chunk_starts = np.union1d(
            np.arange(0, len(batch), lines_per_run), np.flatnonzero(is_new_block) + 1
        )
        offsets = np.append(chunk_starts, len(batch))
        lines = pa.ListArray.from_arrays(offsets, batch["line_text"])
        key_columns = batch.select([*BLOCK_KEY, "line_id"]).take(chunk_starts).columns
        text = pc.binary_join(lines, pa.scalar(line_end, lines.type.value_type))
        yield pa.record_batch(
            [*key_columns, text, np.diff(offsets)], [*_CHUNK_KEY, "text", "n_lines"]
        )


def _with_quote_transitions(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's transitions from both quote states and stage it as compressed Parquet."""
    transitions_df = chunks_df.selectExpr(
        "*",
        f"{csv_text.ends_inside_quote('text')} AS opens",
        f"{csv_text.ends_inside_quote(_RESUMED_QUOTE_EXPR)} AS stays_open",
        f"{csv_text.has_complete_record(_RESUMED_QUOTE_EXPR)} AS completes_record",
    )
    staging_path = new_scratch_folder(chunks_df.sparkSession, "runs")
    transitions_df.write.options(**_CHUNK_WRITE_OPTIONS).parquet(staging_path)
    return chunks_df.sparkSession.read.schema(transitions_df.schema).parquet(
        staging_path
    )


def _compute_chunk_positions(chunks_df: DataFrame, line_end: str) -> DataFrame:
    """Return each chunk's ``_resolve_quote_states`` result and its line position in the file.

    Chunks must include their trailing line ending. If a file ends inside a quoted field,
    ``unclosed`` is the id of the unterminated record.
    """
    # When splitting on CR, a chunk can start with the LF of a CRLF, which must not be counted twice.
    starts_with_lf = r"startswith(text, '\n')" if line_end == "\r" else "false"
    line_end_exprs = (
        f"{csv_text.count_line_ends('text')} AS n_ends",
        f"{starts_with_lf} AS may_be_half",
    )
    line_offsets_df = (
        chunks_df.selectExpr(*_CHUNK_KEY, *line_end_exprs)
        .selectExpr(
            "*", f"int(may_be_half AND row_number() {_FILE_ORDER_WINDOW} > 1) AS half"
        )
        .selectExpr(
            *_CHUNK_KEY,
            "n_ends",
            f"1 + sum(n_ends - half) {_FILE_ORDER_WINDOW} - n_ends AS first_line",
        )
    )
    unclosed_expr = (
        "max(if(is_last AND ends_inside, leaving, NULL)) OVER (PARTITION BY file_path)"
    )
    return (
        _resolve_quote_states(chunks_df)
        .selectExpr("*", f"{unclosed_expr} AS unclosed")
        .join(line_offsets_df, list(_CHUNK_KEY))
    )


def _number_cross_chunk_records(split_df: DataFrame) -> DataFrame:
    """Reassemble records that cross chunk boundaries and assign their line numbers."""
    head_exprs = (
        "entering, first_line, if(starts_inside, substring(pieces[0], 2), NULL)"
    )
    tail_exprs = (
        "leaving, tail_line, if(ends_inside AND leaving > entering, last_piece, NULL)"
    )
    # The unclosed quote is the last unescaped (not doubled) quote in the file.
    before_quote_expr = r"""regexp_substr(replace(fragment, '""', ' '), r'(?s)\A.*"')"""
    quote_line_expr = f"line_number + {csv_text.count_line_ends(before_quote_expr)}"
    return (
        split_df.where("starts_inside OR ends_inside")
        .selectExpr(
            "*",
            f"stack(2, {head_exprs}, {tail_exprs}) AS (record, line_number, fragment)",
        )
        .where("fragment IS NOT NULL")
        .selectExpr(
            *(*_CHUNK_KEY, "record", "line_number"),
            f"if(record = unclosed, {quote_line_expr}, NULL) AS quote_line",
            "if(record = unclosed, NULL, fragment) AS closed",
        )
        .groupBy("file_path", "record")
        .agg(
            *to_columns(
                "coalesce(max(quote_line), min(line_number)) AS line_number",
                f"{_strip_line_end_sql(_concat_lines_sql('closed', 'block_start, run', ''))} AS line_text",
            )
        )
        .selectExpr("file_path", "line_number", "nullif(line_text, '') AS line_text")
    )


def _strip_line_end_sql(record_expr: str) -> str:
    return rf"trim(TRAILING '\r\n' FROM {record_expr})"


def _resolve_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Determine whether each chunk starts and ends inside a quote, using the preceding chunks.

    A chunk that ends in the same state from both start states resets the state. Any other chunk
    toggles or preserves it. The state is therefore the parity of the number of chunks with
    ``opens`` set, counting from the last reset inclusive.

    ``entering`` and ``leaving`` are the ids of the records that may cross into and out of a chunk.
    They are equal if no record ends in the chunk.
    """
    opens_before_reset = (
        f"max(if(opens = stays_open, n_opening - int(opens), 0)) {_FILE_ORDER_WINDOW}"
    )
    return (
        chunks_df.drop("text")
        .selectExpr("*", f"count_if(opens) {_FILE_ORDER_WINDOW} AS n_opening")
        .selectExpr("*", f"(n_opening - {opens_before_reset}) % 2 = 1 AS ends_inside")
        .selectExpr(
            "*", f"lag(ends_inside, 1, false) {_FILE_ORDER_WINDOW} AS starts_inside"
        )
        .selectExpr("*", "completes_record OR NOT starts_inside AS has_break")
        .selectExpr(
            *(*_CHUNK_KEY, "starts_inside", "ends_inside"),
            f"count_if(has_break) {_FILE_ORDER_WINDOW} - int(has_break) AS entering",
            f"count_if(has_break) {_FILE_ORDER_WINDOW} AS leaving",
            f"lead(run) {_FILE_ORDER_WINDOW} IS NULL AS is_last",
        )
    )


def _find_unclosed_quote_line(chunks_df: DataFrame, line_end: str) -> int:
    """Return the 1-based line on which the unclosed quote opens. All later quotes are escaped."""
    lines_expr = f"split(text, {string_literal(line_end)})"
    line_number_fn = (
        f"(line, index) -> if({csv_text.has_unescaped_quote('line')}, index + 1, NULL)"
    )
    return (
        chunks_df.selectExpr(
            *_CHUNK_KEY,
            "n_lines",
            f"array_max(transform({lines_expr}, {line_number_fn})) AS in_run",
        )
        .selectExpr(f"sum(n_lines) {_FILE_ORDER_WINDOW} - n_lines + in_run AS line")
        .agg(F.max("line"))
        .first()[0]
    )


def _concat_lines_sql(text_col: str, order_by: str, line_end: str) -> str:
    """Build a SQL aggregate that concatenates values in order, separated by ``line_end``."""
    sorted_expr = f"sort_array(collect_list(struct({order_by}, {text_col}))).{text_col}"
    return f"array_join({sorted_expr}, {string_literal(line_end)})"
