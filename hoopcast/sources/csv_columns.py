"""Vectorised parsing of well-formed CSV records, which is much faster than parsing field by field.

This fast path never rejects records. A chunk with any irregularity is returned as raw text, to be
validated line by line in ``csv_inputs``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopcast.functions import csv_text
from hoopcast.schemas import Field, to_ddl

CHUNKS_PER_READ = 32

_LAYOUT_COLUMNS = ("file_path", "header_text", "width", "positions")
_INTEGER_PATTERN = r"\A(?P<digits>-?[0-9]+)(?:\.0+)?\z"
# The lenient ``csv_text`` rules without possessive quantifiers, which Arrow does not support.
_CLOSED_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?'
_CLOSED_RECORDS_PATTERN = (
    rf"\A{_CLOSED_FIELD_PATTERN}(?:[,\r\n]{_CLOSED_FIELD_PATTERN})*\z"
)


class CsvLayout(NamedTuple):
    """A header line, its field count, and the 1-based positions of the columns to read."""

    header_text: str
    width: int
    positions: Sequence[int]


def parse_chunks(chunks_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record: typed fields, or ``file_path`` and ``line_text`` if unparsed.

    Each input row holds the ``text`` of complete records, plus the header and layout of its file.
    """
    schema = StructType.fromDDL(f"{to_ddl(fields)}, file_path string, text string")
    keys = [field.name for field in fields if field.is_key]
    parsed_df = chunks_df.selectExpr(
        *_LAYOUT_COLUMNS, "binary(text) AS text"
    ).mapInArrow(partial(_parse_chunk_batches, to_arrow_schema(schema), keys), schema)
    unparsed_expr = f"if(text IS NULL, NULL, {csv_text.split_records('text')})"
    return parsed_df.selectExpr(
        "* EXCEPT (text)", f"explode_outer({unparsed_expr}) AS line_text"
    )


def parse_raw_lines(
    lines_df: DataFrame, line_end: str, layout: CsvLayout, fields: Sequence[Field]
) -> DataFrame:
    """Parse the output of ``read_raw_lines`` into one typed row per record.

    All files must be well-formed and match ``layout``. Otherwise at least one row is flagged
    ``is_unusual`` and the entire result must be discarded. Every chunk must end outside a quoted
    field, which guarantees that the next one starts at a record boundary.
    """
    schema = StructType.fromDDL(f"{to_ddl(fields)}, is_unusual boolean")
    keys = [field.name for field in fields if field.is_key]
    parse_fn = partial(
        _parse_line_batches, to_arrow_schema(schema), keys, layout, line_end.encode()
    )
    return lines_df.mapInArrow(parse_fn, schema)


def any_ends_inside_quote(chunks: Sequence[bytes]) -> bool:
    """Return whether any chunk ends inside a quoted field. Each must start at a record boundary."""
    with_quotes = pa.array([chunk for chunk in chunks if b'"' in chunk], pa.binary())
    return (
        len(with_quotes)
        > pc.match_substring_regex(with_quotes, _CLOSED_RECORDS_PATTERN).true_count
    )


def _parse_line_batches(
    schema: pa.Schema,
    keys: Sequence[str],
    layout: CsvLayout,
    line_end: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    try:
        for chunks in _iter_complete_records(
            layout.header_text.encode(), line_end, batches
        ):
            yield _pad_missing_columns(
                _parse_fields(chunks, layout, schema, keys), schema
            )
    except ValueError:
        yield _pad_missing_columns({"is_unusual": [True]}, schema)
        # Drain the iterator: Spark only reuses a Python worker that has consumed all its input.
        for _ in batches:
            pass


def _iter_complete_records(
    header: bytes, line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[bytes]]:
    """Yield each batch as validated chunks of complete records, split at file boundaries."""
    header_prefixes = (header + b"\n", header + b"\r")
    prev_file_hash = 0
    for batch in filter(len, batches):
        file_hashes = batch["opening"].to_numpy()
        is_file_start = (file_hashes != 0) & (
            file_hashes != np.append(prev_file_hash, file_hashes[:-1])
        )
        prev_file_hash = file_hashes[-1]
        offsets = np.union1d([0, len(batch)], np.flatnonzero(is_file_start))
        lines = pa.ListArray.from_arrays(offsets, batch["line"])
        joined = pc.binary_join(lines, pa.scalar(line_end, lines.type.value_type))
        joined.cast(pa.string()).validate(full=True)
        chunks = [chunk + line_end for chunk in joined.to_pylist()]
        if any(
            is_file_start[i] and not chunk.startswith(header_prefixes)
            for i, chunk in zip(offsets, chunks)
        ):
            raise ValueError("a file has another header")
        if any_ends_inside_quote(chunks):
            raise ValueError("a quoted field goes on in further lines")
        yield chunks


def _parse_chunk_batches(
    schema: pa.Schema, keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (path, *layout), file_rows in groupby(rows, itemgetter(*_LAYOUT_COLUMNS)):
        while chunks := [row["text"] for row in islice(file_rows, CHUNKS_PER_READ)]:
            try:
                columns = _parse_fields(chunks, CsvLayout(*layout), schema, keys)
            except ValueError:
                columns = {
                    "file_path": [path] * len(chunks),
                    "text": [c.decode() for c in chunks],
                }
            yield _pad_missing_columns(columns, schema)


def _parse_fields(
    chunks: Sequence[bytes], layout: CsvLayout, schema: pa.Schema, keys: Sequence[str]
) -> dict[str, pa.Array]:
    cells = _cells(chunks, layout.header_text.encode(), layout.width)
    field_positions = (
        (field, pos) for field, pos in zip(schema, layout.positions) if pos > 0
    )
    columns = {
        field.name: _cast_cells(cells[pos - 1], field.type)
        for field, pos in field_positions
    }
    if any(columns[key].null_count for key in keys):
        raise ValueError("a key is missing")
    return columns


def _pad_missing_columns(
    columns: dict[str, Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        f.name: pa.nulls(num_rows, f.type) for f in schema if f.name not in columns
    }
    return pa.record_batch(columns | null_columns, schema=schema)


def _cells(chunks: Sequence[bytes], header: bytes, width: int) -> pa.Table:
    """Read the chunks into dictionary-encoded string columns, skipping leading headers."""
    header_prefixes = (header + b"\n", header + b"\r")
    bodies = (
        chunk[len(header) :] if chunk.startswith(header_prefixes) else chunk
        for chunk in chunks
    )
    # Prepend an empty line so the reader does not strip a byte order mark from the first record.
    data = b"\n".join([b"", *bodies, b""])
    if header in data:
        raise ValueError("the header may be repeated")
    column_names = [str(position) for position in range(width)]
    return csv.read_csv(
        pa.BufferReader(data),
        csv.ReadOptions(
            use_threads=False, block_size=len(data) + 1, column_names=column_names
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(
                column_names, pa.dictionary(pa.int32(), pa.string())
            ),
            null_values=csv_text.NULL_VALUES,
            strings_can_be_null=True,
        ),
    )


def _cast_cells(cells: pa.ChunkedArray, data_type: pa.DataType) -> pa.Array:
    encoded = cells.combine_chunks()
    values = encoded.dictionary
    if pa.types.is_integer(data_type):
        matches = pc.extract_regex(values, _INTEGER_PATTERN)
        if matches.null_count:
            raise ValueError("a field is no whole number")
        values = matches.field("digits")
    return values.cast(data_type).take(encoded.indices)
