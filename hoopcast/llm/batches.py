"""Helpers for running NumPy code on Arrow batches inside tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopcast.llm.arrays import split_by_size, find_run_starts

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
# Added to each row's text size, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in work(batches)
        ),
        spark_schema,
    )


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``work`` to each chunk of rows, with chunks sized by the byte length of ``column``."""
    return map_batches(rows, lambda batches: map(work, chunks(batches, column)), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to chunks of complete groups, sorted by their numeric keys.

    Unlike ``applyInArrow``, this processes thousands of small groups per call. The caller is
    responsible for bounding the group size.
    """
    partitioned = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        partitioned,
        lambda batches: map(work, _align_batches_to_groups(batches, keys)),
        schema,
    )


def make_text_udf(work: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap ``work`` in an Arrow UDF that maps a text column, plus any other columns, to a struct."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                work(*(column[start:end] for column in columns)), arrow_schema
            ).to_struct_array()
            for start, end in _chunk_bounds(columns[0], CHUNK_BYTES)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``column``. A larger row gets its own chunk."""
    for batch in batches:
        for start, end in _chunk_bounds(batch[column], max_bytes):
            yield batch.slice(start, end - start)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _chunk_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    return split_by_size(
        pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_offsets = np.append(
            find_run_starts(*columns_to_numpy(buffer, *keys)), len(buffer)
        )
        rows_per_chunk = max(1, len(buffer) * CHUNK_BYTES // buffer.nbytes)
        # Keep the last group buffered, since it may continue in the next batch.
        for start, end in split_by_size(np.diff(group_offsets[:-1]), rows_per_chunk):
            yield buffer.slice(
                group_offsets[start], group_offsets[end] - group_offsets[start]
            )
        buffer = buffer.slice(group_offsets[-2])
    if buffer is not None:
        yield buffer


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
