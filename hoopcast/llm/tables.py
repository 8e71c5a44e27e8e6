"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.bloom import attach_to_few
from hoopcast.operators.ordering import with_sort_id
from hoopcast.operators.skew import HotKeys, Lookup
from hoopcast.runtime import measured, session_settings, create_local_df

# Composite key that distinguishes different texts with the same id.
TEXT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_ROWS_PER_TASK = 20_000
_SAMPLE_KEY_RANGE = 2**40
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def select_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids. The text is non-null, valid UTF-8."""
    doc_id = F.col("doc_id").cast("bigint")
    text = to_valid_utf8(F.col("text"))
    valid_docs = docs.where("doc_id IS NOT NULL")
    return valid_docs.select(doc_id.alias("doc_id"), text.alias("text"), *more)


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Return ``select_texts`` with the ``text_hash`` column that completes ``TEXT_KEY``."""
    return select_texts(docs, *more).withColumn("text_hash", F.xxhash64("text"))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``TEXT_KEY`` and its columns as a ``document`` struct. Drops null ids."""
    return keyed_texts(docs, F.struct("*").alias("document")).drop("text")


def exclude_by_text_key(
    docs: DataFrame, keys: Lookup, find_hot_keys: Callable[[], HotKeys] | None = None
) -> DataFrame:
    """Anti-join on ``TEXT_KEY`` without shuffling the retained rows. Drops null ids."""
    return attach_to_few(with_text_key(docs), keys, "left_anti", find_hot_keys).select(
        "document.*"
    )


def replace_text(
    df: DataFrame, text: Column, length_column: str | None = None
) -> DataFrame:
    """Flatten the ``document`` struct, updating its text and length where ``text`` is not null."""
    updated = F.col("document").withField("text", text)
    if length_column:
        length_type = df.schema["document"].dataType[length_column].dataType
        updated = updated.withField(length_column, F.length(text).cast(length_type))
    document = F.when(text.isNull(), F.col("document")).otherwise(updated)
    return df.select(document.alias("document")).select("document.*")


def to_valid_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and immediately delete its upstream shuffle files.

    This limits a job's peak disk usage to that of its largest corpus-sized step rather than the sum
    of all steps. A small result of a wide shuffle is coalesced, so it is read back by few tasks, as
    small files would be.
    """
    return checkpoint_and_count(df)[0]


def checkpoint_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint as ``checkpoint_rows`` does, counting rows that match a SQL condition in one pass."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        checkpointed, counts = measured(
            df, total="count(*)", meeting=f"count_if({condition})"
        )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, counts["total"] // _MIN_ROWS_PER_TASK
    )
    return checkpointed.coalesce(n_partitions), counts["meeting"]


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce shuffle output to a partition count appropriate for ``n_rows`` small rows."""
    return df.coalesce(n_rows // _MIN_ROWS_PER_TASK + 1)


def with_position(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Add a zero-based global row number, ``position``, using a distributed sort.

    The input is read twice, so it should be checkpointed. One count per partition is collected to
    the driver. If ``n_rows`` is given, the sort output goes through ``coalesce_by_row_count``.
    """
    sorted_df = with_sort_id(df, order_by)
    sorted_df = checkpoint_rows(
        sorted_df if n_rows is None else coalesce_by_row_count(sorted_df, n_rows)
    ).selectExpr("*", f"shiftright(sort_id, {_ROW_BITS}) AS sort_part")
    partition_sizes = sorted(sorted_df.groupBy("sort_part").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (part_id, start - (part_id << _ROW_BITS))
        for (part_id, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, "sort_part bigint, sort_shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), "sort_part").selectExpr(
        *df.columns, "sort_id + sort_shift AS position"
    )


def in_hash_sample(fraction: float) -> Column:
    """Return a deterministic predicate that samples about ``fraction`` of the ``doc_id`` values."""
    return doc_sample_key() < min(fraction, 1.0) * _SAMPLE_KEY_RANGE


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and a 0/1 ``label``.

    Only the sampled ids are broadcast, so the corpus is scanned without a shuffle.
    """
    non_null_labels = labels.where(F.col(label_column).isNotNull())
    # Downsample first so that the final top-k does not collect ``max_rows`` from every partition.
    downsampled = non_null_labels.where(
        in_hash_sample(2 * max_rows / max(non_null_labels.count(), 1))
    )
    sample = (
        get_consistent_labels(downsampled, label_column)
        .orderBy(doc_sample_key(), "doc_id")
        .limit(max_rows)
    )
    return select_texts(docs).join(F.broadcast(sample), "doc_id")


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, excluding null and conflicting labels."""
    label = (F.col(label_column).cast("int") > 0).cast("int")
    return (
        labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("doc_id IS NOT NULL AND label = highest")
        .drop("highest")
    )


def doc_sample_key() -> Column:
    """Return a deterministic pseudo-random sort key derived from ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_KEY_RANGE))
