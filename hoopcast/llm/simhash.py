"""Near-duplicate detection with SimHash fingerprints.

Fingerprints are deduplicated first. A pigeonring search (``pigeonring``) then finds edges between
similar fingerprints, and documents are grouped by connected component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.arrays import expand_runs, sizes_to_offsets
from hoopcast.llm.batches import Columns, map_chunks
from hoopcast.llm.bloom import BloomFilter
from hoopcast.llm.components import connected_components
from hoopcast.llm.pigeonring import MAX_BUCKET_SIZE, find_hamming_edges
from hoopcast.llm.tables import (
    TEXT_KEY,
    with_text_key,
    keyed_texts,
    checkpoint_rows,
    checkpoint_and_count,
    exclude_by_text_key,
)
from hoopcast.llm.words import split_on_whitespace
from hoopcast.operators.skew import Lookup, join_lookups, counted_hot_keys, salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLES_AT_ONCE = 1 << 18
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1).astype(
    np.float64
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id``, its group's smallest id.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. A null text, or one without words, has fingerprint zero and is linked like any
    other. Duplicate rows are preserved. ``max_bucket_size`` only limits the work per task and never
    affects the result.

    ``is_first`` flags each group's representative: the text with the smallest id, with ties broken
    by the smallest ``text_hash``. Sharing an id does not link documents, so different texts with
    the same id may each represent their own group.

    Long texts are not truncated. Rows with a null id are skipped, other columns are ignored, and
    empty input returns no rows.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        signed_fingerprints = compute_fingerprints(chunk["text"], shingle_words).view(
            np.int64
        )
        return {"fingerprint": signed_fingerprints} | {
            name: chunk[name] for name in TEXT_KEY
        }

    fingerprints, n_docs = checkpoint_and_count(
        map_chunks(
            keyed_texts(docs),
            fingerprint_chunk,
            "doc_id bigint, text_hash bigint, fingerprint bigint",
        )
    )
    node_aggs = to_columns(
        "min(struct(doc_id, text_hash)) AS first", "count(*) AS count"
    )
    nodes = checkpoint_rows(
        fingerprints.groupBy("fingerprint").agg(
            *node_aggs, *to_columns("fingerprint AS node")
        )
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, max_bucket_size)
    )
    hot_keys = counted_hot_keys(nodes, ["fingerprint"], n_docs)
    labelled = salted_join(
        fingerprints,
        _find_representatives(nodes, components),
        ["fingerprint"],
        "inner",
        hot_keys,
    )
    return labelled.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
        "text_hash",
        "struct(doc_id, text_hash) = first AS is_first",
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row for the ``is_first`` text of each group.

    ``groups`` is the output of ``find_near_duplicate_groups``. If several rows have that id and
    text, the row whose JSON representation sorts first is kept. Unaffected rows, usually the
    majority, are not shuffled.
    """
    key_counts = groups.groupBy(*TEXT_KEY, "is_first").count()
    duplicate_keys = Lookup.of(key_counts.where("count > 1 OR NOT is_first"), *TEXT_KEY)
    unique_docs = exclude_by_text_key(
        docs, duplicate_keys, partial(counted_hot_keys, duplicate_keys.table, TEXT_KEY)
    )
    tied_keys = duplicate_keys.where("is_first")
    if not (n_tied_keys := tied_keys.table.count()):
        return unique_docs
    candidates = BloomFilter.of(tied_keys.table, TEXT_KEY, n_tied_keys).admitted(
        with_text_key(docs)
    )
    deduplicated = candidates.groupBy(*TEXT_KEY).agg(
        *to_columns("min_by(document, to_json(document)) document")
    )
    return unique_docs.union(
        join_lookups(checkpoint_rows(deduplicated), tied_keys, how="left_semi").select(
            "document.*"
        )
    )


def _find_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the smallest text key in its component."""
    with_root = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "first", "coalesce(parent, node) AS root"
    )
    component_stats = with_root.groupBy("root").agg(
        *to_columns("min(first) AS earliest", "count(*) AS count")
    )
    non_singletons = checkpoint_rows(component_stats.where("count > 1"))
    joined = salted_join(
        with_root,
        non_singletons,
        ["root"],
        hot=counted_hot_keys(non_singletons, ["root"]),
    )
    return joined.selectExpr("fingerprint", "coalesce(earliest, first) AS first")


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute the unsigned 64-bit SimHash of each text.

    Texts are ASCII-lower-cased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words, or all words if there are fewer, is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the shingle hashes, so a tie gives 0.
    """
    words, row_idx = split_on_whitespace(pc.ascii_lower(texts))
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words)
    data = (
        pc.binary_join(all_words, pa.scalar(" ", words.type))[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.bincount(row_idx, minlength=len(texts))
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    row_idx, first_word = expand_runs(n_shingles)
    first_word += sizes_to_offsets(n_words)[row_idx]

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(row_idx), _SHINGLES_AT_ONCE):
        batch = slice(batch_start, batch_start + _SHINGLES_AT_ONCE)
        starts, ends = (
            word_starts[first_word[batch]],
            word_starts[first_word[batch] + width[row_idx[batch]]] - 1,
        )
        hashes = [
            xxh64_intdigest(data[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        # Deriving bit counts from per-byte histograms is cheaper than counting 64 bits separately.
        for byte_idx, byte_values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                256 * row_idx[batch] + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += histograms.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1).view("<u8").ravel()
