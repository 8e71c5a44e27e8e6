"""Detect repetition loops in text: runs of words that repeat with a fixed period.

A run of period ``q`` is a long match between a text and itself on the diagonal of lag ``q``. These
matches are found with a seed-and-extend search:

1. A run overlaps its own shifted copy by a guaranteed number of words: at least 16 with the default
   thresholds, and at least twice its period. K-grams are indexed with k set to that overlap,
   rounded down to a power of two. Their ids come from prefix doubling rather than hashing, so there
   are no collisions.
2. A seed is a pair of occurrences of a k-gram in one document. The k-gram covers a full period, so
   within a run its next occurrence is exactly one period later. Only consecutive occurrences are
   paired, so the number of seeds is linear rather than quadratic in the number of occurrences.
3. Each seed is extended along its diagonal up to the first mismatch. The end of the last match is
   tracked per lag and seeds before it are skipped, so no match is extended twice.

Documents are searched within their input partitions, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.arrays import mark_run_starts, get_bytes_and_offsets, sizes_to_offsets
from hoopcast.llm.batches import Columns, map_chunks, make_text_udf
from hoopcast.llm.tables import replace_text, select_texts
from hoopcast.llm.words import split_on_whitespace

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))

# SQL for the element of ``runs`` with the most repeats, or null if empty. Ties go to the first.
MOST_REPEATED_RUN = """reduce(runs, get(runs, 0),
    (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "seeds hold a whole period only if a run repeats three times or more"
            )

    def overlap(self, period: np.ndarray | int) -> np.ndarray:
        """Return the minimum number of words in a run that equal the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period


def find_periodic_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each document's periodic ``runs`` and its text with runs ``collapsed`` to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a ``length`` and its smallest ``period``. Runs may overlap or be nested,
    and are sorted by start, then period. A word is dropped if it falls after the first period of
    any run that contains it, and the remaining words are joined with single spaces.

    An empty or null text has no runs and collapses to the empty string. Long texts are searched in
    full, for periods of any length. Duplicate rows are each reported. Rows with a null id are
    skipped, other columns are ignored, and empty input produces no rows.
    """

    def find_chunk_runs(chunk: pa.RecordBatch) -> Columns:
        words, row = split_on_whitespace(chunk["text"])
        offsets = np.searchsorted(row, np.arange(len(chunk) + 1))
        start, length, period = _find_word_runs(words, row, thresholds)
        runs = {
            "start": start - offsets[row[start]],
            "length": length,
            "period": period,
        }

        retained_indices = _find_uncovered_indices(
            start + period, start + length, len(row)
        )
        retained_offsets = np.searchsorted(retained_indices, offsets)
        retained_words = pa.LargeListArray.from_arrays(
            retained_offsets, words.take(retained_indices)
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(offsets),
            "runs": pa.LargeListArray.from_arrays(
                np.searchsorted(start, offsets), pa.record_batch(runs).to_struct_array()
            ),
            "n_dropped": np.diff(offsets - retained_offsets),
            "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        }

    return map_chunks(select_texts(docs), find_chunk_runs, _RESULT_SCHEMA)


def collapse_periodic_runs(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove the words that ``find_periodic_runs`` drops, preserving all columns of ``docs``.

    Each word is removed along with its preceding whitespace, so the remaining text keeps its line
    breaks and indentation. ``length_column`` is set to the remaining character count. Documents
    with no runs, or with a null or empty text, are returned unchanged. Other edge cases are handled
    as in ``find_periodic_runs``.
    """

    def collapse_texts(texts: pa.Array) -> Columns:
        words, row = split_on_whitespace(texts)
        start, length, period = _find_word_runs(words, row, thresholds)
        is_dropped = np.ones(len(row), bool)
        is_dropped[
            _find_uncovered_indices(start + period, start + length, len(row))
        ] = False
        has_run = np.bincount(row[start], minlength=len(texts)) > 0
        return {"text": pc.if_else(has_run, _remove_words(texts, is_dropped), None)}

    corpus = select_texts(docs, F.struct("*").alias("document"))
    collapsed = corpus.withColumn(
        "cut", make_text_udf(collapse_texts, "text string")("text")
    )
    return replace_text(collapsed, F.col("cut.text"), length_column)


def iter_periodic_runs(
    symbols: np.ndarray, row: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each run in concatenated sequences indexed by ``row``."""
    size = len(symbols)
    match_end_by_lag: dict[int, int] = {}
    for k, positions, lags in _seeds(symbols, row, thresholds):
        seed_keys = np.sort(lags * size + positions)
        seed_idx = 0
        while seed_idx < len(seed_keys):
            # Every match has a seed at its first word, so only forward extension is needed.
            lag, start = divmod(seed_keys.item(seed_idx), size)
            if start < match_end_by_lag.get(lag, 0):
                seed_idx = seed_keys.searchsorted(lag * size + match_end_by_lag[lag])
                continue
            suffix = symbols[start + k : row.searchsorted(row[start], "right")]
            overlap = k + _matching_length(suffix[:-lag], suffix[lag:])
            match_end_by_lag[lag] = start + overlap
            if overlap >= thresholds.overlap(lag):
                yield start, overlap + lag, lag


def _find_word_runs(
    words: pa.Array, row: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Return the starts, lengths and periods from ``iter_periodic_runs``, in sorted order."""
    runs = sorted(
        iter_periodic_runs(
            pc.dictionary_encode(words).indices.to_numpy(), row, thresholds
        )
    )
    return np.array(runs, np.int64).reshape(-1, 3).T


def _seeds(
    symbols: np.ndarray, row: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (k, positions, lags) for the k-grams that recur at a lag whose seed length is k.

    A 2k-gram can repeat within a document only if both halves do, so the index shrinks quickly.
    """
    positions = np.arange(len(symbols))
    kgrams = symbols
    k = 1
    while len(positions):
        order = np.argsort(kgrams, kind="stable")
        occurrences = positions[order]
        is_first = mark_run_starts(kgrams[order], row[occurrences])
        earlier = occurrences[:-1][~is_first[1:]]
        later = occurrences[~is_first]
        is_seed = thresholds.overlap(later - earlier) // k == 1
        yield k, earlier[is_seed], (later - earlier)[is_seed]

        kgram_ids = np.zeros(len(symbols) + k, np.int64)
        kgram_ids[earlier] = kgram_ids[later] = np.cumsum(is_first)[~is_first]
        positions = positions[
            (kgram_ids[positions] > 0) & (kgram_ids[positions + k] > 0)
        ]
        positions = positions[row[positions] == row[positions + k]]
        kgrams = kgram_ids[positions] * len(kgram_ids) + kgram_ids[positions + k]
        k = 2 * k


def _matching_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    n_matched = 0
    while n_matched < len(first):
        block = slice(n_matched, 2 * n_matched + 64)
        if len(mismatches := np.flatnonzero(first[block] != second[block])):
            return n_matched + mismatches.item(0)
        n_matched = block.stop
    return len(first)


def _find_uncovered_indices(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices below ``size`` that fall outside every [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(deltas[:size]) == 0)


def _remove_words(texts: pa.Array, is_dropped: np.ndarray) -> pa.Array:
    """Remove flagged words and their preceding whitespace. A text's first word is never flagged."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    sizes = np.diff(word_ends, prepend=0, append=len(data))
    retained_data = data[np.repeat(np.append(~is_dropped, True), sizes)]
    n_removed = sizes_to_offsets(sizes[:-1] * is_dropped)[
        word_ends.searchsorted(offsets, "right")
    ]
    return pa.LargeStringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets - n_removed, retained_data))
    )
