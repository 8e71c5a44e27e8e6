"""Benchmark leak criteria, and leak detection within a single chunk of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoopcast.llm.arrays import (
    split_by_size,
    distinct,
    expand_runs,
    lookup_sorted,
    sizes_to_offsets,
    ranges,
    find_run_starts,
    mix64,
)
from hoopcast.llm.batches import Columns, columns_to_numpy
from hoopcast.llm.bm25 import BlockMaxIndex, CollectionStats, RetrievalParams
from hoopcast.llm.words import TokenizedChunk, compute_ngram_hashes

ITEM_SCHEMA = (
    "item_id bigint, words array<bigint>, question_end int, answer_start int, "
    "entries array<array<bigint>>"
)

_MAX_WORDS_PER_BATCH = 1 << 18
# Scores that are equal when rounded to this many decimal places count as ties.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class LeakCriteria:
    """Parameters that determine when a benchmark item counts as leaked.

    Questions and answers are indexed separately, in entries of at most ``entry_words`` words.
    Answers shorter than ``min_answer_words`` are only retrieved through their question: they would
    match many documents by chance, and are not a leak on their own.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that also occur in the document; shorter text is treated as a single n-gram.
    An item is leaked if both overlaps reach ``min_overlap``, or if the question overlap reaches
    ``min_question_alone``. A question shorter than ``run_words`` is not distinctive enough, so the
    full item text is used as both question and answer.
    """

    retrieval: RetrievalParams = RetrievalParams()
    entry_words: int = 48
    min_answer_words: int = 16
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_alone: float = 0.7


def parse_items(chunk: pa.RecordBatch, leak: LeakCriteria) -> Columns:
    """Parse rows of ``item_id``, ``question`` and full ``text`` into ``ITEM_SCHEMA`` columns."""
    words = TokenizedChunk.of(chunk["text"], by_character=True)
    total_words = words.counts
    question_words = TokenizedChunk.of(chunk["question"], by_character=True).counts
    question_words = np.where(
        (0 < question_words) & (question_words < total_words),
        question_words,
        3 * total_words // 4,
    )
    question_end = np.where(
        question_words < leak.run_words, total_words, question_words
    )
    answer_words = np.where(
        total_words - question_end < leak.min_answer_words,
        0,
        total_words - question_end,
    )

    starts = (
        words.offsets[:-1, None] + np.column_stack([0 * total_words, question_end])
    ).ravel()
    lengths = np.column_stack([question_end, answer_words]).ravel()
    n_entries = -(-lengths // leak.entry_words)
    segment, entry = expand_runs(n_entries)
    entry_start, entry_end = (
        boundary * lengths[segment] // n_entries[segment]
        for boundary in (entry, entry + 1)
    )
    hashes = words.hashes().view(np.int64)
    entries = pa.LargeListArray.from_arrays(
        sizes_to_offsets(entry_end - entry_start),
        hashes[ranges(starts[segment] + entry_start, entry_end - entry_start)],
    )
    return {
        "item_id": chunk["item_id"],
        "words": pa.LargeListArray.from_arrays(words.offsets, hashes),
        "question_end": question_end,
        "answer_start": np.where(question_words < leak.run_words, 0, question_words),
        "entries": pa.LargeListArray.from_arrays(
            sizes_to_offsets(n_entries)[::2], entries
        ),
    }


class LeakSearcher:
    """A BM25 index over ``ITEM_SCHEMA`` rows, with their word hashes for verifying candidates."""

    def __init__(
        self, items: pa.Table, collection_stats: CollectionStats, leak: LeakCriteria
    ) -> None:
        words, entries = (items[name].combine_chunks() for name in ("words", "entries"))
        offsets = sizes_to_offsets(words.value_lengths().to_numpy())
        question_end, answer_start = columns_to_numpy(
            items, "question_end", "answer_start"
        )
        self._leak = leak
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._questions = np.stack([offsets[:-1], offsets[:-1] + question_end])
        self._answers = np.stack([offsets[:-1] + answer_start, offsets[1:]])

        # Deduplicate entries before indexing, e.g. an instruction prefix shared by many items.
        hashes = entries.flatten().flatten().to_numpy().view(np.uint64)
        lengths = entries.flatten().value_lengths().to_numpy()
        starts = sizes_to_offsets(lengths)[:-1]
        digests = np.add.reduceat(
            mix64(hashes + expand_runs(lengths)[1].view(np.uint64)), starts
        )
        _, first_idx, inverse_idx, entry_counts = np.unique_all(digests)
        self._users = expand_runs(entries.value_lengths().to_numpy())[0][
            np.argsort(inverse_idx)
        ]
        self._user_offsets = sizes_to_offsets(entry_counts)
        indexed_hashes = hashes[ranges(starts[first_idx], lengths[first_idx])]
        self._index = BlockMaxIndex(
            indexed_hashes, lengths[first_idx], collection_stats, leak.retrieval
        )

    def search(
        self, words: TokenizedChunk, hashes: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the score, overlaps and leak flag for each document ``row`` and retrieved item."""
        row, item, first_word, score = self._retrieve(words, hashes)
        span_start, span_end = np.concatenate(
            [self._questions[:, item], self._answers[:, item]], axis=1
        )
        question_overlap, answer_overlap = self._overlaps(
            words, hashes, np.tile(row, 2), span_start, span_end
        ).reshape(2, -1)
        both_match = (
            np.minimum(question_overlap, answer_overlap) >= self._leak.min_overlap
        )
        return {
            "row": row,
            "item_id": self._item_ids.take(item),
            "first_word": first_word,
            "score": score,
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "leaked": both_match | (question_overlap >= self._leak.min_question_alone),
        }

    def _retrieve(self, words: TokenizedChunk, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each candidate (row, item) pair with its best passage's start offset and score."""
        stride = self._leak.entry_words
        n_passages = np.maximum((words.counts - 1) // stride, 1)
        term_positions, term = self._index.known_terms(hashes)
        row = words.rows()[term_positions]
        stride_idx = (term_positions - words.offsets[row]) // stride
        # Passages overlap: a word belongs to the one starting at its stride and to the previous one.
        passages = sizes_to_offsets(n_passages)[row] + np.clip(
            [stride_idx, stride_idx - 1], 0, n_passages[row] - 1
        )
        passage_row, passage_number = expand_runs(n_passages)

        candidates = [[np.zeros(0, np.int64)] * 4]
        for passage, entry, score in self._index.search(
            passages.ravel(), np.tile(term, 2)
        ):
            hit, item_offset = expand_runs(
                self._user_offsets[entry + 1] - self._user_offsets[entry]
            )
            item = self._users[self._user_offsets[entry[hit]] + item_offset]
            passage = passage[hit]
            first_word = stride * passage_number[passage]
            candidates.append(
                _select_best_passages(
                    passage_row[passage], item, first_word, score[hit]
                )
            )
        return _select_best_passages(*map(np.concatenate, zip(*candidates)))

    def _overlaps(
        self,
        words: TokenizedChunk,
        hashes: np.ndarray,
        row: np.ndarray,
        span_start: np.ndarray,
        span_end: np.ndarray,
    ) -> np.ndarray:
        """Compute the overlap of each item span ``[span_start, span_end)`` with document ``row``."""
        candidate_rows = distinct(row)
        doc_hashes = hashes[
            ranges(words.offsets[candidate_rows], words.counts[candidate_rows])
        ]
        lengths = span_end - span_start
        covered = np.zeros(len(row))
        ngram_sizes = np.minimum(lengths, self._leak.run_words)
        for ngram_size in distinct(ngram_sizes):
            doc_keys = distinct(
                _build_ngram_keys(
                    doc_hashes, words.counts[candidate_rows], candidate_rows, ngram_size
                )[0]
            )
            span_indices = np.flatnonzero(ngram_sizes == ngram_size)
            for batch_start, batch_end in split_by_size(
                lengths[span_indices], _MAX_WORDS_PER_BATCH
            ):
                batch = span_indices[batch_start:batch_end]
                item_hashes = self._words[ranges(span_start[batch], lengths[batch])]
                item_keys, span_idx, ngram_start = _build_ngram_keys(
                    item_hashes, lengths[batch], row[batch], ngram_size
                )
                matched, _ = lookup_sorted(doc_keys, item_keys)
                newly_covered = np.minimum(
                    np.diff(ngram_start[matched], append=len(item_hashes)), ngram_size
                )
                covered[batch] = np.bincount(
                    span_idx[matched], newly_covered, len(batch)
                )
        return covered / lengths


def _select_best_passages(
    row: np.ndarray, item: np.ndarray, first_word: np.ndarray, score: np.ndarray
) -> list[np.ndarray]:
    order = np.lexsort((first_word, -score.round(_SCORE_DECIMALS), item, row))
    best = order[find_run_starts(row[order], item[order])]
    return [column[best] for column in (row, item, first_word, score)]


def _build_ngram_keys(
    hashes: np.ndarray, lengths: np.ndarray, row: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's ``row``-specific key, text index and start in the concatenated texts."""
    text_idx, position = expand_runs(lengths)
    start = np.flatnonzero(position + ngram_size <= lengths[text_idx])
    return (
        compute_ngram_hashes(hashes, ngram_size)[start]
        + row[text_idx[start]].view(np.uint64),
        text_idx[start],
        start,
    )
