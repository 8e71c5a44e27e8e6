"""A BM25 inverted index that uses block-max WAND to find all entries scoring above a threshold.

Each entry's scores are normalised by its self-match score, so one threshold between 0 and 1 works
for both short and long entries. Posting lists are split into blocks aligned on entry ids
(Dimopoulos et al., "Optimizing Top-k Document Retrieval Strategies for Block-Max Indexes", 2013),
and each block stores its maximum weight. Search has two steps, each vectorised over thousands of
queries:

1. Probe only the postings of each entry's rarer terms, without which it cannot reach the threshold.
   This prunes nearly all blocks and avoids reading the long posting lists of frequent terms.
2. Run WAND over the query's posting lists in each remaining block. The block maxima determine the
   pivots, and an entry is scored only when the cursors align on it as the pivot.

Pruning is safe: the hits are identical to those of exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import (
    split_by_size,
    distinct,
    expand_runs,
    lookup_sorted,
    sizes_to_offsets,
    ranges,
    find_run_starts,
)

_MAX_POSTINGS_AT_ONCE = 1 << 17
# Floating-point tolerance for summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-9
# The fraction of the threshold that an entry's unprobed terms may contribute. Higher values read
# fewer postings but leave more candidate blocks to traverse.
_UNPROBED_SHARE = 0.7
# Probed weights are quantised (rounding up) to this many bits, so that a weight and its entry id
# can be packed into one integer for sorting.
_WEIGHT_BITS = 16
_WEIGHT_SCALE = 1 << _WEIGHT_BITS - 1

# Parallel arrays of query ids, entry ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RetrievalParams:
    """BM25 parameters, and the match threshold as a fraction of an entry's self-match score."""

    threshold: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    entries_per_block: int = 4


@dataclass(frozen=True)
class CollectionStats:
    """Statistics of the full collection, of which an index may hold only a subset."""

    n_entries: int
    mean_length: float
    entries_with: Callable[[np.ndarray], np.ndarray]


class BlockMaxIndex:
    """Posting lists keyed by term hash, with each list's maximum weight per block."""

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        stats: CollectionStats,
        params: RetrievalParams,
    ) -> None:
        """Build the index from the entries' concatenated word hashes and their non-zero ``lengths``."""
        self._threshold = params.threshold - _ROUNDING_TOLERANCE
        self._per_block = block_size = params.entries_per_block
        self._terms, term = np.unique(words, return_inverse=True)
        # A cell holds one term's postings within one block. A block's cells are contiguous.
        block, slot = np.divmod(expand_runs(lengths)[0], block_size)
        postings, term_freq = np.unique_counts(
            (block * len(self._terms) + term) * block_size + slot
        )
        cell, self._slot = np.divmod(postings, block_size)
        block, term = np.divmod(cell, len(self._terms))
        entry = block * block_size + self._slot

        doc_freq = stats.entries_with(self._terms)[term]
        idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - params.b + params.b * lengths[entry] / stats.mean_length
        weight = (
            idf * term_freq * (params.k1 + 1) / (term_freq + params.k1 * length_norm)
        )
        self._weight = weight / np.bincount(entry, weight)[entry]

        cell_starts = find_run_starts(cell)
        self._cells = cell[cell_starts]
        self._cell_offsets = np.append(cell_starts, len(cell))
        self._block_max = np.maximum.reduceat(self._weight, cell_starts)

        unprobed = _mark_frequent_postings(
            entry, doc_freq, self._weight, _UNPROBED_SHARE * params.threshold
        )
        unprobed_weight = np.bincount(entry, self._weight * unprobed)
        self._needed = (self._threshold - unprobed_weight) * _WEIGHT_SCALE
        probed = np.flatnonzero(~unprobed)[np.argsort(term[~unprobed], kind="stable")]
        quantised_weight = np.ceil(self._weight[probed] * _WEIGHT_SCALE).astype(
            np.int64
        )
        self._probes = entry[probed] << _WEIGHT_BITS | quantised_weight
        self._probe_offsets = sizes_to_offsets(
            np.bincount(term[probed], minlength=len(self._terms))
        )

    def known_terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the word hashes that are in the index, and their term ids."""
        return lookup_sorted(self._terms, words)

    def search(self, query: np.ndarray, term: np.ndarray) -> Iterator[Hits]:
        """Yield batches of all hits at or above the threshold for the (query id, term id) pairs.

        Terms are deduplicated within each query.
        """
        query, term = np.divmod(
            distinct(query * len(self._terms) + term), len(self._terms)
        )
        query_offsets = np.append(find_run_starts(query), len(query))
        n_probes = self._probe_offsets[term + 1] - self._probe_offsets[term]
        candidates = [np.zeros((2, 0), np.int64)]
        for low, high in split_by_size(
            np.diff(sizes_to_offsets(n_probes)[query_offsets]), _MAX_POSTINGS_AT_ONCE
        ):
            batch = slice(query_offsets[low], query_offsets[high])
            candidates.append(
                self._live_blocks(query[batch], term[batch], n_probes[batch])
            )

        candidate_query, block = np.concatenate(candidates, axis=1)
        start = query.searchsorted(candidate_query)
        end = query.searchsorted(candidate_query, "right")
        for low, high in split_by_size(end - start, _MAX_POSTINGS_AT_ONCE):
            scan, position = expand_runs(end[low:high] - start[low:high])
            cell_keys = (
                block[low + scan] * len(self._terms)
                + term[start[low + scan] + position]
            )
            found, cells = lookup_sorted(self._cells, cell_keys)
            for hit, slot, score in self._wand(scan[found], cells, high - low):
                yield candidate_query[low + hit], block[
                    low + hit
                ] * self._per_block + slot, score

    def _live_blocks(
        self, query: np.ndarray, term: np.ndarray, n_probes: np.ndarray
    ) -> np.ndarray:
        """Return the (query, block) pairs where an entry's probed terms reach its required weight."""
        n_entries = len(self._needed)
        packed = self._probes[ranges(self._probe_offsets[term], n_probes)]
        packed += np.repeat(query * n_entries << _WEIGHT_BITS, n_probes)
        packed.sort()
        run_starts = find_run_starts(packed >> _WEIGHT_BITS)
        query, entry = np.divmod(packed[run_starts] >> _WEIGHT_BITS, n_entries)
        is_candidate = (
            np.add.reduceat(packed & (1 << _WEIGHT_BITS) - 1, run_starts)
            >= self._needed[entry]
        )
        candidates = np.stack(
            [query[is_candidate], entry[is_candidate] // self._per_block]
        )
        return candidates[:, find_run_starts(*candidates)]

    def _wand(
        self, scan: np.ndarray, cells: np.ndarray, n_scans: int
    ) -> Iterator[Hits]:
        """Run many WAND scans in lockstep, one per (query, block) pair, with one cursor per cell.

        Yields the ids of the scans with a hit, along with the hit's slot in the block and its score.
        """
        cursor = self._cell_offsets[cells]
        end = self._cell_offsets[cells + 1]
        block_max = self._block_max[cells]
        block_size = self._per_block
        while len(scan):
            slot = self._slot[cursor]
            slot_bound = np.bincount(
                scan * block_size + slot, block_max, n_scans * block_size
            )
            upper_bound = slot_bound.reshape(n_scans, block_size).cumsum(axis=1)
            # No entry before the pivot appears in enough posting lists to reach the threshold.
            pivot = (upper_bound < self._threshold).sum(axis=1)
            is_aligned = (upper_bound == 0).sum(axis=1) == pivot
            is_scored = is_aligned[scan] & (slot == pivot[scan])
            score = np.bincount(
                scan[is_scored], self._weight[cursor[is_scored]], n_scans
            )
            hit = np.flatnonzero(score >= self._threshold)
            yield hit, pivot[hit], np.minimum(score[hit], 1)

            cursor = cursor + (is_scored | (slot < pivot[scan]))
            active = (cursor < end) & (pivot[scan] < block_size)
            scan = scan[active]
            cursor = cursor[active]
            end = end[active]
            block_max = block_max[active]


def _mark_frequent_postings(
    entry: np.ndarray, doc_freq: np.ndarray, weight: np.ndarray, budget: float
) -> np.ndarray:
    """Mark each entry's postings by descending document frequency, up to a total weight of ``budget``."""
    order = np.lexsort((-doc_freq, entry))
    # Each entry's weights sum to one, so its id equals the total weight of all earlier entries.
    cumulative_weight = np.cumsum(weight[order]) - entry[order]
    is_frequent = np.zeros(len(order), bool)
    is_frequent[order] = cumulative_weight <= budget
    return is_frequent
