"""Suffix sorting and minimizer segmentation of a bounded text buffer within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hoopcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    expand_runs,
    octets,
    mix64,
)

DIGIT_BYTES = 8
MAX_SEGMENT_WINDOWS = 2_048
# Windows are hashed in blocks that fit in the CPU cache, regardless of text length.
_WINDOWS_PER_BLOCK = 1 << 15


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes using a stable MSD radix sort.

    The suffixes at ``starts`` are grouped into contiguous buckets and sorted within each bucket.
    Returns the sort order, as indices into ``starts``, and a mask over that order marking the start
    of each group of equal prefixes. Each pass reads one digit for the groups that still have
    multiple members, and reorders only the groups in which that digit differs.
    """
    order = np.arange(len(starts))
    is_group_start = is_bucket_start.copy()
    width = min(DIGIT_BYTES, depth)
    digits = octets(data).byteswap() >> np.uint64(8 * (DIGIT_BYTES - width))
    # Unresolved positions in the sort order, with their suffixes and group start flags.
    positions = np.arange(len(starts))
    suffixes = starts.copy()
    is_start = is_bucket_start.copy()
    for offset in range(0, depth, width):
        is_singleton = is_start & np.append(is_start[1:], True)
        if is_singleton.any():
            positions = positions[~is_singleton]
            suffixes = suffixes[~is_singleton]
            is_start = is_start[~is_singleton]
        # The last digit may overlap the previous one, which is already equal within each group.
        digit = digits[min(offset, depth - width) :].take(suffixes)
        mismatches = np.flatnonzero(mark_run_starts(digit) & ~is_start)
        if not len(mismatches):
            continue
        boundaries = np.append(np.flatnonzero(is_start), len(is_start))
        split_groups = np.searchsorted(boundaries, mismatches) - 1
        split_groups = split_groups[mark_run_starts(split_groups)]
        group, offset_in_group = expand_runs(
            boundaries[split_groups + 1] - boundaries[split_groups]
        )
        target = boundaries[split_groups][group] + offset_in_group
        source = target[np.lexsort((digit[target], group))]
        suffixes[target] = suffixes[source]
        order[positions[target]] = order[positions[source]]
        is_group_start[positions[target]] = is_start[target] = mark_run_starts(
            group, digit[source]
        )
    return order, is_group_start


def split_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Split each text's sliding windows into segments that share a minimizer.

    Texts are delimited by ``offsets``. A window's minimizer, or anchor, is the smallest hash of any
    ``anchor_bytes`` consecutive bytes in it, so equal windows have the same minimizer and adjacent
    windows usually do too. Yields each segment's ``row``, ``start``, ``n_windows`` and ``anchor``,
    and whether the minimizer ``recurs`` in it. If it does not, the segment has no duplicate windows.
    """
    hashes_per_window = window - anchor_bytes + 1
    # Segments break at text boundaries and where windows start to extend past the end of a text.
    breakpoints = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        hashes = _rolling_hashes(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1],
            anchor_bytes,
        )
        minimizers = _sliding_minimum(hashes, hashes_per_window)
        is_run_start = mark_run_starts(minimizers)
        is_run_start[
            breakpoints[
                slice(
                    *np.searchsorted(
                        breakpoints, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True

        run_start = np.flatnonzero(is_run_start)
        run_idx, segment_idx = expand_runs(
            (np.diff(run_start, append=len(minimizers)) - 1) // MAX_SEGMENT_WINDOWS + 1
        )
        start = run_start[run_idx] + segment_idx * MAX_SEGMENT_WINDOWS
        n_windows = np.diff(start, append=len(minimizers))
        recurs = np.logical_or.reduceat(
            (hashes[hashes_per_window - 1 :] == minimizers) & ~is_run_start, start
        )

        row_idx = np.searchsorted(offsets, block_start + start, "right") - 1
        in_bounds = block_start + start + window <= offsets[row_idx + 1]
        yield {
            "row": row_idx[in_bounds],
            "start": (block_start + start - offsets[row_idx])[in_bounds],
            "n_windows": n_windows[in_bounds],
            "anchor": minimizers[start[in_bounds]].view(np.int64),
            "recurs": recurs[in_bounds],
        }


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = octets(data)[: len(data) - width + 1] & np.uint64((1 << 8 * width) - 1)
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
