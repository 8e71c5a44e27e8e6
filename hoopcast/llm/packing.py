"""Pack tokenised documents into training sequences using minimum bin slack.

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity``
entries regardless of corpus size, so a single plan covers all pieces. Each piece is then assigned a
slot based on its rank among pieces of the same length.

Bins (one per sequence) are filled with whole pieces by solving subset-sum problems. When the
lengths pack poorly, for example when all are just over half the capacity, the least-filled bins are
dropped and their pieces are split across the slack of the remaining bins. A document is therefore
split only if it exceeds the sequence length or if splitting saves a sequence, and total padding
stays within ``MAX_PADDING`` plus one sequence of the optimum.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.arrays import expand_runs, sizes_to_offsets
from hoopcast.llm.batches import Columns, chunks, map_batches
from hoopcast.llm.bloom import BloomFilter
from hoopcast.llm.tables import (
    checkpoint_rows,
    checkpoint_and_count,
    select_texts,
    with_position,
)
from hoopcast.llm.tokenizing import ID_BYTES, ChunkEncoder, Vocabulary
from hoopcast.runtime import create_local_df

SEQUENCE_LENGTH = 2048
# Slack up to this fraction of a sequence is padded instead of being filled with a tiny fragment.
MAX_PADDING = 0.005
# Use larger chunks than the default, since they contain a higher share of repeated words.
_ENCODED_CHUNK_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

PackingPlan = Sequence[tuple[Counter, int]]


class _SlotRange(NamedTuple):
    """A range of the length-sorted pieces that are placed unsplit in consecutive sequences."""

    slot_length: int
    first_position: int
    end_position: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SpillRange(NamedTuple):
    """A range of concatenated pieces that spills into equal-sized gaps of consecutive sequences.

    The gaps are treated as one contiguous span of ``n_gap_ids`` tokens, in which the pieces start
    at offset ``shift``.
    """

    slot_length: int
    first_position: int
    end_position: int
    first_sequence: int
    gap: int
    n_gap_ids: int
    shift: int


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise the documents and split each into pieces of ``capacity`` tokens plus a remainder.

    ``start`` is the piece's token offset in its document, and ``doc_tokens`` is the document's
    token count, including the end token. ``ids`` holds the token ids as little-endian uint32, and
    ``ids_crc32`` is their checksum. An empty or null text produces one piece containing only the
    end token. Duplicate rows each produce their own pieces.

    Long texts are never truncated. Rows with a null id are skipped, other columns are ignored, and
    empty input produces no rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for chunk in chunks(batches, max_bytes=_ENCODED_CHUNK_BYTES):
            encoder = encoder or ChunkEncoder(vocabulary)
            ids, offsets = encoder.encode(chunk["text"])
            doc_tokens = np.diff(offsets)
            row_idx, piece_idx = expand_runs(-(-doc_tokens // capacity))
            length = np.minimum(doc_tokens[row_idx] - piece_idx * capacity, capacity)
            buffers = map(
                pa.py_buffer, (ID_BYTES * sizes_to_offsets(length), ids.astype("<u4"))
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_idx),
                "start": piece_idx * capacity,
                "length": length,
                "doc_tokens": doc_tokens[row_idx],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(row_idx), [None, *buffers]
                ),
            }

    return map_batches(select_texts(docs), tokenize_batches, _PIECE_SCHEMA).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and contiguous.

    Pieces must have a ``doc_id``, a ``start`` and a ``length`` between 1 and ``capacity``; other
    columns are passed through. When a piece is split, each part gets its own ``start`` and
    ``length``, plus ``ids`` and ``ids_crc32`` if those columns exist. A ``max_padding`` of 1
    disables splitting. Pieces of equal length are assigned slots in order of ``doc_id`` and
    ``start``, and duplicate pieces each get their own slot.
    """
    sort_keys = ["length", "doc_id", "start"]
    unassigned = pieces.drop("sequence_id", "offset")
    payloads = checkpoint_rows(
        unassigned.selectExpr(
            "monotonically_increasing_id() piece_id", "struct(*) piece"
        )
    )
    # Sort only the narrow key columns; the payload is shuffled once, to join it to its assignment.
    piece_keys = checkpoint_rows(
        payloads.select("piece_id", *(f"piece.{name}" for name in sort_keys))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots, spills = _build_layout(histogram, capacity, max_padding)
    ranked = with_position(piece_keys, sort_keys)
    assignments = _join_plan_ranges(ranked, slots, _SlotRange).selectExpr(
        "piece_id",
        "first_sequence + rank DIV per_sequence AS sequence_id",
        "first_offset + rank % per_sequence * length AS offset",
    )
    unsplit = payloads.join(assignments, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )
    if not spills:
        return unsplit
    return unsplit.union(
        _split_across_gaps(
            payloads, _join_plan_ranges(ranked, spills, _SpillRange), capacity
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and ordered ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    padded_bytes = (
        f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*to_columns("sum(length) AS n_tokens", f"{sorted_pieces} AS pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad(reduce(pieces.ids, X'', (a, b) -> concat(a, b)), {padded_bytes}, {pad_literal}) AS ids",
            "transform(pieces, p -> struct(p.doc_id, p.start, p.offset, p.length)) AS pieces",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return packing patterns (multisets of piece lengths) and the number of bins using each.

    Each bin starts with the longest remaining piece, since long pieces are the hardest to place,
    and is completed with the remaining pieces that minimise slack (Fleszar and Hindi, "New
    heuristics for one-dimensional bin-packing", 2002). A pattern is repeated until too few pieces
    of one of its lengths remain, so plan size scales with ``capacity`` rather than piece count.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    plan = []
    while lengths:
        longest = lengths[-1]
        free_space = capacity - longest
        candidate_lengths = reversed(lengths[: bisect_right(lengths, free_space)])
        pattern = solve_subset_sum(
            ((n, remaining[n] - (n == longest)) for n in candidate_lengths), free_space
        )
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                lengths.remove(length)
        plan.append((pattern, n_bins))
    return plan


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Select from (length, count) pairs the multiset with the largest sum up to ``capacity``.

    Uses an integer bitset in which bit ``s`` is set if the sum ``s`` is reachable. Ties are broken
    in favour of the multiset that uses the fewest of the lengths listed last.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        # Binary splitting: groups of 1, 2, 4, ... copies cover every count in a few shifts.
        unused = min(count, capacity // length)
        group_size = 1
        while unused:
            group_size = min(group_size, unused)
            reachable |= (reachable << group_size * length) & capacity_mask
            unused = unused - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _count_retained_windows(
    plan: PackingPlan, fills: Sequence[int], gaps: Sequence[int]
) -> list[int]:
    """Count the bins left per pattern after dropping those that fit into the other bins' gaps."""
    retained = [n_bins for _, n_bins in plan]
    free_space = sum(gap * n_bins for gap, n_bins in zip(gaps, retained))
    for pattern_idx in sorted(range(len(plan)), key=fills.__getitem__):
        # Dropping a bin uses free space for its tokens and also removes its own gap.
        cost = fills[pattern_idx] + gaps[pattern_idx]
        n_dropped = min(retained[pattern_idx], free_space // cost)
        retained[pattern_idx] -= n_dropped
        free_space -= n_dropped * cost
    return retained


def _build_layout(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[list[_SlotRange], list[_SpillRange]]:
    """Assign the length-sorted pieces to slots in the retained bins and to those bins' gaps."""
    plan = plan_packing(histogram, capacity)
    fills = [
        sum(length * count for length, count in pattern.items()) for pattern, _ in plan
    ]
    gaps = [
        capacity - fill if capacity - fill > max_padding * capacity else 0
        for fill in fills
    ]
    lengths = sorted(histogram)
    position = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=0))
    )
    ends = {length: position[length] + histogram[length] for length in lengths}

    slots, open_bins, sequence_id = [], [], 0
    for (pattern, _), gap, n_bins in zip(
        plan, gaps, _count_retained_windows(plan, fills, gaps), strict=True
    ):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            start = position[length]
            position[length] += n_bins * count
            slots.append(
                _SlotRange(length, start, position[length], sequence_id, count, offset)
            )
            offset += count * length
        if gap and n_bins:
            open_bins.append((gap, sequence_id, gap * n_bins))
        sequence_id += n_bins

    # Fill the largest gaps first to minimise the number of splits.
    open_bins.sort()
    spills, shift = [], 0
    for length in (n for n in reversed(lengths) if position[n] < ends[n]):
        n_ids = (ends[length] - position[length]) * length
        while True:
            gap, start, n_gap_ids = open_bins[-1]
            unassigned_range = (length, position[length], ends[length])
            spills.append(_SpillRange(*unassigned_range, start, gap, n_gap_ids, shift))
            if shift + n_ids <= n_gap_ids:
                break
            open_bins.pop()
            shift -= n_gap_ids
        shift += n_ids
    return slots, spills


def _join_plan_ranges(
    ranked: DataFrame,
    ranges: Sequence[tuple],
    range_type: type[_SlotRange | _SpillRange],
) -> DataFrame:
    """Join each piece to the plan ranges that contain it and add its ``rank`` within each range."""
    ranges_df = create_local_df(
        ranked.sparkSession,
        ranges,
        ", ".join(f"{n} bigint" for n in range_type._fields),
    )
    in_range = "length = slot_length AND position >= first_position AND position < end_position"
    joined = ranked.join(F.broadcast(ranges_df), F.expr(in_range))
    return joined.selectExpr("*", "position - first_position AS rank")


def _split_across_gaps(
    payloads: DataFrame, spilled: DataFrame, capacity: int
) -> DataFrame:
    """Split each spilled piece into one part per gap that it overlaps."""
    parts, n_parts = checkpoint_and_count(
        spilled.selectExpr("*", "shift + rank * length AS low")
        .where("low + length > 0 AND low < n_gap_ids")
        .selectExpr("*", "least(low + length, n_gap_ids) AS high")
        .selectExpr(
            "*",
            "explode(sequence(greatest(low, 0) DIV gap, (high - 1) DIV gap)) AS nth",
        )
        .selectExpr("*", "greatest(low, nth * gap) AS part_low")
        .selectExpr(
            "piece_id",
            "part_low - low AS skipped",
            "least(high, (nth + 1) * gap) - part_low AS taken",
            "first_sequence + nth AS sequence_id",
            f"{capacity} - gap + part_low % gap AS offset",
        )
    )
    ids_expr = (
        f"substring(piece.ids, int({ID_BYTES} * skipped + 1), int({ID_BYTES} * taken))"
    )
    overrides = {
        "start": "piece.start + skipped",
        "length": "taken",
        "ids": ids_expr,
        "ids_crc32": f"crc32({ids_expr})",
    }
    field_names = payloads.schema["piece"].dataType.names
    columns = (
        (F.expr(overrides[n]) if n in overrides else F.col("piece")[n]).alias(n)
        for n in field_names
    )
    candidates = BloomFilter.of(parts, ["piece_id"], n_parts).admitted(payloads)
    return candidates.join(parts, "piece_id").select(*columns, "sequence_id", "offset")
