"""Exact Hamming-distance self-join using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits,
there is a starting segment from which every chain of ``n`` consecutive segments contains at most
``n * t / m`` differing bits. With ``m = 2t + 1``, the chains of one and two segments must match
exactly, so their bits serve as a bucket key, once per starting segment. Within a bucket, the longer
chains prune candidate pairs, and only the remaining pairs get the full Hamming check.

Oversized buckets, such as those caused by many near-duplicates, are subdivided instead of compared.
Their members share the key, so they can differ only in the remaining (free) bits. Those bits are
split into a new ring and the search repeats. No edges are lost, and the size of every compared
bucket is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.arrays import mark_run_starts
from hoopcast.llm.batches import Columns, map_groups, columns_to_numpy
from hoopcast.llm.components import EDGE_SCHEMA, build_star_edges
from hoopcast.llm.tables import checkpoint_rows
from hoopcast.operators.skew import counted_hot_keys, salted_join
from hoopcast.runtime import create_local_df

MAX_BUCKET_SIZE = 256
_KEY_SEGMENTS = 2
_BUCKET_KEY = ["chain", "key"]
_ALL_BITS = -1


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` must be materialised, with one ``node`` per distinct 64-bit ``fingerprint``. The
    result has the schema ``EDGE_SCHEMA``.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    # Any larger bucket of distinct fingerprints has enough free bits for every key to consume one.
    max_bucket_size = max(max_bucket_size, 2 << max_distance)
    members = nodes.selectExpr("node", "fingerprint", f"{_ALL_BITS}L AS free")
    free_masks, edge_dfs = [_ALL_BITS], []
    while free_masks:
        chains = [
            chain
            for free_mask in free_masks
            for chain in build_chain_masks(free_mask, max_distance)
        ]
        bucketed = _assign_buckets(members, chains)
        oversized = checkpoint_rows(
            bucketed.groupBy(*_BUCKET_KEY, "free")
            .count()
            .where(f"count > {max_bucket_size}")
        )
        free_masks = sorted(
            free_mask for (free_mask,) in oversized.select("free").distinct().collect()
        )
        if free_masks:
            hot_keys = counted_hot_keys(oversized, _BUCKET_KEY)
            with_counts = checkpoint_rows(
                salted_join(
                    bucketed, oversized.drop("free"), _BUCKET_KEY, "left", hot_keys
                )
            )
            bucketed = with_counts.where("count IS NULL")
            members = with_counts.where("count IS NOT NULL").select(
                "node", "fingerprint", "free"
            )
        compare = partial(
            _compare_within_buckets,
            chains=np.array(chains, np.int64),
            max_distance=max_distance,
        )
        candidates = bucketed.select(*_BUCKET_KEY, "node", "fingerprint")
        edge_dfs.append(map_groups(candidates, _BUCKET_KEY, compare, EDGE_SCHEMA))
    return reduce(DataFrame.union, edge_dfs)


def build_chain_masks(free_mask: int, max_distance: int) -> list[list[int]]:
    """Split the mask's bits into a ring of m segments and return the chain masks for each start.

    Each starting segment gets one mask per chain length from 1 to m. Masks are signed 64-bit
    integers, matching Spark's ``bigint``.
    """
    bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if free_mask >> bit & 1
    ]
    ring_size = max(2 * max_distance + 1, _KEY_SEGMENTS)
    ring = [
        sum(bits[i * len(bits) // ring_size : (i + 1) * len(bits) // ring_size])
        for i in range(ring_size)
    ]
    return [
        list(accumulate(ring[start:] + ring[:start], or_)) for start in range(ring_size)
    ]


def _assign_buckets(members: DataFrame, chains: Sequence[Sequence[int]]) -> DataFrame:
    """Emit each member once per chain of its ring, with its ``key`` and remaining ``free`` bits."""
    rows = [
        (chain_id, masks[-1], masks[-1] & ~masks[_KEY_SEGMENTS - 1])
        for chain_id, masks in enumerate(chains)
    ]
    if len({free_mask for _, free_mask, _ in rows}) == 1:
        chain_structs = ", ".join(
            f"struct({chain_id} AS chain, {mask}L AS still_free)"
            for chain_id, _, mask in rows
        )
        exploded = members.selectExpr("*", f"inline(array({chain_structs}))")
    else:
        chains_df = create_local_df(
            members.sparkSession, rows, "chain int, free bigint, still_free bigint"
        )
        exploded = members.join(F.broadcast(chains_df), "free")
    return exploded.selectExpr(
        "node",
        "fingerprint",
        "chain",
        "fingerprint & ~still_free AS key",
        "still_free AS free",
    )


def _compare_within_buckets(
    buckets: pa.RecordBatch, chains: np.ndarray, max_distance: int
) -> Columns:
    """Connect bucket members within ``max_distance`` bits, comparing rows at increasing offsets."""
    chain, key, node, fingerprint = columns_to_numpy(
        buckets, *_BUCKET_KEY, "node", "fingerprint"
    )
    is_bucket_start = np.append(mark_run_starts(chain, key), True)
    ring_size = chains.shape[1]
    src_nodes, dst_nodes = [], []
    rows, offset = np.arange(len(node)), 0
    while len(rows):
        offset += 1
        rows = candidates = rows[~is_bucket_start[rows + offset]]
        # The last chain covers the whole ring, so its threshold is the full Hamming check.
        for length in range(_KEY_SEGMENTS + 1, ring_size + 1):
            diff_bits = fingerprint[candidates] ^ fingerprint[candidates + offset]
            chain_diff_bits = (diff_bits & chains[chain[candidates], length - 1]).view(
                np.uint64
            )
            threshold = length * max_distance // ring_size
            candidates = candidates[np.bitwise_count(chain_diff_bits) <= threshold]
        src_nodes.append(node[candidates])
        dst_nodes.append(node[candidates + offset])
    return build_star_edges(np.concatenate(src_nodes), np.concatenate(dst_nodes))
