"""Test SimHash fingerprints, pigeonring search and connected components against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hoopcast.llm.components import EDGE_SCHEMA, connected_components
from hoopcast.llm.pigeonring import find_hamming_edges, build_chain_masks
from hoopcast.llm.simhash import (
    compute_fingerprints,
    keep_one_per_group,
    find_near_duplicate_groups,
)
from hoopcast.runtime import create_local_df
from tests.llm import plain


def flip_random_bits(rng, fingerprint, n_bits, among=64):
    return fingerprint ^ sum(
        1 << bit for bit in rng.sample(range(64 - among, 64), n_bits)
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.simhash._SHINGLES_AT_ONCE", 700)
    rng = random.Random(13)
    texts = [
        *plain.EDGE_CASE_TEXTS[1:],
        *(plain.generate_text(rng, n) for n in (3, 4, 5, 6, 2_000)),
    ]
    for batch in (texts, [""]):
        expected = [plain.simhash(text, width) for text in batch]
        assert list(compute_fingerprints(pa.array(batch), width)) == expected


@pytest.mark.parametrize("distance", [1, 2, 3, 6])
def test_close_fingerprints_always_have_a_prefix_viable_chain(distance):
    rng = random.Random(14)
    chains = build_chain_masks(-1, distance)
    for _ in range(2_000):
        diff_bits = flip_random_bits(rng, 0, distance)
        assert any(
            all(
                (diff_bits & mask).bit_count() <= length * distance / len(chain)
                for length, mask in enumerate(chain, start=1)
            )
            for chain in chains
        )


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 256), (2, 256), (2, 24), (3, 100)]
)
def test_oversized_buckets_preserve_connectivity(spark, distance, max_bucket):
    rng = random.Random(15)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_random_bits(rng, centre, rng.randint(3, 5), among=30) for _ in range(300)
    }
    for _ in range(100):
        outlier = rng.getrandbits(64)
        fingerprints |= {outlier, flip_random_bits(rng, outlier, rng.randint(1, 4))}
    fingerprints = dict(enumerate(fingerprints))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    nodes_df = create_local_df(
        spark, enumerate(signed_fingerprints), "node bigint, fingerprint bigint"
    )
    edges = find_hamming_edges(nodes_df, distance, max_bucket).collect()
    assert plain.smallest_reachable(fingerprints, edges) == plain.hamming_components(
        fingerprints, distance
    )


def test_connected_components_on_long_path_and_large_star(spark, as_if_large):
    path = random.Random(16).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((n, 1_000) for n in range(1_001, 3_000)),
        (1_000, 999),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = [
        *((n, 0) for n in range(1, 400)),
        *((n, 999) for n in range(1_000, 3_000)),
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_groups_edge_cases_exact_duplicates_and_near_duplicates(spark, as_if_large):
    rng = random.Random(17)
    original = plain.generate_text(rng, 600)
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *(f"{original} {plain.generate_text(rng, n)}" for n in range(12)),
        *(plain.generate_text(rng, 40) for _ in range(20)),
        *["A much COPIED page", "a much\ncopied page"] * 50,
    ]
    docs_df = plain.documents(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]
    )
    fingerprints = {n: plain.simhash(text) for n, text in enumerate(texts)}
    component_by_id = plain.hamming_components(fingerprints, 2)
    assert len(set(component_by_id.values())) < len(set(fingerprints.values()))

    groups_df = find_near_duplicate_groups(docs_df)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_by_id[n])
        for n in sorted([*fingerprints, 3])
    ]
    assert sorted(row[:3] for row in groups_df.collect()) == expected
    deduplicated_df = keep_one_per_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(component_by_id.values())
    )


@pytest.mark.parametrize("order, n_partitions", [(1, 1), (-1, 5)])
def test_distinct_texts_sharing_an_id_are_each_kept_once(spark, order, n_partitions):
    rows = [(1, "a", 0), (1, "b", 0), (2, "b", 0), (3, "c", 2), (3, "c", 1)]
    rows += [(4, "d", 0), (4, "D", 0)]
    docs_df = create_local_df(
        spark, rows[::order], "doc_id bigint, text string, copy int"
    )
    docs_df = docs_df.repartition(n_partitions)
    deduplicated_rows = keep_one_per_group(
        docs_df, find_near_duplicate_groups(docs_df)
    ).collect()
    min_hash_text = min(
        "dD", key=lambda text: xxh64_intdigest(text.encode(), 42) ^ 1 << 63
    )
    assert sorted(deduplicated_rows) == [
        (1, "a", 0),
        (1, "b", 0),
        (3, "c", 1),
        (4, min_hash_text, 0),
    ]
