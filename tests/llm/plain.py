"""Naive reference implementations of the corpus operators, plus synthetic test texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from hoopcast.runtime import create_local_df

# Synthetic edge cases: null, empty, unusual whitespace, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉTÉ été İstanbul Kelvin ΟΔΟΣ a b c\x1fd e\x00f \u0085 J̌",
    "漢字のテキスト 🙂🙂 🙂🙂",
    "x" * 5_000,
)
# The operators' internal and output column names, used to test collisions with input columns.
CLASHING_COLUMNS = (
    "address anchor bytes count cut document fingerprint found label length node origin part "
    "position salt score slot sort_id start text_hash v word"
).split() + ["odd name.with dot"]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("eqaoinzurv"[int(digit)] for digit in str(7 * n)) for n in word_ids
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of (id, text) rows plus all ``CLASHING_COLUMNS``."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def quality_counts(text: str | None) -> dict[str, int | bool]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeats),
        "base_failed": len(words) < 50 or 100 * len(repeats) > 50 * len(words),
    }


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def remove_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return the maximal removed (start, end) spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\x01" * window
        segments = groupby(range(len(content)), removal_mask.__getitem__)
        runs = [list(run) for is_removed, run in segments if is_removed]
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def periodic_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, period) for every periodic run, trying each period at each word."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            overlap = len(list(group))
            if is_match and overlap + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, overlap + period), period)
            start += overlap
    return sorted((*span, period) for span, period in min_periods.items())


def collapsed(words: Sequence[str], runs: Iterable[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(row: Sequence) -> str:
    return hex_digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(
    hashes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[int, str]]]]:
    """Return the root hash and each leaf's proof, with one (position, siblings) pair per level."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    groups = [
        hashes[start : start + fan_out] for start in range(0, len(hashes), fan_out)
    ]
    root, parent_proofs = build_merkle_tree(
        [hex_digest("".join(group)) for group in groups], fan_out
    )
    return root, [
        [(position, "".join(group[:position] + group[position + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for position in range(len(group))
    ]


def build_merkle_proofs(rows: Sequence[tuple], fan_out: int = 16) -> list[tuple]:
    """Return (row, subroot, root, proof) for each (id, source, ...) row."""

    def sort_key(row: tuple) -> tuple:
        source_key = (row[1] is not None, (row[1] or "").encode())
        return source_key, row[0] is not None, row[0] or 0, leaf_hash(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_hash, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = (
        build_merkle_tree([subroot for subroot, _ in trees], fan_out)
        if rows
        else (None, [])
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: Iterable[tuple[int, str]]) -> str:
    for position, siblings in proof:
        node_hash = hex_digest(
            siblings[: 64 * position] + node_hash + siblings[64 * position :]
        )
    return node_hash
