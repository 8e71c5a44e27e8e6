"""Test the radix sort against Python's sort, and span removal against brute-force window counts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.llm import repeats
from hoopcast.llm.repeats import remove_duplicate_substrings, deduplicate_substrings
from hoopcast.llm.suffixes import sort_suffixes
from tests.llm import plain


def check_repeat_removal(spark, rows, window, **options):
    docs = plain.documents(spark, [*rows, (None, rows[-1][1])])
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in remove_duplicate_substrings(docs, window, **options).collect()
    ]
    results = plain.remove_repeated_spans([text for _, text in rows], window)
    expected = [
        (n, len((t or "").encode()), *result) for (n, t), result in zip(rows, results)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("depth", [1, 5, 8, 13, 40])
def test_suffixes_are_sorted_and_grouped(depth):
    text = bytes(random.Random(18).choices(b"\x00\xff", [9, 1], k=3_000))
    starts = np.arange(len(text) - depth + 1)
    order, is_group_start = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 1000 == 0, depth
    )
    keys = [(start // 1000, text[start : start + depth]) for start in starts]
    assert list(order) == sorted(starts, key=keys.__getitem__)
    assert list(is_group_start[1:]) == [
        keys[a] != keys[b] for a, b in zip(order, order[1:])
    ]


@pytest.mark.parametrize("window", [1, 7, 16])
def test_removes_duplicate_substrings_from_random_texts(spark, window):
    rng = random.Random(window)
    alphabet = {1: [chr(n) for n in range(33, 127)], 7: "abé", 16: "ab"}[window]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(20 * window))) for _ in range(40)
    ]
    check_repeat_removal(spark, list(enumerate(texts)), window)


def test_handles_edge_case_rows_and_window_boundaries(spark):
    rng = random.Random(19)

    def random_text(n_bytes):
        return rng.randbytes(n_bytes).hex()[:n_bytes]

    exact, short, split, self_repeat, duplicate = map(
        random_text, (200, 199, 300, 260, 450)
    )
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *(f"{sep}{exact}{sep}{short}{sep}" for sep in "<>"),
        *(split[:150], split[150:], split),
        f"{self_repeat}-{random_text(30)}+{self_repeat}",
        "y" * 200,
        "z" * 201,
        random_text(70) * 9,
        random_text(120_000) + exact + exact + random_text(50),
        duplicate,
    ]
    last_id = len(texts) - 1
    check_repeat_removal(
        spark,
        [
            *enumerate(texts),
            (last_id, duplicate),
            (last_id, random_text(300) + self_repeat),
        ],
        200,
    )


def test_handles_skew_from_widely_shared_passages(spark, as_if_large):
    rng = random.Random(20)
    line = plain.generate_text(rng, 60)[:185]
    passage = plain.generate_text(rng, 90)

    def noise():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    texts = [f"{noise()}{line}{noise()}{passage}{noise()}" for _ in range(150)] + [
        passage
    ] * 100
    texts += ["a" * n for n in range(190, 230)]
    check_repeat_removal(
        spark, [*enumerate(texts), *enumerate(texts[:100])], 200, max_bucket_bytes=8_000
    )


def test_identical_rows_are_deduplicated_before_sorting(spark, monkeypatch):
    sort_inputs = []
    original_map_groups = repeats.map_groups
    monkeypatch.setattr(
        repeats,
        "map_groups",
        lambda *args: sort_inputs.append(args[0]) or original_map_groups(*args),
    )
    text = random.Random(26).randbytes(150).hex()
    duplicates_df = spark.range(100_000).select(
        F.lit(1).alias("doc_id"), F.lit(text).alias("text")
    )
    overlapping_df = spark.range(2, 3).select("id", F.lit(f"<{text[50:]}>"))
    results = (
        remove_duplicate_substrings(duplicates_df.union(overlapping_df))
        .groupBy("doc_id", "kept")
        .count()
    )
    assert sorted(results.collect()) == [(1, b"", 100_000), (2, b"<>", 1)]
    assert sum(len(row.bytes) for df in sort_inputs for row in df.collect()) < 4_000


def test_deduplication_preserves_utf8_boundaries_and_schema(spark):
    shared = "0123456789"
    # In UTF-8, é and è share their first byte, and é and ũ share their last.
    texts = [f"aé{shared}éb", f"cũ{shared}èd", f"\n{shared}", None, " ", "clean"]
    docs = plain.documents(spark, enumerate(texts)).selectExpr("*", "-1 AS n_chars")
    deduplicated_df = deduplicate_substrings(docs, window=10, length_column="n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(
        deduplicated_df.select("doc_id", "text", "n_chars", "cut").collect()
    ) == [
        (0, "ab", 2, "cut"),
        (1, "cd", 2, "cut"),
        (3, None, -1, "cut"),
        (4, " ", -1, "cut"),
        (5, "clean", -1, "cut"),
    ]
