"""Test seed-and-extend run detection against a brute-force search. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hoopcast.llm import periodic
from hoopcast.llm.periodic import (
    MOST_REPEATED_RUN,
    RunThresholds,
    collapse_periodic_runs,
    find_periodic_runs,
    iter_periodic_runs,
)
from tests.llm import plain


def runs_of(words, thresholds=RunThresholds()):
    symbols = np.unique(np.array(words, str), return_inverse=True)[1]
    return sorted(iter_periodic_runs(symbols, np.zeros(len(words), int), thresholds))


def generate_nested_repeats(rng, depth):
    """Generate words with nested repeats, so that a seed recurs many times within a period."""
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1)
    run = (unit * 7)[: int(len(unit) * rng.uniform(1.5, 7))]
    return run + generate_nested_repeats(rng, rng.randrange(depth))


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(1, 3), RunThresholds(70, 4)], ids=str
)
def test_finds_each_run_once_with_smallest_period(rule):
    rng = random.Random(31)
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 600:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for words in [
        [],
        fibonacci[1],
        *(generate_nested_repeats(rng, 4)[:500] for _ in range(150)),
    ]:
        assert runs_of(words, rule) == plain.periodic_runs(
            words, rule.min_words, rule.min_repeats
        )


def test_minimum_run_length_is_inclusive():
    for period in range(1, 70):
        min_length = max(24, 3 * period)
        run = [str(n % period) for n in range(min_length)]
        assert runs_of(["x", *run, "y"]) == [(1, min_length, period)]
        assert runs_of(["x", *run[1:], "y"]) == []


def test_long_run_is_extended_only_once(monkeypatch):
    calls = []
    original_matching_length = periodic._matching_length
    monkeypatch.setattr(
        periodic,
        "_matching_length",
        lambda *args: calls.append(1) or original_matching_length(*args),
    )
    assert runs_of(["ha"] * 200_000) == [(0, 200_000, 1)]
    assert runs_of([str(n % 50_000) for n in range(200_000)]) == [(0, 200_000, 50_000)]
    assert len(calls) == 2


def test_handles_edge_case_rows(spark):
    rng = random.Random(32)
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *[" ha" * 20] * 9,
        "Ha ha\tHA\n" * 8,
        "é " * 99,
        "🙂 " * 24,
    ]
    texts += [" ".join(generate_nested_repeats(rng, 3)) for _ in range(30)]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21])]
    expected = []
    for doc_id, text in rows:
        words = plain.split_on_whitespace(text)
        runs = plain.periodic_runs(words)
        collapsed_words = plain.collapsed(words, runs)
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(collapsed_words),
                " ".join(collapsed_words),
            )
        )
    actual = find_periodic_runs(
        plain.documents(spark, [*rows, (None, "no id " * 30)])
    ).collect()
    assert sorted(actual) == sorted(expected)
    assert find_periodic_runs(plain.documents(spark, [])).collect() == []


def test_finds_run_at_end_of_very_long_text(spark):
    unique_prefix = " ".join(map(str, range(400_000)))
    (row,) = find_periodic_runs(
        plain.documents(spark, [(1, unique_prefix + " and on" * 15)])
    ).collect()
    assert (row.runs, row.collapsed) == ([(400_000, 30, 2)], unique_prefix + " and on")


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    docs = plain.documents(
        spark, [(1, "x y " * 12 + "a b c " * 13 + "d e " * 13), (2, "none")]
    )
    most_repeated_df = find_periodic_runs(docs).selectExpr("doc_id", MOST_REPEATED_RUN)
    assert dict(most_repeated_df.collect()) == {1: (24, 39, 3), 2: None}


def test_collapsing_runs_preserves_other_columns_and_whitespace(spark):
    def reference_collapse(text):
        words = plain.split_on_whitespace(text)
        segments = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        return text and "".join(plain.collapsed(segments, plain.periodic_runs(words)))

    rng = random.Random(36)
    separators = [" ", "\n", "\r\n\t", "\x0b\x0c"]
    word_lists = (generate_nested_repeats(rng, 3) for _ in range(30))
    texts = [
        "".join(rng.choice(separators) + word + "é" for word in words)
        for words in word_lists
    ]
    texts += [
        *plain.EDGE_CASE_TEXTS,
        "ha " * 30,
        "Title\n\n" + "  buy it now\n" * 9 + "\nEnd\n",
    ]
    assert reference_collapse(texts[-1]) == "Title\n\n  buy it now\n\nEnd\n"
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4])]
    expected = Counter()
    for doc_id, text in rows:
        collapsed = reference_collapse(text)
        expected[
            (
                doc_id,
                collapsed,
                *plain.CLASHING_COLUMNS,
                -1 if collapsed == text else len(collapsed),
            )
        ] += 1
    expected[(99, "so on\n", *plain.CLASHING_COLUMNS, 6)] += 1

    docs = plain.documents(
        spark, [*rows, (99, "so on\n" * 400_000), (None, "no id " * 30)]
    )
    docs = docs.selectExpr("*", "-1L AS n_chars")
    actual_df = collapse_periodic_runs(docs, length_column="n_chars")
    assert (
        actual_df.dtypes == docs.dtypes
        and Counter(map(tuple, actual_df.collect())) == expected
    )
    assert collapse_periodic_runs(plain.documents(spark, [])).collect() == []
    assert (
        collapse_periodic_runs(plain.documents(spark, [(1, None)])).first().text is None
    )


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=2)
