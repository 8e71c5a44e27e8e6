"""Test the license similarity join against a brute-force comparison of blocks and templates."""

import random
import re
from itertools import pairwise

import pytest

from hoopcast.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from hoopcast.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm import plain


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(2)

    def random_text(count):
        return " ".join(rng.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=count))

    templates = [LicenseTemplate(f"t{n}", random_text(2 + n % 10)) for n in range(30)]
    texts = [random_text(rng.randrange(70)) for _ in range(60)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text.split()), 11):
            block = set(pairwise(text.split()[start : start + 22]))
            for template_id, template in enumerate(templates):
                bigrams = set(pairwise(template.text.split()))
                if len(bigrams & block) / len(bigrams) >= threshold:
                    expected.add(
                        (
                            doc_id,
                            start,
                            template_id,
                            len(bigrams & block) / len(bigrams),
                        )
                    )

    matches = find_matching_blocks(
        plain.documents(spark, enumerate(texts)), templates, threshold
    )
    actual_df = matches.select("doc_id", "block_start", "template", "containment")
    assert len(expected) > 100
    assert sorted(actual_df.collect()) == sorted(expected)


def test_counts_every_phrase_occurrence(spark):
    rng = random.Random(3)
    vocabulary = "GNU general Public license Apache cc BY mit MİT license  x".split(" ")
    # Synthetic cases: near misses, phrases spanning block boundaries, and one ending a very long text.
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "gnu general x general public x public license",
        "CC-BY_cc\nby; accc by cc bye",
        *("x " * offset + "GNU General\nPublic License" for offset in range(35, 100)),
        "y " * 200_000 + "mit license",
        *(" ".join(rng.choices(vocabulary, k=400)) for _ in range(10)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "apache license")]
    expected = []
    for doc_id, text in rows:
        words = plain.tokenize_license_text(text)
        occurrences = [
            (start, phrase.label)
            for phrase in PHRASE_TEMPLATES
            for phrase_words in [plain.tokenize_license_text(phrase.text)]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in occurrences]
        labels = sorted({label for _, label in occurrences})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(occurrences), *start_bounds, ",".join(labels))
        )

    actual = scan_licenses(plain.documents(spark, [*rows, (None, "cc by")])).collect()
    assert sorted(row[:6] for row in actual) == sorted(expected)
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def test_detects_rewrapped_and_edited_notice_without_python_udfs(spark, capsys):
    (bsd_text,) = (notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd")
    texts = [
        "/* "
        + bsd_text.upper().replace(" IN ", "\n * IN ").replace("BINARY", "COMPILED"),
        " ".join(sorted(bsd_text.split())),
        "Licensed under CC BY-NC 4.0.",
    ]
    actual_df = scan_licenses(plain.documents(spark, enumerate(texts)))
    assert [row[-3:] for row in sorted(actual_df.collect())] == [
        ("", "bsd", 0.9),
        ("", "", 0.0),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
    ]
    actual_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_conflicting_labels_resolve_to_best_match(spark):
    notices = {template.label: template.text for template in NOTICE_TEMPLATES}
    cases = {
        notices["lgpl-2.1"].replace("program", "library"): "lgpl,lgpl-2.1",
        notices["agpl-3.0"]: "agpl,agpl-3.0",
        notices["gpl-2.0"].replace("This program", "Foo"): "gpl,gpl-2.0",
        notices["gpl-2.0"].replace("2", "1"): "gpl",
        f"{notices['gpl-2.0']} {notices['lgpl-2.1']}": "gpl,gpl-2.0,lgpl,lgpl-2.1",
        "GNU General Public License, version 3. Needs libfoo version 2": "gpl,gpl-3.0",
        **{"x " * offset + notices["gpl-3.0"]: "gpl,gpl-3.0" for offset in range(100)},
    }
    actual = scan_licenses(plain.documents(spark, enumerate(cases))).collect()
    assert [row.labels for row in sorted(actual)] == list(cases.values())


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("short", "GPL")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(plain.documents(spark, []), templates)
