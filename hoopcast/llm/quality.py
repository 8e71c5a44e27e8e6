"""Quality filtering: two fixed thresholds, then gradient-boosted trees over document statistics.

The model is trained on a bounded sample of labelled documents. Scoring is one scan with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.arrays import distinct, get_bytes_and_offsets
from hoopcast.llm.batches import Columns, columns_to_numpy, make_text_udf
from hoopcast.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from hoopcast.llm.tables import sample_labelled_documents, select_texts, to_valid_utf8
from hoopcast.llm.words import split_on_whitespace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 50_000

# Character classes to count in each text, keyed by statistic name.
_CHAR_CLASSES = {
    "n_spaces": " \t\n\v\f\r",
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".?",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES.values()) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ]
)
_STATISTICS = (
    *_CHAR_CLASSES,
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Each feature is (numerator, denominator, monotonic constraint). With -1 the score is
# non-increasing in the ratio, with 1 it is non-decreasing, and with 0 it is unconstrained.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit boosted trees to ``labels.quality`` (1 is good) on at most ``max_training_rows`` documents.

    Null and conflicting labels are excluded, and a duplicate ``doc_id`` counts once. With no
    labelled documents every score is 0.5, so only the fixed thresholds affect filtering.
    """
    statistics_udf = make_text_udf(
        text_statistics, ", ".join(f"{name} bigint" for name in _STATISTICS)
    )
    examples = (
        sample_labelled_documents(docs, labels, "quality", max_training_rows)
        .select("doc_id", "label", statistics_udf("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(*(F.max(f"statistics.{name}").alias(name) for name in _STATISTICS))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _features(
        dict(zip(_STATISTICS, columns_to_numpy(examples, *_STATISTICS)))
    )
    constraints = [constraint for *_, constraint in FEATURES]
    return fit_boosted_trees(
        features, examples["label"].to_numpy(), constraints, boosting
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per document with its statistics, model ``score`` and ``kept`` flag.

    Words are runs of characters other than ASCII whitespace.

    * ``word_chars``: code points in words. ``n_symbols``: occurrences of any of ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: fewer than 50 words, or more than half of them in repeated trigrams.
    * ``kept``: not ``base_failed``, and a score greater than or equal to ``min_score``.

    An empty or null text has all-zero counts and fails. Duplicate rows are scored separately.

    Long texts are not truncated. Rows with a null id are skipped, other columns are ignored, and
    empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", _score_text(F.col("text"), model, min_score).alias("v")
    )
    return scored.select("doc_id", "v.*")


def filter_by_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as kept, preserving all columns."""
    quality = _score_text(to_valid_utf8(F.col("text")), model, min_score)
    return docs.where("doc_id IS NOT NULL").where(quality["kept"])


def text_statistics(chunk: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact per-text counts from which the features are derived."""
    n_texts = len(chunk)
    counts = _count_char_classes(chunk)
    words, word_rows = split_on_whitespace(chunk)
    word_ids, word_id_bound = _dictionary_encode(words)

    lines = pc.split_pattern(chunk, "\n")
    line_rows = np.repeat(np.arange(n_texts), pc.list_value_length(lines).to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_ids, line_id_bound = _dictionary_encode(lines.flatten())
    distinct_line_rows = (
        distinct((line_rows * line_id_bound + line_ids)[has_word]) // line_id_bound
    )

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n_texts)

    return counts | {
        "n_words": count_per_text(word_rows),
        "word_chars": pc.utf8_length(chunk).to_numpy() - counts["n_spaces"],
        "n_distinct_words": count_per_text(
            distinct(word_rows * word_id_bound + word_ids) // word_id_bound
        ),
        "n_short_words": count_per_text(
            word_rows[pc.binary_length(words).to_numpy() <= 3]
        ),
        "n_repeat_words": count_per_text(
            word_rows[_mark_repeated_trigrams(word_ids, word_id_bound, word_rows)]
        ),
        "n_lines": count_per_text(line_rows[has_word]),
        "n_dup_lines": count_per_text(line_rows[has_word])
        - count_per_text(distinct_line_rows),
    }


def _score_text(text: Column, model: TreeEnsemble, min_score: float) -> Column:
    def score_chunk(chunk: pa.Array) -> Columns:
        counts = text_statistics(chunk)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probabilities(_features(counts))
        is_kept = ~base_failed & (score >= min_score)
        return counts | {"base_failed": base_failed, "kept": is_kept, "score": score}

    return make_text_udf(score_chunk, _QUALITY_SCHEMA)(text)


def _features(counts: Columns) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def _count_char_classes(chunk: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(chunk)
    n_classes = len(_CHAR_CLASSES) + 1
    bin_indices = np.repeat(n_classes * np.arange(len(chunk)), np.diff(offsets))
    bin_indices += _BYTE_TO_CLASS.take(data)
    counts = np.bincount(bin_indices, minlength=n_classes * len(chunk)).reshape(
        -1, n_classes
    )
    return dict(zip(_CHAR_CLASSES, counts.T))


def _mark_repeated_trigrams(
    word_ids: np.ndarray, word_id_bound: int, word_rows: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(word_rows[:-2] == word_rows[2:])
    ngram_ids = word_rows[starts]
    # Extend by one word at a time, pruning as we go: an n-gram can only repeat if its prefix does.
    for offset in range(3):
        ngram_ids, _ = _dictionary_encode(
            pa.array(ngram_ids * word_id_bound + word_ids[starts + offset])
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_rows), bool)
    for offset in range(3):
        is_covered[starts + offset] = True
    return is_covered


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, int]:
    """Return the dictionary index of each value, and an exclusive upper bound on the indices."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary) + 1
