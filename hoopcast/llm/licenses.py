"""License scanning as an exact set-similarity join of text blocks with templates.

Tokens are word bigrams, so matching is sensitive to word order but ignores line breaks and
punctuation. Texts are split into blocks that overlap by 50% and are twice as long as the longest
template, so every notice is fully contained in some block. A block matches a template if it
contains a minimum fraction of the template's tokens.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are sorted by ascending corpus frequency, and lossless length, prefix and positional filters
prune candidates before the overlap is computed. It uses only built-in DataFrame operations and
scans the texts once. The scan keeps only tokens that occur in a template, since no other token can
contribute to an overlap.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.license_templates import TEMPLATES, LicenseTemplate
from hoopcast.llm.tables import checkpoint_rows, select_texts

MIN_CONTAINMENT = 0.8
# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 500_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_MAP = (string.ascii_uppercase, string.ascii_lowercase)
# The text hash distinguishes different texts that share an id.
_TEXT_KEY = ("doc_id", "text_hash")

Pair = tuple[str, str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document with the licenses detected by name or by notice.

    Only A-Z are lowercased. Words are runs of ASCII letters, digits and non-ASCII characters.

    * ``n_base``: the number of exact phrase template matches. ``first_word`` and ``last_word``: the
      zero-based start offsets of the first and last of them, or null. ``base_labels``: their labels.
    * ``labels``: the labels of all matched templates, deduplicated, sorted and comma-separated. A
      partial match is dropped if a template with another label in the same family matches at least
      as well in the same or an overlapping block.
    * ``score``: the highest containment of any matched template, or 0. The ``min_containment``
      threshold is inclusive.

    An empty or null text has zero words and empty labels. Duplicate rows are each reported.

    Long texts are not truncated. Rows without an id are skipped, extra columns are ignored, and
    empty input returns no rows.
    """
    template_join = _TemplateJoin(docs, templates, min_containment)
    doc_licenses = (
        _keep_best_matches(template_join.matches())
        .groupBy(*_TEXT_KEY)
        .agg(
            *to_columns(
                "sum(size(phrase_starts)) AS n_base",
                "min(array_min(phrase_starts)) AS first_word",
                "max(array_max(phrase_starts)) AS last_word",
                "sort_array(collect_set(if(size(phrase_starts) > 0, label, NULL))) AS base_labels",
                "sort_array(collect_set(label)) AS labels",
                "max(containment) AS score",
            )
        )
    )
    return (
        template_join.documents()
        .join(doc_licenses, list(_TEXT_KEY), "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_base, 0) AS n_base",
            "first_word",
            "last_word",
            "concat_ws(',', base_labels) AS base_labels",
            "concat_ws(',', labels) AS labels",
            "coalesce(score, 0d) AS score",
        )
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the matches underlying ``scan_licenses``, one row per block and matched template.

    A block covers the word offsets ``[block_start, block_end)``, and ``template`` is an index into
    ``templates``. Blocks from duplicate rows are returned only once.
    """
    return _TemplateJoin(docs, templates, min_containment).matches().drop("text_hash")


class _TemplateJoin:
    """Finds template tokens in a corpus and similarity-joins its blocks with the templates."""

    def __init__(
        self, docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the containment threshold must be above 0 and at most 1")
        self._spark = docs.sparkSession
        self._threshold = threshold
        self._templates = [(template, _pairs(template.text)) for template in templates]
        lengths = [len(bigrams) + 1 for _, bigrams in self._templates]
        if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates need 2 words each and {MAX_TEMPLATE_WORDS} at most in all"
            )
        self._stride = max(lengths)
        self._vocabulary = sorted(
            {bigram for _, bigrams in self._templates for bigram in bigrams}
        )
        self._hits = checkpoint_rows(self._find_tokens(docs))

    def documents(self) -> DataFrame:
        """Return every document's key and word count."""
        return self._hits.where("position = 0").select(*_TEXT_KEY, "n_words")

    def matches(self) -> DataFrame:
        """Return the (block, template) pairs that meet the template's containment threshold."""
        ranks = self._ranks()
        templates = self._template_table(ranks)
        vocab_size, stride = len(ranks), self._stride
        # ``places`` encodes each occurrence as ``position * vocab_size + token``, so the tokens of
        # an exact match are at fixed offsets from its first token.
        exact_matches_expr = (
            f"filter(places, place -> place % {vocab_size} = spelling[0] AND "
            "forall(spelling, step -> array_contains(places, place - spelling[0] + step)))"
        )
        return (
            self._candidates(self._blocks(ranks), templates)
            .join(F.broadcast(templates), "template")
            .selectExpr("*", "size(array_intersect(block_tokens, tokens)) AS overlap")
            .where("overlap >= needed")
            .selectExpr(
                "*",
                f"transform({exact_matches_expr}, place -> place DIV {vocab_size}) AS starts",
            )
            .where("spelling IS NULL OR size(starts) > 0")
            .selectExpr(
                *_TEXT_KEY,
                f"block * {stride} AS block_start",
                f"(block + 2) * {stride} AS block_end",
                "template",
                "label",
                "family",
                "overlap / size(tokens) AS containment",
                # A phrase that starts in the second half of a block is counted in the next block.
                f"sort_array(filter(starts, s -> phrase AND s DIV {stride} = block)) phrase_starts",
            )
        )

    def _find_tokens(self, docs: DataFrame) -> DataFrame:
        """Return the positions of template tokens, always including position 0 of every text."""
        vocabulary = _create_literal_df(
            self._spark,
            "word string, next_word string, pair_id int",
            [(*bigram, pair_id) for pair_id, bigram in enumerate(self._vocabulary)],
        )
        words = F.regexp_extract_all(
            F.translate("text", *_ASCII_LOWERCASE_MAP), F.lit(_WORD_PATTERN), 0
        )
        return (
            select_texts(docs)
            .select("doc_id", F.hash("text").alias("text_hash"), words.alias("word"))
            .selectExpr("*", "bigint(size(word)) AS n_words")
            .selectExpr("*", "slice(word, 2, size(word)) AS next_word")
            .selectExpr(*_TEXT_KEY, "n_words", "arrays_zip(word, next_word) AS pairs")
            .selectExpr(
                *_TEXT_KEY, "n_words", "posexplode_outer(pairs) AS (position, pair)"
            )
            .selectExpr(
                *_TEXT_KEY, "n_words", "coalesce(position, 0L) AS position", "pair.*"
            )
            .join(F.broadcast(vocabulary), ["word", "next_word"], "left")
            .where("pair_id IS NOT NULL OR position = 0")
            .drop("word", "next_word")
        )

    def _ranks(self) -> dict[Pair, int]:
        """Rank the vocabulary by ascending corpus frequency."""
        frequencies = dict(self._hits.groupBy("pair_id").count().collect())
        sorted_ids = sorted(
            range(len(self._vocabulary)),
            key=lambda pair_id: frequencies.get(pair_id, 0),
        )
        return {
            self._vocabulary[pair_id]: rank for rank, pair_id in enumerate(sorted_ids)
        }

    def _template_table(self, ranks: dict[Pair, int]) -> DataFrame:
        rows = []
        for template_id, (template, bigrams) in enumerate(self._templates):
            tokens = sorted({ranks[bigram] for bigram in bigrams})
            is_exact = template.phrase or template.verbatim
            min_containment = 1 if is_exact else self._threshold
            min_overlap = max(1, math.ceil(round(min_containment * len(tokens), 9)))
            encoded_tokens = [
                position * len(ranks) + ranks[bigram]
                for position, bigram in enumerate(bigrams)
            ]
            metadata = (template.label, template.phrase, template.family)
            rows.append(
                (
                    template_id,
                    *metadata,
                    tokens,
                    min_overlap,
                    encoded_tokens if is_exact else None,
                )
            )
        schema = (
            "template int, label string, phrase boolean, family string, "
            "tokens array<int>, needed int, spelling array<bigint>"
        )
        return _create_literal_df(self._spark, schema, rows)

    def _blocks(self, ranks: dict[Pair, int]) -> DataFrame:
        """Return each block's tokens sorted by global rank, and their encoded text positions."""
        ranks_json = json.dumps([ranks[bigram] for bigram in self._vocabulary])
        stride = self._stride
        first_block_expr = f"greatest((position + 1) DIV {stride} - 1, 0)"
        return (
            self._hits.where("pair_id IS NOT NULL")
            .withColumn(
                "token", F.from_json(F.lit(ranks_json), "array<int>")[F.col("pair_id")]
            )
            .selectExpr(
                "*",
                f"explode(sequence({first_block_expr}, position DIV {stride})) AS block",
            )
            .groupBy(*_TEXT_KEY, "block")
            .agg(
                *to_columns(
                    "sort_array(collect_set(token)) AS block_tokens",
                    f"collect_set(position * {len(ranks)} + token) AS places",
                )
            )
        )

    @staticmethod
    def _candidates(blocks: DataFrame, templates: DataFrame) -> DataFrame:
        """Return the (block, template) pairs that pass the length, prefix and positional filters."""
        prefixes = templates.selectExpr(
            "template",
            "needed",
            "size(tokens) AS template_size",
            "posexplode(slice(tokens, 1, size(tokens) - needed + 1)) AS (template_index, token)",
        )
        # The number of tokens remaining after a shared token, on whichever side has fewer.
        remaining_expr = "least(size(block_tokens) - block_index, template_size - template_index) - 1"
        return (
            blocks.selectExpr("*", "posexplode(block_tokens) AS (block_index, token)")
            .join(F.broadcast(prefixes), "token")
            # Length filter: the block must have enough tokens to reach the required overlap.
            .where("size(block_tokens) >= needed")
            # Prefix filter: a match must share a token in both prefixes (the rarest tokens).
            .where("block_index <= size(block_tokens) - needed")
            .groupBy(*blocks.columns, "template", "needed")
            # Positional filter: prefix overlap plus remaining tokens must reach the required overlap.
            .agg(*to_columns(f"count(*) + min({remaining_expr}) AS reachable"))
            .where("reachable >= needed")
            .select(*blocks.columns, "template")
        )


def _keep_best_matches(matches: DataFrame) -> DataFrame:
    """Keep matches that are complete or outscore their family's other labels in overlapping blocks."""
    block_window = f"PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY block"
    neighbor_window = f"{block_window} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    dominates_expr = "other.family = family AND other.label != label AND other.containment >= containment"
    return (
        matches.selectExpr(
            "*", "2 * block_start DIV (block_end - block_start) AS block"
        )
        .selectExpr(
            "*",
            f"collect_list(struct(family, label, containment)) OVER ({neighbor_window}) others",
        )
        .where(
            f"containment = 1 OR exists(others, other -> {dominates_expr}) IS NOT TRUE"
        )
    )


def _pairs(text: str) -> list[Pair]:
    return list(
        pairwise(
            re.findall(
                _WORD_PATTERN, text.translate(str.maketrans(*_ASCII_LOWERCASE_MAP))
            )
        )
    )


def _create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Embed rows in the query plan as a literal, so reading them does not start a Python worker."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    records_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    records_col = F.from_json(F.lit(records_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_col))
