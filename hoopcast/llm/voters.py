"""Toxicity labeling functions (voters): word lists, regexes and lexicons mined from labels."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.arrays import (
    mark_run_starts,
    distinct,
    lookup_sorted,
    sizes_to_offsets,
)
from hoopcast.llm.batches import Columns, map_chunks, columns_to_numpy
from hoopcast.llm.tables import checkpoint_rows
from hoopcast.llm.words import TokenizedChunk, compute_ngram_hashes

# Common abusive terms in English, by category.
WORD_LISTS = {
    "name_calling": "clown cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser "
    "losers moron morons nitwit",
    "contempt": "brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid "
    "useless vile worthless",
    "dehumanising": "filth garbage lowlife maggot parasite scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking prick shit",
}

# Regexes for hostile phrases, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)you(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|loser)",
    "dismissal": r"(?i)shut up|go to hell|get lost|screw you|nobody likes you|i hate you",
    "threat": r"(?i)(?:kill|hurt|beat|destroy) (?:you|yourself)[^a-z]|hope you die|drop dead",
    "masked_word": r"(?i)f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1]ot|st[*v]p[i1]d",
    "shouting": r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!{2}",
}

# Prefix lengths of mined terms, in bytes; 0 means the whole word.
TERM_LENGTHS = (0, 5, 6, 7, 8)
# Minimum ratio of a mined term's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 12.0
# A lexicon fires when at least two distinct words match and the hit density reaches MIN_DENSITY.
# The "heavy_use" voter fires at HEAVY_DENSITY, even if only one distinct word matches.
MIN_DENSITY = 0.003
HEAVY_DENSITY = 0.012


@dataclass(frozen=True)
class HashedLexicon:
    """A lexicon stored as sorted term hashes. A word matches in full or by prefix."""

    name: str
    terms: np.ndarray

    @classmethod
    def of_words(cls, name: str, words: str) -> HashedLexicon:
        """Build a whole-word lexicon from the words in a string."""
        return cls(name, distinct(TokenizedChunk.of(pa.array([words])).hashes()))


@dataclass(frozen=True)
class BagOfWords:
    """The distinct words of each text in a chunk, with their counts."""

    words: TokenizedChunk
    first: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> BagOfWords:
        """Tokenize the texts and find each word's ``first`` index and count (``uses``) per text."""
        tokens = TokenizedChunk.of(texts)
        hashes, row_idx = tokens.hashes(), tokens.rows()
        codes = pc.dictionary_encode(
            pa.array(hashes + row_idx.view(np.uint64))
        ).indices.to_numpy()
        first_idx = np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))
        return cls(
            tokens, first_idx, row_idx[first_idx], hashes[first_idx], np.bincount(codes)
        )

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, term hashes) for each of ``TERM_LENGTHS``, skipping shorter words."""
        lengths = self.words.lengths[self.first]
        for length in TERM_LENGTHS:
            word_idx = np.flatnonzero(lengths >= length)
            term_hashes = (
                self.words.stem_hashes(self.first[word_idx], length)
                if length
                else self.hashes
            )
            yield word_idx, term_hashes


@dataclass(frozen=True)
class LexiconHits:
    """Distinct matching words (``variety``) and hits per word (``density``), by text and lexicon."""

    variety: np.ndarray
    density: np.ndarray


class VoterEnsemble:
    """The full set of voters. The last two vote clean; all others vote toxic."""

    def __init__(
        self, lexicons: Sequence[HashedLexicon], patterns: Mapping[str, str] = PATTERNS
    ) -> None:
        self._terms = distinct(np.concatenate([lexicon.terms for lexicon in lexicons]))
        self.lexicons = [*lexicons, HashedLexicon("any_list", self._terms)]
        self._patterns = list(patterns.values())
        self._lists_of_term = sum(
            np.isin(self._terms, lexicon.terms).astype(np.int64) << bit
            for bit, lexicon in enumerate(self.lexicons)
        )
        toxic_voters = [
            *(lexicon.name for lexicon in self.lexicons),
            "heavy_use",
            *patterns,
        ]
        self.names = [*toxic_voters, "no_hit", "stray_hits"]
        self.says = np.array([1] * len(toxic_voters) + [0, 0])
        if len(self.names) > 24:
            raise ValueError(
                "the vote patterns of more than 24 voters are too many to count"
            )

    def evidence(self, bag: BagOfWords) -> LexiconHits:
        """Match every word against all lexicons at once and aggregate the hits per text."""
        bitmasks = np.zeros(len(bag.row), np.int64)
        for word_idx, term_hashes in bag.terms():
            found, term_idx = lookup_sorted(self._terms, term_hashes)
            bitmasks[word_idx[found]] |= self._lists_of_term[term_idx]
        hit_idx = np.flatnonzero(bitmasks)
        in_lexicon = bitmasks[hit_idx, None] >> np.arange(len(self.lexicons)) & 1
        distinct_hits, total_hits = np.zeros(
            (2, len(bag.words.counts), len(self.lexicons))
        )
        np.add.at(distinct_hits, bag.row[hit_idx], in_lexicon)
        np.add.at(total_hits, bag.row[hit_idx], in_lexicon * bag.uses[hit_idx, None])
        return LexiconHits(
            distinct_hits, total_hits / np.maximum(bag.words.counts, 1)[:, None]
        )

    def votes(self, texts: pa.Array, hits: LexiconHits) -> np.ndarray:
        """Return a boolean (text, voter) matrix that is true where the voter fires."""
        lexicon_votes = (hits.variety >= 2) & (hits.density >= MIN_DENSITY)
        density = hits.density[:, -1]
        regex_votes = [
            np.asarray(pc.match_substring_regex(texts, regex))
            for regex in self._patterns
        ]
        return np.column_stack(
            [
                lexicon_votes,
                density >= HEAVY_DENSITY,
                *regex_votes,
                density == 0,
                density < MIN_DENSITY,
            ]
        )


def build_lexicons(word_lists: Mapping[str, str] = WORD_LISTS) -> list[HashedLexicon]:
    """Build one lexicon per curated word list."""
    return [HashedLexicon.of_words(name, words) for name, words in word_lists.items()]


def mine_lexicons(labelled_df: DataFrame) -> list[HashedLexicon]:
    """Mine one lexicon per term length from the terms associated with ``label`` 1.

    This extends the ensemble to languages and jargon that the curated lists do not cover. A term is
    counted once per distinct word per document, and near-duplicate documents are dropped, so
    repeated words and widely copied pages do not inflate its frequency. Lexicon size is not capped.
    """

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        bag = BagOfWords.of(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "family": _compute_minhash(bag.words),
        }
        for name, (word_idx, term_hashes) in zip(term_cols, bag.terms(), strict=True):
            offsets = sizes_to_offsets(
                np.bincount(bag.row[word_idx], minlength=len(batch))
            )
            columns[name] = pa.LargeListArray.from_arrays(
                offsets, term_hashes.view(np.int64)
            )
        return columns

    term_cols = [f"terms_{length}" for length in TERM_LENGTHS]
    term_schema = ", ".join(f"{name} array<bigint>" for name in term_cols)
    deduped_df = checkpoint_rows(
        map_chunks(
            labelled_df,
            extract_terms,
            f"doc_id bigint, label int, family bigint, {term_schema}",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY family, label ORDER BY doc_id) AS copy",
        )
        .where("copy = 1")
        .selectExpr("label", f"array({', '.join(term_cols)}) AS lists")
    )
    word_counts = dict(
        deduped_df.groupBy("label").agg(F.expr("sum(size(lists[0]))")).collect()
    )
    toxic_prior = (word_counts.get(1, 0) + 1) / (sum(word_counts.values()) + 2)
    # Log-likelihood ratio of a term's label distribution against the distribution over all words.
    llr_expr = (
        f"toxic * ln(toxic / uses / {toxic_prior!r}D) "
        f"+ if(toxic = uses, 0, (uses - toxic) * ln((1 - toxic / uses) / {1 - toxic_prior!r}D))"
    )
    lift_expr = f"toxic / (uses - toxic + 0.5) * {(1 - toxic_prior) / toxic_prior!r}D"
    mined_df = (
        deduped_df.selectExpr("label", "posexplode(lists) AS (kind, terms)")
        .selectExpr("label", "kind", "explode(terms) AS term")
        .groupBy("kind", "term")
        .agg(*to_columns("sum(label) AS toxic", "count(*) AS uses"))
        .where(f"toxic > 1 AND {lift_expr} >= {MIN_LIFT}")
        .selectExpr("kind", "term", f"{llr_expr} AS surprise")
        # Correct for multiple testing: raise the threshold with word count so few pass by chance.
        .where(f"surprise >= ln({sum(word_counts.values()) + 1}) - 2")
    )
    length_idx, mined_hashes = columns_to_numpy(mined_df.toArrow(), "kind", "term")
    return [
        HashedLexicon(
            f"mined_{length or 'words'}",
            distinct(mined_hashes[length_idx == i].view(np.uint64)),
        )
        for i, length in enumerate(TERM_LENGTHS)
    ]


def _compute_minhash(tokens: TokenizedChunk) -> np.ndarray:
    """Return each text's minimum bigram hash, which near-duplicates are likely to share."""
    row_idx = tokens.rows()
    same_text = row_idx[:-1] == row_idx[1:]
    min_hashes = np.full(len(tokens.counts), np.iinfo(np.int64).max)
    bigram_hashes = compute_ngram_hashes(tokens.hashes(), 2).view(np.int64)
    np.minimum.at(min_hashes, row_idx[1:][same_text], bigram_hashes[same_text])
    return min_hashes
