"""Toxicity scoring with weak supervision.

1. An ensemble of lexicon and regex labeling functions (``voters``) votes on every document.
2. A generative label model (``label_model``) estimates the voters' accuracies and correlations from
   corpus-wide vote pattern counts, and assigns each pattern a posterior probability.
3. A linear classifier is trained on these soft labels. It uses every word in a text, so it can
   generalize to abuse that no voter covers.

Manual labels are optional. They are used to mine lexicons, anchor the label model and calibrate the
classifier's scores, but not as training targets. A document's score depends only on its text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.arrays import expand_runs, sizes_to_offsets, sigmoid
from hoopcast.llm.batches import Columns, map_chunks, columns_to_numpy, make_text_udf
from hoopcast.llm.label_model import LabelModel, fit_label_model
from hoopcast.llm.linear import SparseMatrix, fit_calibration, fit_logistic
from hoopcast.llm.tables import (
    in_hash_sample,
    sample_labelled_documents,
    doc_sample_key,
    checkpoint_rows,
    select_texts,
)
from hoopcast.llm.voters import (
    HEAVY_DENSITY,
    PATTERNS,
    WORD_LISTS,
    BagOfWords,
    LexiconHits,
    VoterEnsemble,
    build_lexicons,
    mine_lexicons,
)

TOXICITY_THRESHOLD = 0.7
WORD_BUCKETS = 1 << 18
_WORD_PENALTY = 1.0
_LEXICON_PENALTY = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the manually labelled sample and the classifier's training sample.

    The training sample is capped at ``training_rows`` rows and roughly ``training_words`` words.
    """

    labelled_rows: int = 20_000
    training_rows: int = 10_000
    training_words: int = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The voter ensemble, fitted label model and classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.log_odds(texts))

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier's logit for each text."""
        bag = BagOfWords.of(texts)
        return _features(bag, self.panel.evidence(bag)).times(self.weights)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy when it fires."""
        return dict(
            zip(self.panel.names, self.label_model.accuracies.tolist(), strict=True)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    limits: SampleLimits = SampleLimits(),
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, optionally using ``labels.toxic`` for some documents.

    Null and conflicting labels are dropped. Duplicate rows each contribute to the vote counts. A
    model fitted on an empty corpus scores every text 0.5.
    """
    lexicons = build_lexicons(word_lists)
    labelled_df = select_texts(docs).limit(0).withColumn("label", F.lit(0))
    if labels is not None:
        labelled_df = checkpoint_rows(
            sample_labelled_documents(docs, labels, "toxic", limits.labelled_rows)
        )
        lexicons += mine_lexicons(labelled_df)
    ensemble = VoterEnsemble(lexicons, patterns)

    corpus_df = select_texts(docs).withColumn("label", F.lit(-1))
    vote_counts = _count_votes(corpus_df.unionByName(labelled_df), ensemble)
    pattern, label, n_docs, n_words = columns_to_numpy(
        vote_counts, "pattern", "label", "n_docs", "n_words"
    )
    unique_patterns, pattern_idx = np.unique(pattern, return_inverse=True)
    counts = np.zeros((3, len(unique_patterns)))
    counts[label, pattern_idx] = n_docs
    vote_matrix = unique_patterns[:, None] >> np.arange(len(ensemble.names)) & 1 > 0
    label_model = fit_label_model(
        vote_matrix, counts[-1], ensemble.says, known=counts[:2]
    )

    sample_fraction = min(
        limits.training_rows / max(counts[-1].sum(), 1),
        limits.training_words / max(n_words[label < 0].sum(), 1),
    )
    sample_df = select_texts(docs).where(in_hash_sample(float(sample_fraction)))
    model = ToxicityModel(
        ensemble,
        label_model,
        _train_classifier(sample_df, ensemble, label_model, limits),
    )
    return model if labels is None else _calibrate(model, labelled_df)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted`` (1 if >= ``threshold``, else 0).

    Empty and null texts get the intercept-only score. Duplicate rows are scored individually.

    Long texts are not truncated. Rows with a null id are skipped, extra columns are ignored, and
    empty input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    scored_df = map_chunks(
        select_texts(docs), score_batch, "doc_id bigint, score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_votes(df: DataFrame, ensemble: VoterEnsemble) -> pa.Table:
    """Count documents and words by ``label`` and vote ``pattern`` (a bitmask, one bit per voter)."""

    def compute_votes(texts: pa.Array) -> Columns:
        bag = BagOfWords.of(texts)
        vote_matrix = ensemble.votes(texts, ensemble.evidence(bag))
        return {
            "pattern": vote_matrix @ (1 << np.arange(vote_matrix.shape[1])),
            "n_words": bag.words.counts,
        }

    votes_udf = make_text_udf(compute_votes, "pattern bigint, n_words bigint")
    return (
        df.select("label", votes_udf("text").alias("v"))
        .groupBy("label", "v.pattern")
        .agg(*to_columns("count(*) AS n_docs", "sum(v.n_words) AS n_words"))
        .toArrow()
    )


def _train_classifier(
    sample_df: DataFrame,
    ensemble: VoterEnsemble,
    label_model: LabelModel,
    limits: SampleLimits,
) -> np.ndarray:
    """Fit the classifier and return its weights. Executors compute the features and soft labels."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        bag = BagOfWords.of(batch["text"])
        hits = ensemble.evidence(bag)
        features = _features(bag, hits)
        order = np.argsort(features.row, kind="stable")
        offsets = sizes_to_offsets(np.bincount(features.row, minlength=len(batch)))
        return {
            "doc_id": batch["doc_id"],
            "target": label_model.posteriors(ensemble.votes(batch["text"], hits)),
            "columns": pa.LargeListArray.from_arrays(offsets, features.column[order]),
            "values": pa.LargeListArray.from_arrays(
                offsets, features.value[order].astype(np.float32)
            ),
        }

    schema = "doc_id bigint, target double, columns array<int>, values array<float>"
    features_df = map_chunks(sample_df, featurize, schema)
    table = (
        features_df.orderBy(doc_sample_key(), "doc_id")
        .limit(limits.training_rows)
        .toArrow()
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    row_idx, _ = expand_runs(columns.value_lengths().to_numpy())
    col_idx = columns.flatten().to_numpy().astype(np.intp)
    feature_matrix = SparseMatrix(
        row_idx, col_idx, values.flatten().to_numpy(), len(table)
    )
    penalties = np.full(WORD_BUCKETS + 3 * len(ensemble.lexicons) + 1, _LEXICON_PENALTY)
    penalties[:WORD_BUCKETS] = _WORD_PENALTY
    return fit_logistic(feature_matrix, table["target"].to_numpy(), penalties)


def _calibrate(model: ToxicityModel, labelled_df: DataFrame) -> ToxicityModel:
    """Calibrate the weights so that scores match the observed toxicity rate in the labelled data.

    The posteriors rank texts well, but are underconfident when only one or two voters fire.
    """
    log_odds_udf = make_text_udf(
        lambda texts: {"log_odds": model.log_odds(texts)}, "log_odds double"
    )
    log_odds_table = (
        labelled_df.select("doc_id", "label", log_odds_udf("text").alias("weighed"))
        .groupBy("doc_id", "label")
        .agg(F.max("weighed.log_odds").alias("log_odds"))
        .toArrow()
        .sort_by("doc_id")
    )
    slope, intercept = fit_calibration(
        *columns_to_numpy(log_odds_table, "log_odds", "label")
    )
    weights = slope * model.weights
    # The last weight is the intercept.
    weights[-1] += intercept
    return replace(model, weights=weights)


def _features(bag: BagOfWords, hits: LexiconHits) -> SparseMatrix:
    """Build L2-normalized hashed word features, three clipped features per lexicon, and a bias."""
    n_texts = len(hits.variety)
    density = np.minimum(hits.density / HEAVY_DENSITY, 1)
    distinct_hits = np.minimum(hits.variety, 4) / 4
    excess_density = np.minimum(hits.density / HEAVY_DENSITY, 4) / 4
    dense = np.column_stack(
        [density, excess_density, distinct_hits * np.sqrt(density), np.ones(n_texts)]
    )
    dense_rows, dense_cols = np.nonzero(dense)
    buckets = (bag.hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    return SparseMatrix(
        np.concatenate([bag.row, dense_rows]),
        np.concatenate([buckets, WORD_BUCKETS + dense_cols]),
        np.concatenate([1 / np.sqrt(np.bincount(bag.row)[bag.row]), dense[dense > 0]]),
        n_texts,
    )
