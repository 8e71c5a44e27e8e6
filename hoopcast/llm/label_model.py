"""A generative label model that combines noisy labeling functions (LFs) into probabilistic labels.

As in data programming (Ratner et al., 2016), the true label is latent and each LF fires with some
probability given that label. To avoid double-counting LFs that rely on the same evidence, each LF
is also conditioned on one other LF: its parent in the tree of the strongest dependencies given the
label (Chow and Liu, 1968). Expectation maximisation (EM) learns the tree and the probabilities from
the counts of the distinct vote patterns.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import sigmoid

MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-5
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of label 1 and each LF's conditional firing probabilities."""

    prior: float
    # An LF with no dependency is its own parent.
    parents: np.ndarray
    # ``firing[label, lf, parent fired]`` is the probability that the LF fires.
    firing: np.ndarray
    # Each LF's accuracy when it fires, and the correlations between LFs given the label.
    accuracies: np.ndarray
    correlations: np.ndarray

    def posteriors(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix (one column per LF)."""
        fire_probs = self.firing[
            :, np.arange(len(self.parents)), _get_parent_votes(fired, self.parents)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(fired, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )


def fit_label_model(
    fired: np.ndarray,
    counts: np.ndarray,
    lf_labels: np.ndarray,
    known: np.ndarray | None = None,
) -> LabelModel:
    """Fit the model to the vote patterns in ``fired``, weighted by their ``counts``.

    ``lf_labels`` holds the label (0 or 1) that each LF votes for. EM is initialized with a majority
    vote. ``known[label, pattern]`` optionally counts labeled rows. Their labels stay fixed, which
    anchors the latent class to the intended one.

    Warns:
        RuntimeWarning: If the posteriors have not converged after ``MAX_ITERATIONS`` iterations.
    """
    known = np.zeros((2, len(counts))) if known is None else known
    unlabeled_counts = np.maximum(counts - known.sum(axis=0), 0)
    # Upweight labeled rows to at least the total weight of unlabeled rows, at any corpus size.
    known = known * max(1, unlabeled_counts.sum() / max(known.sum(), 1))
    posterior = (fired @ lf_labels + 0.1) / (fired.sum(axis=1) + 0.2)
    for _ in range(MAX_ITERATIONS):
        model = _estimate_parameters(
            fired,
            known + unlabeled_counts * np.stack([1 - posterior, posterior]),
            lf_labels,
        )
        posterior, prev_posterior = model.posteriors(fired), posterior
        if (
            max_delta := np.abs(posterior - prev_posterior).max(initial=0)
        ) < _TOLERANCE:
            return model
    message = (
        f"the label model has not settled: a posterior still moves by {max_delta:.3g}"
    )
    warnings.warn(message, RuntimeWarning, stacklevel=2)
    return model


def _estimate_parameters(
    fired: np.ndarray, expected_counts: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the model from the row counts ``expected_counts[label, pattern]``."""
    states = np.stack([~fired, fired]).astype(float)
    # joint[label, i, j, a, b]: the number of rows where LF i is in state a and LF j is in state b.
    joint = np.einsum(
        "yp,api,bpj->yijab", expected_counts, states, states, optimize=True
    )
    parents = _fit_dependency_tree(joint, expected_counts.sum())

    parent_states = np.eye(2)[_get_parent_votes(fired, parents)]
    parent_state_counts = np.einsum("yp,pjc->yjc", expected_counts, parent_states)
    conditional_fire_counts = np.einsum(
        "yp,pj,pjc->yjc", expected_counts, states[1], parent_states
    )
    fire_counts = conditional_fire_counts.sum(axis=2)
    # For rare parent states, back off to the LF's marginal firing rate under that label.
    marginal_rates = (fire_counts + _SMOOTHING) / (
        parent_state_counts.sum(axis=2) + 2 * _SMOOTHING
    )

    label_totals = np.maximum(expected_counts.sum(axis=1), 1e-12)[:, None, None]
    covariance = (
        joint[..., 1, 1]
        - fire_counts[:, :, None] * fire_counts[:, None, :] / label_totals
    ).sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return LabelModel(
        prior=(expected_counts[1].sum() + _SMOOTHING)
        / (expected_counts.sum() + 2 * _SMOOTHING),
        parents=parents,
        firing=(conditional_fire_counts + marginal_rates[:, :, None])
        / (parent_state_counts + 1),
        accuracies=(fire_counts[lf_labels, np.arange(len(lf_labels))] + _SMOOTHING)
        / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _fit_dependency_tree(joint: np.ndarray, n_rows: float) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu forest with the highest BIC-penalized likelihood."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    observed = joint * joint.sum(axis=(3, 4), keepdims=True)
    mutual_info = (joint * np.log((observed + 1e-12) / (marginal_product + 1e-12))).sum(
        axis=(0, 3, 4)
    )
    gain = np.maximum(mutual_info - np.log(n_rows + 1), 0)

    parents = np.arange(len(gain))
    visited = parents == 0
    while not visited.all():
        frontier_gain = np.where(visited[:, None] & ~visited, gain, -1)
        parent, child = np.unravel_index(np.argmax(frontier_gain), gain.shape)
        parents[child] = parent if gain[parent, child] > 0 else child
        visited[child] = True
    return parents


def _get_parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents != np.arange(len(parents)))).astype(int)
