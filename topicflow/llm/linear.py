"""Sparse logistic regression on hashed features, for labels determined by a few highly predictive words."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_FEATURES = 8192
# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Penalties at a log-odds ratio of 1; more predictive features are penalized less (Wang and Manning, 2012).
_L1_PENALTY, _L2_PENALTY = 0.5, 20.0
_DENSE_L2_PENALTY = 0.1
# Above this log-odds ratio, presence is penalized less than density, so a strong predictor counts at any text length.
_DECISIVE_LOG_ODDS = 3.0
_STEPS = 300
# A feature's density in a row of n features is 1000 / (n + 250), or about 1 for a page of text.
_DENSITY_SCALE, _DENSITY_SMOOTHING = 1000, 250
_FILTER_MASK = np.uint32(2**18 - 1)


class Features(NamedTuple):
    """Each row's distinct 32-bit feature hashes in CSR layout: flat ``values`` and row offsets (``borders``)."""

    values: np.ndarray
    borders: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.borders) - 1

    def of_rows(self, row_mask: np.ndarray) -> np.ndarray:
        return self.values[np.repeat(row_mask, np.diff(self.borders))]


class _DesignMatrix:
    """A sparse design matrix with columns for feature presence, feature density, dense inputs and the intercept."""

    def __init__(
        self, features: Features, vocabulary: np.ndarray, dense: np.ndarray
    ) -> None:
        vocab_filter = np.zeros(_FILTER_MASK + 1, bool)
        vocab_filter[vocabulary & _FILTER_MASK] = True
        candidate_idx = np.flatnonzero(vocab_filter[features.values & _FILTER_MASK])
        matched_idx = candidate_idx[np.isin(features.values[candidate_idx], vocabulary)]
        rows = np.searchsorted(features.borders, matched_idx, "right") - 1
        cols = np.searchsorted(vocabulary, features.values[matched_idx])
        density = _DENSITY_SCALE / (np.diff(features.borders) + _DENSITY_SMOOTHING)

        dense = np.column_stack([dense, np.ones(features.n_rows)])
        dense_rows, dense_cols = np.indices(dense.shape).reshape(2, -1)
        self._rows = np.concatenate([rows, rows, dense_rows])
        self._columns = np.concatenate(
            [cols, len(vocabulary) + cols, 2 * len(vocabulary) + dense_cols]
        )
        self._values = np.concatenate(
            [np.ones(len(rows)), density[rows], dense.ravel()]
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, self._values * weights[self._columns])

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, self._values * weights[self._rows])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.row_sums(weights) / 2)


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with a sorted feature vocabulary and one weight per design matrix column.

    Words that are predictive in any context are weighted by presence, and words that may occur in any long
    text by density. Both weights are non-negative, so benign words cannot cancel out a predictive one.
    """

    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        dense: np.ndarray,
        positive: np.ndarray,
        train_mask: np.ndarray,
    ) -> LinearModel:
        """Fit on the rows in ``train_mask`` using accelerated projected gradient descent with an elastic-net penalty.

        Positive rows are upweighted by the square root of the negative-to-positive ratio when they are the minority.
        """
        positive, negative = positive & train_mask, ~positive & train_mask
        if not positive.any():
            return cls(
                np.zeros(0, np.uint32), np.append(np.zeros(dense.shape[1]), -np.inf)
            )
        vocabulary, log_odds = _select_features(features, positive, negative)
        design = _DesignMatrix(features, vocabulary, dense)
        n_sparse = 2 * len(vocabulary)
        feature_scales = np.concatenate(
            [log_odds**3 / _DECISIVE_LOG_ODDS**2, log_odds.clip(max=_DECISIVE_LOG_ODDS)]
        )
        sample_weights = negative + positive * np.sqrt(
            max(1, negative.sum() / positive.sum())
        )
        l2_penalties = np.append(
            _L2_PENALTY / feature_scales**2, [_DENSE_L2_PENALTY] * (dense.shape[1] + 1)
        )

        # These per-weight step sizes cannot overshoot, because the sigmoid's derivative is at most 1/4.
        step_sizes = 1 / (
            design.column_sums(
                sample_weights * design.row_sums(np.ones(len(l2_penalties)))
            )
            / 4
            + l2_penalties
        )
        weights = lookahead = np.zeros(len(step_sizes))
        for step in range(_STEPS):
            residuals = sample_weights * (design.probabilities(lookahead) - positive)
            updated = lookahead - step_sizes * (
                design.column_sums(residuals) + l2_penalties * lookahead
            )
            updated[:n_sparse] = (
                updated[:n_sparse]
                - step_sizes[:n_sparse] * _L1_PENALTY / feature_scales
            ).clip(0)
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        return cls(vocabulary, weights)

    def predict(self, features: Features, dense: np.ndarray) -> np.ndarray:
        return _DesignMatrix(features, self.vocabulary, dense).probabilities(
            self.weights
        )


def _select_features(
    features: Features, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``MAX_FEATURES`` features enriched in positive rows by a G-test, and their log-odds ratios."""
    n_positive = positive.sum()
    n_negative = negative.sum()
    values, pos_counts = np.unique(features.of_rows(positive), return_counts=True)
    neg_values = features.of_rows(negative)
    neg_values.sort()
    neg_counts = np.searchsorted(neg_values, values, "right") - np.searchsorted(
        neg_values, values, "left"
    )

    observed = np.array(
        [pos_counts, neg_counts, n_positive - pos_counts, n_negative - neg_counts],
        float,
    )
    pooled_rate = (pos_counts + neg_counts) / (n_positive + n_negative)
    expected = np.array(
        [
            rate * size
            for rate in (pooled_rate, 1 - pooled_rate)
            for size in (n_positive, n_negative)
        ]
    )
    g_statistic = (
        2
        * (observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))).sum(axis=0)
        * (pos_counts > expected[0])
    )
    top_idx = np.argsort(-g_statistic, kind="stable")[:MAX_FEATURES]
    top_idx = np.sort(top_idx[g_statistic[top_idx] >= _G_TEST_CRITICAL_VALUE])
    prior = n_positive / (n_positive + n_negative)
    return values[top_idx], np.log(
        (pos_counts[top_idx] + prior)
        / (neg_counts[top_idx] + 1 - prior)
        * n_negative
        / n_positive
    )
