"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair (Lou,
Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"). Cyclic boosting
updates each table in turn with a shallow tree fitted on that table's bins, so every table can be
interpreted as the effect of its feature or pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_N_BINS = 256
_N_PAIR_BINS = 32
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
_LEAF_PENALTY = 1.0
_MAX_EPOCHS = 120

# Hold out every fifth example for validation; stop after _EARLY_STOPPING_ROUNDS epochs without improvement in its loss.
_VALIDATION_STRIDE = 5
_EARLY_STOPPING_ROUNDS = 10
_MIN_IMPROVEMENT = 1e-5

Term = tuple[int, ...]


@dataclass
class AdditiveModel:
    """Per-feature bin ``edges`` and a log-odds lookup table for each term (a tuple of one or two feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_pairs: int = 8
    ) -> "AdditiveModel":
        """Fit on shuffled rows with 0/1 labels. Unless both classes occur, the model predicts the smoothed base rate."""
        n_positive = labels.sum()
        intercept = np.log((n_positive + 1) / (len(labels) - n_positive + 1))
        model = cls([_bin_edges(column) for column in features.T], intercept, {})
        if 0 < n_positive < len(labels):
            bins = model._bins(features)
            feature_ids = range(features.shape[1])
            model._boost([(feature_id,) for feature_id in feature_ids], bins, labels)
            probs = sigmoid(model._log_odds(bins))
            gains = {
                pair: _fit_tree(pair, _flat_bin_indices(pair, bins), labels, probs)[1]
                for pair in combinations(feature_ids, 2)
            }
            model._boost(
                sorted(gains, key=gains.get, reverse=True)[:n_pairs], bins, labels
            )
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(*edges_and_values)
                for edges_and_values in zip(self.edges, features.T, strict=True)
            ]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        effects = (
            table.ravel()[_flat_bin_indices(term, bins)]
            for term, table in self.tables.items()
        )
        return sum(effects, np.full(bins.shape[1], self.intercept))

    def _boost(
        self, terms: Sequence[Term], bins: np.ndarray, labels: np.ndarray
    ) -> None:
        """Boost ``terms`` and keep their tables from the epoch with the lowest validation loss."""
        is_validation = (
            np.arange(len(labels)) % _VALIDATION_STRIDE == _VALIDATION_STRIDE - 1
        )
        train_idx, val_idx = np.flatnonzero(~is_validation), np.flatnonzero(
            is_validation
        )
        if len(set(labels[val_idx])) < 2 or len(set(labels[train_idx])) < 2:
            train_idx = val_idx = np.arange(len(labels))
        bin_indices = {term: _flat_bin_indices(term, bins) for term in terms}
        log_odds, tables = self._log_odds(bins), dict.fromkeys(terms, 0.0)

        def validation_loss() -> float:
            return np.logaddexp(0, (1 - 2 * labels[val_idx]) * log_odds[val_idx]).mean()

        best_loss, best_epoch = validation_loss(), 0
        for epoch in range(1, _MAX_EPOCHS + 1):
            for term in terms:
                leaf_values, _ = _fit_tree(
                    term,
                    bin_indices[term][train_idx],
                    labels[train_idx],
                    sigmoid(log_odds[train_idx]),
                )
                tables[term] = tables[term] + _LEARNING_RATE * leaf_values
                log_odds += _LEARNING_RATE * leaf_values.ravel()[bin_indices[term]]
            if (loss := validation_loss()) < best_loss - _MIN_IMPROVEMENT:
                best_loss, best_epoch = loss, epoch
                self.tables.update(tables)
            elif epoch >= best_epoch + _EARLY_STOPPING_ROUNDS:
                break


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each snapped to the midpoint between two observed values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < _N_BINS:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, _N_BINS) / _N_BINS, method="lower")
    return np.unique(
        midpoints[np.searchsorted(midpoints, quantiles).clip(0, len(midpoints) - 1)]
    )


def _flat_bin_indices(term: Term, bins: np.ndarray) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = bins[list(term)] // (_N_BINS // _N_PAIR_BINS)
    return first * _N_PAIR_BINS + second


def _fit_tree(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a shallow tree and return its Newton step for each bin of the term's table, plus the estimated loss reduction."""
    shape = (_N_BINS,) if len(term) == 1 else (_N_PAIR_BINS, _N_PAIR_BINS)
    derivatives = labels - probs, probs * (1 - probs)
    gradient, hessian = (
        np.bincount(bin_indices, weights, np.prod(shape)).reshape(shape)
        for weights in derivatives
    )
    leaf_values = _grow_tree(gradient, hessian, _TREE_DEPTH)
    return leaf_values, (leaf_values * gradient).sum() / 2


def _grow_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Recursively apply the best split on any axis of the gradient and Hessian histograms; return each bin's leaf value."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + _LEAF_PENALTY)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_grad = gradient.sum(other_axes).cumsum()[:-1]
        left_hess = hessian.sum(other_axes).cumsum()[:-1]
        gains = left_grad**2 / (left_hess + _LEAF_PENALTY) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + _LEAF_PENALTY)
        if len(gains) and gains.max() > best_gain + 1e-12:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + _LEAF_PENALTY))
    children = zip(
        np.split(gradient, *best_split), np.split(hessian, *best_split), strict=True
    )
    return np.concatenate(
        [_grow_tree(*child, depth - 1) for child in children], axis=best_split[1]
    )
