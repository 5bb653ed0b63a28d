"""A generalised additive classifier with pairwise interactions (Lou, Caruana et al., 2013).

Features are binned, then cyclic gradient boosting adds one shallow tree at a time to each feature's
lookup table. The feature pairs that best explain the residuals are then boosted in the same way,
each with its own table. The predicted logit is the intercept plus one entry from each table.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import logistic

_BINS = 64
_MAX_DEPTH = 2
_LEARNING_RATE = 0.08
_L2_PENALTY = 2.0
_MIN_PROBABILITY = 1e-3


class AdditiveModel(NamedTuple):
    """Additive classifier. `tables` maps one or two feature indices to per-bin log-odds."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_rows)."""
        return np.array(
            [np.searchsorted(*args) for args in zip(self.edges, features.T)]
        )

    def logits(self, bins: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each row."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[list(term)])]
        return total

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return logistic(self.logits(self.bins(features)))


def fit_additive(
    features: np.ndarray, labels: np.ndarray, *, rounds: int = 60, pairs: int = 6
) -> AdditiveModel:
    """Fit to 0/1 labels. With one class the model predicts that class; with no rows, class 1."""
    prior = np.clip(
        labels.mean() if len(labels) else 1, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    model = AdditiveModel(
        np.log(prior / (1 - prior)), list(map(_quantile_bin_edges, features.T)), {}
    )
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    _boost(model, [(feature,) for feature in range(len(bins))], bins, labels, rounds)
    probs = logistic(model.logits(bins))

    def interaction_gain(pair: tuple[int, int]) -> float:
        gradients, hessians = _build_histograms(model, pair, bins, labels, probs)
        return (gradients * _fit_tree(gradients, hessians, _MAX_DEPTH)).sum()

    top_pairs = sorted(
        combinations(range(len(bins)), 2), key=interaction_gain, reverse=True
    )[:pairs]
    _boost(model, top_pairs, bins, labels, rounds)
    return model


def _quantile_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, at midpoints between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile = (np.cumsum(counts) - counts / 2) * _BINS // max(len(values), 1)
    return ((distinct[:-1] + distinct[1:]) / 2)[np.diff(quantile) > 0]


def _boost(
    model: AdditiveModel,
    terms: list[tuple],
    bins: np.ndarray,
    labels: np.ndarray,
    rounds: int,
) -> None:
    logits = model.logits(bins)
    for term in terms * rounds:
        histograms = _build_histograms(model, term, bins, labels, logistic(logits))
        step = _LEARNING_RATE * _fit_tree(*histograms, _MAX_DEPTH)
        model.tables[term] = model.tables.get(term, 0) + step
        logits += step[tuple(bins[list(term)])]


def _build_histograms(
    model: AdditiveModel,
    term: tuple,
    bins: np.ndarray,
    labels: np.ndarray,
    probs: np.ndarray,
) -> list[np.ndarray]:
    """Sum the negative gradients and Hessians of the log loss for each cell of a term's table."""
    shape = [len(model.edges[feature]) + 1 for feature in term]
    cells = np.ravel_multi_index(bins[list(term)], shape)
    derivatives = labels - probs, probs * (1 - probs)
    return [
        np.bincount(cells, weights, np.prod(shape)).reshape(shape)
        for weights in derivatives
    ]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to the histograms and return each cell's leaf value (Newton step)."""
    split = (
        _find_best_split(gradients, hessians, look_ahead=depth > 1) if depth else None
    )
    if split is None:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + _L2_PENALTY)
        )
    children = zip(np.split(gradients, *split), np.split(hessians, *split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], axis=split[1]
    )


def _find_best_split(
    gradients: np.ndarray, hessians: np.ndarray, look_ahead: bool
) -> tuple | None:
    """Return the best split as `([index], axis)`, or None if there is none.

    A single split yields no gain on a pure interaction. With `look_ahead`, each split of a 2D
    histogram is therefore scored together with the best split of each child on the other feature.
    """
    best_gain, split = 0.0, None
    for axis, n_bins in enumerate(gradients.shape):
        sums = (
            np.stack([gradients, hessians]).swapaxes(1, axis + 1).reshape(2, n_bins, -1)
        )
        sums = (
            (sums if look_ahead else sums.sum(axis=2, keepdims=True))
            .cumsum(1)
            .cumsum(2)
        )
        gains = sum(
            (_gain(child) + _gain(child[:, :, -1:] - child)).max(axis=1)
            for child in (sums[:, :-1], sums[:, -1:] - sums[:, :-1])
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            split = ([gains.argmax() + 1], axis)
    return split


def _gain(sums: np.ndarray) -> np.ndarray:
    """Return twice the log-likelihood gain of each leaf, given its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)
