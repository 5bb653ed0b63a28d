"""A linear-chain conditional random field with binary labels."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starcast.llm.newton import maximise

UNKNOWN = -1

_PRIOR_STRENGTH = 10.0

# Maps (features, partial labels, offsets) to statistics that can be summed across sequences.
StatisticsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
ScanElements = Sequence[np.ndarray]


class ChainModel(NamedTuple):
    """A CRF that scores a labelling as `features @ weights` per true label, plus `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi. Ties resolve to true."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, end in pairwise(offsets):
            if start < end:
                labels[start:end] = _viterbi_decode(scores[start:end], transitions)
        return labels

    def refine(
        self, features: np.ndarray, partial_labels: np.ndarray, offsets: np.ndarray
    ) -> "ChainModel":
        """Maximise the likelihood of partially labelled sequences, with this model as the prior.

        `partial_labels` are 0, 1 or `UNKNOWN`.
        """
        return self.refine_over(
            lambda statistics_fn: statistics_fn(features, partial_labels, offsets)
        )

    def refine_over(
        self, aggregate: Callable[[StatisticsFn], np.ndarray]
    ) -> "ChainModel":
        """Like `refine`, for data stored elsewhere. `aggregate` sums a statistic over all sequences.

        Each Newton step makes one pass over the data.
        """

        def compute_derivatives(parameters: np.ndarray) -> np.ndarray:
            return aggregate(_from_parameters(parameters).derivatives)

        prior = np.append(self.weights, self.transitions)
        return _from_parameters(maximise(compute_derivatives, prior, _PRIOR_STRENGTH))

    def derivatives(
        self, features: np.ndarray, partial_labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood and its gradient and Hessian (weights first, then transitions).

        Each is a moment over labellings consistent with `partial_labels`, minus the same moment
        over all labellings.
        """
        has_previous = np.isin(np.arange(len(partial_labels)), offsets, invert=True)
        transition_factors = np.exp(self.transitions * has_previous[:, None, None])
        unconstrained = (
            transition_factors
            * np.exp(np.outer(features @ self.weights, [-0.5, 0.5]))[:, None, :]
        )
        constrained = (
            unconstrained
            * np.column_stack([partial_labels != 1, partial_labels != 0])[:, None, :]
        )
        return _moments(constrained, features, has_previous) - _moments(
            unconstrained, features, has_previous
        )


def _from_parameters(parameters: np.ndarray) -> ChainModel:
    return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def _viterbi_decode(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (false_to_false, false_to_true), (true_to_false, true_to_true) = transitions
    false_score = 0.0
    true_score = scores[0]
    backpointers = []
    for score in scores[1:]:
        into_false = false_score + false_to_false, true_score + true_to_false
        into_true = false_score + false_to_true, true_score + true_to_true
        backpointers.append(
            (into_false[1] >= into_false[0], into_true[1] >= into_true[0])
        )
        false_score = max(into_false)
        true_score = max(into_true) + score
    path = [true_score >= false_score]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


def _moments(
    factors: np.ndarray, features: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Return the log partition function and the mean and covariance of the sufficient statistics.

    `factors[row, a, b]` is the potential of label b following label a. The first row of a sequence
    ignores a, so all sequences can be treated as one. The covariance sums a term per row, based on
    how much that row's label shifts the expected statistics of the whole labelling.
    """
    (suffix_products,) = _scan(_combine_matrices, factors[::-1])
    backward = np.vstack([suffix_products.sum(axis=2)[-2::-1], [1, 1]])
    joint = factors * (backward / backward.sum(axis=1, keepdims=True))[:, None, :]
    p_true_given_prev = joint[:, :, 1] / joint.sum(axis=2)
    sensitivity = p_true_given_prev[:, 1:] - p_true_given_prev[:, :1]
    _, p_true = _scan(_compose_affine, sensitivity, p_true_given_prev[:, :1])
    p_prev_true = np.append(0, p_true)[:-1, None]
    prev_marginals = np.hstack([1 - p_prev_true, p_prev_true])

    transition_probs = (
        np.stack([1 - p_true_given_prev, p_true_given_prev], axis=2)
        * has_previous[:, None, None]
    )
    mean = np.append(
        p_true.T @ features, np.einsum("ra,rab->ab", prev_marginals, transition_probs)
    )
    local_effects = np.hstack(
        [sensitivity * features, -transition_probs[:, 0], transition_probs[:, 1]]
    )
    _, cumulative_effects = _scan(
        _compose_affine, sensitivity[::-1], local_effects[::-1]
    )
    future_effects = np.vstack([cumulative_effects[-2::-1], np.zeros(len(mean))])
    variances = prev_marginals * p_true_given_prev * (1 - p_true_given_prev)
    covariance = 0
    for variance, transition_delta in zip(variances.T, ([-1, 1, 0, 0], [0, 0, -1, 1])):
        total_effects = future_effects + np.hstack(
            [features, np.outer(has_previous, transition_delta)]
        )
        covariance += (total_effects.T * variance) @ total_effects
    return np.concatenate(
        [[np.log(joint.sum(axis=(1, 2))).sum()], mean, covariance.ravel()]
    )


def _scan(
    combine: Callable[[ScanElements, ScanElements], ScanElements], *arrays: np.ndarray
) -> ScanElements:
    """Compute an inclusive prefix scan, combining adjacent pairs to keep the depth logarithmic."""
    if len(arrays[0]) < 2:
        return arrays
    odds = _scan(
        combine, *combine([a[:-1:2] for a in arrays], [a[1::2] for a in arrays])
    )
    evens = [a[2::2] for a in arrays]
    evens = combine([prefix[: len(evens[0])] for prefix in odds], evens)
    results = [a.copy() for a in arrays]
    for result, odd, even in zip(results, odds, evens):
        result[1::2], result[2::2] = odd, even
    return results


def _combine_matrices(first: ScanElements, second: ScanElements) -> ScanElements:
    """Multiply batches of 2x2 matrices as `second @ first`, normalising to prevent overflow."""
    (right,), (left,) = first, second
    product = left[:, :, :1] * right[:, :1] + left[:, :, 1:] * right[:, 1:]
    return [product / product.sum(axis=(1, 2), keepdims=True)]


def _compose_affine(first: ScanElements, second: ScanElements) -> ScanElements:
    """Compose affine maps given as (scale, offset), applying `first` and then `second`."""
    return [second[0] * first[0], second[0] * first[1] + second[1]]
