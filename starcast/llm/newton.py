"""Newton's method for low-dimensional models whose derivatives are aggregated over a table."""

from collections.abc import Callable

import numpy as np

# Stop when the next step's predicted relative decrease in loss falls below this tolerance.
_TOLERANCE = 1e-4


def maximise(
    derivatives: Callable[[np.ndarray], np.ndarray],
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the parameters that maximise the log-likelihood, L2-regularised towards `prior`.

    `derivatives` returns the log-likelihood, its gradient and its Hessian in one flat array, and is
    called once per iteration. A step that does not reduce the loss is halved (backtracking). The
    final step, which is below the tolerance, is applied without being evaluated.
    """
    best_params = prior
    n_params = len(prior)
    best_loss = np.inf
    step = 0.0
    predicted_decrease = np.inf
    while predicted_decrease >= _TOLERANCE * (1 + best_loss):
        candidate = best_params + step
        stats = derivatives(candidate)
        loss = l2_penalty / 2 * np.sum((candidate - prior) ** 2) - stats[0]
        if loss < best_loss:
            best_params, best_loss = candidate, loss
            gradient = stats[1 : n_params + 1] - l2_penalty * (candidate - prior)
            # Unknown labels can make the log-likelihood non-concave, so use absolute eigenvalues.
            eigenvalues, eigenvectors = np.linalg.eigh(
                stats[n_params + 1 :].reshape(n_params, n_params)
            )
            step = eigenvectors @ (
                gradient @ eigenvectors / (np.abs(eigenvalues) + l2_penalty)
            )
        else:
            step = step / 2
        predicted_decrease = gradient @ step / 2
    return best_params + step
