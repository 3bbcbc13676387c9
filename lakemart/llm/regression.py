"""L2-regularized logistic regression on millions of features, using Gram matrix-vector products.

The optimal weights are a linear combination of the samples' feature vectors. The solver therefore
tracks one dual coefficient per sample, regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-4
_EPSILON = 1e-10


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    gram_matvec: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the per-sample dual coefficients and the intercept.

    The loss is weighted by `sample_weights`, and both classes must be present. Each iteration calls
    `gram_matvec` once and adds the gradient to the search subspace, until the loss converges.
    """
    directions = np.empty((0, len(labels)))
    margins = np.ones((1, len(labels)))
    coefs = np.log([sample_weights @ labels / (sample_weights @ (1 - labels))])
    loss = np.inf
    while True:
        residual = sample_weights * (labels - probability(coefs @ margins))
        residual -= margins[1:] @ residual @ directions
        gram_residual = gram_matvec(residual)
        if (squared_norm := residual @ gram_residual) <= _EPSILON:
            break
        directions = np.vstack([directions, residual / np.sqrt(squared_norm)])
        margins = np.vstack([margins, gram_residual / np.sqrt(squared_norm)])
        previous_loss = loss
        coefs, loss = _newton_solve(
            margins, np.append(coefs, 0), labels, sample_weights, penalty
        )
        if previous_loss - loss <= _TOLERANCE * loss:
            break
    return coefs[1:] @ directions, float(coefs[0])


def _newton_solve(
    margins: np.ndarray,
    coefs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the optimal intercept and coefficients in an orthonormal basis, and the final loss."""
    ridge = np.append(0, np.full(len(coefs) - 1, penalty))

    def compute_loss(point: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (point @ margins))
            + ridge @ point**2 / 2
        )

    while True:
        loss = compute_loss(coefs)
        probs = probability(coefs @ margins)
        gradient = margins @ (sample_weights * (probs - labels)) + ridge * coefs
        hessian = (
            margins * (sample_weights * probs * (1 - probs))
        ) @ margins.T + np.diag(ridge)
        step = np.linalg.lstsq(hessian, gradient)[0]
        while compute_loss(coefs - step) > loss:
            step /= 2
        if gradient @ step <= _EPSILON * (1 + loss):
            return coefs, loss
        coefs = coefs - step
