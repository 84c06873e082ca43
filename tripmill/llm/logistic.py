"""Logistic regression on a bounded sample of sparse rows, using the Newton conjugate gradient method."""

from collections.abc import Callable

import numpy as np

_MAX_NEWTON_ITERATIONS = 50
_MAX_INNER_ITERATIONS = 30
_TOLERANCE = 1e-5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    width: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize log loss plus ``penalty / 2`` times their squared L2 norm.

    The input has ``width`` features in COO format: sample ``rows[i]`` has ``values[i]`` for feature ``columns[i]``.
    """

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(rows, weights[columns] * values, len(labels))

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, vector[rows] * values, width), vector.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_logits(weights)).sum()
            + penalty / 2 * weights @ weights
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(compute_logits(weights))
        gradient = transpose_matvec(probs - labels) + penalty * weights
        return _solve_linear_system(
            lambda v: transpose_matvec(probs * (1 - probs) * compute_logits(v))
            + penalty * v,
            -gradient,
        )

    weights = np.zeros(width + 1)
    previous_loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - new_loss <= _TOLERANCE * previous_loss:
            break
        previous_loss = new_loss
    return weights[:-1], float(weights[-1])


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by conjugate gradients, given its matrix-vector product."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_INNER_ITERATIONS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
