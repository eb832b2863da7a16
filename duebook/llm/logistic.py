"""Logistic regression for samples that fit in memory."""

import numpy as np

_MAX_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising the summed log loss + `ridge` / 2 * ||w||^2."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError("the logistic fit did not converge")
