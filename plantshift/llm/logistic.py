"""Logistic regression on a small dense feature matrix."""

import numpy as np

MAX_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    counts: np.ndarray | float = 1,
    prior: np.ndarray | float = 0,
) -> np.ndarray:
    """Fit weights by Newton's method, with L2 regularisation towards ``prior``.

    Labels may be soft, and ``counts`` gives each row's sample weight.
    """

    def compute_loss(candidate_weights: np.ndarray) -> float:
        log_odds = features @ candidate_weights
        log_loss = np.sum(counts * (np.logaddexp(0, log_odds) - labels * log_odds))
        return log_loss + ridge / 2 * np.sum((candidate_weights - prior) ** 2)

    weights = np.zeros(features.shape[1]) + prior
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + ridge * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while abs(step).max() > 1e-5 and compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if abs(step).max() <= 1e-5:
            break
    return weights
