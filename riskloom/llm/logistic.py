"""Logistic regression on small count tables that Spark aggregates from a labelled sample."""

from __future__ import annotations

import math

import numpy as np

_NEWTON_STEPS = 25
_SWEEPS_PER_STEP = 40
# Keeps Newton steps finite when predicted probabilities are close to 0 or 1.
_MIN_VARIANCE = 1e-5


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_lasso(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimising mean log loss plus an L1 ``penalty`` on the standardised weights.

    Each row of binary ``features`` represents ``totals`` examples, of which ``positives`` have label 1. Each Newton
    step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010). Duplicate columns share their
    weight equally, which leaves the objective unchanged and reduces reliance on any single feature.
    """
    unique_features, inverse, duplicate_counts = np.unique(
        features, axis=1, return_inverse=True, return_counts=True
    )
    design = np.column_stack([np.ones(len(features)), unique_features])
    sample_weights = totals / totals.sum()
    feature_means = sample_weights @ design
    penalties = penalty * np.sqrt(np.maximum(feature_means * (1 - feature_means), 0))
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * probs - positives / totals.sum())
        hessian = (
            design.T * (sample_weights * np.maximum(probs * (1 - probs), _MIN_VARIANCE))
        ) @ design
        active_set = np.flatnonzero(
            (weights != 0) | (np.abs(gradient) > penalties)
        ).tolist()
        for j in active_set * _SWEEPS_PER_STEP:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                math.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
            )
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return float(weights[0]), (weights[1:] / duplicate_counts)[inverse]
