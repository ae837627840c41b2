"""Slow but simple NumPy reference implementations used to verify the Spark jobs."""

import math
from fractions import Fraction

import numpy as np


def decile(rank: int, size: int) -> int:
    return 1 if size == 1 else max(1, math.ceil(Fraction(10 * (rank - 1), size - 1)))


def deciles(size: int) -> list[int]:
    """Return the decile of every rank from 1 to ``size``."""
    return [decile(rank, size) for rank in range(1, size + 1)]


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[labels == 0]
    return float(
        np.mean(
            [
                np.mean(score > negative_scores) + np.mean(score == negative_scores) / 2
                for score in scores[labels == 1]
            ]
        )
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-penalised logistic regression by Newton's method; return intercept and coefficients."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> list[float]:
    """Fit an isotonic regression with the max-min formula: max over start <= i of min over end >= i of the mean."""
    fitted = np.zeros(len(sums))
    for start in range(len(sums)):
        means = np.cumsum(sums[start:]) / np.cumsum(counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return list(fitted)
