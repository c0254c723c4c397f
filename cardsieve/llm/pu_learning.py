"""Positive-unlabelled (PU) learning for linear classifiers (Kiryo et al., 2017).

Unlabelled examples are a mix of both classes. Given the positive class prior, the negative risk is
the risk on the unlabelled set minus the prior-weighted risk on the positives. A model that overfits
its positives drives this estimate below zero, which is impossible for a true risk. The non-negative
estimator clips it at zero, and training switches to gradient ascent whenever it is negative.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Examples(NamedTuple):
    """A sparse feature matrix of `count` examples in coordinate (COO) format.

    `shares` holds optional sample weights. By default, all examples are weighted equally.
    """

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shares: np.ndarray | None = None

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def loss_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative."""
        losses = sigmoid(self.margins(weights))
        sample_weights = (
            1 / self.count if self.shares is None else self.shares / self.shares.sum()
        )
        margin_grads = losses * (1 - losses) * sample_weights
        gradient = np.bincount(
            self.columns, self.values * margin_grads[self.rows], len(weights)
        )
        return (losses * sample_weights).sum(), gradient


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class PULearner:
    """Full-batch Adam on the non-negative risk. `prior` is the unlabelled set's positive rate."""

    prior: float
    steps: int = 1_000
    learning_rate: float = 0.1
    weight_decay: float = 1e-5

    def risk(
        self, weights: np.ndarray, positive: Examples, unlabelled: Examples
    ) -> tuple[float, np.ndarray]:
        """Return the non-negative risk and the gradient used for the training update."""
        positive_loss, positive_grad = positive.loss_as_negatives(weights)
        unlabelled_loss, unlabelled_grad = unlabelled.loss_as_negatives(weights)
        negative_risk = unlabelled_loss - self.prior * positive_loss
        negative_grad = unlabelled_grad - self.prior * positive_grad
        risk = self.prior * (1 - positive_loss) + max(0.0, negative_risk)
        if negative_risk < 0:
            return risk, -negative_grad
        return risk, negative_grad - self.prior * positive_grad

    def fit(
        self, init_weights: np.ndarray, positive: Examples, unlabelled: Examples
    ) -> np.ndarray:
        """Train for `steps` iterations from `init_weights` and return the fitted weights."""
        weights = init_weights.copy()
        moment1 = np.zeros_like(init_weights)
        moment2 = np.zeros_like(init_weights)
        for step in range(1, self.steps + 1):
            gradient = (
                self.risk(weights, positive, unlabelled)[1]
                + self.weight_decay * weights
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            direction = (
                moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
            )
            weights -= self.learning_rate * (1 - step / self.steps) * direction
        return weights
