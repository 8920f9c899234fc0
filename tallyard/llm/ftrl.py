"""FTRL-proximal logistic regression on sparse examples.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import tanh

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer and its hyperparameters.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. `l1` is
    scaled by the epoch number so that extra passes over the data do not weaken the regularization.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 8
    seed: int = 1

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return the weights, most of them exactly zero, and the intercept.

        Each example is an array of distinct feature indices. When present, feature j has the value
        `values[j]`.
        """
        intercept_idx = len(values)
        values = np.append(values, 1.0)
        is_penalised = np.arange(len(values)) != intercept_idx
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))

        def compute_weights(indices: np.ndarray | slice, l1: float) -> np.ndarray:
            thresholded = np.maximum(np.abs(z[indices]) - l1 * is_penalised[indices], 0)
            curvature = (
                self.beta + np.sqrt(grad_sq_sum[indices])
            ) / self.alpha + self.l2
            return -np.sign(z[indices]) * thresholded / curvature

        rng = np.random.default_rng(self.seed)
        for epoch in range(1, self.epochs + 1):
            for example_idx in rng.permutation(len(examples)):
                indices = np.append(examples[example_idx], intercept_idx)
                weights = compute_weights(indices, self.l1 * epoch)
                predicted = (1 + tanh(weights @ values[indices] / 2)) / 2
                gradient = (predicted - labels[example_idx]) * values[indices]
                new_grad_sq_sum = grad_sq_sum[indices] + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[indices])
                ) / self.alpha
                z[indices] += gradient - sigma * weights
                grad_sq_sum[indices] = new_grad_sq_sum

        final_weights = compute_weights(slice(None), self.l1 * self.epochs)
        return final_weights[:intercept_idx], float(final_weights[intercept_idx])
