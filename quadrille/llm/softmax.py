"""Multinomial logistic regression for samples of bounded size."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np


class SoftmaxClassifier(NamedTuple):
    """A linear classifier with one column of ``weights`` and one ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, l2_penalty: float) -> Self:
        """Minimise the summed log loss plus ``l2_penalty / 2`` times the sum of squared weights.

        ``targets`` has one row per example and one column per class; each row sums to its sample weight.
        """
        mean = features.sum(axis=0) / max(len(features), 1)
        sample_weights = targets.sum(axis=1, keepdims=True)
        centred = features - mean
        shape = (features.shape[1] + 1, targets.shape[1])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params.reshape(shape)[1:], params.reshape(shape)[0])
            log_posteriors = model.log_posteriors(centred)
            errors = sample_weights * np.exp(log_posteriors) - targets
            loss = (
                l2_penalty / 2 * np.square(model.weights).sum()
                - (targets * log_posteriors).sum()
            )
            return (
                loss,
                np.vstack(
                    [
                        errors.sum(axis=0),
                        centred.T @ errors + l2_penalty * model.weights,
                    ]
                ).ravel(),
            )

        solution = _minimise_lbfgs(loss_and_gradient, np.zeros(shape).ravel()).reshape(
            shape
        )
        return cls(solution[1:], solution[0] - mean @ solution[1:])

    def log_posteriors(self, features: np.ndarray) -> np.ndarray:
        """Return the natural log of the class probabilities for each row."""
        logits = np.asfortranarray(features @ self.weights) + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 versus class 0."""
        return features @ (self.weights[:, 1] - self.weights[:, 0]) + (
            self.bias[1] - self.bias[0]
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search (Nocedal, 1980)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(200):
        if np.abs(gradient).max() <= 1e-3 * (1 + loss):
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and step @ step > 1e-24:
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
