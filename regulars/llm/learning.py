"""Gradient descent utilities shared by the classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def class_prior_logits(labels: np.ndarray) -> np.ndarray:
    """Return the log priors of the two classes, with add-one smoothing so that both are finite."""
    return np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2))


def logit_gradients(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean softmax cross-entropy loss with respect to the logits."""
    return (softmax(logits) - np.eye(2)[labels]) / max(len(labels), 1)


def optimise_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015), decaying `rate` linearly to 0."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
