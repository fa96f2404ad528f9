"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_STEPS = 1200
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003


class Network(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a single output logit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the gradients of the mean cross-entropy loss with L2 regularization."""
        hidden = self.hidden(inputs)
        logit_grad = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output_weights) * (hidden > 0)
        return Network(
            inputs.T @ hidden_grad + _WEIGHT_DECAY * self.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * self.output_weights,
            logit_grad.sum(keepdims=True),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_network(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    network = Network(
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=min(_BATCH, len(labels)))
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(inputs[batch_indices], labels[batch_indices])
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits.

    Labels are smoothed with one pseudo-count per class (Platt, 1999) to avoid overconfidence when
    every held-out example is classified correctly.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=loss))
