"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 3_000
_BATCH_ROWS = 128
_RATE, _DECAY = 3e-3, 1e-3
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.2, 20, 121)


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, a ReLU hidden layer and a temperature-scaled logit."""

    means: np.ndarray
    scales: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward((features - self.means) / self.scales, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(features: np.ndarray, labels: np.ndarray, seed: int = 42) -> Network:
    """Train the weights on 80% of the rows and calibrate the temperature on the held-out 20%."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = (
        rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    is_holdout = (
        np.arange(len(labels)) % _CALIBRATION_DIVISOR == _CALIBRATION_DIVISOR - 1
    )
    train_features = features[~is_holdout]
    network = Network(
        train_features.mean(axis=0),
        np.maximum(train_features.std(axis=0), 1e-3),
        weights,
    )
    _descend(
        (train_features - network.means) / network.scales,
        labels[~is_holdout],
        weights,
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss against Platt's smoothed targets."""
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(inputs: np.ndarray, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _descend(inputs: np.ndarray, labels: np.ndarray, weights: tuple, rng) -> None:
    """Minimise L2-regularised log loss in place, using Adam with linear learning rate decay."""
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(inputs[batch_indices], weights)
        output_errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_errors = np.outer(output_errors, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_errors + _DECAY * weights[0],
            hidden_errors.sum(axis=0),
            output_errors @ hidden + _DECAY * weights[2],
            output_errors.sum(keepdims=True),
        )
        learning_rate = (
            _RATE * (1 - step / _STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, (first_moment, second_moment), gradient in zip(
            weights, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
