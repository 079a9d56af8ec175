"""Two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Gaussian input noise, in standard deviations. Prevents overfitting when there are only a few hundred examples.
_INPUT_NOISE = 0.2
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.2, 20, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.center) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing, capping the confidence for a class with n examples at (n + 1) / (n + 2)."""
    return np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Return 1 if either class is missing."""
    if labels.all() or not labels.any():
        return 1.0
    targets = _smooth_labels(labels)
    losses = [
        np.mean(np.logaddexp(0, logits / value) - targets * logits / value)
        for value in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, steps: int, rng
) -> None:
    """Update the weights in place to minimize log loss, using Adam with linear learning rate decay to zero."""
    weights = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    targets = _smooth_labels(labels)
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs = rng.normal(
            (features[batch_idx] - network.center) / network.scale, _INPUT_NOISE
        )
        hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ network.output_weights + network.output_bias)
            - targets[batch_idx]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        ]

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2_000,
    seed: int = 0,
) -> Network:
    """Train on a stratified 80% split and calibrate the temperature on the held-out 20%.

    `labels` must be boolean. If the training set is empty, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    first_layer = rng.normal(
        0, 0.3 / np.sqrt(num_features), (num_features, hidden_units)
    )
    network = Network(
        np.zeros(num_features),
        np.ones(num_features),
        first_layer,
        *np.zeros((2, hidden_units)),
        np.zeros(1),
    )
    if len(labels) == 0:
        return network

    is_holdout = np.zeros(len(labels), bool)
    for class_idx in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        is_holdout[
            rng.permutation(class_idx)[: int(len(class_idx) * _CALIBRATION_FRACTION)]
        ] = True
    network = replace(
        network,
        center=features.mean(axis=0),
        scale=np.maximum(features.std(axis=0), 0.01),
    )
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], steps, rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )
