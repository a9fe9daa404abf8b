"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[2] / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    seed: int,
    target_std: np.ndarray | float = 1.0,
) -> Network:
    """Minimise cross-entropy with Adam. With no training rows, the network always predicts 0.5.

    Each feature is scaled to standard deviation `target_std`, so weight decay favours larger ones.
    """
    n_rows, n_features = features.shape
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, np.sqrt(1 / n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), *params)

    network = Network(
        features.mean(axis=0), (features.std(axis=0) + 1e-3) / target_std, *params
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(n_rows, size=_BATCH_ROWS)
        gradients = _compute_gradients(network, features[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs, hidden, logits = network.layers(features)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + _WEIGHT_DECAY * network.hidden_weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * network.output_weights,
        grad_logits.sum(keepdims=True),
    ]


def calibrate_temperature(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> Network:
    """Return the network with the temperature that minimises cross-entropy on held-out rows.

    Labels are Laplace-smoothed so that a few easy rows cannot make the network overconfident.
    """
    if not len(labels):
        return network
    smoothing = 1 / (len(labels) + 2)
    targets = np.clip(labels, smoothing, 1 - smoothing)
    logits = network.layers(features)[2] / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
    return replace(network, temperature=float(_TEMPERATURES[losses.argmin()]))
