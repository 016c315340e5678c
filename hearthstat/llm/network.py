"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.002
# Every Nth example of each class is held out of training to fit the temperature.
CALIBRATION_SHARE = 5
TEMPERATURES = np.geomspace(0.1, 20, 200)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class MLPClassifier:
    """Multilayer perceptron with standardized inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, (features - self.mean) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = (inputs @ hidden_weights + hidden_bias).clip(min=0)
    return hidden, hidden @ output_weights + output_bias


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train and calibrate a classifier on ``features`` and 0/1 ``labels``. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)

    is_held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_held_out[
            np.flatnonzero(labels == label)[CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE]
        ] = True
    model = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 1e-4, weights)
    _optimize_with_adam(
        weights,
        (features[~is_held_out] - model.mean) / model.spread,
        labels[~is_held_out],
        rng,
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_held_out]), labels[is_held_out]
        ),
    )


def _optimize_with_adam(
    weights: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place to minimize cross-entropy, using Adam with linear learning rate decay to zero."""
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, STEPS + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
        gradients = compute_loss_gradients(
            weights, inputs[batch_idx], labels[batch_idx]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def compute_loss_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the mean cross-entropy loss, including weight decay, with respect to ``weights``."""
    hidden, logits = _forward(weights, inputs)
    output_grad = (_sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(output_grad, weights[2]) * (hidden > 0)
    return (
        inputs.T @ hidden_grad + WEIGHT_DECAY * weights[0],
        hidden_grad.sum(axis=0),
        hidden.T @ output_grad + WEIGHT_DECAY * weights[2],
        output_grad.sum(keepdims=True),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy, or return 1 if there are no examples.

    Laplace smoothing is applied to the labels so that separable examples don't cause overconfident predictions.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .mean(axis=1)
            .argmin()
        ]
    )
