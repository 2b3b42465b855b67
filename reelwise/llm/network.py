"""A two-layer MLP for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
# Every n-th example of each class is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 6

_TEMPERATURES = np.geomspace(0.25, 16, 97)


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with one ReLU hidden layer and a single output unit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden-layer activations for each input row."""
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return self.activations(inputs) @ self.output + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_mlp(inputs: np.ndarray, labels: np.ndarray, seed: int) -> MlpClassifier:
    """Train and calibrate an MLP. If a class is missing, it predicts the smoothed positive rate."""
    if not 0 < labels.sum() < len(labels):
        log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        hidden = np.zeros((inputs.shape[1], 1))
        return MlpClassifier(hidden, np.zeros(1), np.zeros(1), np.array([log_odds]))
    # Stratify by label so that both splits get their share of the minority class.
    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % CALIBRATION_STRIDE == 0
    model = _train(
        inputs[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(inputs[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss on Platt's smoothed targets."""
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    n_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> MlpClassifier:
    """Minimise log loss with AdamW, decaying the learning rate linearly to zero."""
    weights = [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    model = MlpClassifier(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        activations = model.activations(inputs[batch])
        predictions = _sigmoid(activations @ model.output + model.output_bias)
        logit_grad = (predictions - labels[batch]) / len(batch)
        hidden_grad = np.outer(logit_grad, model.output) * (activations > 0)
        gradients = [
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ activations,
            logit_grad.sum(),
        ]
        learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
