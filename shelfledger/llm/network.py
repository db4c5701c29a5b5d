"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from shelfledger.llm.descent import optimize_with_adam

HIDDEN_UNITS = 32
TRAINING_STEPS = 2000
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-3
# Hold out every fifth row of each class to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardized inputs, one hidden ReLU layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return each row's uncalibrated log odds. Results don't depend on the other rows in the batch."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return np.einsum("ij,j->i", hidden, self.output_weights) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train and calibrate a classifier on 0/1 labels. If a class is missing, it predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    n_positive = int(labels.sum())
    prior_logit = np.array(
        [math.log((n_positive + 1) / (len(labels) - n_positive + 1))]
    )
    initial_weights = rng.standard_normal((n_features, HIDDEN_UNITS)) / math.sqrt(
        n_features
    )
    model = MLPClassifier(
        np.zeros(n_features),
        np.ones(n_features),
        initial_weights,
        *np.zeros((2, HIDDEN_UNITS)),
        prior_logit,
    )
    if n_positive in (0, len(labels)):
        return model

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    model = replace(
        model,
        centre=features.mean(axis=0, dtype=np.float64),
        spread=features.std(axis=0) + 1e-3,
    )
    _train(model, features[~is_holdout], labels[~is_holdout], rng)
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Labels are smoothed following Platt (1999) to avoid overconfidence on small, perfectly classified samples.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    model: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        inputs = (features[batch_idx] - model.centre) / model.spread
        hidden = np.maximum(inputs @ model.hidden_weights + model.hidden_bias, 0)
        output_grad = (
            _sigmoid(hidden @ model.output_weights + model.output_bias)
            - labels[batch_idx]
        ) / BATCH_SIZE
        hidden_grad = np.outer(output_grad, model.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + WEIGHT_DECAY * model.hidden_weights,
            hidden_grad.sum(axis=0),
            output_grad @ hidden + WEIGHT_DECAY * model.output_weights,
            output_grad.sum(keepdims=True),
        ]

    parameters = [
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    ]
    optimize_with_adam(parameters, compute_gradients, TRAINING_STEPS, LEARNING_RATE)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
