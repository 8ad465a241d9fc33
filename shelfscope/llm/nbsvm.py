"""NBSVM: a linear support vector machine on binary features scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams", 2012; solved as in Hsieh et al.,
"A dual coordinate descent method for large-scale linear SVM", 2008. Each example
is a sorted array of its active feature indices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfscope.llm.ragged import Ragged

_FOLDS = 3
_MOST_EPOCHS = 1_000
_EXTRA_VISITS = 5_000
_TOLERANCE = 0.1


class NotConvergedError(RuntimeError):
    """Raised when the solver does not converge within the epoch limit."""


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight per binary feature and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, examples: Ragged) -> np.ndarray:
        """Return each example's margin: the bias plus the sum of its feature weights."""
        return (
            self.bias
            + examples._replace(
                values=self.weights[examples.values].astype(float)
            ).sums()
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_calibrated(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    width: int,
    cost: float,
    seed: int,
) -> LinearModel:
    """Fit a calibrated model whose margins are the log-odds of label 1.

    One SVM is trained per cross-validation fold. The models are averaged, then
    calibrated by Platt scaling on the out-of-fold margins. With only one class,
    or no examples, every margin is the smoothed prior log-odds.
    """
    if labels.all() or not labels.any():
        return LinearModel(
            np.zeros(width, np.float32),
            float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))),
        )
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    weights = np.zeros(width)
    bias = 0.0
    held_out_margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        fold_model = fit_svm(
            [examples[row] for row in train_rows], labels[train_rows], width, cost, seed
        )
        for row in np.flatnonzero(folds == fold):
            held_out_margins[row] = (
                fold_model.bias + fold_model.weights[examples[row]].sum()
            )
        weights += fold_model.weights / _FOLDS
        bias += fold_model.bias / _FOLDS
    slope, intercept = _fit_platt_scaling(held_out_margins, labels)
    return LinearModel((slope * weights).astype(np.float32), slope * bias + intercept)


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, width: int
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive examples to its frequency in negative ones.

    Both frequencies get the same smoothing, so rare features score near 0 regardless of class imbalance.
    """
    counts = np.zeros((2, width))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    class_sizes = np.maximum(1, np.bincount(labels, minlength=2))
    negative_freq, positive_freq = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(positive_freq / negative_freq)


def fit_svm(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    width: int,
    cost: float,
    seed: int,
) -> LinearModel:
    """Minimise half the squared weight norm plus ``cost`` times the total hinge loss by dual coordinate descent.

    The weights are stored premultiplied by the log-count ratios, so they apply to
    unscaled binary features. The bias is the weight of a constant feature. Iterates
    until every example is within tolerance, or raises ``NotConvergedError``.
    """
    squared_ratios = log_count_ratios(examples, labels, width) ** 2
    hessian_diag = [squared_ratios[features].sum() + 1 for features in examples]
    signs, duals = np.where(labels, 1.0, -1.0).tolist(), [0.0] * len(examples)
    weights, bias = np.zeros(width), 0.0
    rng = np.random.default_rng(seed)

    def update_coordinates(rows: list[int]) -> list[int]:
        """Update each row's dual variable and return the rows that violated the tolerance."""
        nonlocal bias
        violators = []
        for row in rows:
            features = examples[row]
            gradient = signs[row] * (weights[features].sum() + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * squared_ratios[features]
                bias += step * signs[row]
                violators += [row] * bool(abs(gradient) >= _TOLERANCE)
        return violators

    for _ in range(_MOST_EPOCHS):
        violators = update_coordinates(rng.permutation(len(examples)).tolist())
        if not violators:
            return LinearModel(weights, bias)
        # Similar texts with opposite labels need many small steps, so it is cheaper to revisit only the violators.
        for _ in range(_EXTRA_VISITS // len(violators)):
            if not update_coordinates(violators):
                break
    raise NotConvergedError(
        f"The fit did not settle in {_MOST_EPOCHS} epochs; check the labels or lower the cost"
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on margins by damped Newton steps; return (slope, intercept)."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets)) / 2
    return float(coefficients[0]), float(coefficients[1])
