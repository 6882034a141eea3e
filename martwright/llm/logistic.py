"""Sparse logistic regression with non-negative weights on the binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Each binary feature's L1 penalty is this value divided by its scaled chi-squared score, so a
# well-supported feature can determine a prediction alone while chance correlations get no weight.
L1_PENALTY = 6.0
# L2 (ridge) penalty on the numeric feature weights.
L2_PENALTY = 1.0
MAX_ITERATIONS = 200
TOLERANCE = 0.003


@dataclass(frozen=True)
class Examples:
    """Sparse binary features in coordinate (COO) format, plus dense numeric features.

    Example ``rows[i]`` has binary feature ``features[i]``. ``numbers`` has one row per example.
    """

    rows: np.ndarray
    features: np.ndarray
    numbers: np.ndarray

    def where(self, row_mask: np.ndarray, feature_mask: np.ndarray) -> Examples:
        """Filter the examples and binary features with boolean masks."""
        entry_mask = row_mask[self.rows] & feature_mask[self.features]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return Examples(rows, self.features[entry_mask], self.numbers[row_mask])

    def with_number(self, values: np.ndarray) -> Examples:
        """Return the examples with ``values`` appended as a numeric feature."""
        return Examples(
            self.rows, self.features, np.column_stack([self.numbers, values])
        )


@dataclass(frozen=True)
class LogisticModel:
    """Classifier whose logit is ``bias`` plus a weighted sum of binary and numeric features."""

    bias: float
    feature_weights: np.ndarray
    number_weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, labels: np.ndarray, num_features: int
    ) -> LogisticModel:
        """Minimise the penalised log loss by coordinate descent with damped Newton steps."""
        weights = np.zeros(num_features)
        dense_weights = np.zeros(examples.numbers.shape[1] + 1)
        if not labels.any() or labels.all():
            return cls(np.inf if labels.any() else -np.inf, weights, dense_weights[1:])
        means = examples.numbers.mean(axis=0)
        dense = np.column_stack([np.ones(len(labels)), examples.numbers - means])
        l2_penalties = L2_PENALTY * np.r_[0.01, np.ones(len(means))]
        order = np.argsort(examples.features, kind="stable")
        offsets = np.searchsorted(examples.features[order], np.arange(1, num_features))
        rows_by_feature = np.split(examples.rows[order], offsets)
        logits = np.zeros(len(labels))
        l1_penalties = L1_PENALTY / np.maximum(
            _scaled_chi_squared(examples, labels, num_features), 1e-9
        )

        for _ in range(MAX_ITERATIONS):
            probs = _sigmoid(logits)
            hessian = dense.T * (probs * (1 - probs)) @ dense + np.diag(l2_penalties)
            step = np.linalg.solve(
                hessian, (labels - probs) @ dense - l2_penalties * dense_weights
            )
            max_delta = np.abs(step).max()
            step /= max(1.0, max_delta)
            dense_weights = dense_weights + step
            logits = logits + dense @ step

            gradients = np.bincount(
                examples.features,
                (labels - _sigmoid(logits))[examples.rows],
                num_features,
            )
            active = np.flatnonzero((weights > 0) | (gradients > l1_penalties))
            for feature in active[np.argsort(-gradients[active], kind="stable")]:
                rows = rows_by_feature[feature]
                probs = _sigmoid(logits[rows])
                gradient = (labels[rows] - probs).sum() - l1_penalties[feature]
                delta = gradient / (probs @ (1 - probs) + 1e-9)
                delta = min(max(delta, -1.0, -weights[feature]), 1.0)
                weights[feature] += delta
                logits[rows] += delta
                max_delta = max(max_delta, abs(delta))
            if max_delta < TOLERANCE:
                break
        return cls(
            dense_weights[0] - dense_weights[1:] @ means, weights, dense_weights[1:]
        )

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability of each example."""
        weights = self.feature_weights[examples.features]
        sparse_logits = np.bincount(examples.rows, weights, len(examples.numbers))
        return _sigmoid(
            self.bias + sparse_logits + examples.numbers @ self.number_weights
        )


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the midpoint between adjacent scores that maximises F1.

    Falls back to 0.5 if there are fewer than two distinct scores or no positive labels.
    """
    unique_scores, score_idx = np.unique(scores, return_inverse=True)
    if len(unique_scores) < 2 or not labels.any():
        return 0.5
    true_positives = labels.sum() - np.cumsum(np.bincount(score_idx, labels))[:-1]
    predicted_positives = len(labels) - np.cumsum(np.bincount(score_idx))[:-1]
    best_idx = np.argmax(true_positives / (predicted_positives + labels.sum()))
    return float(unique_scores[best_idx : best_idx + 2].mean())


def _scaled_chi_squared(
    examples: Examples, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute chi-squared, scaled so a feature in n positives and no negatives scores about n."""
    positive_rate = labels.mean()
    counts = np.bincount(examples.features, minlength=num_features)
    residuals = (
        np.bincount(examples.features, labels[examples.rows], num_features)
        - positive_rate * counts
    )
    return residuals**2 / np.maximum(
        counts * (1 - counts / len(labels)) * (1 - positive_rate) ** 2, 1e-9
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
