"""A second-order factorization machine for sparse binary features (Rendle, 2010).

The logit is the sum of a bias, a linear weight per feature, and the dot product of the latent factors
of each feature pair. This captures interactions between features that are not predictive on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.text import counts_to_bounds, bounds_to_parent_indices

_BATCH_ROWS, _STEPS, _TRIAL_STEPS = 128, 2000, 800
_LEARNING_RATE = 0.02
#: Factors are initialized near zero, where their gradient vanishes, so their penalty ramps up over this many steps.
_WARMUP_STEPS = 300
#: Reduction in validation MSE, summed over both classes, required to select the penalty that favours interactions.
_MIN_IMPROVEMENT = 0.02


class FactorizationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row, given concatenated feature indices and their row ``bounds``."""
        rows = bounds_to_parent_indices(bounds)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values[features], len(bounds) - 1)

        unary_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        return (
            self.bias
            + sum_by_row(unary_terms)
            + sum(np.square(sum_by_row(factor)) for factor in self.factors.T) / 2
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_factorization_machine(
    feature_sets: Sequence[np.ndarray],
    labels: np.ndarray,
    rank: int,
    num_shared: int,
    num_paired: int,
) -> FactorizationMachine:
    """Fit a model to sets of feature indices and their binary labels, weighting both classes equally.

    The first ``num_paired`` features get latent factors. All features get a linear weight except the first
    ``num_shared``, which only take part in interactions and must not absorb the effect of other features.

    Rare, individually predictive features need weak regularization of the weights. On a small sample,
    however, weakly regularized weights overfit before any interaction is learned. Both settings are
    tried, and the one favouring interactions is used if it is clearly better on a holdout of every fourth row.

    Feature sets are copied one batch at a time, so fitting adds little memory overhead.
    """
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    train_rows = [np.delete(rows, slice(3, None, 4)) for rows in class_rows]

    def compute_holdout_error(favour_interactions: bool) -> float:
        model = _fit_proximal_adam(
            feature_sets,
            train_rows,
            rank,
            num_shared,
            num_paired,
            favour_interactions,
            _TRIAL_STEPS,
        )
        return sum(
            np.square(
                sigmoid(model.logits(*_gather_feature_sets(feature_sets, batch)))
                - label
            ).sum()
            / (len(rows) // 4)
            for label, rows in enumerate(class_rows)
            for batch in batched(rows[3::4], _BATCH_ROWS)
        )

    favour_interactions = compute_holdout_error(
        True
    ) + _MIN_IMPROVEMENT < compute_holdout_error(False)
    return _fit_proximal_adam(
        feature_sets,
        class_rows,
        rank,
        num_shared,
        num_paired,
        favour_interactions,
        _STEPS,
    )


def _gather_feature_sets(
    feature_sets: Sequence[np.ndarray], rows: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated feature sets of the given rows, and their bounds."""
    selected = [feature_sets[row] for row in rows]
    return np.concatenate(selected, dtype=np.intp), counts_to_bounds(
        np.fromiter(map(len, selected), np.int64)
    )


def _fit_proximal_adam(
    feature_sets: Sequence[np.ndarray],
    class_rows: list[np.ndarray],
    rank: int,
    num_shared: int,
    num_paired: int,
    favour_interactions: bool,
    num_steps: int,
) -> FactorizationMachine:
    """Minimize logistic loss over the per-class row indices in ``class_rows``, using Adam with a proximal step.

    The penalties shrink the weights and factors of uninformative features to exactly zero, so the
    thousands of irrelevant features in a long text contribute nothing. The bias is capped at zero,
    so a row without features is never classified as positive.
    """
    rng = np.random.default_rng(0)
    num_features = max(features.max(initial=-1) for features in feature_sets) + 1
    noise = min(map(len, class_rows)) ** -0.5
    weight_penalty, factor_penalty = (
        (0.05 * noise, 0.1 * noise) if favour_interactions else (1e-4, 0.15 * noise)
    )
    # Each parameter is stacked with its two Adam moments. Weights and factors have one column per feature.
    shapes = (1,), (1, num_features), (rank, min(num_paired, num_features))
    bias, weights, factors = (np.zeros((3, *shape), np.float32) for shape in shapes)
    factors[0] = rng.normal(0, 0.03, factors[0].T.shape).T
    counts = np.zeros((2, num_features), np.int64)
    for label, rows in enumerate(class_rows):
        for row in rows:
            counts[label, feature_sets[row]] += 1
    scales = np.float32(
        _compute_feature_strengths(
            *counts, len(class_rows[1]) / sum(map(len, class_rows))
        ).clip(min=int(favour_interactions))
    )
    scales[:num_shared] = 0

    targets = np.repeat(np.float32([0, 1]), _BATCH_ROWS // 2)
    for step in range(1, num_steps + 1):
        rows = np.concatenate(
            [rng.choice(indices, _BATCH_ROWS // 2) for indices in class_rows]
        )
        batch, bounds = _gather_feature_sets(feature_sets, rows)
        gradients = _compute_gradients(
            bias[0, 0],
            weights[0, 0] * scales,
            factors[0],
            batch,
            np.diff(bounds),
            targets,
        )
        _apply_adam_step(*bias, gradients[0], step, num_steps)
        bias[0, 0] = min(bias[0, 0], 0)
        step_sizes = _apply_adam_step(*weights, gradients[1] * scales, step, num_steps)
        _soft_threshold_columns(weights[0], weight_penalty * step_sizes)
        step_sizes = _apply_adam_step(*factors, gradients[2], step, num_steps)
        _soft_threshold_columns(
            factors[0], factor_penalty * min(1, step / _WARMUP_STEPS) * step_sizes
        )

    padded_factors = np.pad(
        factors[0].T.astype(float), [(0, max(num_features - num_paired, 0)), (0, 0)]
    )
    return FactorizationMachine(
        float(bias[0, 0]), weights[0, 0].astype(float) * scales, padded_factors
    )


def _apply_adam_step(
    params: np.ndarray,
    momentum: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step: int,
    num_steps: int,
) -> np.ndarray:
    """Apply one Adam update in place and return the per-parameter step sizes."""
    momentum += 0.1 * (gradient - momentum)
    # Flush tiny values to zero before they decay into subnormal floats, which are very slow on CPUs.
    momentum *= np.abs(momentum) > 1e-15
    second_moment += max(0.001, 1 / step) * (np.square(gradient) - second_moment)
    step_sizes = (
        _LEARNING_RATE * (1 - step / (num_steps + 1)) / (np.sqrt(second_moment) + 1e-4)
    )
    params -= step_sizes * momentum
    return step_sizes


def _compute_feature_strengths(
    neg_counts: np.ndarray, pos_counts: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return a scale for each weight, largest for features that occur in several rows, all of them positive."""
    total_counts = neg_counts + pos_counts
    purity = (
        (pos_counts - total_counts * positive_rate)
        / (total_counts + 2)
        / (1 - positive_rate)
    )
    return 0.2 + 8 * np.maximum(purity, 0) ** 3


def _compute_gradients(
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
    batch: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss gradients for the bias, weights and factors on a batch of concatenated feature sets."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    has_factors = batch < factors.shape[1]
    multi_hot = np.zeros((len(sizes), factors.shape[1]), np.float32)
    multi_hot[rows[has_factors], batch[has_factors]] = 1
    factor_sums = multi_hot @ factors.T
    interactions = (
        np.square(factor_sums).sum(axis=1) - multi_hot @ np.square(factors).sum(axis=0)
    ) / 2
    errors = np.float32(
        sigmoid(bias + np.bincount(rows, weights[batch], len(sizes)) + interactions)
        - targets
    ) / len(targets)
    weight_gradients = np.float32(np.bincount(batch, errors[rows], len(weights)))
    return (
        errors.sum(),
        weight_gradients,
        (factor_sums.T * errors) @ multi_hot - factors * (errors @ multi_hot),
    )


def _soft_threshold_columns(matrix: np.ndarray, threshold: np.ndarray) -> None:
    """Apply group soft-thresholding in place, shrinking each column's L2 norm towards zero."""
    matrix *= np.maximum(1 - threshold / (np.linalg.norm(matrix, axis=0) + 1e-12), 0)
