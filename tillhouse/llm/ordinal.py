"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

    P(grade >= level k) = sigmoid(weights . features - threshold k)

All grades share the same weights. Thresholds are parameterized as an initial value plus positive
increments, which keeps them ordered and every grade's probability non-negative.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np

from tillhouse.llm.arrays import sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SCALE_PRIOR_STD = 3.0
_CALIBRATION_STEPS = 100
# Keeps the loss finite when a line search step makes two thresholds coincide.
_MIN_THRESHOLD_GAP = 1e-30


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i is stored in `columns` and `values` at `bounds[i]:bounds[i + 1]`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sums(weights[self.columns] * self.values, self.bounds)

    def add_to(self, totals: np.ndarray, row_factors: np.ndarray) -> None:
        """Scale each row by its factor and add it to the per-column `totals` in place."""
        np.add.at(
            totals,
            self.columns,
            np.repeat(row_factors, np.diff(self.bounds)) * self.values,
        )


def split_by_part(row_values: np.ndarray, parts: list[SparseRows]) -> list[np.ndarray]:
    """Split an array of per-row values into one array per part."""
    return np.split(
        row_values, np.cumsum([len(part.bounds) - 1 for part in parts])[:-1]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize(objective: Objective, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimize the objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for _ in range(30):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not loss - new_loss > 1e-6 * loss:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append(np.array([direction, new_gradient - gradient], np.float32))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params


def _compute_thresholds(params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(params[:1], np.logaddexp(0, params[1:])))


def negative_log_likelihood(
    parts: list[SparseRows], levels: np.ndarray, prior_stds: np.ndarray
) -> Objective:
    """Build an objective function that returns the mean regularized loss and its gradient.

    Its input is the weights divided by `prior_stds`, followed by the threshold parameters.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights, threshold_params = np.split(params, [len(prior_stds)])
        weights = (scaled_weights * prior_stds).astype(parts[0].values.dtype)
        scores = np.concatenate([part.times(weights) for part in parts])
        cutpoints = np.concatenate(
            [[-np.inf], _compute_thresholds(threshold_params), [np.inf]]
        )
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        gap = np.maximum(-np.expm1(lower - upper), _MIN_THRESHOLD_GAP)
        loss = (np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap)).sum()

        grad_lower = sigmoid(lower) + 1 / gap - 1
        grad_upper = 1 - sigmoid(-upper) - 1 / gap
        grad_weights = np.zeros_like(weights)
        for part, grad_scores in zip(
            parts, split_by_part(-(grad_lower + grad_upper), parts)
        ):
            part.add_to(grad_weights, grad_scores.astype(weights.dtype))
        cutpoint_indices = np.append(levels, levels + 1)
        grad_cutpoints = np.bincount(
            cutpoint_indices, np.append(grad_lower, grad_upper), len(cutpoints)
        )[1:-1]
        grad_threshold_params = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, sigmoid(threshold_params[1:])
        )
        gradient = np.append(
            grad_weights * prior_stds + scaled_weights, grad_threshold_params
        )
        return (loss + scaled_weights @ scaled_weights / 2) / len(
            levels
        ), gradient / len(levels)

    return objective


def fit_cumulative_link(
    parts: list[SparseRows],
    levels: np.ndarray,
    n_levels: int,
    prior_stds: np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and `n_levels - 1` thresholds.

    Levels are numbered from 0, and each adjacent pair gets a threshold even if a level is absent
    from the data. Each weight has a normal prior with its standard deviation given in `prior_stds`.
    """
    objective = negative_log_likelihood(parts, levels, prior_stds)
    params = _minimize(objective, np.zeros(len(prior_stds) + n_levels - 1), max_steps)
    scaled_weights, threshold_params = np.split(params, [len(prior_stds)])
    return scaled_weights * prior_stds, _compute_thresholds(threshold_params)


def fit_calibrated(
    fit: Callable[[list[SparseRows], np.ndarray], tuple[np.ndarray, np.ndarray]],
    parts: list[SparseRows],
    levels: np.ndarray,
    folds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights on all rows, then calibrate the scale and thresholds on out-of-fold scores.

    With more features than rows, the model separates grades much more widely on training data than
    on unseen data, and thresholds fitted on training scores favour the majority grade. Each fold is
    therefore scored by a model trained on the other folds. Calibration is skipped if there is only
    one fold. `folds` gives each row's fold, and a part must not span multiple folds.
    """
    weights, thresholds = fit(parts, levels)
    if folds.min() == folds.max():
        return weights, thresholds
    # Align the models by their mean threshold. Thresholds with few rows on one side are poorly
    # constrained, so they are down-weighted.
    counts_below = np.cumsum(np.bincount(levels))[:-1]
    weighted_mean = partial(
        np.average, weights=np.minimum(counts_below, len(levels) - counts_below)
    )

    part_folds = np.array([row_folds[0] for row_folds in split_by_part(folds, parts)])
    scores = np.zeros(len(levels))
    for fold in np.unique(folds):
        fold_weights, cutpoints = fit(
            list(compress(parts, part_folds != fold)), levels[folds != fold]
        )
        holdout_scores = [
            part.times(fold_weights) for part in compress(parts, part_folds == fold)
        ]
        scores[folds == fold] = np.concatenate(holdout_scores) - weighted_mean(
            cutpoints
        )
    rows = SparseRows(np.zeros(len(scores), int), scores, np.arange(len(scores) + 1))
    n_levels = len(thresholds) + 1
    prior_std = np.array([_SCALE_PRIOR_STD])
    (scale,), cutpoints = fit_cumulative_link(
        [rows], levels, n_levels, prior_std, _CALIBRATION_STEPS
    )
    return scale * weights, cutpoints + scale * weighted_mean(thresholds)
