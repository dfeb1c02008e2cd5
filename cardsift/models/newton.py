"""L2-regularized logistic regression using Newton's method, for datasets where each pass is expensive.

Each pass is one Spark job that sums the loss, gradient and Hessian, whose size depends only on the feature count. With
the exact Hessian the solver converges in about ten passes, however strongly the features are correlated.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel

from cardsift.models.training import TrainingSet
from cardsift.operators.blocks import as_matrix
from cardsift.operators.matrix import fill_nulls_expr

# Stop when the next step's expected decrease is below this fraction of the objective.
TOLERANCE = 1e-9
# Armijo condition: halve the step unless it achieves this fraction of the decrease predicted by the gradient.
SUFFICIENT_DECREASE = 1e-4


class Solution(NamedTuple):
    """Solver result: scaled-feature coefficients, intercept, iteration count and, if known, total weighted log-loss."""

    coefficients: np.ndarray
    intercept: float
    iterations: int
    total_loss: float | None = None


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest candidate dtype that represents every value exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _pack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch["label"].to_numpy(),
            *as_matrix(batch["features"], width).T.copy(),
        )
        yield pa.record_batch(
            {"block": [pickle.dumps([*map(_downcast_lossless, columns)])]}
        )


def _compute_loss_and_derivatives(
    center: np.ndarray,
    scale: np.ndarray,
    by_class: np.ndarray,
    point: np.ndarray,
    block: bytes,
) -> np.ndarray:
    """Return a block's weighted log-loss, gradient and Hessian at ``point`` (intercept last) as one flat array."""
    labels, *columns = pickle.loads(block)
    scaled = np.ones((len(point), len(labels)))
    for feature_row, values, feature_center, feature_scale in zip(
        scaled, columns, center, scale
    ):
        feature_row[:] = values
        feature_row -= feature_center
        feature_row /= feature_scale
    log_odds = point @ scaled
    weights = by_class.take(labels)
    probabilities = 0.5 + 0.5 * np.tanh(log_odds / 2)
    loss = weights @ np.logaddexp(0, np.where(labels, -log_odds, log_odds))
    gradient = scaled @ (weights * (probabilities - labels))
    scaled *= np.sqrt(weights * probabilities * (1 - probabilities))
    return np.concatenate([loss, gradient, scaled @ scaled.T], axis=None)


def _minimize(
    loss_and_derivatives: Callable[[np.ndarray], np.ndarray],
    width: int,
    loss_weight: float,
    max_iterations: int,
) -> Solution:
    penalty_mask = np.r_[np.ones(width), 0]
    point = step = np.zeros(width + 1)
    objective, expected_decrease = math.inf, 0.0
    for iteration in range(max_iterations + 1):
        trial_point = point + step
        sums = loss_and_derivatives(trial_point)
        trial_objective = loss_weight * sums[0] + penalty_mask @ trial_point**2 / 2
        if trial_objective <= objective - SUFFICIENT_DECREASE * expected_decrease:
            point = trial_point
            objective = trial_objective
            total_loss = float(sums[0])
            gradient = loss_weight * sums[1 : width + 2] + penalty_mask * point
            hessian = loss_weight * sums[width + 2 :].reshape(width + 1, -1) + np.diag(
                penalty_mask
            )
            step = np.linalg.solve(hessian, -gradient)
        else:
            step = step / 2
        if (expected_decrease := -gradient @ step) <= TOLERANCE * objective:
            break
    return Solution(point[:-1], float(point[-1]), iteration, total_loss)


def solve_newton(
    train: TrainingSet, loss_weight: float, max_iterations: int
) -> Solution:
    """Minimize ``loss_weight`` times the total weighted log-loss, plus half the squared coefficient norm."""
    evaluate_block = partial(
        _compute_loss_and_derivatives,
        train.scaler.center,
        train.scaler.scale,
        train.class_weights,
    )
    train_df = train.rows.selectExpr(
        f"{fill_nulls_expr(train.width, 0)} AS features", "label"
    )
    blocks_rdd = train_df.mapInArrow(
        partial(_pack_blocks, train.width), "block binary"
    ).rdd.map(lambda row: row.block)

    def aggregate_loss_and_derivatives(point: np.ndarray) -> np.ndarray:
        return blocks_rdd.map(partial(evaluate_block, point)).treeReduce(np.add)

    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _minimize(
            aggregate_loss_and_derivatives, train.width, loss_weight, max_iterations
        )
    finally:
        blocks_rdd.unpersist()
