"""Training utilities shared by all classifiers: the training set, the fitted model and early stopping."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns
from cardsift.operators.matrix import MODEL_FEATURES, get_payment_key_columns
from cardsift.operators.scaling import ClassMoments, Scaler
from cardsift.operators.split import ClassCounts, YearSplit, class_weight

log = logging.getLogger(__name__)

SEED = 42
HOLDOUT_FRACTION = 0.1
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 500_000
# Spark ML estimators use about 0.5 KB of memory per row. Training on larger datasets uses compact blocks instead.
MAX_SPARK_ML_ROWS = 1_000_000


def deterministic_uniform(seed: int, salt: str, key_columns: Sequence[str]) -> str:
    """Return SQL that hashes the payment key to a uniform value in [0, 1), stable across retries and repartitioning."""
    return f"shiftrightunsigned(xxhash64('{salt}', {seed}L, {', '.join(key_columns)}), 11) / {2**53}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shuffle_deterministically(matrix: DataFrame, row_count: int) -> DataFrame:
    """Repartition rows evenly and sort them in a fixed pseudo-random order, regardless of the input layout.

    The partition count depends only on the row count, so estimators that sample or average per partition produce the
    same model on every run and cluster. It grows with the square root of the row count until partitions are full.
    """
    num_partitions = max(
        1,
        math.isqrt(row_count // MIN_PARTITION_ROWS),
        math.ceil(row_count / MAX_PARTITION_ROWS),
    )
    key_columns = get_payment_key_columns(matrix)
    return matrix.repartition(num_partitions, *key_columns).sortWithinPartitions(
        F.xxhash64(*key_columns)
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply ``func`` to each item in a thread pool, so one fit's small Spark jobs use capacity another leaves idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``txn_id``, ``label``, the balanced class ``weight`` and the unscaled ``features``."""

    rows: DataFrame
    counts: ClassCounts
    features: tuple[str, ...] = MODEL_FEATURES

    @classmethod
    def of(
        cls,
        matrix: DataFrame,
        split: YearSplit,
        features: tuple[str, ...] = MODEL_FEATURES,
    ) -> "TrainingSet":
        split.require_both_classes()
        row_count, fraud_count = split.train
        weight_expr = class_weight(
            row_count, f"if(label = 1, {fraud_count}, {row_count - fraud_count})"
        )
        return cls(
            with_sql_columns(matrix.filter(split.is_train), {"weight": weight_expr}),
            split.train,
            features,
        )

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def suits_spark_ml(self) -> bool:
        return self.counts.rows <= MAX_SPARK_ML_ROWS

    @property
    def class_weights(self) -> np.ndarray:
        """The balanced class weights for labels 0 and 1."""
        row_count, fraud_count = self.counts
        return row_count / (2 * np.array([row_count - fraud_count, fraud_count]))

    @cached_property
    def moments(self) -> ClassMoments:
        return ClassMoments.of(self.rows, self.width)

    @property
    def scaler(self) -> Scaler:
        return self.moments.scaler()

    def warm_up(self) -> ClassMoments:
        """Populate the cache and compute the moments eagerly, so concurrent fits do not repeat the work."""
        return self.moments

    def with_held_out(self, seed: int, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
        """Add a pseudo-random ``held_out`` flag. No rows are held out if that would leave the training set empty."""
        flagged_df = with_sql_columns(
            self.rows,
            {
                "held_out": f"{deterministic_uniform(seed, 'held out', get_payment_key_columns(self.rows))} < {fraction}"
            },
        )
        return (
            with_sql_columns(self.rows, {"held_out": "false"})
            if flagged_df.filter("NOT held_out").isEmpty()
            else flagged_df
        )


@dataclass
class LossCurve:
    """Mean losses per training step. Training stops early after ``patience`` steps without improvement."""

    patience: int
    max_steps: int
    train: list[float] = field(default_factory=list)
    held_out: list[float | None] = field(default_factory=list)

    def record(self, train_loss: float, held_out_loss: float | None) -> None:
        """Record one step's losses. The held-out loss is None if the dataset is too small for a holdout set."""
        if held_out_loss is None and not self.steps:
            log.warning(
                "No row is held out, so early stopping goes by the training loss."
            )
        self.train.append(train_loss)
        self.held_out.append(held_out_loss)

    @property
    def steps(self) -> int:
        return len(self.held_out)

    @property
    def best_step(self) -> int:
        """The first step (1-based) with the lowest held-out loss, falling back to training loss if unavailable."""
        losses = self.train if None in self.held_out else self.held_out
        return 1 + losses.index(min(losses))

    @property
    def is_finished(self) -> bool:
        return self.steps > 0 and (
            self.steps >= self.max_steps or self.steps - self.best_step >= self.patience
        )


@dataclass(frozen=True)
class FittedModel:
    """A fitted classifier with its imputation and scaling stages.

    ``curve`` is set for models trained with early stopping, and ``weights`` (on scaled features) for linear models.
    """

    pipeline: PipelineModel
    curve: LossCurve | None = None
    weights: Sequence[float] | None = None

    def score(self, matrix: DataFrame) -> DataFrame:
        """Replace the unscaled ``features`` with ``score``, the predicted probability of fraud."""
        return self.pipeline.transform(matrix).selectExpr(
            *matrix.drop("features").columns, "score"
        )

    def stage(self, stage_type: type):
        """Return the first pipeline stage of the given type."""
        return next(
            stage for stage in self.pipeline.stages if isinstance(stage, stage_type)
        )
