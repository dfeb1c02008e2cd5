"""Compute per-class feature means and variances and use them for standardisation. Nulls are treated as 0."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import (
    array_of,
    without_whole_stage_codegen,
    with_sql_columns,
    double_literal,
)
from cardsift.operators.matrix import fill_nulls_expr
from cardsift.session import tuned_planner
from cardsift.sources.tables import create_small_dataframe


def _safe_std(variance: np.ndarray) -> np.ndarray:
    """Return the standard deviation, using 1 for constant features to avoid division by zero."""
    return np.where(variance > 0, np.sqrt(variance), 1.0)


@dataclass(frozen=True)
class Scaler:
    """Standardises by the population standard deviation; Spark ML's ``StandardScaler`` uses the sample estimate."""

    center: np.ndarray
    scale: np.ndarray

    @property
    def scaled_features(self) -> str:
        """SQL that fills nulls in the ``features`` array with 0, then centres and scales it."""
        elements = (
            f"(coalesce(features[{index}], 0D) - {double_literal(center)}) / {double_literal(scale)}"
            for index, (center, scale) in enumerate(zip(self.center, self.scale))
        )
        return array_of(elements, "DOUBLE")

    def transform(self, matrix: DataFrame) -> DataFrame:
        return with_sql_columns(
            matrix, {"features": without_whole_stage_codegen(self.scaled_features)}
        )


@dataclass(frozen=True)
class ClassMoments:
    """Row counts per label, and the mean and population variance per label and feature.

    A constant feature has its exact value as its mean and a variance of exactly 0, with no floating-point error.
    """

    rows: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(
        cls, matrix: DataFrame, num_features: int, num_classes: int = 2
    ) -> "ClassMoments":
        """Compute the per-class moments of a feature matrix in a single pass."""
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary_df = matrix.groupBy("label").agg(
            metrics.summary(array_to_vector(F.expr(fill_nulls_expr(num_features, 0))))
        )
        moments = cls(
            np.zeros(num_classes),
            np.zeros((num_classes, num_features)),
            np.zeros((num_classes, num_features)),
        )
        with tuned_planner(matrix.sparkSession):
            summary_rows = summary_df.collect()
        for label, (count, *vectors) in summary_rows:
            mean, sample_variance, min_values, max_values = (
                vector.toArray() for vector in vectors
            )
            moments.rows[label] = count
            moments.mean[label] = np.where(min_values == max_values, min_values, mean)
            moments.variance[label] = np.where(
                min_values == max_values, 0, sample_variance * (count - 1) / count
            )
        return moments

    @property
    def deviation(self) -> np.ndarray:
        return _safe_std(self.variance)

    def only(self, indices: Sequence[int]) -> "ClassMoments":
        """Return the moments of the features at the given indices."""
        return ClassMoments(
            self.rows,
            self.mean.take(indices, axis=1),
            self.variance.take(indices, axis=1),
        )

    def overall(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance across all classes."""
        weights = self.rows / max(self.rows.sum(), 1)
        majority_mean = self.mean[self.rows.argmax()]
        mean = majority_mean + weights @ (self.mean - majority_mean)
        return mean, weights @ (self.variance + (self.mean - mean) ** 2)

    def scaler(self) -> Scaler:
        mean, variance = self.overall()
        return Scaler(mean, _safe_std(variance))

    def scaled(self) -> "ClassMoments":
        """Return the moments after standardisation, without another pass over the data."""
        scaler = self.scaler()
        return ClassMoments(
            self.rows,
            (self.mean - scaler.center) / scaler.scale,
            self.variance / scaler.scale**2,
        )


def compute_scaler_stats(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null count, centre and scale. For empty input, the centre is 0 and the scale is 1."""
    scaler = ClassMoments.of(train_df, len(features)).scaler()
    null_counts = train_df.selectExpr(
        *(f"count_if(features[{index}] IS NULL)" for index in range(len(features)))
    ).first()
    rows = zip(features, null_counts, scaler.center, scaler.scale)
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "feature string, n_missing bigint, center double, scale double",
    )
