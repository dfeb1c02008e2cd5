"""Fit one linear discriminant per delivery in a single query plan, for any number and size of deliveries.

Each delivery has its own split, scaling and feature count. Rows are only ever aggregated, so a task that solves for
weights receives one small row per delivery.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns, sigmoid
from cardsift.models.gaussian import discriminant_weights
from cardsift.operators.blocks import as_matrix
from cardsift.operators.joins import Summary
from cardsift.operators.scaling import ClassMoments
from cardsift.operators.split import ClassCounts, YearSplit

DELIVERY_KEY = "delivery_id"
_CLASS_KEYS = [DELIVERY_KEY, "label"]


def delivery_splits(df: DataFrame, quantile: float) -> DataFrame:
    """Return each delivery's ``cut_year`` and the ``problem`` that prevents modeling it, if any."""

    def compute_split(year_counts: list[dict]) -> dict:
        split = YearSplit.from_years(
            {
                row["txn_year"]: ClassCounts(row["n"], row["frauds"])
                for row in year_counts
            },
            quantile,
        )
        problem = (
            "train lacks a class"
            if not split.has_both_classes
            else None if split.test.rows else "test is empty"
        )
        return {"cut_year": split.cut_year, "problem": problem}

    @F.arrow_udf("cut_year int, problem string")
    def compute_split_udf(year_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_split, year_counts.to_pylist()),
            pa.struct({"cut_year": pa.int32(), "problem": pa.string()}),
        )

    counts_df = df.groupBy(DELIVERY_KEY, "txn_year").agg(
        *to_aliased_columns({"n": "count(*)", "frauds": "count_if(is_fraud = 1)"})
    )
    years_df = counts_df.groupBy(DELIVERY_KEY).agg(
        *to_aliased_columns({"years": "collect_list(struct(txn_year, n, frauds))"})
    )
    return years_df.select(
        DELIVERY_KEY, compute_split_udf("years").alias("split")
    ).select(DELIVERY_KEY, "split.*")


def _class_moments(train_df: DataFrame) -> DataFrame:
    """Compute the row count, mean and population variance per class, with no rounding error for constant features."""
    vector_metrics = ("mean", "variance", "min", "max")
    summary = (
        Summarizer.metrics("count", *vector_metrics)
        .summary(array_to_vector("features"))
        .alias("summary")
    )
    array_columns = (
        vector_to_array(f"summary.{name}").alias(name) for name in vector_metrics
    )
    moment_exprs = {
        "mean": "transform(mean, (value, i) -> if(min[i] = max[i], min[i], value))",
        "variance": "transform(variance, (value, i) -> if(min[i] = max[i], 0, value * (count - 1) / count))",
    }
    summary_df = (
        train_df.groupBy(_CLASS_KEYS)
        .agg(summary)
        .select(*_CLASS_KEYS, "summary.count", *array_columns)
    )
    return with_sql_columns(summary_df, moment_exprs).drop("min", "max")


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sums of |z|^4 and z z' over the standardized rows of each class in a batch, one element per row."""
    for batch in batches:
        class_keys = np.column_stack([batch[name].to_numpy() for name in _CLASS_KEYS])
        for delivery_id, label in np.unique(class_keys, axis=0):
            rows = batch["z"].filter((class_keys == (delivery_id, label)).all(axis=1))
            z = as_matrix(rows, len(rows[0]))
            sums = np.append(np.sum(np.sum(z * z, axis=1) ** 2), z.T @ z)
            key_columns = {
                DELIVERY_KEY: np.full(len(sums), delivery_id),
                "label": np.full(len(sums), label, np.int32),
            }
            yield pa.record_batch(
                key_columns | {"slot": np.arange(len(sums)), "total": sums}
            )


def _solve_discriminant(class_stats: list[dict]) -> dict:
    """Return the weights and the midpoint between the class means, both in unscaled feature space."""
    field_names = ("count", "mean", "variance", "sums")
    row_counts, mean, variance, sums = (
        np.array([stats[name] for stats in class_stats]) for name in field_names
    )
    moments = ClassMoments(row_counts, mean, variance)
    mean_products = sums / row_counts[:, None]
    weights = discriminant_weights(
        moments.scaled(),
        mean_products[:, 1:].reshape(*mean.shape, -1),
        mean_products[:, 0],
    )
    return {"weights": weights / moments.scaler().scale, "midpoint": mean.mean(axis=0)}


def _fit_discriminants(train_df: DataFrame) -> DataFrame:
    moments = Summary.of(_class_moments(train_df))
    z_score_expr = "transform(features, (value, i) -> (value - mean[i]) / if(variance[i] > 0, sqrt(variance[i]), 1)) AS z"
    standardized_df = moments.join_to(
        train_df, _CLASS_KEYS, spread_by=["txn_id"]
    ).selectExpr(*_CLASS_KEYS, z_score_expr)
    totals_df = standardized_df.mapInArrow(
        _partial_products,
        f"{DELIVERY_KEY} bigint, label int, slot bigint, total double",
    )
    totals_df = totals_df.groupBy(*_CLASS_KEYS, "slot").agg(
        *to_aliased_columns({"total": "sum(total)"})
    )
    products_df = totals_df.groupBy(_CLASS_KEYS).agg(
        *to_aliased_columns(
            {"sums": "sort_array(collect_list(struct(slot, total))).total"}
        )
    )
    class_stats_agg = {
        "classes": "sort_array(collect_list(struct(label, count, mean, variance, sums)))"
    }

    @F.arrow_udf("weights array<double>, midpoint array<double>")
    def solve_discriminant_udf(class_stats: pa.Array) -> pa.Array:
        fields = dict.fromkeys(("weights", "midpoint"), pa.list_(pa.float64()))
        return pa.array(
            [_solve_discriminant(pair.as_py()) for pair in class_stats],
            pa.struct(fields),
        )

    deliveries_df = (
        moments.table.join(products_df, _CLASS_KEYS)
        .groupBy(DELIVERY_KEY)
        .agg(*to_aliased_columns(class_stats_agg))
    )
    return deliveries_df.select(
        DELIVERY_KEY, solve_discriminant_udf("classes").alias("model")
    )


def score_later_years(matrix_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return the test rows of each delivery with a valid split, with a ``score`` from that delivery's discriminant."""
    cut_years = Summary.of(
        splits_df.filter("problem IS NULL").select(DELIVERY_KEY, "cut_year")
    )
    eligible_df = cut_years.join_to(matrix_df, [DELIVERY_KEY], spread_by=["txn_id"])
    eligible_df = with_sql_columns(
        eligible_df, {"features": "transform(features, value -> coalesce(value, 0))"}
    )
    models = Summary.of(_fit_discriminants(eligible_df.filter("txn_year <= cut_year")))
    terms = "transform(features, (value, i) -> model.weights[i] * (value - model.midpoint[i]))"
    score_exprs = {
        "log_odds": f"aggregate({terms}, 0D, (total, term) -> total + term)",
        "score": sigmoid("log_odds"),
    }
    test_df = models.join_to(
        eligible_df.filter("txn_year > cut_year"), [DELIVERY_KEY], spread_by=["txn_id"]
    )
    return with_sql_columns(test_df, score_exprs).drop("model", "log_odds")
