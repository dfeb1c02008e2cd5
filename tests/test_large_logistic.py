"""Tests that large-scale logistic regression converges in few iterations."""

import numpy as np
import pytest

from cardsift.models.logistic import coefficient_table
from tests import brute_force
from tests.test_models import to_numpy_arrays, make_small_experiment


@pytest.mark.parametrize("noise", [0, 1])
def test_converges_quickly_with_correlated_features(spark, monkeypatch, noise):
    monkeypatch.setattr(
        "cardsift.models.training.MAX_SPARK_ML_ROWS", 100, raising=False
    )
    rng = np.random.default_rng(1)
    features = rng.standard_t(2, size=(3_000, 12)).cumsum(axis=1).cumsum(axis=1)
    labels = (
        features[:, 5] - features[:, 4] + noise * rng.normal(size=3_000) > 8
    ).astype(int)
    features[:, 0], features[:, 1], features[:, 2] = (
        7.3,
        features[:, 1] > 0,
        np.rint(100 * features[:, 2]),
    )
    rows = [
        [None if index % 9 == 0 else row[3], *row]
        for index, row in enumerate(features.tolist())
    ]
    experiment = make_small_experiment(
        spark, list(zip([2018] * 2_900 + [2019] * 100, labels.tolist(), rows))
    )
    with experiment.training_set(cache=False) as train:
        terms = coefficient_table(train).toPandas().set_index("term")

    train_arrays = brute_force.standardize_splits(
        *to_numpy_arrays(experiment.train_rows), *to_numpy_arrays(experiment.test_rows)
    )[:2]
    fitted_params = (
        terms.coefficient[list(experiment.features)].to_numpy(),
        terms.coefficient["intercept"],
    )
    min_objective = brute_force.logistic_objective(
        *train_arrays, *brute_force.logistic_optimum(*train_arrays)
    )
    assert 0 < terms.iterations.max() <= 10
    assert terms.objective.unique() == pytest.approx(
        [brute_force.logistic_objective(*train_arrays, *fitted_params)], rel=1e-9
    )
    assert terms.objective.max() == pytest.approx(min_objective, rel=1e-8)
    assert terms.coefficient["feature_1"] == 0
