"""Tests of classifiers against brute-force references where available, otherwise by out-of-time performance."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from cardsift.errors import SchemaError
from cardsift.models.experiment import Experiment, standard_trainers
from cardsift.models.logistic import coefficient_table
from cardsift.models.saved import FraudModel
from cardsift.models.training import LossCurve
from cardsift.operators.matrix import MODEL_FEATURES
from cardsift.operators.split import YearSplit
from cardsift.plans.inputs import Inputs
from cardsift.sources.storage import materialize
from cardsift.sources.tables import create_small_dataframe
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import make_payment, write_tables

MODEL_NAMES = list(standard_trainers())


@pytest.fixture(scope="module")
def table(spark, medium_tables):
    return materialize(Inputs(spark, medium_tables).features)


@pytest.fixture(scope="module")
def experiment(table):
    return Experiment.on(table)


@pytest.fixture(scope="module")
def models(experiment):
    """Fit all classifiers with their default settings."""
    return experiment.fit_all(standard_trainers())


@pytest.fixture(scope="module")
def sides(experiment):
    """Return the standardized training features, training labels, standardized test features and test labels."""
    return brute_force.standardize_splits(
        *to_numpy_arrays(experiment.train_rows), *to_numpy_arrays(experiment.test_rows)
    )


def to_numpy_arrays(matrix) -> tuple[np.ndarray, np.ndarray]:
    pdf = matrix.toArrow().sort_by("txn_id").to_pandas()
    return np.nan_to_num(np.stack(pdf.features)), pdf.label.to_numpy()


def predict_scores(model, matrix) -> np.ndarray:
    return model.score(matrix).toArrow().sort_by("txn_id")["score"].to_numpy()


def make_small_experiment(spark, rows: list[tuple]) -> Experiment:
    """Build an experiment from (year, label, features) tuples."""
    rows_with_ids = [(txn_id, *row) for txn_id, row in enumerate(rows)]
    matrix = create_small_dataframe(
        spark,
        rows_with_ids,
        "txn_id bigint, txn_year int, label int, features array<double>",
    )
    feature_names = tuple(f"feature_{index}" for index in range(len(rows[0][2])))
    return Experiment(
        matrix,
        None,
        YearSplit.of(matrix.withColumnRenamed("label", "is_fraud")),
        feature_names,
    )


@pytest.mark.parametrize("name", [name for name in MODEL_NAMES if name != "baseline"])
def test_classifier_beats_chance_on_holdout_years(experiment, models, sides, name):
    scores = predict_scores(models[name], experiment.test_rows)
    labels = sides[3]
    assert np.all((scores >= 0) & (scores <= 1))
    assert brute_force.average_precision(labels, scores) > 2 * labels.mean()


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_reloaded_model_produces_identical_scores(
    spark, table, experiment, models, tmp_path, name
):
    experiment.bundle(name, models[name], threshold=0.25).save(str(tmp_path))
    loaded = FraudModel.load(spark, str(tmp_path))
    assert (loaded.name, loaded.threshold, loaded.cut_year) == (
        name,
        0.25,
        experiment.split.cut_year,
    )
    repartitioned_df = table.where(f"txn_year > {loaded.cut_year}").repartition(3)
    assert_same_rows(
        loaded.score(repartitioned_df),
        models[name].score(experiment.test_rows),
        tolerance=0,
    )


def test_logistic_scores_match_exact_optimum(experiment, models, sides):
    coefficients, intercept = brute_force.logistic_optimum(*sides[:2])
    expected = brute_force.sigmoid(sides[2] @ coefficients + intercept)
    assert (
        np.abs(
            predict_scores(models["logistic"], experiment.test_rows) - expected
        ).mean()
        < 0.002
    )


def test_logistic_coefficients_minimize_objective(experiment, sides):
    with experiment.training_set() as train:
        terms = coefficient_table(train).toPandas().set_index("term")
    fitted_params = (
        terms.coefficient[list(MODEL_FEATURES)].to_numpy(),
        terms.coefficient["intercept"],
    )
    min_objective = brute_force.logistic_objective(
        *sides[:2], *brute_force.logistic_optimum(*sides[:2])
    )
    assert terms.objective.unique() == pytest.approx(
        [brute_force.logistic_objective(*sides[:2], *fitted_params)], rel=1e-9
    )
    assert terms.objective.max() == pytest.approx(min_objective, rel=1e-4)
    assert 0 < terms.iterations.max() <= 300


def test_discriminant_scores_match_brute_force(experiment, models, sides):
    expected = brute_force.discriminant_scores(*sides[:3])
    np.testing.assert_allclose(
        predict_scores(models["discriminant"], experiment.test_rows),
        expected,
        rtol=1e-8,
    )


def test_tree_scores_are_weighted_fraud_rates_of_large_leaves(
    experiment, models, sides
):
    scores = predict_scores(models["tree"], experiment.train_rows)
    labels = sides[1]
    weights = brute_force.balanced_weights(labels)
    assert models["tree"].stage(DecisionTreeClassificationModel).depth <= 12
    for leaf_score in np.unique(scores):
        leaf_mask = scores == leaf_score
        assert leaf_mask.sum() >= 50
        assert leaf_score == pytest.approx(
            np.average(labels[leaf_mask], weights=weights[leaf_mask])
        )


def test_neural_net_stops_ten_epochs_after_best_loss(models):
    curve = models["neural_net"].curve
    assert curve.steps == min(100, curve.best_step + 10)


def test_early_stopping_does_not_count_equal_loss_as_improvement():
    curve = LossCurve(patience=2, max_steps=9)
    for loss in (3, 2, 2, 2):
        assert not curve.is_finished
        curve.record(1, loss)
    assert (curve.is_finished, curve.best_step) == (True, 2)


def test_walk_forward_trains_only_on_prior_years(spark):
    rng = np.random.default_rng(2)
    years = np.repeat([2014, 2015, 2016, 2018, 2019], 120)
    features = rng.normal(size=(600, 3))
    labels = (
        (features[:, 0] + rng.normal(size=600) > 1.5) & (years > 2014) & (years < 2019)
    ).astype(int)
    backtest_df = make_small_experiment(
        spark, list(zip(years.tolist(), labels.tolist(), features.tolist()))
    ).walk_forward()

    expected = []
    for year in (2016, 2018, 2019):
        train_mask = years < year
        test_mask = years == year
        fold = brute_force.standardize_splits(
            features[train_mask],
            labels[train_mask],
            features[test_mask],
            labels[test_mask],
        )
        average_precision = brute_force.average_precision(
            fold[3], fold[2] @ brute_force.logistic_optimum(*fold[:2])[0]
        )
        counts = (
            train_mask.sum(),
            labels[train_mask].sum(),
            test_mask.sum(),
            labels[test_mask].sum(),
        )
        expected.append((year, *counts, pytest.approx(average_precision, abs=1e-3)))
    assert sorted(backtest_df.collect()) == expected


def test_saved_model_validates_input_and_encodes_unseen_categories_as_unknown(
    spark, table, experiment, models, tmp_path
):
    model = experiment.bundle("discriminant", models["discriminant"], threshold=0.5)
    with pytest.raises(SchemaError, match="fico, mcc"):
        model.score(table.drop("mcc", "fico"))
    with pytest.raises(FileNotFoundError):
        FraudModel.load(spark, str(tmp_path))

    unseen_df, null_df = (
        table.selectExpr("* EXCEPT (gender)", f"string({value}) AS gender")
        for value in ("'new'", "NULL")
    )
    assert_same_rows(model.score(unseen_df), model.score(null_df), tolerance=0)
