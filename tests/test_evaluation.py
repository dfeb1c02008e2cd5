"""Tests of precision-recall metrics against hand-computed values, and of approximations against exact results."""

import random

import pytest

from cardsift.operators import evaluation
from cardsift.plans import evaluation as jobs
from cardsift.plans import evaluation_sql
from cardsift.sources.tables import SCORES
from tests.comparison import run_sql
from tests.made_up import to_dataframe, make_edge_case_scores, score, write_tables


def make_score_rows(score_label_pairs, model: str = "model") -> list[dict]:
    return [
        score(case_id, value, label, model)
        for case_id, (value, label) in enumerate(score_label_pairs)
    ]


def test_average_precision_is_stepwise_area_under_pr_curve(spark):
    rows = make_score_rows([(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)])
    result = evaluation.evaluate(to_dataframe(spark, SCORES, rows)).first()
    assert result == ("model", 6, 3, pytest.approx(34 / 45), 0.3, 3, 2, 0, 1, 0.75)


def test_ties_resolve_to_lowest_threshold(spark):
    rows = make_score_rows(
        [(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1)], "tie"
    ) + make_score_rows([(0.9, 0), (0.2, 0)], "no_frauds")
    results = evaluation.evaluate(to_dataframe(spark, SCORES, rows)).collect()
    assert {row.model: row.threshold for row in results} == {
        "tie": 0.6,
        "no_frauds": 0.2,
    }


def test_positive_and_negative_zero_share_one_threshold(spark, tmp_path):
    input_dir = write_tables(tmp_path, scores=make_score_rows([(0.0, 1), (-0.0, 0)]))
    assert jobs.pr_curve(spark, input_dir).collect() == [("model", 0.0, 2, 1, 0.5, 1.0)]


def test_baseline_is_never_selected_as_winner(spark, tmp_path):
    baseline_rows = make_score_rows([(1.0, 1), (0.0, 0)], "baseline")
    two_models_dir = write_tables(
        tmp_path / "two",
        scores=baseline_rows + make_score_rows([(0.1, 1), (0.2, 0)], "poor"),
    )
    assert sorted(jobs.model_leaderboard(spark, two_models_dir).collect()) == [
        ("baseline", 1, 1, 0),
        ("poor", 0.5, 2, 1),
    ]

    baseline_only_dir = write_tables(tmp_path / "one", scores=baseline_rows)
    assert jobs.model_leaderboard(spark, baseline_only_dir).collect() == [
        ("baseline", 1, 1, 0)
    ]
    assert jobs.winner_alert_queue(spark, baseline_only_dir).collect() == []


@pytest.fixture(scope="module")
def hard_scores(tmp_path_factory) -> str:
    """Write the edge-case scores plus large score sets concentrated near 0, near 1 or within a single bin."""
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(20_000)]
    signals = [rng.random() ** (1 if label else 3) for label in labels]
    transforms = {
        "near_0": lambda x: x**30,
        "near_1": lambda x: 1 - 1e-9 * (1 - x),
        "one_bin": lambda x: 0.6 + 1e-8 * x,
    }
    rows = [
        row
        for name, fn in transforms.items()
        for row in make_score_rows(zip(map(fn, signals), labels), name)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scores"), scores=rows + make_edge_case_scores()
    )


def test_approx_average_precision_is_within_tolerance(spark, hard_scores):
    exact = {
        row["model"]: row
        for row in run_sql(evaluation_sql.MODEL_RESULTS, hard_scores).to_pylist()
    }
    estimates = jobs.approx_average_precision(spark, hard_scores).collect()
    assert sorted(row.model for row in estimates) == sorted(exact)
    for model, n_rows, n_frauds, estimate in estimates:
        assert (n_rows, n_frauds) == (exact[model]["n_rows"], exact[model]["frauds"])
        assert estimate == pytest.approx(
            exact[model]["average_precision"], abs=0.005 if n_frauds else 0
        )


def test_approx_pr_curve_points_lie_on_exact_curve(spark, hard_scores):
    exact_pdf = run_sql(evaluation_sql.PR_CURVE, hard_scores).to_pandas()
    approx_pdf = (
        jobs.approx_pr_curve(spark, hard_scores).orderBy("recall_pct").toPandas()
    )
    assert set(approx_pdf.model) == set(exact_pdf.model) - {"no_frauds"}
    for model, points in approx_pdf.groupby("model"):
        exact_curve = (
            exact_pdf[exact_pdf.model == model]
            .set_index("threshold")
            .sort_index(ascending=False)
        )
        n_frauds = exact_curve.caught.max()
        true_positives_above = exact_curve.caught.shift(fill_value=0)
        assert list(points.recall_pct) == list(range(1, 101))
        assert points.threshold.is_monotonic_decreasing
        for point in points.itertuples():
            exact_point = exact_curve.loc[point.threshold]
            target_recall = point.recall_pct / 100
            assert (point.precision, point.recall) == pytest.approx(
                (exact_point.precision, exact_point.recall)
            )
            assert true_positives_above[point.threshold] < exact_point.caught
            assert exact_point.caught >= (target_recall - 0.005) * n_frauds - 1
            assert (
                true_positives_above[point.threshold]
                <= (target_recall + 0.005) * n_frauds + 1
            )
