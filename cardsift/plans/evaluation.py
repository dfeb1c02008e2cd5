"""Jobs that evaluate models using their scores on held-out payments (table ``holdout_scores``)."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import evaluation
from cardsift.operators.approximate_evaluation import (
    curve_at_recall_steps,
    estimate_average_precision,
)
from cardsift.plans.inputs import Inputs
from cardsift.sources.storage import write_table


def _load_scored_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return evaluation.clean_scores(Inputs(spark, input_dir).scores)


def pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve, with one point per distinct score."""
    curve_df = evaluation.compute_pr_curve(
        evaluation.count_by_score(_load_scored_cases(spark, input_dir))
    )
    return curve_df.select("model", *evaluation.CURVE_COLUMNS)


def evaluate_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's average precision, best-F1 threshold and confusion matrix at that threshold."""
    output_path = Inputs(spark, input_dir).output(output_dir, "evaluate_models")
    return write_table(
        evaluation.evaluate(_load_scored_cases(spark, input_dir)),
        f"{output_path}/model_results",
    )


def model_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the models by average precision and flag the best non-baseline model as the winner."""
    return evaluation.leaderboard(
        evaluation.evaluate(_load_scored_cases(spark, input_dir))
    )


def apply_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each model's scores to predictions at its best threshold and label each as TP, FP, FN or TN."""
    scored_df = _load_scored_cases(spark, input_dir).select(
        "model", "case_id", "label", "score"
    )
    return evaluation.with_predictions(
        scored_df, evaluation.model_thresholds(evaluation.evaluate(scored_df))
    )


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support at each model's best threshold, plus averages and accuracy."""
    return evaluation.per_class_report(
        evaluation.evaluate(_load_scored_cases(spark, input_dir))
    )


def model_stability_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's monthly average precision with its average precision over the whole period."""
    return evaluation.monthly_stability(_load_scored_cases(spark, input_dir))


def threshold_on_later_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the optimistic bias of tuning a threshold on test data: tune on earlier years, evaluate on the last."""
    return evaluation.evaluate_threshold_transfer(_load_scored_cases(spark, input_dir))


def winner_alert_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the winning model's monthly alert queues, ordered by descending score, with a cumulative fraud count."""
    scores_df = Inputs(spark, input_dir).scores
    ranked_df = evaluation.with_ranks(
        evaluation.evaluate(evaluation.clean_scores(scores_df))
    )
    model, threshold = ranked_df.filter("is_winner = 1").select(
        "model", "threshold"
    ).first() or (None, None)
    return evaluation.build_alert_queue(scores_df, model, threshold)


def approx_average_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's average precision to within 0.005, without sorting the scores."""
    return estimate_average_precision(_load_scored_cases(spark, input_dir))


def approx_pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each model's precision-recall curve with 100 points, few enough to plot all models in one chart."""
    return curve_at_recall_steps(_load_scored_cases(spark, input_dir))
