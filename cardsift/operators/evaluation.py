"""Exact precision-recall evaluation of scores, for many models at once.

Class imbalance makes accuracy uninformative, so models are compared by average precision. That is the step-wise
area under the precision-recall curve; Spark ML's ``areaUnderPR`` interpolates between points and bins the scores.
Input tables have ``label`` and ``score`` columns, and ``by`` lists the grouping columns that identify one curve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import (
    with_sql_columns,
    flag,
    to_aliased_columns,
    safe_divide,
)
from cardsift.operators.joins import Summary
from cardsift.operators.running import (
    RunningAggregateSpec,
    with_prior_sums,
    with_prior_totals,
)
from cardsift.operators.slicing import SLICE, Slicing
from cardsift.sources.storage import materialize

BASELINE = "baseline"
BY_MODEL = ("model",)
MONTH = ("txn_year", "txn_month")
CURVE_COLUMNS = ("threshold", "alerts", "caught", "precision", "recall")
RANKING_DIGITS = 4

# The (predicted, label) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
PREDICTED = flag("score >= threshold")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def clean_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1], deduplicated by model and case. Supports streaming input."""
    return scores_df.filter("label IN (0, 1) AND score BETWEEN 0 AND 1").dropDuplicates(
        ["model", "case_id"]
    )


def count_by_score(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count rows (``tied``) and frauds (``tied_frauds``) per distinct score. Ties are aggregated map-side."""
    count_exprs = {"tied": "count(*)", "tied_frauds": "count_if(label = 1)"}
    return materialize(
        scored_df.groupBy(*by, "score").agg(*to_aliased_columns(count_exprs))
    )


def _reaggregate_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sum_exprs = {"tied": "sum(tied)", "tied_frauds": "sum(tied_frauds)"}
    return materialize(
        counts_df.groupBy(*by, "score").agg(*to_aliased_columns(sum_exprs))
    )


def compute_pr_curve(counts_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute alerts, true positives, precision and recall at every distinct score, given the per-score counts.

    If all scores are distinct, the curve is as large as the scored table, so it is sliced by score like any hot key.
    """
    points_df = with_sql_columns(counts_df, {"descending": "-score"}).withColumnRenamed(
        "score", "threshold"
    )
    slicing = Slicing.measure(points_df, by, ["descending"])
    cumulative_df = with_prior_totals(
        points_df,
        slicing,
        RunningAggregateSpec(sums={"above": "tied", "frauds_above": "tied_frauds"}),
    )
    totals_df = counts_df.groupBy(*by).agg(
        *to_aliased_columns({"n_rows": "sum(tied)", "frauds": "sum(tied_frauds)"})
    )
    curve_exprs = {
        "alerts": "above + tied",
        "caught": "frauds_above + tied_frauds",
        "precision": safe_divide("caught", "alerts"),
        "recall": safe_divide("caught", "frauds"),
    }
    return with_sql_columns(slicing.lookup(cumulative_df, totals_df), curve_exprs).drop(
        SLICE, "descending"
    )


def summarize_curve(curve_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the average precision, the threshold with the best F1 (the lowest on ties) and its confusion matrix."""
    smoothed_f1 = "2 * precision * recall / (precision + recall + 1e-9)"
    metric_exprs = {
        "average_precision": safe_divide("sum(precision * tied_frauds)", "frauds"),
        "best": f"max(struct({smoothed_f1} AS f1, alerts, caught, threshold))",
    }
    best_threshold_exprs = {
        "threshold": "best.threshold",
        "tp": "best.caught",
        "fp": "best.alerts - tp",
        "fn": "frauds - tp",
        "tn": "n_rows - frauds - fp",
        "f1": F1,
    }
    return with_sql_columns(
        curve_df.groupBy(*by, "n_rows", "frauds").agg(
            *to_aliased_columns(metric_exprs)
        ),
        best_threshold_exprs,
    ).drop("best")


def evaluate(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute one row of summary metrics per model from scored rows."""
    return summarize_curve(compute_pr_curve(count_by_score(scored_df, by), by), by)


def _rank_expr(partition_by: Sequence[str] = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"row_number() OVER ({partition_clause} ORDER BY bround(average_precision, {RANKING_DIGITS}) DESC, model)"


def with_ranks(evaluation_df: DataFrame) -> DataFrame:
    """Rank the evaluated models (one row each) and flag the best non-baseline model."""
    is_candidate = f"model <> '{BASELINE}'"
    is_winner = flag(f"{is_candidate} AND {_rank_expr([is_candidate])} = 1")
    return with_sql_columns(
        evaluation_df, {"model_rank": _rank_expr(), "is_winner": is_winner}
    )


def leaderboard(evaluation_df: DataFrame) -> DataFrame:
    """Return the model ranking with the rounded average precision it is based on."""
    rounded_expr = f"bround(average_precision, {RANKING_DIGITS}) AS average_precision"
    return with_ranks(evaluation_df).selectExpr(
        "model", rounded_expr, "model_rank", "is_winner"
    )


def model_thresholds(evaluation_df: DataFrame) -> Summary:
    """Return a lookup of each model's threshold, for joining to a large table."""
    return Summary.of(evaluation_df.select("model", "threshold"))


def with_predictions(
    scored_df: DataFrame, thresholds: Summary, typical: DataFrame | None = None
) -> DataFrame:
    """Add ``predicted`` (score >= model threshold) and ``outcome``. Streams need a static sample in ``typical``."""
    when_clauses = " ".join(
        f"WHEN predicted = {p} AND label = {y} THEN '{name}'"
        for name, (p, y) in OUTCOMES.items()
    )
    joined_df = thresholds.join_to(
        scored_df, BY_MODEL, spread_by=["case_id"], typical=typical
    )
    return with_sql_columns(
        joined_df, {"predicted": PREDICTED, "outcome": f"CASE {when_clauses} END"}
    )


def per_class_report(evaluation_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy."""
    class_outcomes = {"legit": ("tn", "fn", "fp"), "fraud": ("tp", "fp", "fn")}
    metric_exprs = {
        "accuracy": safe_divide("tp + tn", "n_rows"),
        "macro_support": "n_rows",
        "weighted_support": "n_rows",
    }
    for name, (class_tp, class_fp, class_fn) in class_outcomes.items():
        metric_exprs[f"{name}_precision"] = safe_divide(
            class_tp, f"{class_tp} + {class_fp}"
        )
        metric_exprs[f"{name}_recall"] = safe_divide(
            class_tp, f"{class_tp} + {class_fn}"
        )
        metric_exprs[f"{name}_f1"] = safe_divide(
            f"2 * {class_tp}", f"2 * {class_tp} + {class_fp} + {class_fn}"
        )
        metric_exprs[f"{name}_support"] = f"{class_tp} + {class_fn}"
    for metric in ("precision", "recall", "f1"):
        legit_column = f"legit_{metric}"
        fraud_column = f"fraud_{metric}"
        metric_exprs[f"macro_{metric}"] = f"({legit_column} + {fraud_column}) / 2"
        metric_exprs[f"weighted_{metric}"] = safe_divide(
            f"{legit_column} * legit_support + {fraud_column} * fraud_support", "n_rows"
        )
    row_names = (*class_outcomes, "macro", "weighted")
    row_exprs = [
        f"'{name}', {name}_precision, {name}_recall, {name}_f1, {name}_support"
        for name in row_names
    ]
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (report_row, precision, recall, f1, support)"
    return with_sql_columns(evaluation_df, metric_exprs).selectExpr(
        "model", stack_expr, "accuracy"
    )


def monthly_stability(scored_df: DataFrame) -> DataFrame:
    """Return each model's monthly average precision and rank, along with its overall average precision."""
    month_keys = (*BY_MODEL, *MONTH)
    counts_df = count_by_score(scored_df, month_keys)
    overall_df = summarize_curve(
        compute_pr_curve(_reaggregate_counts(counts_df, BY_MODEL))
    )
    metric_exprs = {
        "mean_score": "sum(threshold * tied) / n_rows",
        "average_precision": safe_divide("sum(precision * tied_frauds)", "frauds"),
    }
    monthly_df = (
        compute_pr_curve(counts_df, month_keys)
        .groupBy(*month_keys, "n_rows", "frauds")
        .agg(*to_aliased_columns(metric_exprs))
    )
    joined_df = monthly_df.join(
        overall_df.selectExpr(
            "model", "average_precision AS overall_average_precision"
        ),
        "model",
    )
    return with_sql_columns(joined_df, {"month_rank": _rank_expr(MONTH)})


def evaluate_threshold_transfer(scored_df: DataFrame) -> DataFrame:
    """Evaluate the threshold tuned on earlier years on the last year, and compare it with that year's optimum."""
    yearly_counts_df = count_by_score(scored_df, (*BY_MODEL, "txn_year"))
    last_year = yearly_counts_df.select(F.max("txn_year")).first()[0]
    period_keys = (*BY_MODEL, "is_last")
    counts_df = _reaggregate_counts(
        yearly_counts_df.withColumn("is_last", F.col("txn_year") == last_year),
        period_keys,
    )
    tuned_df = materialize(
        summarize_curve(compute_pr_curve(counts_df, period_keys), period_keys)
    )

    label_count_exprs = {1: "tied_frauds", 0: "tied - tied_frauds"}
    confusion_exprs = {
        name: f"sum(if({PREDICTED} = {p}, {label_count_exprs[y]}, 0))"
        for name, (p, y) in OUTCOMES.items()
    }
    confusion_df = (
        model_thresholds(tuned_df.filter("NOT is_last"))
        .join_to(counts_df.filter("is_last"), BY_MODEL, spread_by=["score"])
        .groupBy("model", "threshold")
        .agg(*to_aliased_columns(confusion_exprs))
    )
    last_year_optimum_df = tuned_df.filter("is_last").selectExpr(
        "model", "threshold AS tuned_threshold", "f1 AS tuned_f1"
    )
    return with_sql_columns(confusion_df, {"f1": F1}).join(
        last_year_optimum_df, "model"
    )


def build_alert_queue(
    scores_df: DataFrame, model: str | None, threshold: float | None
) -> DataFrame:
    """Rank one model's alerts by descending score within each month, with a cumulative fraud count.

    Cases without a confirmed label are included. The queue is empty if ``model`` is None.
    """
    is_alert = (F.col("model") == model) & F.col("score").between(F.lit(threshold), 1)
    alerts_df = materialize(
        with_sql_columns(
            scores_df.filter(is_alert).dropDuplicates(["case_id"]),
            {"descending": "-score"},
        )
    )
    is_fraud = flag("label = 1")
    queue_df = with_prior_sums(
        alerts_df,
        MONTH,
        ["descending", "case_id"],
        {"ahead": "1", "frauds_ahead": is_fraud},
    )
    queue_exprs = (
        "ahead + 1 AS queue_pos",
        f"frauds_ahead + {is_fraud} AS frauds_so_far",
    )
    return queue_df.selectExpr(
        "case_id", "model", *MONTH, "score", "label", *queue_exprs
    )
