"""Approximate precision-recall metrics with bounded error, using bin counts for score tables too large to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns, safe_divide
from cardsift.operators.evaluation import BY_MODEL, evaluate
from cardsift.operators.joins import Summary
from cardsift.sources.storage import materialize

# Bins have equal width in log-odds, so they are narrowest near 0 and 1, where scores cluster. A double's log-odds lie
# within about 750 of zero, which bounds the number of bins per model.
BINS_PER_LOG_ODDS = 128
LOG_ODDS = (
    "CASE score WHEN 0 THEN -750 WHEN 1 THEN 750 ELSE ln(score) - ln(1 - score) END"
)
QUANTILE_ACCURACY = 2_000

_BIN_COUNTS = {"rows_in_bin": "count(*)", "frauds_in_bin": "count_if(label = 1)"}
_CUMULATIVE_COUNTS = {
    "alerts": "sum(rows_in_bin) OVER (PARTITION BY model ORDER BY bin DESC)",
    "caught": "sum(frauds_in_bin) OVER (PARTITION BY model ORDER BY bin DESC)",
}


def estimate_average_precision(
    scored_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each model's average precision to within ``tolerance``, for any score distribution.

    The bin counts give upper and lower bounds on the precision at each fraud. The estimate is the midpoint of the
    resulting interval. Models whose interval is too wide fall back to exact evaluation.
    """
    bins_df = (
        with_sql_columns(scored_df, {"bin": f"floor({BINS_PER_LOG_ODDS} * {LOG_ODDS})"})
        .groupBy("model", "bin")
        .agg(
            *to_aliased_columns(
                _BIN_COUNTS | {"is_one_score": "min(score) = max(score)"}
            )
        )
    )
    legit_count = "(rows_in_bin - frauds_in_bin)"
    upper_bound = f"if(is_one_score, caught / alerts, {safe_divide('caught', f'alerts - {legit_count}')})"
    lower_bound = "if(is_one_score, caught / alerts, (caught - frauds_in_bin + 1) / (alerts - frauds_in_bin + 1))"
    metric_exprs = {
        "n_rows": "sum(rows_in_bin)",
        "frauds": "sum(frauds_in_bin)",
        "average_precision": safe_divide(
            f"sum(frauds_in_bin * ({upper_bound} + {lower_bound}) / 2)",
            "sum(frauds_in_bin)",
        ),
        "error": safe_divide(
            f"sum(frauds_in_bin * ({upper_bound} - {lower_bound}) / 2)",
            "sum(frauds_in_bin)",
        ),
    }
    estimates_df = materialize(
        with_sql_columns(bins_df, _CUMULATIVE_COUNTS)
        .groupBy("model")
        .agg(*to_aliased_columns(metric_exprs))
    )

    within_tolerance_df = estimates_df.filter(F.col("error") < tolerance).drop("error")
    fallback_models_df = estimates_df.filter(F.col("error") >= tolerance).select(
        "model"
    )
    if fallback_models_df.isEmpty():
        return within_tolerance_df
    exact_df = evaluate(
        Summary.of(fallback_models_df).join_to(
            scored_df, BY_MODEL, spread_by=scored_df.columns, how="left_semi"
        )
    )
    return within_tolerance_df.unionByName(
        exact_df.select(*within_tolerance_df.columns)
    )


def _count_thresholds_up_to(value_expr: str) -> str:
    """Return SQL that uses binary search to count how many of the 100 sorted ``thresholds`` are <= ``value_expr``."""
    search_step = f"(found, step) -> if(try_element_at(thresholds, found + step) <= {value_expr}, found + step, found)"
    return f"aggregate(array(64, 32, 16, 8, 4, 2, 1), 0, {search_step})"


def curve_at_recall_steps(
    scored_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return one precision-recall point per percent of recall, for every model that has fraud rows.

    Thresholds are approximate quantiles of the fraud scores, within ``1/accuracy`` in recall. Precision and recall
    at those thresholds are exact.
    """
    quantile_levels = ", ".join(str(percent / 100) for percent in range(100))
    thresholds = Summary.of(
        scored_df.filter("label = 1")
        .groupBy("model")
        .agg(
            *to_aliased_columns(
                {
                    "thresholds": f"sort_array(percentile_approx(score, array({quantile_levels}), {accuracy}))"
                }
            )
        )
    )
    binned_df = with_sql_columns(
        thresholds.join_to(scored_df, BY_MODEL, spread_by=scored_df.columns),
        {"bin": _count_thresholds_up_to("score")},
    )
    totals_df = with_sql_columns(
        binned_df.groupBy("model", "bin").agg(*to_aliased_columns(_BIN_COUNTS)),
        _CUMULATIVE_COUNTS | {"frauds": "sum(frauds_in_bin) OVER (PARTITION BY model)"},
    )
    steps_df = thresholds.table.selectExpr(
        "model", "thresholds", "posexplode(thresholds) AS (percent_below, threshold)"
    )
    steps_df = with_sql_columns(steps_df, {"bin": _count_thresholds_up_to("threshold")})
    return totals_df.join(steps_df, ["model", "bin"]).selectExpr(
        "model",
        "100 - percent_below AS recall_pct",
        "threshold",
        "caught / alerts AS precision",
        "caught / frauds AS recall",
    )
