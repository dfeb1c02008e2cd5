"""Streaming aggregations that are independent of arrival order and use Spark's built-in aggregation state.

Each batch is pre-aggregated before the shuffle, so a hot key (day, cardholder or model) shuffles only one row per
input partition.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import (
    with_sql_columns,
    exact_stddev_pop,
    to_aliased_columns,
    safe_divide,
)
from cardsift.operators import evaluation
from cardsift.operators.blocks import deduplicate_within_batches
from cardsift.operators.cleaning import TXN_DATE, clean_payments
from cardsift.operators.features import HISTORY_FREE_FLAGS, with_history_free_features
from cardsift.operators.history import IS_ONLINE, SPENT_CENTS
from cardsift.operators.joins import Summary
from cardsift.operators.lift import lift_report
from cardsift.operators.row_features import ERROR_FEATURES
from cardsift.sources.incremental import UpsertTable
from cardsift.sources.tables import SCORES
from cardsift.streaming.ingest import enriched_stream
from cardsift.streaming.runner import TXNS_AND_DIMENSIONS, StreamJob


def stream_daily_fraud_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily payment, fraud and error totals. Late payments update the totals for their transaction date."""
    job = StreamJob("daily_fraud_rate", spark, input_dir, output_dir)
    agg_exprs = {
        "payments": "count(*)",
        "frauds": "sum(is_fraud)",
        "fraud_rate": "sum(is_fraud) / count(*)",
        "error_payments": f"sum({ERROR_FEATURES['has_error']})",
        "amount_total": "sum(amount)",
        "fraud_amount": "sum(if(is_fraud = 1, amount, 0))",
    }
    daily_df = (
        clean_payments(job.source())
        .groupBy(*to_aliased_columns({"txn_date": TXN_DATE}))
        .agg(*to_aliased_columns(agg_exprs))
    )
    return job.keep_report(daily_df, "days")


def stream_flag_lift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the lift of each history-free flag as labelled payments arrive."""
    job = StreamJob("flag_lift", spark, input_dir, output_dir, TXNS_AND_DIMENSIONS)
    flagged_df = with_history_free_features(enriched_stream(job))
    return job.keep_report(lift_report(flagged_df, HISTORY_FREE_FLAGS), "lift_report")


def stream_holder_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each cardholder's spending profile, the baseline for evaluating their next payment."""
    job = StreamJob("holder_profiles", spark, input_dir, output_dir, state_grows=True)
    agg_exprs = {
        "payments": "count(*)",
        "mean_amount": safe_divide("sum(cents)", "100 * count(*)"),
        "std_amount": f"{exact_stddev_pop('count(*)', 'sum(cents)', 'sum(cents * cents)')} / 100",
        "max_amount": "max(abs(amount))",
        "online_share": f"avg({IS_ONLINE})",
        # The set's size is bounded by the number of distinct MCCs, regardless of payment volume.
        "mcc_count": "bigint(size(collect_set(mcc)))",
        "last_date": f"max({TXN_DATE})",
    }
    profiles_df = (
        with_sql_columns(clean_payments(job.source()), {"cents": SPENT_CENTS})
        .groupBy("user_id")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return job.upsert(profiles_df, "profiles", keys=("user_id",))


def _get_or_compute_thresholds(job: StreamJob) -> Summary:
    """Return each model's best threshold, computed on the first run and reused on restart to keep counts comparable."""
    thresholds_table = UpsertTable(f"{job.folder}/thresholds", keys=("model",))
    if not thresholds_table.batches(job.spark):
        thresholds_table.write(
            0,
            evaluation.evaluate(evaluation.clean_scores(job.inputs.scores)).select(
                "model", "threshold"
            ),
        )
    return Summary.of(thresholds_table.current(job.spark))


def stream_model_quality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each model's monthly confusion matrix, precision and recall at a fixed threshold."""
    job = StreamJob(
        "model_quality", spark, input_dir, output_dir, [SCORES], state_grows=True
    )
    scores_df = evaluation.clean_scores(deduplicate_within_batches(job.source(SCORES)))
    predictions_df = evaluation.with_predictions(
        scores_df, _get_or_compute_thresholds(job), typical=job.inputs.scores
    )
    count_exprs = {
        outcome: f"count_if(outcome = '{outcome}')" for outcome in evaluation.OUTCOMES
    }
    monthly_df = predictions_df.groupBy("model", *evaluation.MONTH).agg(
        *to_aliased_columns(count_exprs)
    )
    metric_exprs = {
        "precision": safe_divide("tp", "tp + fp"),
        "recall": safe_divide("tp", "tp + fn"),
    }
    return job.keep_report(with_sql_columns(monthly_df, metric_exprs), "months")
