"""Reports that profile the data and measure how well each feature separates fraud from non-fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import evaluation, lift, profiling
from cardsift.operators.features import (
    FLAGS,
    feature_table,
    prune,
    with_history_free_features,
)
from cardsift.operators.history import CARD_DAY_COLUMNS, CARD_DAY_HISTORY
from cardsift.operators.row_features import (
    AMOUNT_FEATURES,
    ERROR_FEATURES,
    GEOGRAPHY_FEATURES,
)
from cardsift.operators.split import YearSplit, balance_by_stage
from cardsift.plans.features import channel_error_features, geography_features
from cardsift.plans.inputs import Inputs
from cardsift.session import shuffle_partitions_for_rows
from cardsift.sources.storage import materialize, scratch_scope, write_json, write_table

DESCRIBED_FEATURES = (
    "amount",
    *AMOUNT_FEATURES,
    "debt_to_income",
    "income_to_area",
    "is_low_fico",
    "is_high_debt",
    "has_many_cards",
    "is_retired",
    "has_apartment",
    "prior_count",
    "prior_mean",
    "amount_zscore",
    "is_new_max",
    "is_unusual_online",
    "prior_mcc_count",
    *CARD_DAY_COLUMNS,
)

TEXT_COLUMNS = (
    "channel",
    "merchant_city",
    "merchant_state",
    "merchant_zip",
    "errors",
    "card_brand",
    "card_type",
    "gender",
    "home_city",
    "home_state",
)


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report row count, fraud count and fraud rate for the raw input, valid payments, and train and test splits."""
    return balance_by_stage(Inputs(spark, input_dir).raw_txns)


def describe_features(
    spark: SparkSession, input_dir: str, features: Sequence[str] = DESCRIBED_FEATURES
) -> DataFrame:
    """Report count, mean, standard deviation, range and exact quartiles of amount, finance, history and velocity features."""
    inputs = Inputs(spark, input_dir)
    with shuffle_partitions_for_rows(spark, inputs.raw_txns.count()):
        return profiling.describe_exactly(inputs.features, features)


def approx_text_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of each text column, to decide which to encode and which to drop."""
    return profiling.text_cardinality(Inputs(spark, input_dir).wide, TEXT_COLUMNS)


def geo_flag_combinations(
    spark: SparkSession, input_dir: str, top: int = 8
) -> DataFrame:
    """Return the most common combinations of the five geography flags."""
    return profiling.top_flag_combinations(
        geography_features(spark, input_dir), list(GEOGRAPHY_FEATURES), top
    )


def error_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payments with any error and with each known error type."""
    return profiling.flag_totals(
        channel_error_features(spark, input_dir), list(ERROR_FEATURES)
    )


def flag_lift(
    spark: SparkSession, input_dir: str, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Rank binary flags by lift: the fraud rate when the flag is set divided by the rate when it is not."""
    return lift.ranked_lift(Inputs(spark, input_dir).features, flags)


def flag_lift_by_year(
    spark: SparkSession, input_dir: str, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Compute each flag's lift per year, to check whether it remains stable in the test years."""
    inputs = Inputs(spark, input_dir)
    split = YearSplit.of(inputs.payments)
    with scratch_scope(spark), shuffle_partitions_for_rows(
        spark, split.train.rows + split.test.rows
    ):
        report_df = materialize(
            lift.lift_report(inputs.features, flags, by=["txn_year"]), as_result=True
        )
    return report_df.selectExpr(
        "txn_year", "flag", f"{split.side} AS split", "* EXCEPT (txn_year, flag)"
    )


def prune_by_lift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a model table with the high-lift flags and compare them with the default flag selection.

    Lift is measured in a separate pass that computes only the flags, which is cheaper than writing the wide table twice.
    """
    inputs = Inputs(spark, input_dir)
    output = inputs.output(output_dir, "prune_by_lift")
    with scratch_scope(spark), shuffle_partitions_for_rows(
        spark, inputs.raw_txns.count()
    ):
        candidates_df = prune(inputs.features, kept_flags=FLAGS)
        report_df = materialize(lift.lift_report(candidates_df), as_result=True)
        selected_flags = lift.strong_flags(report_df)
        write_table(
            prune(candidates_df, selected_flags),
            f"{output}/model_table_by_lift",
            partition_by=["txn_year"],
        )
    write_json(spark, f"{output}/kept_flags.json", {"kept_flags": selected_flags})
    return lift.compare_with_standard_pruning(report_df)


def fraud_rate_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report fraud rate and lift by channel, state, category, time of day, card brand, card type and credit tier."""
    return lift.segment_lift(with_history_free_features(Inputs(spark, input_dir).wide))


def rule_score_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the precision-recall curve of the rule-based risk score for the train and test splits."""
    inputs = Inputs(spark, input_dir)
    features_df = feature_table(
        inputs.payments, inputs.cards, inputs.holders, history=[CARD_DAY_HISTORY]
    )
    split_df = YearSplit.of(inputs.payments).mark(features_df)
    scored_df = split_df.selectExpr("split", "rule_score AS score", "is_fraud AS label")
    curve_df = evaluation.compute_pr_curve(
        evaluation.count_by_score(scored_df, ["split"]), ["split"]
    )
    summary_df = evaluation.summarize_curve(curve_df, ["split"]).select(
        "split", "average_precision"
    )
    return curve_df.select("split", *evaluation.CURVE_COLUMNS).join(summary_df, "split")
