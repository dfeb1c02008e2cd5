"""Jobs for each feature group, keyed by ``txn_id``, and for the full feature table. Each reads only the inputs it needs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import with_sql_columns
from cardsift.operators import history, row_features
from cardsift.operators.features import feature_table, pack_features
from cardsift.operators.joins import build_wide_table
from cardsift.plans.ingest import publish_counts, quarantine_payments
from cardsift.plans.inputs import Inputs
from cardsift.sources.storage import materialize


def _select_features(rows: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return with_sql_columns(rows, features).selectExpr("txn_id", *features)


def _compute_history_features(
    spark: SparkSession,
    input_dir: str,
    kind: history.HistorySpec,
    columns: Iterable[str],
) -> DataFrame:
    return history.with_history(Inputs(spark, input_dir).payments, [kind]).selectExpr(
        "txn_id", *columns
    )


def amount_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each payment's absolute amount and flag refunds, whole amounts, charm prices and round multiples."""
    return _select_features(
        Inputs(spark, input_dir).payments, row_features.AMOUNT_FEATURES
    )


def time_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hour, day-of-week, seasonal and time-of-day features."""
    calendar_df = with_sql_columns(
        history.with_time_columns(Inputs(spark, input_dir).payments),
        row_features.CALENDAR_FEATURES,
    )
    time_columns = (
        "txn_hour",
        "txn_minute",
        "is_small_hours",
        "is_night",
        "is_working_hours",
    )
    date_columns = ("txn_date", "day_of_week", "is_weekend", "hour_of_week", "is_q4")
    return calendar_df.selectExpr("txn_id", *time_columns, *date_columns, "day_part")


def geography_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag merchants that are outside the cardholder's home state or city, online, out of state or foreign."""
    inputs = Inputs(spark, input_dir)
    joined_df = build_wide_table(
        inputs.payments, holders=inputs.holders, typical=inputs.raw_txns
    )
    return _select_features(joined_df, row_features.GEOGRAPHY_FEATURES)


def channel_error_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute flags for each payment's channel and authorisation error types."""
    return _select_features(
        Inputs(spark, input_dir).payments,
        row_features.CHANNEL_FEATURES | row_features.ERROR_FEATURES,
    )


def card_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute card features for each payment: amount-to-limit ratio, expiry, card age, reissue and PIN age."""
    inputs = Inputs(spark, input_dir)
    joined_df = build_wide_table(
        inputs.payments, cards=inputs.cards, typical=inputs.raw_txns
    )
    return _select_features(
        history.with_time_columns(joined_df), row_features.CARD_FEATURES
    )


def holder_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cardholder features for each payment: debt, income, credit limit, retirement and credit score."""
    return _select_features(Inputs(spark, input_dir).wide, row_features.HOLDER_FEATURES)


def spend_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and maximum of the cardholder's prior spend, and each payment's z-score."""
    return _compute_history_features(
        spark, input_dir, history.HOLDER_HISTORY, history.SPEND_COLUMNS
    )


def online_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cardholder's prior share of online payments and flag online payments that are unusual for them."""
    return _compute_history_features(
        spark, input_dir, history.HOLDER_HISTORY, history.ONLINE_COLUMNS
    )


def category_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the cardholder's distinct merchant categories before each payment and flag the first use of each."""
    return _compute_history_features(
        spark, input_dir, history.HOLDER_HISTORY, ("is_first_mcc", "prior_mcc_count")
    )


def card_day_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute running payment and state counts per card and calendar day, with high-velocity and multi-state flags."""
    columns = (
        "card_day_prior_count",
        "is_high_velocity",
        "is_first_state",
        "card_day_state_count",
        "is_multi_state",
    )
    return _compute_history_features(
        spark, input_dir, history.CARD_DAY_HISTORY, columns
    )


def risk_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rule-based risk score (0 to 11) from location, time, error, credit limit and velocity flags."""
    inputs = Inputs(spark, input_dir)
    features_df = feature_table(
        inputs.payments,
        inputs.cards,
        inputs.holders,
        history=[history.CARD_DAY_HISTORY],
    )
    return features_df.selectExpr("txn_id", "is_triple_risk", "rule_score")


def build_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the packed table of all 70 features for every valid payment, publishing row and fraud counts per stage."""
    inputs = Inputs(spark, input_dir)
    output = inputs.output(output_dir, "build_feature_table")
    quarantine_payments(inputs.raw_txns, output)
    features_df = materialize(inputs.features)
    counts_df = features_df.selectExpr(
        "count(*) AS joined_rows", "count_if(is_fraud = 1) AS joined_frauds"
    )
    publish_counts(spark, output, "joining", counts_df.first().asDict())
    return pack_features(features_df)
