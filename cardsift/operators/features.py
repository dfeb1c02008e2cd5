"""The feature table, the pruned model table and the column lists that define them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cardsift.functions.scalars import array_of, with_sql_columns
from cardsift.operators.history import (
    ALL_HISTORY,
    HISTORY_COLUMNS,
    HistorySpec,
    compute_sliced_history,
    with_time_columns,
)
from cardsift.operators.joins import join_dimensions
from cardsift.operators.row_features import HISTORY_FREE_FEATURES, RULE_FEATURES
from cardsift.settings import DEFAULT_SETTINGS, Settings

LABEL = "is_fraud"

# Input and helper columns that are dropped once the features are computed.
INTERMEDIATE_COLUMNS = (
    "chip_enabled",
    "expires",
    "opened",
    "apartment",
    "txn_date",
    "is_first_mcc",
    "is_first_state",
)

DERIVED_COLUMNS = (
    "txn_hour",
    "txn_minute",
    *HISTORY_FREE_FEATURES,
    *HISTORY_COLUMNS,
    *RULE_FEATURES,
)
BAND_COLUMNS = ("day_part", "fico_tier")
FLAGS = tuple(
    sorted(name for name in DERIVED_COLUMNS if name.startswith(("is_", "has_")))
)
NUMERIC_FEATURES = tuple(sorted(set(DERIVED_COLUMNS) - {*FLAGS, *BAND_COLUMNS}))
HISTORY_FREE_FLAGS = tuple(name for name in FLAGS if name in HISTORY_FREE_FEATURES)

# Default pruning keeps these flags and drops all other flags, plus the operational and redundant columns.
SELECTED_FLAGS = (
    "is_working_hours",
    "is_other_state",
    "is_other_city",
    "is_foreign",
    "is_online_channel",
    "has_error",
    "has_pin_error",
    "has_cvv_error",
    "is_near_limit",
    "is_new_max",
    "is_unusual_online",
    "is_high_velocity",
    "is_multi_state",
    "is_triple_risk",
)
OPERATIONAL_COLUMNS = ("txn_time", "errors", "channel", "user_id")
REDUNDANT_COLUMNS = (
    "day_part",
    "card_age_years",
    "amount_to_yearly_income",
    "amount_to_monthly_income",
    "fico_tier",
)


def with_history_free_features(wide_df: DataFrame) -> DataFrame:
    """Add all features that do not depend on payment history. This is a projection, so it supports streaming input."""
    return with_sql_columns(with_time_columns(wide_df), HISTORY_FREE_FEATURES)


def feature_table(
    payments: DataFrame,
    cards: DataFrame,
    holders: DataFrame,
    scope: Sequence[str] = (),
    history: Sequence[HistorySpec] = ALL_HISTORY,
    earlier_days: DataFrame | None = None,
) -> DataFrame:
    """Build one row per valid payment with its card and holder attributes and all derived features.

    The inputs are the cleaned tables. ``scope`` lists extra key columns that separate datasets in joins and history.
    History is computed before the joins, so only the narrow payment rows are shuffled and sorted. ``history`` must
    include ``CARD_DAY_HISTORY``, which the rule score needs. See ``with_history`` for ``earlier_days``.
    """
    history_df, slicing = compute_sliced_history(payments, history, scope, earlier_days)
    wide_df = join_dimensions(history_df, slicing, cards, holders, typical=payments)
    return with_sql_columns(wide_df, HISTORY_FREE_FEATURES | RULE_FEATURES).drop(
        *INTERMEDIATE_COLUMNS
    )


def with_settings(features_df: DataFrame, settings: Settings) -> DataFrame:
    """Recompute flags and rule features with the given thresholds and rule points. Other features are unaffected."""
    if settings.features == DEFAULT_SETTINGS.features:
        return features_df
    return with_sql_columns(
        with_sql_columns(features_df, settings.flags), settings.rules
    )


def get_columns_to_drop(kept_flags: Iterable[str] = SELECTED_FLAGS) -> tuple[str, ...]:
    """Return the operational and redundant columns, plus all flags not in ``kept_flags``."""
    return (
        *OPERATIONAL_COLUMNS,
        *REDUNDANT_COLUMNS,
        *sorted(set(FLAGS) - set(kept_flags)),
    )


def prune(
    features_df: DataFrame, kept_flags: Iterable[str] = SELECTED_FLAGS
) -> DataFrame:
    """Drop unused feature table columns to produce the model table. Missing columns are ignored."""
    return features_df.drop(*get_columns_to_drop(kept_flags))


def pack_features(df: DataFrame) -> DataFrame:
    """Pack derived flags and numeric features into the ``flags`` and ``measures`` arrays, ordered by column name."""
    columns = df.columns
    flag_columns = [name for name in FLAGS if name in columns]
    numeric_columns = [name for name in NUMERIC_FEATURES if name in columns]
    return df.selectExpr(
        *(name for name in columns if name not in (*flag_columns, *numeric_columns)),
        f"{array_of(flag_columns, 'INT')} AS flags",
        f"{array_of(numeric_columns, 'DOUBLE')} AS measures",
    )
