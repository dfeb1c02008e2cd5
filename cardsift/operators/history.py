"""Point-in-time features that compare a payment with its holder's earlier payments, without look-ahead leakage.

Timestamps have minute resolution. Ties are broken by card ID, then by arrival order.
All history specs share one shuffle by holder, in which hot holders are sliced by time to reduce skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsift.functions.scalars import (
    to_cents,
    clip,
    with_sql_columns,
    exact_stddev_pop,
    flag,
    to_aliased_columns,
    safe_divide,
)
from cardsift.operators.row_features import CHANNEL_FEATURES, TIME_COLUMN_EXPRS
from cardsift.operators.running import (
    DistinctSpec,
    RunningAggregateSpec,
    with_prior_totals,
)
from cardsift.operators.slicing import SLICE, Slicing
from cardsift.settings import DEFAULT_SETTINGS

TIME_ORDER = ("txn_date", "txn_hour", "txn_minute", "card_id", "txn_id")

# The cleaned payment columns required to compute history features.
HISTORY_INPUTS = (
    "txn_id",
    "user_id",
    "card_id",
    "txn_year",
    "txn_month",
    "txn_day",
    "txn_time",
    "amount",
    "channel",
    "merchant_state",
    "mcc",
)

# Spending is summed as decimal cents: sums are exact, so they do not depend on slice boundaries.
SPENT_CENTS = f"CAST(bigint(abs({to_cents('amount')})) AS DECIMAL(12,0))"
IS_ONLINE = CHANNEL_FEATURES["is_online_channel"]


@dataclass(frozen=True)
class HistorySpec:
    """Running aggregates over prior payments and their derived features. Underscore-prefixed columns are temporary."""

    tally: RunningAggregateSpec
    features: Mapping[str, str]


HOLDER_HISTORY = HistorySpec(
    RunningAggregateSpec(
        sums={
            "prior_count": "1",
            "_cents": SPENT_CENTS,
            "_squares": f"{SPENT_CENTS} * {SPENT_CENTS}",
            "_online": IS_ONLINE,
        },
        maxima={"_largest": "abs(amount)"},
        distinct=DistinctSpec(
            "mcc", first_flag="is_first_mcc", prior_count="prior_mcc_count"
        ),
    ),
    {
        "prior_mean": safe_divide("_cents", "100 * prior_count"),
        "prior_std": f"{exact_stddev_pop('prior_count', '_cents', '_squares')} / 100",
        "prior_max": "coalesce(_largest, 0)",
        "amount_zscore": clip(
            safe_divide(
                f"{SPENT_CENTS} * prior_count - _cents", "100 * prior_count * prior_std"
            ),
            -10,
            10,
        ),
        "is_new_max": flag("abs(amount) > _largest"),
        "prior_online_share": safe_divide("_online", "prior_count"),
        "is_unusual_online": flag(
            f"{IS_ONLINE} = 1 AND prior_count >= 5 AND prior_online_share < 0.05"
        ),
    },
)

CARD_DAY_HISTORY = HistorySpec(
    RunningAggregateSpec(
        sums={"card_day_prior_count": "1"},
        distinct=DistinctSpec(
            "merchant_state", first_flag="is_first_state", prior_count="_states"
        ),
        within=("card_id", "txn_date"),
    ),
    {
        "is_high_velocity": DEFAULT_SETTINGS.flags["is_high_velocity"],
        "card_day_state_count": "_states + is_first_state",
        "is_multi_state": flag("card_day_state_count > 1"),
    },
)

# Compute holder history last to keep its wide decimal sums out of any further sort.
ALL_HISTORY = (CARD_DAY_HISTORY, HOLDER_HISTORY)

SPEND_COLUMNS = (
    "prior_count",
    "prior_mean",
    "prior_std",
    "prior_max",
    "amount_zscore",
    "is_new_max",
)
ONLINE_COLUMNS = ("prior_online_share", "is_unusual_online")
HOLDER_HISTORY_COLUMNS = (*SPEND_COLUMNS, *ONLINE_COLUMNS, "prior_mcc_count")
CARD_DAY_COLUMNS = (
    "card_day_prior_count",
    "is_high_velocity",
    "card_day_state_count",
    "is_multi_state",
)
HISTORY_COLUMNS = (*HOLDER_HISTORY_COLUMNS, *CARD_DAY_COLUMNS)


def with_time_columns(payments: DataFrame) -> DataFrame:
    """Add the date, hour and minute columns used to order payments."""
    return with_sql_columns(payments, TIME_COLUMN_EXPRS)


def aggregate_holder_totals(payments: DataFrame) -> DataFrame:
    """Aggregate the sums and maximum per holder and merchant category, the only state needed to process later days."""
    agg_spec = HOLDER_HISTORY.tally
    agg_exprs = {
        name: f"{agg_spec.aggregates[name]}({expr})"
        for name, expr in (agg_spec.sums | agg_spec.maxima).items()
    }
    return payments.groupBy("user_id", "mcc").agg(*to_aliased_columns(agg_exprs))


def compute_sliced_history(
    payments: DataFrame,
    specs: Sequence[HistorySpec] = ALL_HISTORY,
    scope: Sequence[str] = (),
    earlier_days: DataFrame | None = None,
) -> tuple[DataFrame, Slicing]:
    """Like ``with_history``, but keep the slice column and return the slicing for downstream joins."""
    timestamped_df = with_time_columns(payments)
    holder_keys = [*scope, "user_id"]
    slicing = Slicing.measure(timestamped_df, holder_keys, TIME_ORDER)
    totals_df = with_prior_totals(
        timestamped_df, slicing, *(spec.tally for spec in specs), settled=earlier_days
    )
    temp_columns = [
        name for spec in specs for name in spec.tally.outputs if name.startswith("_")
    ]
    feature_exprs = {
        name: expr for spec in specs for name, expr in spec.features.items()
    }
    return with_sql_columns(totals_df, feature_exprs).drop(*temp_columns), slicing


def with_history(
    payments: DataFrame,
    specs: Sequence[HistorySpec] = ALL_HISTORY,
    earlier_days: DataFrame | None = None,
) -> DataFrame:
    """Add the time columns and the history features defined by ``specs`` to valid payments.

    ``earlier_days`` is the output of ``aggregate_holder_totals`` for days that precede all of a holder's ``payments``.
    These totals count towards the history but produce no output rows.
    """
    history_df, _ = compute_sliced_history(payments, specs, earlier_days=earlier_days)
    return history_df.drop(SLICE)
