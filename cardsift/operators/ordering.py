"""Compute row positions in file order and time order without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import flag
from cardsift.operators.history import TIME_ORDER, with_time_columns
from cardsift.operators.running import (
    RunningAggregateSpec,
    with_position,
    with_prior_totals,
)
from cardsift.operators.slicing import SLICE, Slicing
from cardsift.sources.storage import materialize


def key_at_position(df: DataFrame, position: int, key: str = "txn_id") -> int | None:
    """Return the value of the unique ``key`` at a 0-based sorted position, or None if there are too few rows.

    Rows are counted per slice without being shuffled, and only the slice containing the position is ranked.
    """
    keys_df = df.select(key)
    slices = Slicing.measure(keys_df, [], [key]).assign(keys_df).groupBy(SLICE)
    for min_key, max_key, row_count in sorted(
        slices.agg(F.min(key), F.max(key), F.count("*")).drop(SLICE).collect()
    ):
        if position < row_count:
            ranked_df = with_position(
                keys_df.filter(F.col(key).between(min_key, max_key)), "position", [key]
            )
            return ranked_df.filter(F.col("position") == position).first()[key]
        position -= row_count
    return None


def take_first_rows(df: DataFrame, count: int, key: str = "txn_id") -> DataFrame:
    """Return the first ``count`` rows ordered by the unique ``key``, numbered from 0 in ``row_pos``.

    A sorted ``limit`` would move them all to one task, so this uses a filter that is pushed down to the scan.
    """
    if count < 0:
        raise ValueError(f"The number of rows must not be negative, but is {count}.")
    cutoff_key = key_at_position(df, count, key)
    limited_df = df if cutoff_key is None else df.filter(F.col(key) < cutoff_key)
    return with_position(limited_df, "row_pos", [key])


def time_and_input_positions(payments: DataFrame) -> DataFrame:
    """Return each payment's position by cardholder and time, its input position and a late-arrival flag.

    A payment is late if it arrived after a payment with the same cardholder and a later date.
    """
    times_df = materialize(with_time_columns(payments).select("user_id", *TIME_ORDER))
    time_order_df = with_position(
        times_df, "sorted_pos", ["user_id", *TIME_ORDER]
    ).select("txn_id", "user_id", "sorted_pos")
    input_order_df = with_position(times_df.select("txn_id"), "input_pos", ["txn_id"])
    arrival_slicing = Slicing.measure(times_df, ["user_id"], ["txn_id"])
    late_flags_df = with_prior_totals(
        times_df,
        arrival_slicing,
        RunningAggregateSpec(maxima={"latest_date": "txn_date"}),
    ).selectExpr("txn_id", f"{flag('latest_date > txn_date')} AS is_late")
    return time_order_df.join(input_order_df, "txn_id").join(late_flags_df, "txn_id")
