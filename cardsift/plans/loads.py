"""Incremental upserts of stored history features, including late-arriving payments."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.history import HISTORY_COLUMNS, HISTORY_INPUTS, with_history
from cardsift.operators.ordering import key_at_position
from cardsift.operators.revisions import IS_CHANGED, PaymentLog
from cardsift.plans.inputs import Inputs
from cardsift.session import shuffle_partitions_for_rows
from cardsift.sources.incremental import BATCH, UpsertTable
from cardsift.sources.storage import scratch_scope


def _history_table(folder: str) -> UpsertTable:
    return UpsertTable(f"{folder}/history_features", keys=("txn_id",))


def merge_load(payments: DataFrame, folder: str, load: int | None = None) -> None:
    """Merge valid payments into the history features stored in ``folder``.

    Only new payments and existing ones that sort after a new payment are written; payments from earlier loads are
    skipped. ``load`` defaults to the last completed load number plus one, so an interrupted merge is retried.
    """
    if load is None:
        load = (
            max(_history_table(folder).batches(payments.sparkSession), default=-1) + 1
        )
    payment_log = PaymentLog(f"{folder}/payment_log")
    with scratch_scope(payments.sparkSession):
        affected = payment_log.admit(
            load, payments.select(*HISTORY_INPUTS), skip_known=True
        )
        changed_df = with_history(
            affected.payments, earlier_days=affected.earlier_days
        ).filter(IS_CHANGED)
        _history_table(folder).write(
            load, changed_df.selectExpr("txn_id", "user_id", *HISTORY_COLUMNS, "action")
        )


def read_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history features stored in ``folder``. ``action`` is each row's change type in the latest load."""
    table = _history_table(folder)
    action = F.when(
        F.col(BATCH) == table.batches(spark)[-1], F.col("action")
    ).otherwise("unchanged")
    return table.current_versions(spark).withColumn("action", action).drop(BATCH)


def upsert_history_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_share: float = 0.9,
) -> DataFrame:
    """Write history features for the first ``first_share`` of the input, then upsert the rest, including late arrivals."""
    inputs = Inputs(spark, input_dir)
    output = inputs.output(output_dir, "upsert_history_features")
    total_count = inputs.raw_txns.count()
    first_load_count = math.floor(Fraction(str(first_share)) * total_count)
    second_load_start = key_at_position(inputs.raw_txns, first_load_count)
    in_second_load = (
        F.lit(False)
        if second_load_start is None
        else F.col("txn_id") >= second_load_start
    )
    with shuffle_partitions_for_rows(spark, total_count):
        merge_load(inputs.payments.filter(~in_second_load), output, load=0)
        merge_load(inputs.payments.filter(in_second_load), output, load=1)
    return read_history_features(spark, output)
