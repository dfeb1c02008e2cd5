"""Incrementally maintain history features when payments arrive in batches and out of order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.operators.history import (
    HOLDER_HISTORY,
    TIME_ORDER,
    aggregate_holder_totals,
    with_time_columns,
)
from cardsift.operators.joins import salted_join
from cardsift.sources.incremental import BatchedTable
from cardsift.sources.storage import materialize, read_json, write_json

HOLDER_KEY = ("user_id",)
CARD_DAY_KEY = ("user_id", "card_id", "txn_date")

LOG_BUCKETS_SETTING = "spark.cardsift.logBuckets"
LOG_BUCKETS = 8

IS_CHANGED = "action <> 'unchanged'"
_INSERTED = {"action": "'inserted'"}
_TIME_ORDER_KEY = f"struct({', '.join(TIME_ORDER)})"
_SUMS = tuple(HOLDER_HISTORY.tally.sums)


class AffectedGroups(NamedTuple):
    """The payments in the groups affected by a batch.

    ``payments`` starts at each group's earliest date with a new payment. Its ``action`` is 'inserted' for new payments,
    'updated' for existing ones that follow a new one, and 'unchanged' otherwise. ``earlier_days`` holds the totals
    before that date.
    """

    payments: DataFrame
    earlier_days: DataFrame | None = None


def _union_by_name(*parts: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _balances(payments: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Compute each cardholder's sums per category and running maximum history, merged with the balances in ``before``.

    Sums can be rolled back by subtraction. A maximum cannot, so the few dates on which it increased are stored.
    """
    amounts_df = payments.selectExpr(
        "user_id", "txn_date", f"{HOLDER_HISTORY.tally.maxima['_largest']} AS _largest"
    )
    combined_df = _union_by_name(
        aggregate_holder_totals(payments).drop("_largest"),
        amounts_df,
        *([] if before is None else [before]),
    )
    dtypes = dict(combined_df.dtypes)
    agg_exprs = {name: f"CAST(sum({name}) AS {dtypes[name]})" for name in _SUMS} | {
        "_largest": "max(_largest)"
    }
    window = "PARTITION BY user_id ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_max = f"max(_largest) OVER ({window})"
    merged_df = with_sql_columns(
        combined_df.groupBy("user_id", "mcc", "txn_date").agg(
            *to_aliased_columns(agg_exprs)
        ),
        {"so_far": prior_max},
    )
    return merged_df.filter("(_largest <= so_far) IS NOT TRUE").drop("so_far")


def _compute_initial_totals(
    balances_df: DataFrame, first_new: DataFrame, reprocess_df: DataFrame
) -> DataFrame:
    """Compute the totals before each cardholder's earliest new date by rolling back the payments to reprocess."""
    affected_df = balances_df.join(first_new, "user_id").filter(
        "(txn_date >= first_new.txn_date) IS NOT TRUE"
    )
    retractions_df = aggregate_holder_totals(reprocess_df).selectExpr(
        "user_id", "mcc", *(f"-{name} AS {name}" for name in _SUMS)
    )
    agg_exprs = {name: f"sum({name})" for name in _SUMS} | {
        "_largest": "max(max(_largest)) OVER (PARTITION BY user_id)"
    }
    return (
        _union_by_name(affected_df, retractions_df)
        .groupBy("user_id", "mcc")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("prior_count > 0")
    )


def _read(
    like: DataFrame, table: BatchedTable, parts: Sequence[tuple[int, str]]
) -> DataFrame:
    """Read the given (batch, bucket) partitions with the schema of ``like``, without listing other directories."""
    paths = [f"{table.folder(batch)}/bucket={bucket}" for batch, bucket in parts]
    return (
        like.sparkSession.read.schema(like.schema).parquet(*paths)
        if paths
        else like.limit(0)
    )


@dataclass(frozen=True)
class PaymentLog:
    """A table of all valid payments so far, retained because a late arrival can change the features of any of them.

    Operator state would have to hold a cardholder's full history in one task, whereas a table can be sliced. The log is
    partitioned by batch and cardholder hash bucket, and sorted by date. An index stores each partition's maximum date
    and id, so a batch can prune partitions that end before its own dates. Earlier totals come from the stored balances.
    """

    folder: str
    group: tuple[str, ...] = HOLDER_KEY

    @property
    def _payments(self) -> BatchedTable:
        return BatchedTable(f"{self.folder}/payments")

    @property
    def _balances(self) -> BatchedTable:
        return BatchedTable(f"{self.folder}/balances")

    def _index_path(self, batch: int) -> str:
        return f"{self._payments.folder(batch)}/_index.json"

    def _index_before(self, spark: SparkSession, batch: int) -> dict:
        """Load the index preceding ``batch``: the bucket count and each bucket's (batch, max date, max id) entries."""
        if prior_batches := [
            batch_id for batch_id in self._payments.batches(spark) if batch_id < batch
        ]:
            return read_json(spark, self._index_path(prior_batches[-1]))
        return {
            "buckets": int(spark.conf.get(LOG_BUCKETS_SETTING, str(LOG_BUCKETS))),
            "parts": {},
        }

    def _unknown(self, payments: DataFrame, parts: Mapping[str, list]) -> DataFrame:
        """Drop payments whose id is already logged. Ids increase in arrival order, so usually no partition is read."""
        min_id = payments.selectExpr(f"coalesce(min(txn_id), {2**63 - 1})").first()[0]
        partitions_to_read = [
            (batch, bucket)
            for bucket in parts
            for batch, _, max_id in parts[bucket]
            if max_id >= min_id
        ]
        existing_df = _read(payments, self._payments, partitions_to_read).filter(
            f"txn_id >= {min_id}"
        )
        return payments.join(existing_df, "txn_id", "left_anti")

    def _reopened(
        self,
        new_df: DataFrame,
        first_new: DataFrame,
        min_dates: Mapping[str, str],
        parts: Mapping,
    ) -> DataFrame:
        """Return the logged payments to reprocess: those on or after their group's earliest new date."""
        partitions_to_read = [
            (batch, bucket)
            for bucket, min_date in min_dates.items()
            for batch, max_date, _ in parts.get(bucket, ())
            if max_date >= min_date
        ]
        recent_df = _read(new_df, self._payments, partitions_to_read).filter(
            F.col("txn_date") >= min(min_dates.values(), default=None)
        )
        reprocess_df = salted_join(recent_df, first_new, self.group, ["txn_id"]).filter(
            "txn_date >= first_new.txn_date"
        )
        return with_sql_columns(
            reprocess_df,
            {"action": f"if({_TIME_ORDER_KEY} > first_new, 'updated', 'unchanged')"},
        ).drop("first_new")

    def admit(
        self, batch: int, payments: DataFrame, skip_known: bool = False
    ) -> AffectedGroups:
        """Write a batch to the log and return the payments in the affected groups.

        This is idempotent because only earlier batches are used as history. With ``skip_known``, payments whose
        ``txn_id`` appears in an earlier batch are dropped.
        """
        spark, new_df = payments.sparkSession, with_time_columns(payments)
        index = self._index_before(spark, batch)
        parts = index["parts"]
        new_df = self._unknown(new_df, parts) if skip_known and parts else new_df
        bucket_exprs = {"bucket": f"pmod(xxhash64(user_id), {index['buckets']})"}
        new_df = with_sql_columns(new_df, bucket_exprs)
        new_df = self._payments.write(
            batch, new_df.sortWithinPartitions("bucket", "txn_date"), ["bucket"]
        )
        stat_exprs = {
            "first_day": "string(min(txn_date))",
            "last_day": "string(max(txn_date))",
            "last_id": "max(txn_id)",
        }
        bucket_stats = {
            str(stats.bucket): stats
            for stats in new_df.groupBy("bucket")
            .agg(*to_aliased_columns(stat_exprs))
            .collect()
        }
        updated_parts = {
            bucket: [*parts.get(bucket, ()), (batch, stats.last_day, stats.last_id)]
            for bucket, stats in bucket_stats.items()
        }
        write_json(
            spark, self._index_path(batch), index | {"parts": parts | updated_parts}
        )

        new_df, balances_df = new_df.drop("bucket"), None
        if self.group == HOLDER_KEY:
            latest_partitions = [
                (parts[bucket][-1][0], bucket)
                for bucket in bucket_stats
                if bucket in parts
            ]
            balances_df = _read(_balances(new_df), self._balances, latest_partitions)
            self._balances.write(
                batch,
                with_sql_columns(_balances(new_df, balances_df), bucket_exprs),
                ["bucket"],
            )
        if not parts:
            return AffectedGroups(with_sql_columns(new_df, _INSERTED))

        first_new = materialize(
            new_df.groupBy(*self.group).agg(
                *to_aliased_columns({"first_new": f"min({_TIME_ORDER_KEY})"})
            )
        )
        min_dates = {bucket: stats.first_day for bucket, stats in bucket_stats.items()}
        reprocess_df = materialize(self._reopened(new_df, first_new, min_dates, parts))
        initial_totals_df = (
            None
            if balances_df is None
            else _compute_initial_totals(balances_df, first_new, reprocess_df)
        )
        return AffectedGroups(
            with_sql_columns(new_df, _INSERTED).unionByName(reprocess_df),
            initial_totals_df,
        )
