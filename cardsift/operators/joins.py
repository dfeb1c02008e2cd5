"""Skew-aware joins of cards, holders and small summary tables to large tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.operators.cleaning import TXN_DATE, clean_cards
from cardsift.operators.slicing import SLICE, Slicing
from cardsift.sources.storage import materialize

# PII, secret and free-text columns, which are always dropped from the join output.
SENSITIVE_COLUMNS = (
    "person",
    "address",
    "card_number",
    "cvv",
    "merchant_name",
    "on_dark_web",
)

MAX_BROADCAST_BYTES_SETTING = "spark.cardsift.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20
MAX_CARD_COPIES = 250_000


def _salt_hot_keys(
    df: DataFrame,
    join_keys: Sequence[str],
    typical: DataFrame,
    spread_by: Sequence[str] = ("txn_id",),
) -> tuple[DataFrame, Slicing]:
    """Salt the hot keys found in ``typical`` with a hash of ``spread_by``, which also spreads unseen rows evenly."""
    salt = {"_salt": f"xxhash64({', '.join(spread_by)})"}
    # The size of ``typical`` is unrelated to the size of ``df``, so let Spark choose the number of tasks.
    slicing = replace(
        Slicing.measure(with_sql_columns(typical, salt), join_keys, ["_salt"]), tasks=1
    )
    return slicing.assign(with_sql_columns(df.drop(SLICE), salt)).drop("_salt"), slicing


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table of any size with one row per key, salting hot keys by ``spread_by`` to avoid skew.

    Hot keys are detected by sampling ``df``. Pass ``typical`` to sample instead if ``df`` is streaming or expensive.
    """
    salted_df, slicing = _salt_hot_keys(
        df, join_keys, df if typical is None else typical, spread_by
    )
    return slicing.lookup(salted_df, lookup_df, how=how).drop(SLICE)


@dataclass(frozen=True)
class Summary:
    """A materialized, size-checked lookup table that is usually small but unbounded, such as one row per model."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Summary":
        return cls.of_stored(materialize(df))

    @classmethod
    def of_stored(cls, materialized_df: DataFrame) -> "Summary":
        """Wrap an already materialized table without copying it, checking its size against the broadcast limit."""
        size_bytes = materialized_df.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        max_bytes = materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)
        )
        return cls(materialized_df, size_bytes <= int(max_bytes))

    @property
    def hinted(self) -> DataFrame:
        return self.table.hint("broadcast" if self.is_small else "merge")

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
        typical: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table to ``df``, using a broadcast join if this table is small and ``salted_join`` otherwise."""
        if self.is_small:
            return df.join(self.hinted, list(join_keys), how)
        return salted_join(df, self.hinted, join_keys, spread_by, how, typical)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint only if it is small. Use for join keys that cannot be skewed."""
    return Summary.of(df).hinted


def _join_cards(
    sliced_df: DataFrame, slicing: Slicing, cards: DataFrame, typical: DataFrame
) -> DataFrame:
    if slicing.copies(cards) <= MAX_CARD_COPIES:
        return slicing.lookup(sliced_df, cards, also_on=["card_id"])
    # The hot holders have too many cards to replicate to every slice. Salting by card replicates only the hot cards.
    sliced_df, card_slicing = _salt_hot_keys(
        sliced_df, [*slicing.keys, "card_id"], typical
    )
    return card_slicing.lookup(sliced_df, cards)


def join_dimensions(
    sliced_df: DataFrame,
    slicing: Slicing,
    cards: DataFrame | None,
    holders: DataFrame | None,
    typical: DataFrame,
) -> DataFrame:
    """Left-join cleaned cards and holders to payments that are sliced by holder, and drop the sensitive columns.

    ``typical`` is a static table of representative payments that is cheap to sample for hot keys.
    """
    input_dfs = [df for df in (sliced_df, cards, holders) if df is not None]
    columns = dict.fromkeys(name for df in input_dfs for name in df.columns)
    # Join holders first: the payments may already be partitioned by that join key.
    if holders is not None:
        sliced_df = slicing.lookup(sliced_df, holders)
    if cards is not None:
        sliced_df = _join_cards(sliced_df, slicing, cards, typical)
    return sliced_df.selectExpr(
        *(name for name in columns if name not in (SLICE, *SENSITIVE_COLUMNS))
    )


def build_wide_table(
    payments: DataFrame,
    cards: DataFrame | None = None,
    holders: DataFrame | None = None,
    typical: DataFrame | None = None,
) -> DataFrame:
    """Enrich each payment with its card and holder attributes, which are null where there is no match.

    If given, ``typical`` is sampled to detect hot holders: raw payments are cheaper to sample than validated ones, and
    a stream cannot be sampled at all.
    """
    typical = payments if typical is None else typical
    return join_dimensions(
        *_salt_hot_keys(payments, ["user_id"], typical), cards, holders, typical
    )


def coverage_by_year(
    payments: DataFrame, raw_cards: DataFrame, raw_holders: DataFrame
) -> DataFrame:
    """Count payments per year that have no matching card or holder, or fall outside the card's validity period."""
    cards = clean_cards(
        raw_cards.groupBy(*raw_cards.columns).agg(F.count("*").alias("listings"))
    )
    holders = raw_holders.selectExpr("user_id", "true AS holder_found")
    conditions = {
        "no_card": "listings IS NULL",
        "no_holder": "holder_found IS NULL",
        "unmatched_frauds": "is_fraud = 1 AND (listings IS NULL OR holder_found IS NULL)",
        "repeated_card": "listings > 1",
        "before_opened": "txn_date < opened",
        "after_expiry": "txn_date > expires",
    }
    count_exprs = {"payments": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    dated_df = with_sql_columns(payments, {"txn_date": TXN_DATE})
    return (
        build_wide_table(dated_df, cards, holders)
        .groupBy("txn_year")
        .agg(*to_aliased_columns(count_exprs))
    )
