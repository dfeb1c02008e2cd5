"""Time-based train/test split: models are trained on earlier years and evaluated on later ones, as in production."""

import math
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsift.errors import UnusableSplitError
from cardsift.functions.scalars import with_sql_columns, flag, to_aliased_columns
from cardsift.operators.cleaning import IS_VALID, RAW_FRAUD
from cardsift.settings import DEFAULT_SETTINGS
from cardsift.sources.storage import materialize

TRAIN_QUANTILE = DEFAULT_SETTINGS.split_quantile


class ClassCounts(NamedTuple):
    rows: int
    frauds: int


def year_counts(payments_df: DataFrame) -> DataFrame:
    """Count rows and frauds per year. Valid years have four digits, which bounds the size of the result."""
    return payments_df.groupBy("txn_year").agg(
        *to_aliased_columns({"n_rows": "count(*)", "frauds": "count_if(is_fraud = 1)"})
    )


def quantile_year(rows_by_year: Mapping[int, int], quantile: float) -> int | None:
    """Return the linearly interpolated year quantile over all rows, rounded down, or None if there are no rows."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"The quantile must lie between 0 and 1, but is {quantile}.")
    years = sorted(rows_by_year)
    if not years:
        return None
    cumulative_rows = list(accumulate(rows_by_year[year] for year in years))
    position = Fraction(str(quantile)) * (cumulative_rows[-1] - 1)
    low, high = (
        years[bisect_right(cumulative_rows, index)]
        for index in (math.floor(position), math.ceil(position))
    )
    return math.floor(low + position % 1 * (high - low))


@dataclass(frozen=True)
class YearSplit:
    """A train/test split by year, holding the per-year class counts and the last training year."""

    years: Mapping[int, ClassCounts]
    cut_year: int | None

    @classmethod
    def from_years(
        cls, years: Mapping[int, ClassCounts], quantile: float = TRAIN_QUANTILE
    ) -> "YearSplit":
        return cls(
            years,
            quantile_year(
                {year: counts.rows for year, counts in years.items()}, quantile
            ),
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, quantile: float = TRAIN_QUANTILE
    ) -> "YearSplit":
        return cls.from_years(
            {
                row.txn_year: ClassCounts(row.n_rows, row.frauds)
                for row in counts_df.collect()
            },
            quantile,
        )

    @classmethod
    def of(
        cls, payments_df: DataFrame, quantile: float = TRAIN_QUANTILE
    ) -> "YearSplit":
        """Compute the split from valid payments, or any table derived from them."""
        return cls.from_counts(year_counts(payments_df), quantile)

    def _total(self, training: bool) -> ClassCounts:
        selected = [
            counts
            for year, counts in self.years.items()
            if (year <= self.cut_year) == training
        ]
        return ClassCounts(
            sum(counts.rows for counts in selected),
            sum(counts.frauds for counts in selected),
        )

    @property
    def train(self) -> ClassCounts:
        return self._total(training=True)

    @property
    def test(self) -> ClassCounts:
        return self._total(training=False)

    @property
    def is_train(self) -> str:
        """The SQL predicate for training rows. Enables partition pruning on tables partitioned by year."""
        return "false" if self.cut_year is None else f"txn_year <= {self.cut_year}"

    @property
    def side(self) -> str:
        return f"CASE WHEN {self.is_train} THEN 'train' ELSE 'test' END"

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.train.frauds < self.train.rows

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value 'train' or 'test'."""
        return with_sql_columns(df, {"split": self.side})

    def require_both_classes(self) -> None:
        if not self.has_both_classes:
            raise UnusableSplitError(
                f"The train side needs both classes, but its {self.train.rows} payments "
                f"(years up to {self.cut_year}) hold {self.train.frauds} frauds."
            )

    def require_test_rows(self) -> None:
        if not self.test.rows:
            raise UnusableSplitError(
                f"The test side is empty: no valid payment is later than {self.cut_year}."
            )


def class_weight(total_rows: str | int, class_rows: str | int) -> str:
    """Return a SQL expression for the balanced class weight, which gives each class half of the total weight."""
    return f"{total_rows} / (2 * double({class_rows}))"


def balanced_class_weights(
    payments_df: DataFrame, quantile: float = TRAIN_QUANTILE
) -> DataFrame:
    """Return the row count and balanced weight of each label that occurs in the training years."""
    split = YearSplit.of(payments_df, quantile)
    counts_df = (
        payments_df.filter(split.is_train)
        .groupBy(*to_aliased_columns({"label": "is_fraud"}))
        .agg(*to_aliased_columns({"n_rows": "count(*)"}))
    )
    return with_sql_columns(
        counts_df, {"weight": class_weight(split.train.rows, "n_rows")}
    )


def balance_by_stage(raw_df: DataFrame, quantile: float = TRAIN_QUANTILE) -> DataFrame:
    """Return row counts, class counts and fraud rate for the raw input, valid payments, train set and test set."""
    labelled_df = with_sql_columns(
        raw_df,
        {
            "txn_year": f"CASE WHEN {IS_VALID} THEN txn_year END",
            "is_fraud": flag(RAW_FRAUD),
        },
    )
    counts_df = materialize(year_counts(labelled_df))
    split = YearSplit.from_counts(counts_df.filter("txn_year IS NOT NULL"), quantile)
    stages_expr = f"CASE WHEN txn_year IS NULL THEN array('raw') ELSE array('raw', 'valid', {split.side}) END"
    empty_stages_df = raw_df.sparkSession.sql(
        "SELECT explode(array('raw', 'valid', 'train', 'test')), 0, 0"
    )
    totals_df = (
        counts_df.selectExpr(f"explode({stages_expr}) AS stage", "n_rows", "frauds")
        .union(empty_stages_df)
        .groupBy("stage")
        .agg(*to_aliased_columns({"n_rows": "sum(n_rows)", "frauds": "sum(frauds)"}))
    )
    return with_sql_columns(
        totals_df,
        {"legit": "n_rows - frauds", "fraud_rate": "try_divide(frauds, n_rows)"},
    )
