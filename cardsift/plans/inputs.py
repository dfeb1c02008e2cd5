"""Access to the raw tables in an input directory and the standard tables derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.cleaning import clean_cards, clean_holders, clean_payments
from cardsift.operators.features import feature_table, with_settings
from cardsift.operators.joins import build_wide_table
from cardsift.operators.ordering import take_first_rows
from cardsift.settings import DEFAULT_SETTINGS, Settings
from cardsift.sources.csv_files import read_deliveries
from cardsift.sources.storage import default_output, fingerprint, materialize
from cardsift.sources.tables import CARDS, HOLDERS, SCORES, TXNS


class Inputs:
    """Lazily reads each table and validates its schema. ``max_rows`` limits the payments for a trial run."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        max_rows: int | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self.max_rows = max_rows
        self.settings = settings

    @cached_property
    def raw_txns(self) -> DataFrame:
        raw_df = TXNS.read(self.spark, self.folder)
        return (
            raw_df
            if self.max_rows is None
            else materialize(take_first_rows(raw_df, self.max_rows).drop("row_pos"))
        )

    @cached_property
    def raw_cards(self) -> DataFrame:
        return CARDS.read(self.spark, self.folder)

    @cached_property
    def raw_holders(self) -> DataFrame:
        return HOLDERS.read(self.spark, self.folder)

    @cached_property
    def scores(self) -> DataFrame:
        return SCORES.read(self.spark, self.folder)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return read_deliveries(self.spark, self.folder)

    @cached_property
    def payments(self) -> DataFrame:
        return clean_payments(self.raw_txns)

    @cached_property
    def cards(self) -> DataFrame:
        return clean_cards(self.raw_cards)

    @cached_property
    def holders(self) -> DataFrame:
        return clean_holders(self.raw_holders)

    @cached_property
    def wide(self) -> DataFrame:
        return build_wide_table(
            self.payments, self.cards, self.holders, typical=self.raw_txns
        )

    @cached_property
    def features(self) -> DataFrame:
        return with_settings(
            feature_table(self.payments, self.cards, self.holders), self.settings
        )

    def version(self) -> dict:
        """Return a fingerprint of the three raw tables and the settings that changes whenever the features might.

        Call this before reading the tables, so that files arriving during the read invalidate the stored results.
        """
        fingerprints = {
            table.name: fingerprint(self.spark, table.path(self.folder))
            for table in (TXNS, CARDS, HOLDERS)
        }
        return {
            "files": fingerprints,
            "max_rows": self.max_rows,
            "settings": self.settings.features,
        }

    def output(self, output_dir: str | None, *key_parts) -> str:
        """Return ``output_dir`` if set, or a default path in the cluster's shared directory keyed by input and settings."""
        key_parts += () if self.settings == DEFAULT_SETTINGS else (repr(self.settings),)
        return (
            str(output_dir).rstrip("/")
            if output_dir
            else default_output(self.spark, self.folder, *key_parts)
        )
