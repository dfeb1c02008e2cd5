"""Storage for the model table, the checkpoint from which modelling starts or resumes."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsift.errors import SchemaError
from cardsift.session import tuned_planner
from cardsift.sources.storage import (
    child_names,
    claim_output_path,
    count_files_and_bytes,
    read_json,
    write_json,
    write_table,
)
from cardsift.sources.tables import Table, check_columns

log = logging.getLogger(__name__)

MONEY = "decimal(12,2)"

MODEL_TABLE = Table(
    "model_table",
    {
        "txn_id": "bigint",
        "card_id": "bigint",
        "txn_year": "int",
        "txn_month": "int",
        "txn_day": "int",
        "amount": MONEY,
        "merchant_city": "string",
        "merchant_state": "string",
        "merchant_zip": "string",
        "mcc": "int",
        "is_fraud": "int",
        "card_brand": "string",
        "card_type": "string",
        "cards_issued": "int",
        "credit_limit": MONEY,
        "pin_year": "int",
        "gender": "string",
        "home_city": "string",
        "home_state": "string",
        "current_age": "int",
        "retirement_age": "int",
        "area_income": MONEY,
        "yearly_income": MONEY,
        "total_debt": MONEY,
        "fico": "int",
        "num_cards": "int",
        "abs_amount": MONEY,
        "txn_hour": "int",
        "txn_minute": "int",
        "is_working_hours": "int",
        "day_of_week": "int",
        "hour_of_week": "int",
        "is_other_state": "int",
        "is_other_city": "int",
        "is_foreign": "int",
        "is_online_channel": "int",
        "has_error": "int",
        "has_pin_error": "int",
        "has_cvv_error": "int",
        "amount_to_limit": "double",
        "is_near_limit": "int",
        "limit_headroom": "double",
        "days_to_expiry": "int",
        "card_age_months": "double",
        "pin_age_years": "bigint",
        "debt_to_income": "double",
        "years_to_retirement": "int",
        "income_to_area": "double",
        "amount_to_daily_income": "double",
        "limit_to_income": "double",
        "debt_to_limit": "double",
        "prior_count": "bigint",
        "prior_mean": "double",
        "prior_std": "double",
        "prior_max": MONEY,
        "amount_zscore": "double",
        "is_new_max": "int",
        "prior_online_share": "double",
        "is_unusual_online": "int",
        "prior_mcc_count": "bigint",
        "card_day_prior_count": "bigint",
        "is_high_velocity": "int",
        "card_day_state_count": "bigint",
        "is_multi_state": "int",
        "is_triple_risk": "int",
        "rule_score": "int",
    },
)
DELIVERY_MODEL_TABLE = Table(
    "delivery_model_table", {"delivery_id": "bigint", **MODEL_TABLE.columns}
)

_YEAR_FOLDER = "txn_year="


@dataclass(frozen=True)
class ModelTableStore:
    """Reads and writes the year-partitioned model table and its manifest in an output folder.

    The manifest records the table's source and, for each year, a digest of its payments plus its file count and size.
    A partition's entry is cleared before a write and set afterwards, so a stale, partially written or corrupt
    partition is never treated as complete, while the other partitions stay valid.
    """

    spark: SparkSession
    folder: str
    table: Table = MODEL_TABLE

    @property
    def path(self) -> str:
        return self.table.path(self.folder)

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/{self.table.name}.json"

    def _year_path(self, year: int | str) -> str:
        return f"{self.path}/{_YEAR_FOLDER}{year}"

    def _extents(self) -> dict[str, list[int]]:
        partition_dirs = (
            name
            for name in child_names(self.spark, self.path)
            if name.startswith(_YEAR_FOLDER)
        )
        return {
            name.removeprefix(_YEAR_FOLDER): count_files_and_bytes(
                self.spark, f"{self.path}/{name}"
            )
            for name in partition_dirs
        }

    def _checked(self, rows: DataFrame) -> DataFrame:
        check_columns(rows, self.table.columns, self.table.name)
        return rows.selectExpr(*self.table.columns)

    def manifest(self) -> dict:
        return read_json(self.spark, self._manifest_path) or {}

    def annotate(self, **metadata) -> None:
        """Add table-level metadata to the manifest. The next write to any part of the table clears it."""
        write_json(self.spark, self._manifest_path, self.manifest() | metadata)

    def write(self, rows: DataFrame, source: dict, digests: Mapping[str, str]) -> None:
        """Overwrite the whole table. ``source`` describes the input it was built from."""
        validated_df = self._checked(rows)
        write_json(self.spark, self._manifest_path, {})
        write_table(validated_df, self.path, partition_by=["txn_year"])
        self.annotate(source=source, digests=digests, extents=self._extents())

    def replace_year(
        self, year: int, rows: DataFrame, source: dict, digests: Mapping[str, str]
    ) -> None:
        """Overwrite only the ``year`` partition with the matching ``rows``, even if there are none."""
        year_df = self._checked(rows).filter(f"txn_year = {year}").drop("txn_year")
        previous_manifest = self.manifest()
        partition_stats = previous_manifest["extents"] | {str(year): None}
        pending_manifest = {
            "source": previous_manifest["source"],
            "digests": previous_manifest["digests"],
            "extents": partition_stats,
        }
        claim_output_path(self.spark, self.path)
        write_json(self.spark, self._manifest_path, pending_manifest)
        with tuned_planner(self.spark):
            year_df.write.parquet(self._year_path(year), mode="overwrite")
        self.annotate(source=source, digests=digests, extents=self._extents())

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.table.schema)
            .parquet(self.path)
            .selectExpr(*self.table.columns)
        )

    def verified_source(self, but_for: int | None = None) -> dict | None:
        """Return the table's source metadata, or None if the table is incomplete or fails schema validation.

        The partition for the year ``but_for`` is excluded from validation.
        """
        manifest = self.manifest()
        if "extents" not in manifest:
            return None
        expected_stats = manifest["extents"]
        actual_stats = self._extents()
        years = sorted({*expected_stats, *actual_stats} - {str(but_for)})
        if any(
            not expected_stats.get(year)
            or expected_stats[year] != actual_stats.get(year)
            for year in years
        ):
            return None
        if years:
            stored_df = self.spark.read.option("basePath", self.path).parquet(
                self._year_path(years[0])
            )
            try:
                check_columns(stored_df, self.table.columns, self.table.name)
            except SchemaError as error:
                log.warning("The stored model table cannot be used. %s", error)
                return None
        return manifest["source"]
