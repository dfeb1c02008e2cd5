"""Input table schemas and the readers that validate them."""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.errors import SchemaError


def check_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> None:
    """Raise a single ``SchemaError`` listing any expected columns that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(
            f"Table {table_name} does not fit its schema: {'; '.join(mismatches)}."
        )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results. Using Arrow avoids starting Python workers for a few rows."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder named ``<name>.parquet`` in an input folder.

    For tables partitioned by delivery, use ``<folder>/delivery_id=<id>`` as the input folder to select one partition.
    """

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, folder: str) -> str:
        parent, name = posixpath.split(folder)
        is_delivery_partition = name.startswith("delivery_id=")
        return (
            f"{parent}/{self.name}.parquet/{name}"
            if is_delivery_partition
            else f"{folder}/{self.name}.parquet"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read and validate the table's declared columns, ignoring any extra columns."""
        stored_df = spark.read.parquet(self.path(folder))
        check_columns(stored_df, self.columns, self.name)
        return stored_df.selectExpr(*self.columns)


TXNS = Table(
    "card_txns",
    {
        "txn_id": "bigint",
        "user_id": "bigint",
        "card_id": "bigint",
        "txn_year": "int",
        "txn_month": "int",
        "txn_day": "int",
        "txn_time": "string",
        "amount": "string",
        "channel": "string",
        "merchant_name": "string",
        "merchant_city": "string",
        "merchant_state": "string",
        "merchant_zip": "string",
        "mcc": "int",
        "errors": "string",
        "is_fraud": "string",
    },
)

CARDS = Table(
    "payment_cards",
    {
        "user_id": "bigint",
        "card_id": "bigint",
        "card_brand": "string",
        "card_type": "string",
        "card_number": "string",
        "cvv": "string",
        "expires": "string",
        "opened": "string",
        "chip_enabled": "string",
        "cards_issued": "int",
        "credit_limit": "string",
        "pin_year": "int",
        "on_dark_web": "string",
    },
)

HOLDERS = Table(
    "cardholders",
    {
        "user_id": "bigint",
        "person": "string",
        "address": "string",
        "apartment": "string",
        "gender": "string",
        "home_city": "string",
        "home_state": "string",
        "current_age": "int",
        "retirement_age": "int",
        "area_income": "string",
        "yearly_income": "string",
        "total_debt": "string",
        "fico": "int",
        "num_cards": "int",
    },
)

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "delivery_id": "bigint",
        "file_kind": "string",
        "line_text": "string",
    },
)

SCORES = Table(
    "holdout_scores",
    {
        "case_id": "bigint",
        "model": "string",
        "txn_year": "int",
        "txn_month": "int",
        "label": "int",
        "score": "double",
    },
)
