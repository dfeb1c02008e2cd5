"""Parse CSV deliveries of three files each, mapping columns by header name and keying records by file position.

The input is a table of lines (``line_id``, ``delivery_id``, ``file_kind``, ``line_text``), so any number of files
with different headers can be parsed in one plan. A wrong position would silently assign payments to the wrong
cardholder, so positions are exact running counts and never depend on how the lines are stored or partitioned.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions import parsing
from cardsift.functions.csv_fields import field_text, split_fields
from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.operators.joins import Summary, broadcast_if_small
from cardsift.operators.running import (
    RunningAggregateSpec,
    with_prior_sums,
    with_prior_totals,
)
from cardsift.operators.slicing import Slicing
from cardsift.sources.storage import child_names, exists, fingerprint, materialize
from cardsift.sources.tables import CARDS, CSV_LINES, HOLDERS, TXNS, Table

FILE_KEY = ("delivery_id", "file_kind")

# Ordered from narrowest to widest; a column takes the widest type among its values.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


@dataclass(frozen=True)
class Layout:
    """Layout of one file kind: its target table, column-to-header mapping and required integer columns.

    A table column with no header mapping is populated with the record's position in its file.
    """

    kind: str
    table: Table
    headers: Mapping[str, str]
    required: tuple[str, ...] = ()


# The header names below match the source files.
TXN_FILES = Layout(
    "txns",
    TXNS,
    {
        "user_id": "User",
        "card_id": "Card",
        "txn_year": "Year",
        "txn_month": "Month",
        "txn_day": "Day",
        "txn_time": "Time",
        "amount": "Amount",
        "channel": "Use Chip",
        "merchant_name": "Merchant Name",
        "merchant_city": "Merchant City",
        "merchant_state": "Merchant State",
        "merchant_zip": "Zip",
        "mcc": "MCC",
        "errors": "Errors?",
        "is_fraud": "Is Fraud?",
    },
    required=("user_id", "card_id", "txn_year", "txn_month", "txn_day", "mcc"),
)

CARD_FILES = Layout(
    "cards",
    CARDS,
    {
        "user_id": "User",
        "card_id": "CARD INDEX",
        "card_brand": "Card Brand",
        "card_type": "Card Type",
        "card_number": "Card Number",
        "cvv": "CVV",
        "expires": "Expires",
        "opened": "Acct Open Date",
        "chip_enabled": "Has Chip",
        "cards_issued": "Cards Issued",
        "credit_limit": "Credit Limit",
        "pin_year": "Year PIN last Changed",
        "on_dark_web": "Card on Dark Web",
    },
    required=("user_id", "card_id"),
)

HOLDER_FILES = Layout(
    "holders",
    HOLDERS,
    {
        "person": "Person",
        "address": "Address",
        "apartment": "Apartment",
        "gender": "Gender",
        "home_city": "City",
        "home_state": "State",
        "current_age": "Current Age",
        "retirement_age": "Retirement Age",
        "area_income": "Per Capita Income - Zipcode",
        "yearly_income": "Yearly Income - Person",
        "total_debt": "Total Debt",
        "fico": "FICO Score",
        "num_cards": "Num Credit Cards",
    },
)

LAYOUTS = (TXN_FILES, CARD_FILES, HOLDER_FILES)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files at a path or glob as ``file``, ``line_id`` and ``line_text``. IDs increase within each file.

    Each split is read in order by one task, so the running sum covers per-split line counts, not individual lines.
    The lines are materialized first to keep the task-generated IDs stable.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS arrival",
            "value AS line_text",
        )
    )
    split_key = ["file", "split_start"]
    split_sizes = materialize(
        lines.groupBy(*split_key).agg(
            *to_aliased_columns({"first_arrival": "min(arrival)", "size": "count(*)"})
        )
    )
    offsets = broadcast_if_small(
        with_prior_sums(split_sizes, [], split_key, {"lines_before": "size"})
    )
    line_id_expr = "lines_before + arrival - first_arrival AS line_id"
    return lines.join(offsets, split_key).selectExpr("file", line_id_expr, "line_text")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the folder's ``csv_lines`` table, falling back to its ``<delivery_id>/<kind>.csv`` files."""
    if exists(spark, CSV_LINES.path(folder)):
        return CSV_LINES.read(spark, folder)
    kinds = ",".join(layout.kind for layout in LAYOUTS)
    path_pattern = r"r'([^/]+)/([^/]+)\.csv$'"
    return read_numbered_lines(spark, f"{folder}/[0-9]*/{{{kinds}}}.csv").selectExpr(
        "line_id",
        f"bigint(regexp_extract(file, {path_pattern}, 1)) AS delivery_id",
        f"regexp_extract(file, {path_pattern}, 2) AS file_kind",
        "line_text",
    )


def deliveries_fingerprint(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """Return fingerprints of the inputs to ``read_deliveries``, for change detection."""
    names = (
        name
        for name in child_names(spark, folder)
        if name.isdigit() or name == f"{CSV_LINES.name}.parquet"
    )
    return {name: fingerprint(spark, f"{folder}/{name}") for name in names}


def delivery_ids(lines: DataFrame) -> DataFrame:
    return lines.select("delivery_id").distinct()


def _filter_non_empty_lines(lines: DataFrame, *layouts: Layout) -> DataFrame:
    return lines.filter(
        lines.file_kind.isin(*(layout.kind for layout in layouts))
    ).filter("line_text <> ''")


def _parse_headers(non_empty_lines: DataFrame) -> DataFrame:
    """Return each file's header line ID and column ``names``, which is null if the header's quoting is malformed."""
    header_aggs = {"header_id": "min(line_id)", "header": "min_by(line_text, line_id)"}
    names_expr = f"transform({split_fields('header')}, name -> {field_text('name')})"
    return (
        non_empty_lines.groupBy(*FILE_KEY)
        .agg(*to_aliased_columns(header_aggs))
        .selectExpr(*FILE_KEY, "header_id", f"{names_expr} AS names")
    )


def _rejection_reason(layout: Layout) -> str:
    reasons = {
        "width IS NULL": "broken quoting in the header",
        "fields IS NULL": "broken quoting",
        "array_size(fields) > width": "more fields than the header",
        **{
            f"{name} IS NULL": f"{layout.headers[name]} is not an integer"
            for name in layout.required
        },
    }
    return f"""CASE {" ".join(f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items())} END"""


def parse_records(
    lines: DataFrame, layout: Layout, keep_fields: bool = False
) -> DataFrame:
    """Parse the layout's files into records with a ``position``, the table columns and, if rejected, a ``reason``.

    Rejected records still occupy a position, so later records keep their keys. ``keep_fields`` also includes the
    raw ``fields`` array.
    """
    non_empty_lines = _filter_non_empty_lines(lines, layout)
    slicing = Slicing.measure(non_empty_lines, FILE_KEY, ["line_id"])
    records = with_prior_totals(
        non_empty_lines, slicing, RunningAggregateSpec(sums={"lines_before": "1"})
    ).filter("lines_before > 0")

    field_indexes_sql = ", ".join(
        f"int(array_position(names, '{header}')) - 1"
        for header in layout.headers.values()
    )
    headers = _parse_headers(non_empty_lines).selectExpr(
        *FILE_KEY, "array_size(names) AS width", f"array({field_indexes_sql}) AS places"
    )
    split_df = with_sql_columns(
        slicing.lookup(records, headers), {"fields": split_fields("line_text")}
    )
    mapped_df = with_sql_columns(
        split_df,
        {
            name: f"get(fields, places[{index}])"
            for index, name in enumerate(layout.headers)
        },
    )
    text_df = with_sql_columns(
        mapped_df,
        {"position": "lines_before - 1"}
        | {name: field_text(name) for name in layout.headers},
    )

    integer_exprs = {
        name: (
            parsing.parse_integer(name, data_type)
            if name in layout.headers
            else "position"
        )
        for name, data_type in layout.table.columns.items()
        if data_type != "string"
    }
    reason_expr = f"{_rejection_reason(layout)} AS reason"
    columns = [*layout.table.columns, "fields"] if keep_fields else layout.table.columns
    return with_sql_columns(text_df, integer_exprs).selectExpr(
        "line_id", *FILE_KEY, "position", reason_expr, *columns
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejected record's location and reason. Omit its text, which may contain card numbers or addresses."""
    return records.filter("reason IS NOT NULL").select(
        *FILE_KEY, "position", "line_id", "reason"
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid records with ``line_id``, ``delivery_id`` and the table columns."""
    return records.filter("reason IS NULL").drop("file_kind", "position", "reason")


def deduplicate_card_records(cards: DataFrame) -> DataFrame:
    """Deduplicate accepted card records, keeping each card's first occurrence in its file."""
    card_key = ("delivery_id", "user_id", "card_id")
    value_columns_sql = ", ".join(
        name for name in cards.columns if name not in (*card_key, "line_id")
    )
    return (
        cards.groupBy(*card_key)
        .agg(
            *to_aliased_columns(
                {"first": f"min_by(struct({value_columns_sql}), line_id)"}
            )
        )
        .select(*card_key, "first.*")
    )


def infer_column_types(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its non-null and missing values."""
    non_empty_lines = _filter_non_empty_lines(lines, *layouts)
    headers = Summary.of(_parse_headers(non_empty_lines).filter("names IS NOT NULL"))
    records = headers.join_to(non_empty_lines, FILE_KEY, spread_by=["line_id"]).filter(
        "line_id > header_id"
    )
    split_df = with_sql_columns(
        records, {"fields": split_fields("line_text"), "width": "array_size(names)"}
    )
    fields = split_df.selectExpr(
        *FILE_KEY,
        "posexplode(if(array_size(fields) <= width, fields, NULL)) AS (column_pos, field)",
    )
    type_rank_expr = f"""CASE
        WHEN value IS NULL THEN 0
        WHEN {parsing.matches("value", parsing.INTEGER_PATTERN)} THEN 1
        WHEN {parsing.matches("value", parsing.DECIMAL_PATTERN)} THEN 2
        ELSE 3
    END"""
    column_stats = (
        with_sql_columns(fields, {"value": field_text("field")})
        .groupBy(*FILE_KEY, "column_pos")
        .agg(
            *to_aliased_columns(
                {
                    "records": "count(*)",
                    "values": "count(value)",
                    "type_rank": f"max({type_rank_expr})",
                }
            )
        )
    )
    header_fields = headers.table.selectExpr(
        *FILE_KEY, "posexplode(names) AS (column_pos, header_name)"
    )
    # Even a truncated record has a first field, so column 0 gives the file's record count.
    record_counts = column_stats.filter("column_pos = 0").selectExpr(
        *FILE_KEY, "records AS file_records"
    )
    return (
        header_fields.join(column_stats, [*FILE_KEY, "column_pos"], "left")
        .join(record_counts, list(FILE_KEY), "left")
        .selectExpr(
            *header_fields.columns,
            f"array{INFERRED_TYPES}[coalesce(type_rank, 0)] AS inferred_type",
            "coalesce(values, 0) AS filled",
            "coalesce(file_records, 0) - coalesce(values, 0) AS missing",
        )
    )
