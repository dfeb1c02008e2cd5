"""Tests for parsing and validating raw text fields. The corrupted values are synthetic."""

import sys
from datetime import date
from decimal import Decimal

import pytest

from cardsift.errors import SchemaError
from cardsift.functions.parsing import UNICODE_LOWERCASE_VARIANTS
from cardsift.operators.cleaning import invalid_payments, clean_cards, clean_payments
from cardsift.plans import ingest
from cardsift.plans.features import build_feature_table
from cardsift.sources.storage import read_json
from cardsift.sources.tables import CARDS, TXNS
from tests.made_up import (
    to_dataframe,
    make_card,
    make_holder,
    make_payment,
    write_tables,
)


def clean_column_values(spark, column: str, raw_values) -> dict:
    """Map each raw value of a payment column to its cleaned value, omitting those that invalidate the payment."""
    raw_values = list(raw_values)
    raw_df = to_dataframe(
        spark,
        TXNS,
        [
            make_payment(index, **{column: text})
            for index, text in enumerate(raw_values)
        ],
    )
    return {
        raw_values[row.txn_id]: row[column] for row in clean_payments(raw_df).collect()
    }


def test_amounts_are_parsed_exactly_or_rejected(spark):
    valid = {
        "$1,204.00": "1204",
        "$-7.5": "-7.5",
        "-$7": "-7",
        " $ 3 ": "3",
        "$9999999999.99": "9999999999.99",
    }
    invalid = [
        "$",
        "",
        None,
        "+5",
        "5.",
        ".5",
        "1.234",
        "1e3",
        "12345678901",
        "5\n",
        "\t5",
        "٥",
        "- 5",
        "($5)",
    ]
    assert clean_column_values(spark, "amount", [*valid, *invalid]) == {
        text: Decimal(v) for text, v in valid.items()
    }


def test_times_require_two_minute_digits_and_valid_hour(spark):
    valid = ["0:00", "06:05", "6:05", "23:59"]
    invalid = [
        "24:00",
        "12:60",
        "6:5",
        "006:05",
        " 6:05",
        "6:05\n",
        "6:05:00",
        "",
        None,
    ]
    assert set(clean_column_values(spark, "txn_time", valid + invalid)) == set(valid)


def test_zip_codes_are_normalized(spark):
    expected = {"57330.0": "57330", "06515.0": "6515", "100": "100"}
    expected |= dict.fromkeys(["0.0", "000", "1.00", "ZZ9", None], "")
    assert clean_column_values(spark, "merchant_zip", expected) == expected


def test_fraud_label_requires_exact_yes(spark):
    expected = {"Yes": 1, "yes": 0, " Yes": 0, "No": 0, None: 0}
    assert clean_column_values(spark, "is_fraud", expected) == expected


def test_all_rejection_reasons_are_reported(spark):
    raw_rows = [
        make_payment(0, txn_year=2020, txn_month=2, txn_day=29),
        make_payment(1, txn_year=1900, txn_month=2, txn_day=29),
        make_payment(2, txn_year=1899),
        make_payment(
            3, txn_year=2**31 - 1, txn_month=-(2**31), txn_time=None, amount=""
        ),
        make_payment(4, txn_time="24:00"),
    ]
    reasons = {
        row.txn_id: row[-3:]
        for row in invalid_payments(to_dataframe(spark, TXNS, raw_rows)).collect()
    }
    assert reasons == {1: (1, 0, 0), 2: (1, 0, 0), 3: (1, 1, 1), 4: (0, 1, 0)}


@pytest.mark.parametrize(
    "condition", ["txn_year = 2020", "txn_month = 3", "txn_day = 9"]
)
def test_filtering_cleaned_payments_does_not_fail_on_invalid_dates(
    spark, tmp_path, condition
):
    txns = [
        make_payment(0, txn_year=2020),
        make_payment(1, txn_month=2, txn_day=29),
        make_payment(2, txn_month=13, txn_day=1),
    ]
    payments_df = clean_payments(TXNS.read(spark, write_tables(tmp_path, txns)))
    assert [row.txn_id for row in payments_df.filter(condition).collect()] == [0]


def test_clean_cards_parses_fields_and_deduplicates(spark):
    raw_rows = [
        make_card(
            0,
            expires="2/2020",
            opened="13/2020",
            chip_enabled="yes",
            on_dark_web=" Yes ",
        ),
        make_card(
            1,
            expires="12/1899",
            opened="01/1900",
            chip_enabled="YES ",
            on_dark_web="YES",
        ),
    ]
    cards_df = clean_cards(to_dataframe(spark, CARDS, raw_rows * 2)).orderBy("user_id")
    assert cards_df.select(
        "expires", "opened", "chip_enabled", "on_dark_web"
    ).collect() == [
        (date(2020, 2, 1), None, 1, 1),
        (None, date(1900, 1, 1), 0, 0),
    ]


def test_unicode_variants_cover_all_letters_that_uppercase_to_ascii():
    non_ascii_chars = (chr(code_point) for code_point in range(128, sys.maxunicode + 1))
    variants = {
        char.upper(): char
        for char in non_ascii_chars
        if char.upper().isascii() and len(char.upper()) == 1
    }
    assert variants == UNICODE_LOWERCASE_VARIANTS


def test_counts_are_reported_after_loading_cleaning_and_joining(spark, tmp_path):
    txns = [
        make_payment(0),
        make_payment(1, is_fraud="Yes", user_id=8),
        make_payment(2, is_fraud="Yes", amount="pending"),
    ]
    build_feature_table(
        spark,
        write_tables(
            tmp_path / "in", txns, [make_card(), make_card()], [make_holder()]
        ),
        tmp_path,
    )

    expected_counts = {
        "raw_rows": 3,
        "raw_frauds": 2,
        "kept_rows": 2,
        "kept_frauds": 1,
        "rejected_rows": 1,
    }
    assert read_json(spark, f"{tmp_path}/counts/cleaning.json") == expected_counts
    assert read_json(spark, f"{tmp_path}/counts/joining.json") == {
        "joined_rows": 2,
        "joined_frauds": 1,
    }


def test_quarantine_is_overwritten_on_each_run(spark, tmp_path):
    for txn_id in (1, 2):
        input_dir = write_tables(
            tmp_path / f"in{txn_id}", [make_payment(txn_id, amount=None)]
        )
        assert [
            row.txn_id
            for row in ingest.rejected_txns(spark, input_dir, tmp_path).collect()
        ] == [txn_id]


def test_schema_error_lists_mistyped_and_missing_columns(spark, tmp_path):
    invalid_df = to_dataframe(spark, TXNS, [make_payment(0)]).selectExpr(
        "* EXCEPT (mcc, amount)", "1.5D AS amount"
    )
    invalid_df.write.parquet(TXNS.path(tmp_path))
    with pytest.raises(
        SchemaError,
        match="amount should be string but is double; mcc should be int but is missing",
    ):
        ingest.clean_txns(spark, tmp_path)
