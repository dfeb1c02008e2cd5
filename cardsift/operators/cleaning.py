"""Type casting and validation for the three raw inputs. Everything here is a projection or filter on the scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsift.functions import parsing
from cardsift.functions.scalars import with_sql_columns, flag

NO_ERROR = "No Error"
RAW_FRAUD = "is_fraud = 'Yes'"
TXN_DATE = parsing.make_validated_date("txn_year", "txn_month", "txn_day")

# Payment validation checks, keyed by the flag that is set when the check fails.
PAYMENT_CHECKS = {
    "bad_date": parsing.is_date("txn_year", "txn_month", "txn_day"),
    "bad_time": parsing.matches("txn_time", parsing.TIME_PATTERN),
    "bad_amount": parsing.is_money("amount"),
}
IS_VALID = f"coalesce({' AND '.join(PAYMENT_CHECKS.values())}, false)"


def _nullify_empty_strings(df: DataFrame) -> DataFrame:
    return with_sql_columns(
        df,
        {
            name: parsing.empty_to_null(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def invalid_payments(raw: DataFrame) -> DataFrame:
    """Return the raw payments with a malformed date, time or amount, adding a failure flag for each check."""
    failure_flags = {
        name: f"1 - {flag(check)}" for name, check in PAYMENT_CHECKS.items()
    }
    return with_sql_columns(raw.filter(f"NOT {IS_VALID}"), failure_flags)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Return valid payments with a decimal amount, a 0/1 label, a normalized ZIP code and non-null ``errors``."""
    return with_sql_columns(
        _nullify_empty_strings(raw.filter(IS_VALID)),
        {
            "amount": parsing.parse_validated_money("amount"),
            "merchant_zip": parsing.normalize_zip_code("merchant_zip"),
            "errors": f"coalesce(errors, '{NO_ERROR}')",
            "is_fraud": flag(RAW_FRAUD),
        },
    )


def clean_cards(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate cards and parse their money, month and yes/no fields. Malformed values become null.

    Rows with the same key are assumed to be duplicates. ``scope`` lists extra key columns that separate datasets.
    """
    cards_df = with_sql_columns(
        _nullify_empty_strings(raw),
        {
            "expires": parsing.parse_month_year("expires"),
            "opened": parsing.parse_month_year("opened"),
            "chip_enabled": flag(parsing.equals_ignore_case("chip_enabled", "YES")),
            "credit_limit": parsing.parse_money("credit_limit"),
            "on_dark_web": flag("trim(on_dark_web) = 'Yes'"),
        },
    )
    return cards_df.dropDuplicates([*scope, "user_id", "card_id"])


def clean_holders(raw: DataFrame) -> DataFrame:
    """Parse holder incomes and debt as decimals (null if malformed) and default ``apartment`` to an empty string."""
    amount_exprs = {
        name: parsing.parse_money(name)
        for name in ("area_income", "yearly_income", "total_debt")
    }
    return with_sql_columns(
        _nullify_empty_strings(raw),
        {**amount_exprs, "apartment": "coalesce(apartment, '')"},
    )
