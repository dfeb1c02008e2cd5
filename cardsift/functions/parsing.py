"""Strict parsers for string columns in the raw tables. Malformed input returns false or null and never raises.

Patterns end in ``\\z`` because ``$`` would also accept a trailing newline.
"""

from cardsift.functions.scalars import clip

MONEY_TYPE = "DECIMAL(12,2)"
FIRST_YEAR, LAST_YEAR = 1900, 9999

MONEY_PATTERN = r"^-?[0-9]{1,10}(?:\.[0-9]{1,2})?\z"
TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
MONTH_YEAR_PATTERN = r"^(?:0?[1-9]|1[0-2])/(?:19|[2-9][0-9])[0-9]{2}\z"
ZIP_CODE_PATTERN = r"^0*+([0-9]++)(?:\.0)?\z"
INTEGER_PATTERN = r"^-?[0-9]++\z"
DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"

# Dotless i and long s are the only non-ASCII characters that uppercase to a single ASCII letter.
UNICODE_LOWERCASE_VARIANTS = {"I": "ı", "S": "ſ"}


def matches(text: str, pattern: str) -> str:
    """Check whether the text matches the regex. Null input returns null."""
    return f"({text} RLIKE r'{pattern}')"


def equals_ignore_case(text: str, word: str) -> str:
    """Check whether ``upper(text)`` equals the uppercase ``word``, using single-character case mappings only.

    Uses a regex because ``upper`` adds seconds of startup time to every JVM.
    """
    char_classes = (
        f"[{letter}{letter.lower()}{UNICODE_LOWERCASE_VARIANTS.get(letter, '')}]"
        for letter in word
    )
    return matches(text, rf"^{''.join(char_classes)}\z")


def empty_to_null(text: str) -> str:
    return f"CASE WHEN {text} <> '' THEN {text} END"


def _strip_currency_formatting(text: str) -> str:
    return f"trim(replace(replace({text}, '$'), ','))"


def is_money(text: str) -> str:
    """Check whether the text is a monetary amount such as ``$1,204.00`` or ``$-7``."""
    return matches(_strip_currency_formatting(text), MONEY_PATTERN)


def parse_validated_money(text: str) -> str:
    """Parse an amount that has already passed ``is_money`` as an exact decimal."""
    return f"try_cast({_strip_currency_formatting(text)} AS {MONEY_TYPE})"


def parse_money(text: str) -> str:
    """Parse an amount as an exact decimal, returning null if it is malformed."""
    return f"CASE WHEN {is_money(text)} THEN {parse_validated_money(text)} END"


def make_validated_date(year: str, month: str, day: str) -> str:
    """Build a date from components that have already passed ``is_date``.

    The components are still clipped because ``make_date`` raises in ANSI mode and ``CASE`` is not a reliable guard:
    given a filter like ``year = 2020``, the optimizer propagates the constant into the condition but not the branch.
    """
    month_start = (
        f"make_date({clip(year, FIRST_YEAR, LAST_YEAR)}, {clip(month, 1, 12)}, 1)"
    )
    return f"date_add({month_start}, {clip(day, 1, 31)} - 1)"


def is_date(year: str, month: str, day: str) -> str:
    """Check whether the components form a valid date. An invalid day rolls over to a different day of the month."""
    in_range = (
        f"{year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {month} BETWEEN 1 AND 12"
    )
    return f"({in_range} AND day({make_validated_date(year, month, day)}) = {day})"


def parse_month_year(text: str) -> str:
    """Parse a month such as ``2/2020`` or ``02/2020`` to its first day, returning null if it is malformed."""
    month = f"int(substring_index({text}, '/', 1))"
    year = f"int(substring_index({text}, '/', -1))"
    return f"CASE WHEN {matches(text, MONTH_YEAR_PATTERN)} THEN make_date({year}, {month}, 1) END"


def normalize_zip_code(text: str) -> str:
    """Normalize a ZIP code exported as a number (``06515.0``) to digits; zero or invalid input gives an empty string."""
    return f"coalesce(regexp_extract({text}, r'{ZIP_CODE_PATTERN}', 1), '')"


def parse_integer(text: str, data_type: str) -> str:
    """Parse digits with an optional minus sign as ``data_type``, returning null on malformed input or overflow."""
    return f"CASE WHEN {matches(text, INTEGER_PATTERN)} THEN try_cast({text} AS {data_type}) END"
