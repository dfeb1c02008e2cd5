"""Row-level payment features, defined as mappings from column name to SQL expression.

Apply a group with ``with_sql_columns(df, AMOUNT_FEATURES)``. Names that start with ``is_`` or ``has_`` are flags:
0 or 1, never null. An expression may reference the columns defined before it.
"""

from cardsift.functions.parsing import equals_ignore_case
from cardsift.functions.scalars import (
    clip_lower,
    to_cents,
    clip,
    differs_or_null,
    flag,
    safe_divide,
)
from cardsift.operators.cleaning import NO_ERROR, TXN_DATE
from cardsift.settings import DEFAULT_SETTINGS

# Postal codes of the 50 states, sorted by state name, plus the District of Columbia. Territories count as foreign.
US_STATE_CODES = (
    "AL",
    "AK",
    "AZ",
    "AR",
    "CA",
    "CO",
    "CT",
    "DE",
    "FL",
    "GA",
    "HI",
    "ID",
    "IL",
    "IN",
    "IA",
    "KS",
    "KY",
    "LA",
    "ME",
    "MD",
    "MA",
    "MI",
    "MN",
    "MS",
    "MO",
    "MT",
    "NE",
    "NV",
    "NH",
    "NJ",
    "NM",
    "NY",
    "NC",
    "ND",
    "OH",
    "OK",
    "OR",
    "PA",
    "RI",
    "SC",
    "SD",
    "TN",
    "TX",
    "UT",
    "VT",
    "VA",
    "WA",
    "WV",
    "WI",
    "WY",
    "DC",
)

# Channel values and authorisation error messages in the payment files, keyed by flag name.
CHANNELS = {
    "is_swipe": "Swipe Transaction",
    "is_chip": "Chip Transaction",
    "is_online_channel": "Online Transaction",
}
ERROR_MESSAGES = {
    "has_pin_error": "Bad PIN",
    "has_balance_error": "Insufficient Balance",
    "has_cvv_error": "Bad CVV",
    "has_expiry_error": "Bad Expiration",
    "has_technical_error": "Technical Glitch",
}

# Hour and credit score ranges; both bounds are inclusive.
DAY_PARTS = {
    "small_hours": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}
FICO_TIERS = {
    "poor": (1, 579),
    "fair": (580, 669),
    "good": (670, 739),
    "very_good": (740, 799),
    "excellent": (800, 850),
}


def _band_expr(value: str, bands: dict[str, tuple[int, int]]) -> str:
    cases = " ".join(
        f"WHEN {value} BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in bands.items()
    )
    return f"CASE {cases} END"


_AMOUNT = to_cents("amount")
_LIMIT = to_cents("credit_limit")
_DEBT = to_cents("total_debt")
_INCOME = to_cents("yearly_income")
_AREA_INCOME = to_cents("area_income")

AMOUNT_FEATURES = {
    "abs_amount": "abs(amount)",
    "is_refund": flag("amount < 0"),
    "is_whole_amount": flag(f"bigint({_AMOUNT}) % 100 = 0"),
    # pmod measures cents from the floor of the amount, so -0.03 yields 97.
    "is_charm_price": flag(f"pmod(bigint({_AMOUNT}), 100) >= 95"),
    "is_multiple_100": flag(f"amount > 0 AND bigint({_AMOUNT}) % 10000 = 0"),
    "is_multiple_50": flag(f"amount > 0 AND bigint({_AMOUNT}) % 5000 = 0"),
}

TIME_COLUMN_EXPRS = {
    "txn_date": TXN_DATE,
    "txn_hour": "try_cast(substring_index(txn_time, ':', 1) AS INT)",
    "txn_minute": "try_cast(substring_index(txn_time, ':', -1) AS INT)",
}

CALENDAR_FEATURES = {
    "is_small_hours": flag("txn_hour <= 5"),
    "is_night": flag("txn_hour >= 22 OR txn_hour <= 5"),
    "is_working_hours": flag("txn_hour BETWEEN 8 AND 18"),
    "day_of_week": "weekday(txn_date)",
    "is_weekend": flag("day_of_week >= 5"),
    "hour_of_week": "24 * day_of_week + txn_hour",
    "is_q4": flag("txn_month >= 10"),
    "day_part": _band_expr("txn_hour", DAY_PARTS),
}

GEOGRAPHY_FEATURES = {
    "is_other_state": flag(differs_or_null("merchant_state", "home_state")),
    "is_other_city": flag(differs_or_null("merchant_city", "home_city")),
    "is_online_merchant": flag(equals_ignore_case("merchant_city", "ONLINE")),
    "is_out_of_state": flag("length(merchant_state) = 2 AND is_other_state = 1"),
    "is_foreign": flag(f"merchant_state NOT IN {US_STATE_CODES}"),
}

CHANNEL_FEATURES = {
    name: flag(f"channel = '{text}'") for name, text in CHANNELS.items()
}

ERROR_FEATURES = {
    "has_error": flag(f"errors <> '{NO_ERROR}'"),
    **{
        name: flag(f"contains(errors, '{text}')")
        for name, text in ERROR_MESSAGES.items()
    },
}

CARD_FEATURES = {
    "has_chip": flag("chip_enabled = 1"),
    "is_reissued": flag("cards_issued > 1"),
    "amount_to_limit": clip(safe_divide(_AMOUNT, _LIMIT), 0, 5),
    "is_near_limit": DEFAULT_SETTINGS.flags["is_near_limit"],
    "limit_headroom": clip(safe_divide(f"{_LIMIT} - {_AMOUNT}", _LIMIT), -1, 1),
    "days_to_expiry": clip_lower("datediff(expires, txn_date)", -365),
    "is_expired": flag("days_to_expiry < 0"),
    "card_age_months": clip_lower("datediff(txn_date, opened) / 30", 0),
    "card_age_years": clip_lower("txn_year - year(opened)", 0),
    "is_young_card": flag("card_age_years <= 1"),
    "pin_age_years": clip_lower("bigint(txn_year) - pin_year", 0),
}

HOLDER_FEATURES = {
    "debt_to_income": safe_divide(_DEBT, _INCOME),
    "years_to_retirement": f"try_cast({clip_lower('bigint(retirement_age) - current_age', 0)} AS INT)",
    "is_retired": flag("current_age >= retirement_age"),
    "income_to_area": safe_divide(_INCOME, _AREA_INCOME, default=1),
    "amount_to_daily_income": clip(safe_divide(f"365 * {_AMOUNT}", _INCOME), 0, 100),
    "amount_to_yearly_income": clip(safe_divide(_AMOUNT, _INCOME), 0, 1),
    "amount_to_monthly_income": clip(
        safe_divide(f"12 * abs({_AMOUNT})", _INCOME), 0, 100
    ),
    "limit_to_income": clip(safe_divide(_LIMIT, _INCOME), 0, 10),
    "debt_to_limit": clip(safe_divide(_DEBT, _LIMIT), 0, 50),
    "is_low_fico": DEFAULT_SETTINGS.flags["is_low_fico"],
    "is_high_debt": DEFAULT_SETTINGS.flags["is_high_debt"],
    "has_many_cards": DEFAULT_SETTINGS.flags["has_many_cards"],
    "has_apartment": flag(differs_or_null("trim(apartment)", "''")),
    "fico_tier": _band_expr("fico", FICO_TIERS),
}

COMBINED_FEATURES = {
    "is_triple_risk": "is_small_hours * is_online_channel * is_other_state"
}

# All features computable from a single wide-table row. Requires the columns in TIME_COLUMN_EXPRS.
HISTORY_FREE_FEATURES = {
    **AMOUNT_FEATURES,
    **CALENDAR_FEATURES,
    **GEOGRAPHY_FEATURES,
    **CHANNEL_FEATURES,
    **ERROR_FEATURES,
    **CARD_FEATURES,
    **HOLDER_FEATURES,
    **COMBINED_FEATURES,
}

# Also requires is_high_velocity.
RULE_FEATURES = DEFAULT_SETTINGS.rules
