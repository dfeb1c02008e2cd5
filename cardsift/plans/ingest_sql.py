"""DuckDB SQL equivalents of the ``ingest`` jobs, reading from views named after the input tables."""


def _parse_money(column: str) -> str:
    stripped = f"trim(regexp_replace({column}, '[$,]', '', 'g'), ' ')"
    return f"CASE WHEN regexp_full_match({stripped}, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?') THEN {stripped}::DECIMAL(12,2) END"


def _parse_month(column: str) -> str:
    month = f"try_cast(split_part({column}, '/', 1) AS INT)"
    year = f"try_cast(split_part({column}, '/', 2) AS INT)"
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{4}}') AND {month} BETWEEN 1 AND 12
        AND {year} >= 1900 THEN try(make_date({year}, {month}, 1)) END"""


_VALIDATED_TXNS = f"""
SELECT *,
    (txn_year NOT BETWEEN 1900 AND 9999 OR try(make_date(txn_year, txn_month, txn_day)) IS NULL)::INT AS bad_date,
    (NOT coalesce(regexp_full_match(txn_time, '[0-9]{{1,2}}:[0-5][0-9]')
        AND try_cast(split_part(txn_time, ':', 1) AS INT) < 24, false))::INT AS bad_time,
    ({_parse_money("amount")} IS NULL)::INT AS bad_amount
FROM card_txns
"""

REJECTED_TXNS = (
    f"SELECT * FROM ({_VALIDATED_TXNS}) WHERE bad_date + bad_time + bad_amount > 0"
)

CLEAN_TXNS = f"""
SELECT txn_id, user_id, card_id, txn_year, txn_month, txn_day, txn_time, {_parse_money("amount")} AS amount,
    nullif(channel, '') AS channel, nullif(merchant_name, '') AS merchant_name,
    nullif(merchant_city, '') AS merchant_city, nullif(merchant_state, '') AS merchant_state,
    CASE WHEN regexp_full_match(merchant_zip, '[0-9]+([.]0)?') THEN ltrim(split_part(merchant_zip, '.', 1), '0')
        ELSE '' END AS merchant_zip,
    mcc, coalesce(nullif(errors, ''), 'No Error') AS errors, coalesce(is_fraud = 'Yes', false)::INT AS is_fraud
FROM ({_VALIDATED_TXNS}) WHERE bad_date + bad_time + bad_amount = 0
"""

TIMED_TXNS = f"""
SELECT *, try(make_date(txn_year, txn_month, txn_day)) AS txn_date,
    try_cast(split_part(txn_time, ':', 1) AS INT) AS txn_hour,
    try_cast(split_part(txn_time, ':', 2) AS INT) AS txn_minute
FROM ({CLEAN_TXNS})
"""

CLEAN_CARDS = f"""
SELECT DISTINCT user_id, card_id, nullif(card_brand, '') AS card_brand, nullif(card_type, '') AS card_type,
    nullif(card_number, '') AS card_number, nullif(cvv, '') AS cvv,
    {_parse_month("expires")} AS expires, {_parse_month("opened")} AS opened,
    coalesce(upper(chip_enabled) = 'YES', false)::INT AS chip_enabled, cards_issued,
    {_parse_money("credit_limit")} AS credit_limit, pin_year,
    coalesce(trim(on_dark_web, ' ') = 'Yes', false)::INT AS on_dark_web
FROM payment_cards
"""

CLEAN_HOLDERS = f"""
SELECT user_id, nullif(person, '') AS person, nullif(address, '') AS address, coalesce(apartment, '') AS apartment,
    nullif(gender, '') AS gender, nullif(home_city, '') AS home_city, nullif(home_state, '') AS home_state,
    current_age, retirement_age, {_parse_money("area_income")} AS area_income, {_parse_money("yearly_income")} AS yearly_income,
    {_parse_money("total_debt")} AS total_debt, fico, num_cards
FROM cardholders
"""

WIDE_TABLE = f"""
SELECT t.* EXCLUDE (merchant_name), c.* EXCLUDE (user_id, card_id, card_number, cvv, on_dark_web),
    h.* EXCLUDE (user_id, person, address)
FROM ({CLEAN_TXNS}) t
LEFT JOIN ({CLEAN_CARDS}) c ON c.user_id = t.user_id AND c.card_id = t.card_id
LEFT JOIN ({CLEAN_HOLDERS}) h ON h.user_id = t.user_id
"""

JOIN_COVERAGE = f"""
SELECT txn_year, count(*) AS payments,
    count(*) FILTER (listings = 0) AS no_card,
    count(*) FILTER (NOT has_holder) AS no_holder,
    count(*) FILTER (is_fraud = 1 AND (listings = 0 OR NOT has_holder)) AS unmatched_frauds,
    count(*) FILTER (listings > 1) AS repeated_card,
    count(*) FILTER (make_date(txn_year, txn_month, txn_day) < opened) AS before_opened,
    count(*) FILTER (make_date(txn_year, txn_month, txn_day) > expires) AS after_expiry
FROM (
    SELECT *, user_id IN (SELECT user_id FROM cardholders) AS has_holder,
        (SELECT count(*) FROM payment_cards c WHERE c.user_id = w.user_id AND c.card_id = w.card_id) AS listings
    FROM ({WIDE_TABLE}) w
)
GROUP BY txn_year
"""

FIRST_ROWS = "SELECT *, row_number() OVER (ORDER BY txn_id) - 1 AS row_pos FROM card_txns QUALIFY row_pos < 1000000"

CHRONOLOGICAL_ORDER = f"""
SELECT txn_id, user_id,
    row_number() OVER (ORDER BY user_id, txn_date, txn_hour, txn_minute, card_id, txn_id) - 1 AS sorted_pos,
    row_number() OVER (ORDER BY txn_id) - 1 AS input_pos,
    (max(txn_date) OVER (PARTITION BY user_id ORDER BY txn_id) > txn_date)::INT AS is_late
FROM ({TIMED_TXNS})
"""
