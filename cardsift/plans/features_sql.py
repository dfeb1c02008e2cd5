"""DuckDB SQL equivalents of the ``features`` jobs, using plain window functions over whole partitions."""

from cardsift.operators.features import FLAGS, NUMERIC_FEATURES
from cardsift.operators.row_features import US_STATE_CODES
from cardsift.plans.ingest_sql import CLEAN_TXNS, TIMED_TXNS, WIDE_TABLE


def _flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def _ratio(
    numerator: str,
    denominator: str,
    low: str = "'-inf'",
    high: str = "'inf'",
    default: int = 0,
) -> str:
    quotient = (
        f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE, {default})"
    )
    return f"least(greatest({quotient}, {low}::DOUBLE), {high}::DOUBLE)"


def _clip_lower(value: str, low: int) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN greatest({value}, {low}) END"


_HISTORY_WINDOW = """WINDOW history AS (PARTITION BY user_id ORDER BY txn_date, txn_hour, txn_minute, card_id, txn_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

AMOUNT_FEATURES = f"""
SELECT txn_id, abs(amount) AS abs_amount, (amount < 0)::INT AS is_refund,
    (amount = floor(amount))::INT AS is_whole_amount, (amount - floor(amount) >= 0.95)::INT AS is_charm_price,
    (amount > 0 AND amount % 100 = 0)::INT AS is_multiple_100, (amount > 0 AND amount % 50 = 0)::INT AS is_multiple_50
FROM ({CLEAN_TXNS})
"""

TIME_FEATURES = f"""
SELECT txn_id, txn_hour, txn_minute, (txn_hour < 6)::INT AS is_small_hours,
    (txn_hour NOT BETWEEN 6 AND 21)::INT AS is_night, (txn_hour BETWEEN 8 AND 18)::INT AS is_working_hours,
    txn_date, (isodow(txn_date) - 1)::INT AS day_of_week, (isodow(txn_date) IN (6, 7))::INT AS is_weekend,
    24 * day_of_week + txn_hour AS hour_of_week, (quarter(txn_date) = 4)::INT AS is_q4,
    ['small_hours', 'morning', 'afternoon', 'evening'][txn_hour // 6 + 1] AS day_part
FROM ({TIMED_TXNS})
"""

GEOGRAPHY_FEATURES = f"""
SELECT txn_id, 1 - {_flag("merchant_state = home_state")} AS is_other_state,
    1 - {_flag("merchant_city = home_city")} AS is_other_city,
    {_flag("upper(merchant_city) = 'ONLINE'")} AS is_online_merchant,
    {_flag("length(merchant_state) = 2")} * is_other_state AS is_out_of_state,
    {_flag(f"NOT list_contains({list(US_STATE_CODES)}, merchant_state)")} AS is_foreign
FROM ({WIDE_TABLE})
"""

CHANNEL_ERROR_FEATURES = f"""
SELECT txn_id, {_flag("channel = 'Swipe Transaction'")} AS is_swipe, {_flag("channel = 'Chip Transaction'")} AS is_chip,
    {_flag("channel = 'Online Transaction'")} AS is_online_channel, (errors <> 'No Error')::INT AS has_error,
    (errors LIKE '%Bad PIN%')::INT AS has_pin_error, (errors LIKE '%Insufficient Balance%')::INT AS has_balance_error,
    (errors LIKE '%Bad CVV%')::INT AS has_cvv_error, (errors LIKE '%Bad Expiration%')::INT AS has_expiry_error,
    (errors LIKE '%Technical Glitch%')::INT AS has_technical_error
FROM ({CLEAN_TXNS})
"""

CARD_FEATURES = f"""
SELECT txn_id, {_flag("chip_enabled = 1")} AS has_chip, {_flag("cards_issued > 1")} AS is_reissued,
    {_ratio("amount", "credit_limit", "0", "5")} AS amount_to_limit,
    {_flag("sign(credit_limit) * (5 * amount - 4 * credit_limit) > 0")} AS is_near_limit,
    {_ratio("credit_limit - amount", "credit_limit", "-1", "1")} AS limit_headroom,
    {_clip_lower("expires - txn_date", -365)}::INT AS days_to_expiry, {_flag("txn_date > expires")} AS is_expired,
    {_clip_lower("txn_date - opened", 0)} / 30 AS card_age_months,
    {_clip_lower("txn_year - year(opened)", 0)}::INT AS card_age_years, {_flag("card_age_years <= 1")} AS is_young_card,
    {_clip_lower("txn_year::BIGINT - pin_year", 0)} AS pin_age_years
FROM (SELECT *, make_date(txn_year, txn_month, txn_day) AS txn_date FROM ({WIDE_TABLE}))
"""

HOLDER_FEATURES = f"""
SELECT txn_id, {_ratio("total_debt", "yearly_income")} AS debt_to_income,
    {_clip_lower("retirement_age - current_age", 0)} AS years_to_retirement,
    {_flag("current_age >= retirement_age")} AS is_retired,
    {_ratio("yearly_income", "area_income", default=1)} AS income_to_area,
    {_ratio("365 * amount", "yearly_income", "0", "100")} AS amount_to_daily_income,
    {_ratio("amount", "yearly_income", "0", "1")} AS amount_to_yearly_income,
    {_ratio("12 * abs(amount)", "yearly_income", "0", "100")} AS amount_to_monthly_income,
    {_ratio("credit_limit", "yearly_income", "0", "10")} AS limit_to_income,
    {_ratio("total_debt", "credit_limit", "0", "50")} AS debt_to_limit,
    {_flag("fico < 650")} AS is_low_fico,
    {_flag("sign(yearly_income) * (total_debt - 2 * yearly_income) > 0")} AS is_high_debt,
    {_flag("num_cards >= 5")} AS has_many_cards, 1 - {_flag("trim(apartment, ' ') = ''")} AS has_apartment,
    CASE WHEN fico < 1 THEN NULL WHEN fico < 580 THEN 'poor' WHEN fico < 670 THEN 'fair' WHEN fico < 740 THEN 'good'
        WHEN fico < 800 THEN 'very_good' WHEN fico <= 850 THEN 'excellent' END AS fico_tier
FROM ({WIDE_TABLE})
"""

SPEND_HISTORY = f"""
SELECT txn_id, prior_count, prior_mean, prior_std, prior_max,
    {_ratio("spent - prior_mean", "prior_std", "-10", "10")} AS amount_zscore,
    (prior_count > 0 AND spent > prior_max)::INT AS is_new_max
FROM (
    SELECT txn_id, abs(amount) AS spent, count(*) OVER history AS prior_count,
        coalesce(avg(spent) OVER history, 0) AS prior_mean,
        CASE WHEN min(spent) OVER history < max(spent) OVER history THEN stddev_pop(spent) OVER history
            ELSE 0 END AS prior_std,
        coalesce(max(spent) OVER history, 0) AS prior_max
    FROM ({TIMED_TXNS}) {_HISTORY_WINDOW}
)
"""

ONLINE_HISTORY = f"""
SELECT txn_id, coalesce(avg(online) OVER history, 0) AS prior_online_share,
    {_flag("online = 1 AND count(*) OVER history >= 5 AND 20 * sum(online) OVER history < count(*) OVER history")}
        AS is_unusual_online
FROM (SELECT *, {_flag("channel = 'Online Transaction'")} AS online FROM ({TIMED_TXNS})) {_HISTORY_WINDOW}
"""

CATEGORY_HISTORY = f"""
SELECT txn_id,
    (row_number() OVER (PARTITION BY user_id, mcc ORDER BY txn_date, txn_hour, txn_minute, card_id, txn_id) = 1)::INT
        AS is_first_mcc,
    count(DISTINCT mcc) OVER history AS prior_mcc_count
FROM ({TIMED_TXNS}) {_HISTORY_WINDOW}
"""

CARD_DAY_VELOCITY = f"""
SELECT txn_id, row_number() OVER card_day - 1 AS card_day_prior_count,
    (row_number() OVER card_day >= 7)::INT AS is_high_velocity,
    (row_number() OVER same_state = 1)::INT AS is_first_state,
    count(DISTINCT coalesce(merchant_state, '')) OVER card_day AS card_day_state_count,
    (count(DISTINCT coalesce(merchant_state, '')) OVER card_day > 1)::INT AS is_multi_state
FROM ({TIMED_TXNS})
WINDOW card_day AS (PARTITION BY user_id, card_id, txn_date ORDER BY txn_hour, txn_minute, txn_id),
    same_state AS (PARTITION BY user_id, card_id, txn_date, merchant_state ORDER BY txn_hour, txn_minute, txn_id)
"""

RISK_RULES = f"""
SELECT txn_id, (is_small_hours + is_online_channel + is_other_state = 3)::INT AS is_triple_risk,
    2 * (is_foreign + has_error + is_high_velocity)
        + is_other_state + is_small_hours + has_pin_error + has_cvv_error + is_near_limit AS rule_score
FROM ({TIME_FEATURES})
JOIN ({GEOGRAPHY_FEATURES}) USING (txn_id)
JOIN ({CHANNEL_ERROR_FEATURES}) USING (txn_id)
JOIN ({CARD_FEATURES}) USING (txn_id)
JOIN ({CARD_DAY_VELOCITY}) USING (txn_id)
"""

FEATURE_COLUMNS = f"""
SELECT * EXCLUDE (chip_enabled, expires, opened, apartment, txn_date, is_first_mcc, is_first_state)
FROM ({WIDE_TABLE})
JOIN ({AMOUNT_FEATURES}) USING (txn_id)
JOIN ({TIME_FEATURES}) USING (txn_id)
JOIN ({GEOGRAPHY_FEATURES}) USING (txn_id)
JOIN ({CHANNEL_ERROR_FEATURES}) USING (txn_id)
JOIN ({CARD_FEATURES}) USING (txn_id)
JOIN ({HOLDER_FEATURES}) USING (txn_id)
JOIN ({SPEND_HISTORY}) USING (txn_id)
JOIN ({ONLINE_HISTORY}) USING (txn_id)
JOIN ({CATEGORY_HISTORY}) USING (txn_id)
JOIN ({CARD_DAY_VELOCITY}) USING (txn_id)
JOIN ({RISK_RULES}) USING (txn_id)
"""

FEATURE_TABLE = f"""
SELECT * EXCLUDE ({", ".join(FLAGS + NUMERIC_FEATURES)}), [{", ".join(FLAGS)}] AS flags,
    [{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}] AS measures
FROM ({FEATURE_COLUMNS})
"""
