"""DuckDB SQL equivalents of the ``reports`` jobs."""

from cardsift.operators.features import FLAGS, SELECTED_FLAGS
from cardsift.operators.lift import SEGMENT_COLUMNS
from cardsift.plans.features_sql import (
    CHANNEL_ERROR_FEATURES,
    FEATURE_COLUMNS,
    GEOGRAPHY_FEATURES,
    RISK_RULES,
)
from cardsift.plans.ingest_sql import CLEAN_TXNS
from cardsift.plans.preparation_sql import YEAR_SPLITS
from cardsift.plans.reports import DESCRIBED_FEATURES


def _divide_half_even(numerator: str, denominator: str, digits: int) -> str:
    scaled = f"({numerator}::HUGEINT * {10**digits})"
    safe_denominator = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {safe_denominator})"
    twice_remainder = f"2 * ({scaled} % {safe_denominator})"
    increment = f"CASE WHEN {twice_remainder} > {safe_denominator} THEN 1 WHEN {twice_remainder} = {safe_denominator} THEN {quotient} % 2 ELSE 0 END"
    return f"({quotient} + {increment}) / {10**digits}"


def _unpivot_sql(columns: tuple[str, ...], data_type: str) -> str:
    values = ", ".join(f"{name}::{data_type}" for name in columns)
    pairs = f"unnest({list(columns)}) AS name, unnest([{values}]) AS value"
    return f"SELECT txn_year, is_fraud, {pairs} FROM ({FEATURE_COLUMNS})"


def _lift_sql(group_keys: str) -> str:
    return f"""
SELECT {group_keys}, n_on, n_off, {_divide_half_even("frauds_on", "n_on", 6)} AS rate_on,
    {_divide_half_even("frauds_off", "n_off", 6)} AS rate_off,
    if(frauds_off = 0, 0, {_divide_half_even("frauds_on * n_off", "frauds_off * n_on", 2)}) AS lift,
    coalesce(lift > 1.5, false)::INT AS is_strong
FROM (
    SELECT {group_keys}, count(*) FILTER (value = 1) AS n_on, count(*) FILTER (value = 0) AS n_off,
        count(*) FILTER (value = 1 AND is_fraud = 1) AS frauds_on,
        count(*) FILTER (value = 0 AND is_fraud = 1) AS frauds_off
    FROM (SELECT *, name AS flag FROM ({_unpivot_sql(FLAGS, "INT")})) GROUP BY ALL
)
"""


CLASS_BALANCE = f"""
WITH valid AS (SELECT split, is_fraud FROM ({CLEAN_TXNS}) JOIN ({YEAR_SPLITS}) USING (txn_year)),
labels AS (
    SELECT 'raw' AS stage, coalesce(is_fraud = 'Yes', false)::INT AS label FROM card_txns
    UNION ALL SELECT 'valid', is_fraud FROM valid
    UNION ALL SELECT split, is_fraud FROM valid
    UNION ALL SELECT unnest(['raw', 'valid', 'train', 'test']), NULL
)
SELECT stage, count(label) AS n_rows, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS legit,
    avg(label) AS fraud_rate
FROM labels GROUP BY stage
"""

FEATURE_SUMMARY = f"""
SELECT name AS feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({_unpivot_sql(DESCRIBED_FEATURES, "DOUBLE")}) GROUP BY name
"""

GEO_FLAG_COMBINATIONS = f"""
SELECT *, row_number() OVER (
    ORDER BY payments DESC, is_other_state, is_other_city, is_online_merchant, is_out_of_state, is_foreign
)::INT AS combination_rank
FROM (SELECT * EXCLUDE (txn_id), count(*) AS payments FROM ({GEOGRAPHY_FEATURES}) GROUP BY ALL)
QUALIFY combination_rank <= 8
"""

ERROR_TOTALS = f"""
UNPIVOT (SELECT coalesce(sum(COLUMNS('^has_')), 0)::BIGINT FROM ({CHANNEL_ERROR_FEATURES}))
ON COLUMNS(*) INTO NAME flag VALUE payments
"""

FLAG_LIFT = f"""
SELECT *, row_number() OVER (ORDER BY lift DESC NULLS LAST, flag)::INT AS lift_rank FROM ({_lift_sql("flag")})
"""

FLAG_LIFT_BY_YEAR = f"""
SELECT txn_year, flag, split, n_on, n_off, rate_on, rate_off, lift, is_strong
FROM ({_lift_sql("txn_year, flag")}) JOIN ({YEAR_SPLITS}) USING (txn_year)
"""

PRUNING_VERDICTS = f"""
SELECT flag, lift, is_strong AS kept_by_rule, (flag IN {SELECTED_FLAGS})::INT AS kept_by_default,
    CASE WHEN kept_by_rule > kept_by_default THEN 'add' WHEN kept_by_rule < kept_by_default THEN 'remove'
        ELSE 'agree' END AS verdict
FROM ({FLAG_LIFT})
"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT attribute, segment, payments, frauds, frauds / payments AS fraud_rate,
    if(other_frauds = 0, 0, fraud_rate / (other_frauds / other_payments)) AS lift
FROM (
    SELECT name AS attribute, coalesce(value, '') AS segment, count(*) AS payments, sum(is_fraud)::BIGINT AS frauds,
        sum(payments) OVER (PARTITION BY name) - payments AS other_payments,
        sum(frauds) OVER (PARTITION BY name) - frauds AS other_frauds
    FROM ({_unpivot_sql(SEGMENT_COLUMNS, "VARCHAR")}) GROUP BY name, value
)
"""

RULE_SCORE_CURVE = f"""
SELECT split, threshold, alerts, caught, caught / alerts AS precision, coalesce(caught / total, 0) AS recall,
    coalesce(sum(caught / alerts * frauds) OVER (PARTITION BY split) / total, 0) AS average_precision
FROM (
    SELECT split, rule_score AS threshold, sum(is_fraud) AS frauds,
        sum(count(*)) OVER (PARTITION BY split ORDER BY rule_score DESC)::BIGINT AS alerts,
        sum(frauds) OVER (PARTITION BY split ORDER BY rule_score DESC)::BIGINT AS caught,
        nullif(sum(frauds) OVER (PARTITION BY split), 0) AS total
    FROM ({CLEAN_TXNS}) JOIN ({RISK_RULES}) USING (txn_id) JOIN ({YEAR_SPLITS}) USING (txn_year)
    GROUP BY split, rule_score
)
"""
