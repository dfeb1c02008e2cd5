"""DuckDB reference queries for the ``checkpoint`` jobs."""

from cardsift.operators.features import (
    SELECTED_FLAGS,
    NUMERIC_FEATURES,
    REDUNDANT_COLUMNS,
)
from cardsift.plans.features_sql import FEATURE_COLUMNS, RISK_RULES
from cardsift.plans.ingest_sql import CLEAN_TXNS
from cardsift.plans.preparation_sql import YEAR_SPLITS

MODEL_TABLE = f"""
SELECT txn_id, card_id, txn_year, txn_month, txn_day, amount, merchant_city, merchant_state, merchant_zip, mcc,
    is_fraud, card_brand, card_type, cards_issued, credit_limit, pin_year, gender, home_city, home_state, current_age,
    retirement_age, area_income, yearly_income, total_debt, fico, num_cards,
    [{", ".join(sorted(SELECTED_FLAGS))}] AS flags,
    [{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES if name not in REDUNDANT_COLUMNS)}] AS measures
FROM ({FEATURE_COLUMNS})
"""

LATEST_YEAR = f"SELECT * FROM ({MODEL_TABLE}) QUALIFY txn_year = max(txn_year) OVER ()"

YEAR_TOTALS = f"""
SELECT txn_year, split, count(*) AS n_rows, sum(is_fraud)::BIGINT AS frauds,
    sum(amount)::DECIMAL(22,2) AS amount_total, sum(rule_score)::BIGINT AS rule_score_total
FROM ({CLEAN_TXNS}) JOIN ({RISK_RULES}) USING (txn_id) JOIN ({YEAR_SPLITS}) USING (txn_year)
GROUP BY ALL
"""
