"""DuckDB reference queries for the output of the ``history`` streams after all input has been processed."""

from cardsift.plans.features_sql import (
    CARD_DAY_VELOCITY,
    CATEGORY_HISTORY,
    ONLINE_HISTORY,
    RISK_RULES,
    SPEND_HISTORY,
)
from cardsift.plans.ingest_sql import TIMED_TXNS

HOLDER_HISTORY = f"""
SELECT * EXCLUDE (is_first_mcc)
FROM (SELECT txn_id, user_id FROM card_txns)
JOIN ({SPEND_HISTORY}) USING (txn_id)
JOIN ({ONLINE_HISTORY}) USING (txn_id)
JOIN ({CATEGORY_HISTORY}) USING (txn_id)
"""

CARD_DAY_ALERTS = f"""
SELECT user_id, card_id, txn_date, count(*) AS payments, max(card_day_state_count) AS states,
    max(is_high_velocity) AS is_high_velocity, max(is_multi_state) AS is_multi_state
FROM ({TIMED_TXNS}) JOIN ({CARD_DAY_VELOCITY}) USING (txn_id)
GROUP BY ALL HAVING payments >= 7 OR states > 1
"""

RULE_SCORES = f"""
SELECT txn_id, card_day_prior_count, is_high_velocity, is_triple_risk, rule_score
FROM ({CARD_DAY_VELOCITY}) JOIN ({RISK_RULES}) USING (txn_id)
"""
