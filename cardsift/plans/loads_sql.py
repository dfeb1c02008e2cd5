"""DuckDB SQL equivalent of merging two incremental loads."""

from cardsift.plans.features_sql import (
    CARD_DAY_VELOCITY,
    CATEGORY_HISTORY,
    ONLINE_HISTORY,
    SPEND_HISTORY,
)
from cardsift.plans.ingest_sql import TIMED_TXNS

MERGED_HISTORY = f"""
WITH loads AS (
    SELECT txn_id, row_number() OVER (ORDER BY txn_id) > count(*) OVER () * 9 // 10 AS is_second FROM card_txns
),
actions AS (
    SELECT txn_id, user_id, CASE WHEN is_second THEN 'inserted' WHEN bool_or(is_second) OVER (
        PARTITION BY user_id ORDER BY txn_date, txn_hour, txn_minute, card_id, txn_id
    ) THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({TIMED_TXNS}) JOIN loads USING (txn_id)
)
SELECT * EXCLUDE (action, is_first_mcc, is_first_state), action
FROM actions
JOIN ({SPEND_HISTORY}) USING (txn_id)
JOIN ({ONLINE_HISTORY}) USING (txn_id)
JOIN ({CATEGORY_HISTORY}) USING (txn_id)
JOIN ({CARD_DAY_VELOCITY}) USING (txn_id)
"""
