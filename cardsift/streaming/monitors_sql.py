"""DuckDB reference queries for the results of the ``monitors`` streams after all input is processed."""

from cardsift.plans.evaluation_sql import MONTHLY_CONFUSION
from cardsift.plans.ingest_sql import TIMED_TXNS
from cardsift.plans.reports_sql import FLAG_LIFT

DAILY_FRAUD_RATE = f"""
SELECT txn_date, count(*) AS payments, sum(is_fraud)::BIGINT AS frauds, avg(is_fraud) AS fraud_rate,
    count(*) FILTER (errors <> 'No Error') AS error_payments, sum(amount)::DECIMAL(22,2) AS amount_total,
    sum(amount * is_fraud)::DECIMAL(22,2) AS fraud_amount
FROM ({TIMED_TXNS}) GROUP BY txn_date
"""

HISTORY_FREE_LIFT = f"""
SELECT * EXCLUDE (lift_rank) FROM ({FLAG_LIFT})
WHERE flag NOT IN ('is_new_max', 'is_unusual_online', 'is_high_velocity', 'is_multi_state')
"""

HOLDER_PROFILES = f"""
SELECT user_id, count(*) AS payments, avg(abs(amount)) AS mean_amount, stddev_pop(abs(amount)) AS std_amount,
    max(abs(amount)) AS max_amount, count(*) FILTER (channel = 'Online Transaction') / count(*) AS online_share,
    count(DISTINCT mcc) AS mcc_count, max(txn_date) AS last_date
FROM ({TIMED_TXNS}) GROUP BY user_id
"""

MODEL_QUALITY = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ({MONTHLY_CONFUSION})
"""
