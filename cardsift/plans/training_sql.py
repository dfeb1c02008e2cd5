"""DuckDB SQL equivalent of Gaussian naive Bayes, the only classifier here whose scores can be expressed in SQL."""

from cardsift.plans.preparation_sql import SCALED_CELLS

NAIVE_BAYES_SCORES = f"""
WITH cells AS MATERIALIZED ({SCALED_CELLS}),
classes AS (
    SELECT label AS class, feature, avg(value) AS mean, var_pop(value) + 1e-9 * (
        SELECT max(spread) FROM (SELECT var_pop(value) AS spread FROM cells WHERE split = 'train' GROUP BY feature)
    ) AS variance
    FROM cells WHERE split = 'train' GROUP BY label, feature
),
evidence AS (
    SELECT txn_id, label, feature,
        sum((2 * class - 1) * -(ln(variance) + pow(value - mean, 2) / variance) / 2) AS log_odds
    FROM cells JOIN classes USING (feature) WHERE split = 'test' GROUP BY ALL
)
SELECT txn_id, label, if(sum(log_odds) < ln(1e-300), 0, 1 / (1 + exp(least(-sum(log_odds), 700)))) AS score
FROM evidence GROUP BY ALL
"""
