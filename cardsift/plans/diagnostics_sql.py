"""DuckDB reference queries for the ``diagnostics`` jobs that can be expressed in SQL."""

from cardsift.operators.matrix import MODEL_FEATURES
from cardsift.plans.preparation_sql import FEATURE_MATRIX

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT features[{MODEL_FEATURES.index("txn_year") + 1}]::INT AS txn_year, split,
        unnest({list(MODEL_FEATURES)}) AS feature, unnest(features) AS value
    FROM ({FEATURE_MATRIX})
),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS train FROM cells WHERE split = 'train' AND value NOTNULL GROUP BY ALL
),
edges AS (SELECT feature, [train[(k * len(train) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
counts AS (
    SELECT txn_year, split, feature, count(*) AS n,
        if(value ISNULL, -1, coalesce(len([edge FOR edge IN edges IF value - edge > 1e-9]), 0)) AS bin
    FROM cells LEFT JOIN edges USING (feature) GROUP BY ALL
),
grid AS (SELECT txn_year, split, feature, sum(n) AS n_rows, unnest(range(-1, 10)) AS bin FROM counts GROUP BY 1, 2, 3),
shares AS (
    SELECT *, greatest(coalesce(n, 0) / n_rows, 1e-4) AS own,
        greatest(sum(if(split = 'train', coalesce(n, 0), 0)) OVER same_bin
            / sum(if(split = 'train', n_rows, 0)) OVER same_bin, 1e-4) AS usual
    FROM grid LEFT JOIN counts USING (txn_year, split, feature, bin)
    WINDOW same_bin AS (PARTITION BY feature, bin)
)
SELECT txn_year, feature, split, n_rows::BIGINT AS n_rows, sum(if(bin = -1, coalesce(n, 0), 0))::BIGINT AS n_missing,
    sum((own - usual) * ln(own / usual)) AS psi
FROM shares GROUP BY 1, 2, 3, 4
"""
