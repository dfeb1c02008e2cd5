"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from cardsift.operators.matrix import CATEGORY_FEATURES, MODEL_FEATURES
from cardsift.plans.features_sql import FEATURE_COLUMNS
from cardsift.plans.ingest_sql import CLEAN_TXNS, WIDE_TABLE

TEMPORAL_SPLIT = f"""
SELECT txn_id, txn_year, floor(quantile_cont(txn_year, 0.85) OVER () + 1e-9)::INT AS cut_year,
    CASE WHEN txn_year <= cut_year THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_TXNS})
"""

YEAR_SPLITS = f"SELECT DISTINCT txn_year, split FROM ({TEMPORAL_SPLIT})"

CLASS_WEIGHTS = f"""
SELECT is_fraud AS label, count(*) AS n_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM ({CLEAN_TXNS}) JOIN ({YEAR_SPLITS}) USING (txn_year)
WHERE split = 'train' GROUP BY is_fraud
"""

CATEGORY_CODES = f"""
SELECT feature, coalesce(value, '') AS category,
    CASE WHEN value IS NULL THEN -1 ELSE rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 END::INT
        AS code,
    count(*) AS payments
FROM (
    SELECT unnest({list(CATEGORY_FEATURES)}) AS feature, unnest([{", ".join(CATEGORY_FEATURES)}]) AS value
    FROM ({WIDE_TABLE})
)
GROUP BY feature, value
"""


def _as_number(name: str) -> str:
    if name in CATEGORY_FEATURES:
        return f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::DOUBLE"
    return f"{name}::DOUBLE"


FEATURE_MATRIX = f"""
SELECT txn_id, split, is_fraud AS label, [{", ".join(map(_as_number, MODEL_FEATURES))}] AS features
FROM ({FEATURE_COLUMNS}) JOIN ({YEAR_SPLITS}) USING (txn_year)
"""

_CELLS = f"""
SELECT txn_id, split, label, unnest({list(MODEL_FEATURES)}) AS feature, unnest(features) AS given
FROM ({FEATURE_MATRIX})
"""

SCALER = f"""
SELECT feature, count(*) FILTER (given IS NULL) AS n_missing,
    if(min(value) = max(value), min(value), avg(value)) AS center,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM (SELECT *, coalesce(given, 0) AS value FROM ({_CELLS})) WHERE split = 'train' GROUP BY feature
"""

SCALED_CELLS = f"""
SELECT txn_id, split, label, feature, (coalesce(given, 0) - center) / scale AS value
FROM ({_CELLS}) JOIN ({SCALER}) USING (feature)
"""

SCALED_MATRIX = f"""
SELECT txn_id, split, label, list(value ORDER BY feature) AS features FROM ({SCALED_CELLS}) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (SELECT txn_id, feature, coalesce(given, 0) AS value FROM ({_CELLS}) WHERE split = 'train')
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.txn_id = b.txn_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
"""
