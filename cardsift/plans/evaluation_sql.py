"""DuckDB reference queries for the ``evaluation`` jobs."""

_SCORED = "SELECT DISTINCT * FROM holdout_scores WHERE label IN (0, 1) AND score >= 0 AND score <= 1"

_CONFUSION = """
    count(*) FILTER (score >= threshold AND label = 1) AS tp, count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 1) AS fn, count(*) FILTER (score < threshold AND label = 0) AS tn
"""


def _pr_curve_sql(scores_sql: str, keys: str) -> str:
    return f"""
SELECT *, caught / alerts AS precision, coalesce(caught / nullif(frauds, 0), 0) AS recall
FROM (
    SELECT {keys}, score AS threshold, sum(label) AS hits,
        sum(count(*)) OVER (PARTITION BY {keys} ORDER BY score DESC)::BIGINT AS alerts,
        sum(hits) OVER (PARTITION BY {keys} ORDER BY score DESC)::BIGINT AS caught,
        sum(hits) OVER (PARTITION BY {keys})::BIGINT AS frauds
    FROM ({scores_sql}) GROUP BY {keys}, score
)
"""


def _evaluation_sql(scores_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_rows, frauds, average_precision, threshold, {_CONFUSION}, 2 * tp / (2 * tp + fp + fn) AS f1
FROM ({scores_sql}) JOIN (
    SELECT {keys}, frauds, coalesce(sum(precision * hits) / nullif(frauds, 0), 0) AS average_precision,
        first(threshold ORDER BY 2 * precision * recall / (precision + recall + 1e-9) DESC, threshold) AS threshold
    FROM ({_pr_curve_sql(scores_sql, keys)}) GROUP BY {keys}, frauds
) USING ({keys})
GROUP BY {keys}, frauds, average_precision, threshold
"""


PR_CURVE = f"SELECT model, threshold, alerts, caught, precision, recall FROM ({_pr_curve_sql(_SCORED, 'model')})"

MODEL_RESULTS = _evaluation_sql(_SCORED, "model")

LEADERBOARD = f"""
SELECT *, coalesce(model_rank = min(model_rank) FILTER (model <> 'baseline') OVER (), false)::INT AS is_winner
FROM (
    SELECT *, row_number() OVER (ORDER BY average_precision DESC, model)::INT AS model_rank
    FROM (SELECT model, round_even(average_precision, 4) AS average_precision FROM ({MODEL_RESULTS}))
)
"""

_WITH_THRESHOLD = f"SELECT scored.*, threshold FROM ({_SCORED}) scored JOIN ({MODEL_RESULTS}) USING (model)"

DECISIONS = f"""
SELECT model, case_id, label, score, threshold, (score >= threshold)::INT AS predicted,
    if(predicted = label, 't', 'f') || if(predicted = 1, 'p', 'n') AS outcome
FROM ({_WITH_THRESHOLD})
"""

MONTHLY_CONFUSION = f"SELECT model, txn_year, txn_month, {_CONFUSION} FROM ({_WITH_THRESHOLD}) GROUP BY ALL"

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model, if(class = 1, 'fraud', 'legit') AS report_row,
        coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support, avg((predicted = label)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({DECISIONS})) GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
"""

STABILITY_BY_MONTH = f"""
SELECT model, txn_year, txn_month, monthly.n_rows, monthly.frauds, mean_score, monthly.average_precision,
    overall.average_precision AS overall_average_precision,
    row_number() OVER (
        PARTITION BY txn_year, txn_month ORDER BY round_even(monthly.average_precision, 4) DESC, model
    )::INT AS month_rank
FROM ({_evaluation_sql(_SCORED, "model, txn_year, txn_month")}) monthly
JOIN (SELECT model, txn_year, txn_month, avg(score) AS mean_score FROM ({_SCORED}) GROUP BY ALL)
    USING (model, txn_year, txn_month)
JOIN ({MODEL_RESULTS}) overall USING (model)
"""

_EARLIER_YEARS = f"SELECT * FROM ({_SCORED}) QUALIFY txn_year < max(txn_year) OVER ()"
_LAST_YEAR = f"SELECT * FROM ({_SCORED}) QUALIFY txn_year = max(txn_year) OVER ()"

THRESHOLD_ON_LATER_YEAR = f"""
SELECT judged.*, coalesce(2 * judged.tp / nullif(2 * judged.tp + judged.fp + judged.fn, 0), 0) AS f1,
    tuned.threshold AS tuned_threshold, tuned.f1 AS tuned_f1
FROM (
    SELECT model, threshold, {_CONFUSION}
    FROM ({_LAST_YEAR}) JOIN (SELECT model, threshold FROM ({_evaluation_sql(_EARLIER_YEARS, "model")})) USING (model)
    GROUP BY ALL
) judged
JOIN ({_evaluation_sql(_LAST_YEAR, "model")}) tuned USING (model)
"""

WINNER_ALERT_QUEUE = f"""
SELECT case_id, model, txn_year, txn_month, score, label, row_number() OVER queue AS queue_pos,
    count(*) FILTER (label = 1) OVER queue AS frauds_so_far
FROM (SELECT DISTINCT * FROM holdout_scores)
JOIN (SELECT model, threshold FROM ({MODEL_RESULTS})) USING (model)
JOIN (SELECT model FROM ({LEADERBOARD}) WHERE is_winner = 1) USING (model)
WHERE score BETWEEN threshold AND 1
WINDOW queue AS (PARTITION BY txn_year, txn_month ORDER BY score DESC, case_id)
"""
