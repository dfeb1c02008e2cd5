"""DuckDB reference queries for the ``deliveries`` jobs."""

from cardsift.plans.checkpoint_sql import MODEL_TABLE
from cardsift.sources.csv_files import CARD_FILES, HOLDER_FILES, TXN_FILES, Layout

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_SPLIT_LINES = f"""
SELECT line_id, delivery_id, file_kind,
    row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_id) - 2 AS position,
    CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)
    ] END AS fields
FROM csv_lines WHERE line_text <> ''
"""

_HEADERS = f"SELECT delivery_id, file_kind, fields AS names FROM ({_SPLIT_LINES}) WHERE position = -1"

_WELL_FORMED = f"""
SELECT * FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (delivery_id, file_kind)
WHERE position >= 0 AND len(fields) <= len(names)
"""


def _column_sql(layout: Layout, name: str, data_type: str) -> str:
    if name not in layout.headers:
        return f"position AS {name}"
    field = f"fields[list_position(names, '{layout.headers[name]}')]"
    if data_type == "string":
        return f"{field} AS {name}"
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN try_cast({field} AS {data_type}) END AS {name}"


def _records_sql(layout: Layout, leading_columns: str) -> str:
    columns = ", ".join(
        _column_sql(layout, name, data_type)
        for name, data_type in layout.table.columns.items()
    )
    has_required_fields = (
        " AND ".join(f"{name} IS NOT NULL" for name in layout.required) or "true"
    )
    parsed_sql = f"SELECT {leading_columns}, {columns} FROM ({_WELL_FORMED}) WHERE file_kind = '{layout.kind}'"
    return f"SELECT * FROM ({parsed_sql}) WHERE {has_required_fields}"


def _audit_sql(layout: Layout) -> str:
    columns = ", ".join(
        _column_sql(layout, name, data_type)
        for name, data_type in layout.table.columns.items()
    )
    null_cases = " ".join(
        f"WHEN {key} IS NULL THEN '{layout.headers[key]} is not an integer'"
        for key in layout.required
    )
    return f"""
SELECT delivery_id, file_kind,
    CASE WHEN names IS NULL THEN 'broken quoting in the header' WHEN fields IS NULL THEN 'broken quoting'
        WHEN len(fields) > len(names) THEN 'more fields than the header' {null_cases} ELSE 'accepted' END AS verdict,
    count(*) AS records, min(position) AS first_position
FROM (SELECT *, {columns} FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (delivery_id, file_kind))
WHERE position >= 0 AND file_kind = '{layout.kind}' GROUP BY ALL
"""


DELIVERY_AUDIT = " UNION ALL ".join(
    map(_audit_sql, (TXN_FILES, CARD_FILES, HOLDER_FILES))
)

TXN_RECORDS = _records_sql(TXN_FILES, "delivery_id")
CARD_RECORDS = _records_sql(CARD_FILES, "line_id, delivery_id")
HOLDER_RECORDS = _records_sql(HOLDER_FILES, "delivery_id")

INFERRED_SCHEMA = f"""
SELECT delivery_id, file_kind, (place - 1)::INT AS column_pos, header_name,
    CASE WHEN count(fields[place]) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(fields[place], '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(fields[place], '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
        ELSE 'text' END AS inferred_type,
    count(fields[place]) AS filled, count(line_id) - filled AS missing
FROM (SELECT delivery_id, file_kind, unnest(names) AS header_name, generate_subscripts(names, 1) AS place
    FROM ({_HEADERS}))
LEFT JOIN ({_WELL_FORMED}) USING (delivery_id, file_kind)
WHERE file_kind IN ('holders', 'cards')
GROUP BY delivery_id, file_kind, place, header_name
"""

# Isolate deliveries by turning each user ID and transaction ID into a composite key with the delivery ID.
DELIVERY_MODEL_TABLE = f"""
WITH card_txns AS MATERIALIZED (
    SELECT * REPLACE ([delivery_id, txn_id] AS txn_id, [delivery_id, user_id] AS user_id) FROM ({TXN_RECORDS})
),
payment_cards AS MATERIALIZED (
    SELECT * REPLACE ([delivery_id, user_id] AS user_id) FROM ({CARD_RECORDS})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY delivery_id, user_id, card_id)
),
cardholders AS MATERIALIZED (SELECT * REPLACE ([delivery_id, user_id] AS user_id) FROM ({HOLDER_RECORDS}))
SELECT txn_id[1] AS delivery_id, * REPLACE (txn_id[2] AS txn_id) FROM ({MODEL_TABLE})
"""
