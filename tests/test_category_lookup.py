"""Tests that small category code tables are inlined and produce the same matrix as a join."""

from cardsift.operators.joins import Summary
from cardsift.operators.matrix import CATEGORY_FEATURES, CODES_SCHEMA, to_matrix
from cardsift.sources.tables import create_small_dataframe


def test_small_code_table_is_inlined_without_join(spark, monkeypatch):
    # The names with quotes and backslashes are synthetic test values.
    brand_codes = [
        ("card_brand", "", -1, 1),
        ("card_brand", "O'Card\\", 0, 1),
        ("card_brand", "é", 1, 1),
    ]
    codes = Summary.of(
        create_small_dataframe(
            spark, [*brand_codes, ("card_type", "é", 0, 1)], CODES_SCHEMA
        )
    )
    rows = [
        (txn_id, 2018, 0, name, name, name)
        for txn_id, name in enumerate(["O'Card\\", "é", "new", None])
    ]
    schema = "txn_id bigint, txn_year int, is_fraud int, card_brand string, card_type string, gender string"
    inline_df = to_matrix(
        create_small_dataframe(spark, rows, schema), codes, CATEGORY_FEATURES
    )
    assert "Join" not in inline_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr("cardsift.operators.matrix.MAX_INLINE_CODES", 2)
    joined_df = to_matrix(
        create_small_dataframe(spark, rows, schema), codes, CATEGORY_FEATURES
    )
    assert "Join" in joined_df._jdf.queryExecution().analyzed().toString()
    for matrix in (inline_df, joined_df):
        assert [row.features for row in sorted(matrix.collect())] == [
            [0, -1, -1],
            [1, 0, -1],
            [-1] * 3,
            [-1] * 3,
        ]
