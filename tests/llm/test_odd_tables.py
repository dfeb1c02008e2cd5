"""Contract tests for how all text operators handle empty tables, duplicate rows, null IDs and extra columns."""

from collections import Counter
from functools import partial

import pytest

from cardsift.llm.contamination import find_contamination
from cardsift.llm.language import fit_language_model, with_language
from cardsift.llm.near_duplicates import find_near_duplicates
from cardsift.llm.passages import remove_repeated_passages
from cardsift.llm.personal_data import with_personal_data
from cardsift.llm.pieces import PieceModel, with_piece_ids
from cardsift.llm.quality import with_quality
from cardsift.llm.sharding import HashRing, with_shards
from cardsift.llm.token_counts import WordPieceAutomaton, with_token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def language(docs):
    return with_language(docs, fit_language_model(docs.selectExpr("*", "'en' AS lang")))


def pieces(docs):
    return with_piece_ids(docs, PieceModel.load())


def contamination(docs):
    return find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))


COLUMN_OPERATORS = {
    "language": language,
    "pieces": pieces,
    "token_counts": partial(
        with_token_counts, automaton=WordPieceAutomaton(["same"], ["s"])
    ),
    "personal_data": with_personal_data,
    "quality": with_quality,
    "shards": partial(with_shards, ring=HashRing(3)),
}
REPORT_OPERATORS = {
    "near_duplicates": find_near_duplicates,
    "passages": remove_repeated_passages,
    "contamination": contamination,
}
OPERATORS = COLUMN_OPERATORS | REPORT_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row_and_handles_empty_input(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "no id")] * 2
    result_df = OPERATORS[name](
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    result_rows = result_df.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    if name != "shards":
        assert all(count % 2 == 0 for count in Counter(map(str, result_rows)).values())
    if name in COLUMN_OPERATORS:
        assert all(
            row["a.b"] == row["_fields"] == row["row"] == "mine" for row in result_rows
        )

    empty_df = OPERATORS[name](with_conflicting_columns(create_documents_df(spark, [])))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
