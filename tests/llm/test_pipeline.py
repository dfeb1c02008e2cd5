from corpus_pipeline import STAGES, run

from cardsift.llm.pieces import PieceModel, with_decoded_text
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    generate_english_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = generate_english_text(200, "clean")
    pii_prefix = generate_english_text(60, "private")
    question = generate_english_text(15, "question")
    texts = [
        clean,
        clean,
        clean + " and one more",
        generate_english_text(80, "loud").upper(),
        f"{generate_english_text(60, 'leak')} {question}",
        # The email address is synthetic.
        f"{pii_prefix} ann [at] example [dot] org",
        generate_english_text(30_000, "long"),
        *EDGE_CASE_TEXTS[:5],
    ]
    id_text_pairs = [*enumerate(texts), (0, clean), (None, pii_prefix)]
    rows = [
        (doc_id, text, None, "crawl", len(text) if text else None)
        for doc_id, text in id_text_pairs
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    result_df = run(
        spark,
        write_input_tables(
            tmp_path,
            documents=docs_df,
            benchmark=create_small_dataframe(spark, [(1, question)], ITEMS_SCHEMA),
        ),
    )
    assert (
        result_df.columns == [*docs_df.columns, "token_ids", "round_trips", "n_tokens"]
        and result_df.count() == 4
    )
    assert result_df.filter("round_trips").count() == 4
    results = collect_by_id(with_decoded_text(result_df, PieceModel.load()))
    expected = {0: clean, 5: f"{pii_prefix} [EMAIL]", 6: texts[6], None: pii_prefix}
    assert {key: row["text"] for key, row in results.items()} == expected
    for row in results.values():
        expected_values = (row["text"], len(row["text"]), len(row["token_ids"]))
        assert (row["decoded"], row["n_chars"], row["n_tokens"]) == expected_values


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    docs_df = create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
    input_dir = write_input_tables(
        tmp_path,
        documents=docs_df,
        benchmark=create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    for _, stage in STAGES:
        result_df = stage(spark, docs_df, input_dir)
        assert (
            result_df.dtypes[: len(docs_df.dtypes)] == docs_df.dtypes
            and result_df.collect() == []
        )
