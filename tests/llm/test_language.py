import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm.jobs import IS_HELD_OUT, identify_languages, read_documents
from cardsift.llm.language import TrainingConfig, fit_language_model, with_language
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    return fit_language_model(
        read_documents(spark, medium_tables).filter(f"NOT {IS_HELD_OUT}")
    )


@pytest.fixture(scope="module")
def held_out(spark, medium_tables):
    return read_documents(spark, medium_tables).filter(IS_HELD_OUT).collect()


def test_classifies_held_out_documents_accurately(model, held_out):
    predictions = model.predict(pa.array([row.text for row in held_out]))
    assert np.mean(predictions["lang_pred"] == [row.lang for row in held_out]) >= 0.99


def test_confidence_is_calibrated_and_rejection_improves_precision_on_snippets(
    model, held_out
):
    snippets = [
        (row.text[start : start + size], row.lang)
        for row in held_out
        for start, size in ((5, 8), (40, 12), (80, 30))
    ]
    texts, languages = zip(
        *(snippet for snippet in snippets if snippet[0].strip(" .,"))
    )
    predictions = model.predict(pa.array(texts))
    is_correct = predictions["lang_pred"] == languages
    assert abs(predictions["score"].mean() - is_correct.mean()) < 0.05
    assert 0.5 < predictions["accepted"].mean() < 1
    assert is_correct[predictions["accepted"]].mean() > is_correct.mean()


def test_label_noise_lowers_confidence_without_rejecting_unambiguous_texts(
    spark, medium_tables, held_out
):
    train_df = read_documents(spark, medium_tables).filter(f"NOT {IS_HELD_OUT}")
    noisy_model = fit_language_model(
        train_df.selectExpr("doc_id", "text", "if(doc_id % 12 = 0, 'es', lang) AS lang")
    )
    predictions = noisy_model.predict(pa.array([row.text for row in held_out]))
    assert predictions["accepted"].mean() > 0.95
    assert predictions["score"].mean() == pytest.approx(11 / 12, abs=0.04)


def test_prediction_is_not_biased_toward_start_of_text(model, held_out):
    english, german = (
        " ".join(row.text for row in held_out if row.lang == lang)
        for lang in ("en", "de")
    )
    assert model.predict(pa.array([english[:20_000] + german[:50_000]]))[
        "lang_pred"
    ] == ["de"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "Это предложение написано на другом языке"]
    predictions = collect_by_id(
        with_language(create_documents_df(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        has_letter = any(character.isalpha() for character in text or "")
        assert predictions[doc_id]["lang_pred"] in (
            model.languages if has_letter else ["und"]
        )
        assert 0 <= predictions[doc_id]["score"] <= has_letter
    assert not predictions[len(EDGE_CASE_TEXTS)]["accepted"]


def test_model_is_independent_of_partitioning(spark, small_tables):
    docs = read_documents(spark, small_tables)
    model_a, model_b = (
        fit_language_model(
            docs.repartition(num_partitions), TrainingConfig(max_rows=60)
        )
        for num_partitions in (1, 5)
    )
    assert model_a.languages == ("de", "en", "es", "fr")
    assert (
        np.array_equal(model_a.embeddings, model_b.embeddings)
        and model_a.sharpness == model_b.sharpness
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_tables, tmp_path):
    relabelled_df = read_documents(spark, small_tables).selectExpr(
        "doc_id", "text", f"if({IS_HELD_OUT}, 'xx', lang) AS lang"
    )
    predictions = collect_by_id(
        identify_languages(spark, write_input_tables(tmp_path, documents=relabelled_df))
    )
    assert predictions == collect_by_id(identify_languages(spark, small_tables))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, None, "en"), (2, "words", None)], "und"),
        ([(None, "a", "en"), (None, "a", "en")], "en"),
    ],
)
def test_training_handles_empty_or_minimal_data(spark, rows, expected):
    model = fit_language_model(
        create_small_dataframe(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    )
    assert model.predict(pa.array(["some words"]))["lang_pred"] == [expected]
