import hashlib
import random
import re

import pytest

from cardsift.llm.contamination import drop_contaminated, find_contamination
from cardsift.llm.jobs import read_benchmark, report_contamination
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
    generate_english_text,
    load_sample_texts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_reference_report(texts: dict[int, str], items) -> dict:
    ngram_index = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(str(item_id))
    report = {}
    for doc_id, text in texts.items():
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        report[doc_id] = [
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_item_ids),
            digest,
            bool(matched_positions),
        ]
    return report


def collect_contamination_report(spark, input_dir: str) -> dict:
    return {
        doc_id: [*row.values()]
        for doc_id, row in collect_by_id(report_contamination(spark, input_dir)).items()
    }


def test_dense_overlaps_and_short_items_match_reference(
    spark, tmp_path, huge_summaries
):
    rng = random.Random(4)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(150)) for _ in range(200))]
        )
    )
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS[:7],
                *(generate_text(size) for size in (5, 6, 7, 9, 10, 11, 300, 300)),
                "same words",
            ]
        )
    ]
    duplicated_items_df = create_small_dataframe(spark, items * 2, ITEMS_SCHEMA)
    input_dir = write_input_tables(
        tmp_path,
        documents=create_documents_df(spark, texts.items()),
        benchmark=duplicated_items_df,
    )
    assert collect_contamination_report(spark, input_dir) == build_reference_report(
        texts, items
    )


def test_sample_data_matches_reference(spark, small_tables):
    expected = build_reference_report(
        load_sample_texts(small_tables), read_benchmark(spark, small_tables).collect()
    )
    assert (
        any(row[-1] for row in expected.values())
        and collect_contamination_report(spark, small_tables) == expected
    )


@pytest.mark.parametrize("gram", [1, 10])
def test_detects_overlap_with_any_gram_length_and_null_item_id(spark, gram):
    item_words = generate_english_text(30, "item").split()
    docs = create_documents_df(
        spark,
        [(1, " ".join(["x", *item_words[7:17], "y"])), (2, " ".join(item_words[7:16]))],
    )
    actual = collect_by_id(
        find_contamination(
            docs,
            create_small_dataframe(spark, [(None, " ".join(item_words))], ITEMS_SCHEMA),
            gram=gram,
        )
    )
    assert (actual[1]["spans"], actual[1]["item_ids"], actual[2]["n_hit"]) == (
        [{"start": 1, "end": 11}],
        [],
        0,
    )


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    leaked_text = generate_english_text(12, "leak")
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "clean"),
        (2, None),
    ] * 2
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    clean_df = drop_contaminated(
        docs, create_small_dataframe(spark, [(0, leaked_text)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "",
        "clean",
        "clean",
        "clean",
        "clean",
    ]
    assert (
        drop_contaminated(docs, create_small_dataframe(spark, [], ITEMS_SCHEMA)).count()
        == 10
    )
