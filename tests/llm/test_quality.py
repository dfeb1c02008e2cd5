import random
import re
from collections import Counter

import pyarrow.parquet as pq

from cardsift.llm.jobs import judge_quality
from cardsift.llm.quality import Rule, drop_low_quality, with_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
    generate_english_text,
    with_conflicting_columns,
    words,
)


def compute_reference_counts(text: str) -> dict:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_counts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a ", "b ", "A ", "😀# ", "\n", "\r\n", "a b a b a\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)),
    ]
    results = collect_by_id(
        judge_quality(
            spark,
            write_input_tables(
                tmp_path, documents=create_documents_df(spark, enumerate(texts))
            ),
        )
    )
    for doc_id, text in enumerate(texts):
        assert compute_reference_counts(text or "").items() <= results[doc_id].items()
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


def test_each_rule_flags_matching_low_quality_text(spark):
    phrase = generate_english_text(5, "five")
    cases = [
        (generate_english_text(10, 0), []),
        (generate_english_text(40_000, 0), []),
        (f"{phrase} {generate_english_text(40, 0)} {phrase}", []),
        (f"{phrase} {generate_english_text(39, 0)} {phrase}", ["repeated_phrases"]),
        (generate_english_text(9, 0), ["too_short"]),
        (generate_english_text(12, 0) + "x" * 300, ["odd_word_length"]),
        (generate_english_text(40, 0) + " ######", ["symbols"]),
        (generate_english_text(12, 0) + " ######", ["mostly_symbols"]),
        (" ".join(words(80, 0)), ["no_stop_words"]),
        (generate_english_text(80, 0).upper(), ["shouting"]),
        (
            " ".join(f"{word} {word}" for word in generate_english_text(12, 0).split()),
            ["stutter"],
        ),
        (
            "".join(
                f"{generate_english_text(30, line)}\nRead on\nShare\n"
                for line in range(6)
            ),
            ["repeated_lines"],
        ),
        (
            "\n".join(f"• {generate_english_text(8, line)}" for line in range(6)),
            ["bullet_list"],
        ),
        (
            "\n".join(f"{generate_english_text(8, line)}..." for line in range(6)),
            ["teasers"],
        ),
    ]
    results = collect_by_id(
        with_quality(create_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [results[i]["failed_rules"] for i in range(len(cases))] == [
        failed_rules for _, failed_rules in cases
    ]


def test_custom_rules_override_defaults(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    )
    filtered_df = drop_low_quality(docs_df, [Rule("long", "n_words", high=2)])
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df
    ).keys() == {1, 3}


def test_quality_results_match_labels(spark, medium_tables):
    results = collect_by_id(judge_quality(spark, medium_tables))
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    labeled_predictions = [
        (results[row["doc_id"]]["kept"], row["quality"])
        for row in labels
        if not results[row["doc_id"]]["base_failed"]
    ]
    assert len(labeled_predictions) > 300 and all(
        prediction == bool(label) for prediction, label in labeled_predictions
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, small_tables, capsys):
    judge_quality(spark, small_tables).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
