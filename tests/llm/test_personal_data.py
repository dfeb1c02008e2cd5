"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
import time

import pytest

from cardsift.llm.jobs import report_personal_data
from cardsift.llm.personal_data import find_spans, mask, mask_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

OBFUSCATED_PII_CASES = [
    ("email", "ann.lee [at] example [dot] org"),
    ("email", "ann(AT)mail(dot)example(dot)org"),
    ("email", "ann dot lee at example dot com"),
    ("email", "ann @ example . org"),
    ("email", "ana arroba example punto org"),
    ("email", "ana arroba example.org"),
    ("email", "anne (arobase) example (point) org"),
    ("email", "anna [at] example Punkt org"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jое@ехаmрlе.оrg"),
    ("email", "ann\u200b@exam\xadple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "uno nueve dos punto cero punto dos punto uno siete"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four " + "one " * 14 + "One"),
    ("card", "4111 1l11 1111 1I11"),
    ("card", "𝟒𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏"),
    ("phone", "plus one five five five zero one zero zero one two three"),
    ("phone", "plus eins fünf fünf fünf null eins null null eins zwei drei"),
    ("phone", "plus un cinq cinq cinq zéro un zéro zéro un deux trois"),
    ("phone", "más uno cinco cinco cinco cero uno cero cero uno dos tres"),
    ("phone", "+1 (555) O1O-O123"),
]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_unobfuscated_pii_matches_reference_detectors(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        *"@..  -+_(a9😀",
        "1.2",
        ".255",
        "256",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "0007",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)),
    ]
    results = collect_by_id(
        report_personal_data(
            spark,
            write_input_tables(
                tmp_path, documents=create_documents_df(spark, enumerate(texts))
            ),
        )
    )
    for doc_id, text in enumerate(texts):
        expected_spans = []
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items():
            spans = [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            assert results[doc_id][f"n_{kind}"] == len(spans)
            expected_spans += spans
        assert (
            results[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in results[doc_id]["spans"].split(",")
            if span in expected_spans
        ] == expected_spans
    assert all(
        sum(row[f"n_{kind}"] for row in results.values())
        for kind in REFERENCE_DETECTORS
    )


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_original_offsets(kind, written):
    prefix = "😀 two\u200d ｔｉｍｅｓ, see: "
    assert find_spans(f"{prefix}{written}; thanks") == [
        (kind, len(prefix), len(prefix) + len(written), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product.",
        "We met at example.org today.",
        "One, two, three.",
        "Пример текста в 2024 году",
        "We stop at this point info follows.",
        "Il y a plus de deux ans, un point de vue neuf.",
        "Pesa una arroba más dos libras, y punto es todo.",
        "Wir kommen Punkt acht, zwei Tage vor Ostern.",
    ],
)
def test_no_false_positives_in_ordinary_sentences(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("4111111111111111 4111-1111-1111-1111", "[CARD] [CARD]"),
        ("4111 1111 1111 1111 12/26", "[CARD] 12/26"),
        ("+1 (555) 010-0123 192.0.2.170", "[PHONE] [IP]"),
        ("4111 1111 1111 1111 2001 2002", "4111 1111 1111 1111 2001 2002"),
    ],
)
def test_distinguishes_adjacent_numbers(text, masked):
    assert mask(text, find_spans(text)) == masked


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("+1 (555) 010-0123 Un ami répond.", "[PHONE] Un ami répond."),
        ("+1 (555) 010-0123. One of us answers.", "[PHONE]. One of us answers."),
        ("+1 (555) 010-0 one two three", "[PHONE]"),
        ("ann@example.org . Then wait", "[EMAIL] . Then wait"),
        (
            "our contact point ann@example.org point taken",
            "our contact point [EMAIL] point taken",
        ),
        ("ann@mail.example dot org", "[EMAIL]"),
    ],
)
def test_preserves_words_adjacent_to_complete_identifier(text, masked):
    assert mask(text, find_spans(text)) == masked


def test_scans_adversarial_input_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "a.", "l", "a at ", "+1(", "0"):
        find_spans(fragment * 100_000 + ".1.1.1 @")
    assert time.process_time() - start < 20


def test_masking_changes_only_pii(spark):
    expected = {
        f"see: {value}; thanks": f"see: [{kind.upper()}]; thanks"
        for kind, value in OBFUSCATED_PII_CASES
    }
    expected |= {"a@192.0.2.17, jоe@example.org": "[EMAIL], [EMAIL]"} | {
        text: text for text in EDGE_CASE_TEXTS
    }
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(expected)))
    results = collect_by_id(mask_personal_data(docs_df))
    assert [results[i]["text"] for i in range(len(expected))] == list(expected.values())
    assert list(results[0]) == docs_df.columns and results[0]["spans"] == "mine"
