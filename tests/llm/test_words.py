import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm.batches import sanitize_utf8, with_kernel_columns
from cardsift.llm.words import ALPHANUMERIC_PATTERN, NON_SPACE_PATTERN, Words, winnow
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

TEXTS = st.lists(
    st.none()
    | st.text()
    | st.text("aB é\n.", max_size=200)
    | st.text("ab", min_size=60, max_size=90)
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([NON_SPACE_PATTERN, ALPHANUMERIC_PATTERN]))
def test_words_match_regex_and_hash_by_content(texts, pattern):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], pattern)
    expected = [re.findall(pattern, text or "") for text in texts]
    expected_flat = [word.encode() for matches in expected for word in matches]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert words.as_arrow().to_pylist() == expected_flat
    assert (
        len(set(expected_flat))
        == len(set(words.hashes()))
        == len(set(zip(expected_flat, words.hashes())))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 17))
def test_winnowing_selects_leftmost_minimum(values, width):
    expected = [
        start + int(np.argmin(values[start : start + width]))
        for start in range(len(values) - width + 1)
    ]
    assert winnow(np.array(values, np.uint64) << 32, width).tolist() == expected


def test_chunking_preserves_row_boundaries_and_alignment(spark):
    def compute_lengths(texts):
        return {"length": [len(text or "") for text in texts.to_pylist()]}

    results = collect_by_id(
        with_kernel_columns(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
            compute_lengths,
            "length int",
            "text",
            chunk_bytes=5,
        )
    )
    assert [results[i]["length"] for i in range(len(EDGE_CASE_TEXTS))] == [
        len(text or "") for text in EDGE_CASE_TEXTS
    ]


def test_replaces_invalid_utf8(spark):
    # Deliberately corrupted bytes.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(sanitize_utf8())
        .first()
        .text
        == "a�b"
    )


def test_worker_does_not_accumulate_chunk_results_in_memory(spark):
    def allocate_payload(texts):
        allocated_bytes = [pa.total_allocated_bytes()] * len(texts)
        return {
            "held": allocated_bytes,
            "filler": pa.array([bytes(1 << 20)] * len(texts)),
        }

    input_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id), 10) AS text"
    )
    result_df = with_kernel_columns(
        input_df, allocate_payload, "held bigint, filler binary", "text", chunk_bytes=5
    )
    assert result_df.selectExpr("max(held) - min(held)").first()[0] < 8 << 20
