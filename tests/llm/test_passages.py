import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import passage_search
from cardsift.llm.chaining import (
    Match,
    find_best_predecessors,
    chain_seeds,
    edit_distances,
    spanned_stretches,
)
from cardsift.llm.jobs import cut_repeated_passages
from cardsift.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    load_sample_texts,
    words,
)

WORD_POSITIONS = st.integers(0, 60)


@settings(deadline=None)
@given(
    st.lists(st.tuples(WORD_POSITIONS, WORD_POSITIONS, st.integers(1, 8)), max_size=25)
)
def test_chain_scores_match_quadratic_chaining(anchors):
    matches = [Match(x, x + size, y, y + size, size) for x, y, size in sorted(anchors)]
    expected = []
    for curr in matches:
        candidates = [
            (score, prev)
            for score, prev in zip(expected, matches)
            if prev.x_end <= curr.x and prev.y_end <= curr.y
        ]
        gains = (
            score - 0.1 * (curr.x - prev.x_end + curr.y - prev.y_end)
            for score, prev in candidates
        )
        expected.append(curr.equal + max([0, *gains]))
    assert find_best_predecessors(matches, 0.1)[0] == pytest.approx(expected)


def test_crossing_and_distant_seeds_form_separate_chains():
    seeds = [(0, 100), (20, 121), (40, 139), (60, 0), (80, 20), (5_000, 6_000)]
    assert sorted(chain_seeds(seeds, 6, 50, 0.03)) == [seeds[:3], seeds[3:5], seeds[5:]]


def assert_windows_deduplicated(texts: dict[int, str], results: dict) -> None:
    """Assert that each 50-word window survives in at most one document and only the reported spans are removed."""
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        removed = {
            i
            for span in results[doc_id]["removed"]
            for i in range(span["start"], span["end"])
        }
        remaining = [
            None if i in removed else word
            for i, word in enumerate((text or "").encode().split())
        ]
        assert (results[doc_id]["text"] or "").encode().split() == [
            word for word in remaining if word
        ]
        for start in range(len(remaining) - 49):
            if None not in (window := remaining[start : start + 50]):
                doc_ids_by_window[b" ".join(window).lower()].add(doc_id)
    assert all(len(ids) == 1 for ids in doc_ids_by_window.values())


def test_keeps_only_first_occurrence_of_exact_fuzzy_and_shadowed_passages(
    spark, huge_summaries
):
    exact = words(50, "exact")
    short = words(49, "short")
    fuzzy = words(150, "fuzzy")
    shadowed = words(55, "hidden")
    edited = [
        *fuzzy[:25],
        "new",
        *fuzzy[26:50],
        "two",
        "more",
        *fuzzy[50:75],
        *fuzzy[78:110],
        "last",
        *fuzzy[111:],
    ]
    passages = [
        exact,
        exact,
        short,
        short,
        fuzzy,
        edited,
        shadowed[:35],
        shadowed[20:],
        shadowed,
        shadowed,
        *[exact] * 60,
    ]
    texts = {
        i: " ".join(words(30 + i, ("head", i)) + passage + words(9, ("tail", i)))
        for i, passage in enumerate(passages)
    }
    results = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts.items()))
    )
    sources = {1: 0, 5: 4, 9: 8} | dict.fromkeys(range(10, 70), 0)
    for i, passage in enumerate(passages):
        expected = (
            ([{"start": 30 + i, "end": 30 + i + len(passage)}], [sources[i]])
            if i in sources
            else ([], [])
        )
        assert (results[i]["removed"], results[i]["source_ids"]) == expected
        assert i in sources or results[i]["text"] == texts[i]
    assert results[0]["n_copies"] == 61


def test_deduplicates_windows_in_spliced_and_periodic_texts(spark):
    rng, pool = random.Random(7), words(1_500, "pool")

    def generate_spliced_text() -> str:
        slices = [
            (rng.randrange(1_400), rng.randrange(10, 70))
            for _ in range(rng.randrange(1, 6))
        ]
        return " ".join(
            word for start, size in slices for word in pool[start : start + size]
        )

    periodic = [
        " ".join(words(period, "loop") * (size // period))
        for period in (1, 2, 7, 20)
        for size in (60, 300, 90)
    ]
    texts = dict(
        enumerate(
            [
                *(generate_spliced_text() for _ in range(300)),
                *periodic,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    assert_windows_deduplicated(
        texts,
        collect_by_id(
            remove_repeated_passages(create_documents_df(spark, texts.items()))
        ),
    )


def test_deduplicates_windows_in_sample_corpus(spark, small_tables):
    results = collect_by_id(cut_repeated_passages(spark, small_tables))
    assert_windows_deduplicated(load_sample_texts(small_tables), results)
    assert (
        0
        < sum(row["n_removed_words"] > 0 for row in results.values())
        < len(results) / 4
    )


def test_handles_null_and_duplicate_ids(spark):
    first, second = (" ".join(words(80, seed)) for seed in range(2))
    rows = [
        (1, first),
        (1, first),
        (None, first),
        (2, first),
        (2, second),
        (2, "short"),
        (2, None),
    ]
    actual = [
        (row.doc_id, row.text)
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == sorted([*rows[:3], (2, ""), *rows[4:]], key=str)


def reference_edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for x, word in enumerate(first, start=1):
        prev_row, row = row, [x]
        for y, other in enumerate(second):
            row.append(
                min(prev_row[y] + (word != other), prev_row[y + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2, WORD_POSITIONS, WORD_POSITIONS)
def test_edit_distances_match_reference_implementation(first, second, x, y):
    x, y = min(x, len(first)), min(y, len(second))
    assert edit_distances(first, second)(x, y) == reference_edit_distance(
        first[:x], second[:y]
    )


def replace_words(original: list[str], positions) -> list[str]:
    return [
        f"not-{word}" if i in positions else word for i, word in enumerate(original)
    ]


def deduplicate_inserted_passages(spark, passages: list[list[str]]) -> dict:
    """Deduplicate synthetic documents, each containing one passage padded with 30 unique words on both sides."""
    texts = [
        " ".join(words(30, ("head", i)) + passage + words(30, ("tail", i)))
        for i, passage in enumerate(passages)
    ]
    return collect_by_id(
        remove_repeated_passages(create_documents_df(spark, list(enumerate(texts))))
    )


def test_edited_passage_matches_source_when_earlier_documents_share_its_seeds(
    spark, huge_summaries
):
    shadowed = words(55, "hidden")
    passages = [
        *[shadowed[:35], shadowed[20:]] * 40,
        shadowed,
        replace_words(shadowed, {27}),
    ]
    results = deduplicate_inserted_passages(spark, passages)
    for i, passage in enumerate(passages):
        earlier = passages[:i] if len(passage) >= 50 else []
        sources = [
            source
            for source, other in enumerate(earlier)
            if 5 * reference_edit_distance(passage, other) <= len(passage)
        ]
        removed = [{"start": 30, "end": 30 + len(passage)}] if sources else []
        assert (results[i]["removed"], results[i]["source_ids"]) == (removed, sources)
    assert (results[81]["source_ids"], results[80]["n_copies"]) == ([80], 1)


def apply_random_interior_edits(original: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy with random substitutions, insertions and deletions outside the first and last three words."""
    rng = random.Random(str(seed))
    edited = list(original)
    for i in sorted(rng.sample(range(3, len(original) - 3), num_edits), reverse=True):
        edited[i : i + 1] = rng.choice(
            [[f"not-{edited[i]}"], [f"pre-{edited[i]}", edited[i]], []]
        )
    return edited


def test_removes_passages_meeting_similarity_threshold_regardless_of_edit_positions(
    spark,
):
    spaced_edits = [
        (60, range(5, 60, 10)),
        (63, range(5, 60, 6)),
        (54, range(4, 50, 5)),
        (50, range(3, 43, 4)),
    ]
    pairs = [
        (replace_words(base := words(size, positions), positions), base)
        for size, positions in spaced_edits
    ]
    for case in product((50, 60, 70, 80, 700), (80, 85, 90, 95), range(5)):
        size, similarity_pct, _ = case
        pairs.append(
            (
                apply_random_interior_edits(
                    base := words(size, case),
                    size * (100 - similarity_pct) // 100,
                    case,
                ),
                base,
            )
        )
    dissimilar_pair = replace_words(base := words(50, "unlike"), range(3, 47, 4)), base
    results = deduplicate_inserted_passages(
        spark, [passage for pair in [*pairs, dissimilar_pair] for passage in pair]
    )
    removals = {
        i: (row["removed"], row["source_ids"])
        for i, row in results.items()
        if row["removed"]
    }
    expected_spans = [[{"start": 30, "end": 30 + len(base)}] for _, base in pairs]
    assert removals == {
        2 * i + 1: (removed, [2 * i]) for i, removed in enumerate(expected_spans)
    }
    assert [results[2 * i]["n_copies"] for i in range(len(pairs))] == [1] * len(pairs)


def test_removed_words_still_serve_as_match_source(spark):
    passages = []
    for size in range(1, 16):
        passage = words(60, ("passage", size))
        suffix = words(size, ("sequel", size))
        passages += [passage, passage + suffix, passage[-max(40, 50 - size) :] + suffix]
    results = deduplicate_inserted_passages(spark, passages)
    for i in range(2, len(passages), 3):
        assert results[i]["removed"] == [{"start": 30, "end": 30 + len(passages[i])}]
        assert results[i]["source_ids"] == [i - 1]


def test_skewed_searches_are_split_across_tasks_without_changing_results(
    spark, monkeypatch
):
    passage = words(60, "crowd")
    bounds = passage_search.PassageBounds(50, 0.8)
    texts = [
        " ".join(words(20, i) + replace_words(passage, {5 + i % 50})) for i in range(80)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    empty_df = spark.createDataFrame([], passage_search._PASSAGES_SCHEMA)
    per_bucket = passage_search._per_bucket
    max_searches = []

    def per_bucket_spy(df, kernel, schema):
        if "searches" in df.columns:
            max_searches.append(
                max(
                    row["count"]
                    for row in df.filter("searches").groupBy("bucket").count().collect()
                )
            )
        return per_bucket(df, kernel, schema)

    monkeypatch.setattr(passage_search, "_per_bucket", per_bucket_spy)
    baseline = sorted(
        passage_search.find_remaining_passages(docs_df, empty_df, bounds).collect()
    )
    monkeypatch.setattr(passage_search, "_SEARCHES_PER_SHARE", 10)
    assert (
        sorted(
            passage_search.find_remaining_passages(docs_df, empty_df, bounds).collect()
        )
        == baseline
    )
    assert {row.doc_id for row in baseline} == set(range(1, 80))
    assert max_searches[1] < 79 < max_searches[0]


def test_repeated_line_matches_reuse_edit_distance_table(monkeypatch):
    text = [*range(9), 100] * 8
    source = [*range(9), 200] * 8
    calls = []
    runs = [
        Match(x, x + 9, y, y + 9, 9)
        for y in range(80, 160, 10)
        for x in range(0, 80, 10)
    ]
    tokens = text + source
    max_edits = passage_search.PassageBounds(50, 0.8).edits

    def edit_distances_spy(*args):
        calls.append(args)
        return edit_distances(*args)

    monkeypatch.setattr("cardsift.llm.chaining.edit_distances", edit_distances_spy)
    actual = list(
        spanned_stretches(np.array(tokens), runs, 50, max_edits, range(len(runs)), 80)
    )
    expected = []
    for first, last in product(runs, runs):
        if (length := last.x_end - first.x) >= 50 and last.y > first.y:
            if (
                distance := reference_edit_distance(
                    tokens[first.x : last.x_end], tokens[first.y : last.y_end]
                )
            ) <= max_edits(length):
                expected.append(
                    Match(first.x, last.x_end, first.y, last.y_end, length - distance)
                )
    assert actual == expected != []
    assert len(calls) == 1
