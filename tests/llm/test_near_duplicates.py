import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsift.llm import near_duplicates
from cardsift.llm.components import connected_components, relabel
from cardsift.llm.jobs import group_near_duplicates
from cardsift.llm.minhash import SimilarityConfig
from cardsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cardsift.sources.storage import materialize
from cardsift.sources.tables import create_small_dataframe
from tests.conftest import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    load_sample_texts,
    with_conflicting_columns,
    words,
)


def get_shingles(text: str | None) -> set:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def find_near_duplicates_brute_force(texts: dict[int, str]) -> list[tuple]:
    shingles, components = {
        doc_id: get_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    )


def test_sample_data_matches_brute_force(spark, small_tables):
    actual = sorted(map(tuple, group_near_duplicates(spark, small_tables).collect()))
    assert actual == find_near_duplicates_brute_force(load_sample_texts(small_tables))


@pytest.mark.parametrize("outside_blocks", [1, 1_000])
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, huge_summaries, monkeypatch, outside_blocks
):
    monkeypatch.setattr(near_duplicates, "MAX_OUTSIDE_BLOCKS", outside_blocks)
    monkeypatch.setattr(near_duplicates, "MIN_BLOCK_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "MAX_BLOCK_ROWS", 16)
    original = words(120, "original")
    shared_prefix = words(70, "passage")
    chain_words = words(400, "drift")
    word_lists = [original] * 40 + [edited(original, 1 + i % 6, i) for i in range(150)]
    word_lists += [
        shared_prefix + words(4 + i % 30, ("tail", i % 70)) for i in range(120)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [
        words(size, seed) for seed in range(40) for size in (44, 34 - seed % 2)
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B  c",
        "a b c d",
        "É",
        "é",
    ]
    texts = dict(
        zip(random.Random(5).sample(range(-(2**40), 2**40), len(texts)), texts)
    )
    actual = sorted(
        map(
            tuple,
            find_near_duplicates(create_documents_df(spark, texts.items())).collect(),
        )
    )
    assert actual == find_near_duplicates_brute_force(texts)


def test_minhash_collisions_follow_binomial_distribution_and_exceed_threshold():
    config = SimilarityConfig()
    texts = [" ".join(words(size, seed)) for seed in range(2_000) for size in (44, 34)]
    signatures = config.signatures(list(config.shingle_sets(pa.array(texts))))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(collisions.mean() - 48) < 0.3 and abs(np.var(collisions) - 12) < 1.5
    assert collisions.min() > config.min_collisions >= 30


def test_connected_components_of_long_paths_and_star_graphs(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *pairwise(range(200, 230)),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    node_ranges = ((0, 100), (200, 230), (300, 400))
    assert actual == {
        node: start for start, end in node_ranges for node in range(start + 1, end)
    } | {999: 300}


def test_relabel_avoids_partition_skew_on_star_graph(spark, huge_summaries):
    edges_df = spark.range(1, 8_001).selectExpr("id + 1 AS a", "1L AS b")
    components_df = spark.range(1, 8_002).selectExpr("id AS node", "0L AS component")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        relabelled_df = relabel(
            materialize(edges_df), materialize(components_df), "a", "b"
        )
        partition_counts = (
            relabelled_df.groupBy("a", "b", F.spark_partition_id()).count().collect()
        )
    assert {(row.a, row.b) for row in partition_counts} == {(0, 0)}
    assert (
        sum(row["count"] for row in partition_counts) == 8_000
        and max(row["count"] for row in partition_counts) < 2_000
    )


def test_deduplicates_repeated_ids_and_keeps_all_null_id_rows(spark):
    text_a, text_b = (" ".join(words(50, seed)) for seed in range(2))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (None, text_a),
        (3, text_b),
        (4, None),
        (4, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        3,
        4,
    ]


def test_rows_with_same_doc_id_share_component(spark):
    text_a, text_b = (" ".join(words(50, seed)) for seed in range(2))
    rows = [(1, text_a), (2, text_b), (3, text_a), (3, text_b), (3, None)]
    assert [
        row.component_id
        for row in find_near_duplicates(create_documents_df(spark, rows)).collect()
    ] == [1] * 5
