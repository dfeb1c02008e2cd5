import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from cardsift.llm.jobs import assign_shards
from cardsift.llm.sharding import HashRing, with_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    create_documents_df,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    ring = HashRing(7, slack, virtual_nodes=3, positions=64)
    keys_df = spark.range(1_000).selectExpr("id AS doc_id", "xxhash64(id) AS hash")
    results = collect_by_id(with_shards(keys_df, ring))
    insertion_order = {
        position: i for i, position in enumerate(ring.in_turn(range(64)))
    }
    capacities = ring.capacities(1_000)
    loads = Counter()
    for row in sorted(
        results.values(),
        key=lambda row: (insertion_order[row["hash"] % 64], row["hash"]),
    ):
        clockwise_nodes = sorted(
            ring.nodes(), key=lambda node: (node[0] - row["hash"] % 64) % 64
        )
        shard = next(
            shard for _, shard in clockwise_nodes if loads[shard] < capacities[shard]
        )
        assert (row["shard"], row["slot"]) == (shard, loads[shard])
        loads[shard] += 1


def test_adding_shard_reassigns_few_keys(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(with_shards(keys_df, HashRing(num_shards)))
        for num_shards in (24, 25)
    )
    assert_shards_balanced_and_contiguous(after.values(), 25)
    assert sum(
        before[key]["shard"] != after[key]["shard"] for key in before
    ) < 0.1 * len(before)


def test_shards_stay_balanced_with_skewed_key(spark, as_if_huge):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1500) AS doc_id", "id % 700 AS content"
    )
    assert_shards_balanced_and_contiguous(
        with_shards(skewed_df, HashRing(24)).collect(), 24
    )


def test_manifest_reports_size_and_checksum_for_edge_case_texts(
    spark, tmp_path, capsys
):
    manifest_df = assign_shards(
        spark,
        write_input_tables(
            tmp_path, documents=create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        ),
    )
    results = collect_by_id(manifest_df)
    assert_shards_balanced_and_contiguous(results.values(), 24)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        data = (text or "").encode()
        assert (results[doc_id]["size"], results[doc_id]["text_crc32"]) == (
            len(data) + 8,
            zlib.crc32(data),
        )
    manifest_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    stored = collect_by_id(
        write_shards(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
            HashRing(3),
            str(tmp_path / "shards"),
        )
    )
    assert {doc_id: row["text"] for doc_id, row in stored.items()} == dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(
            create_documents_df(spark, [(1, "other")]),
            HashRing(1),
            str(tmp_path / "shards"),
        )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
