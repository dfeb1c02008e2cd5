"""Tests that sliced running totals and joins match brute-force results and that slicing reduces partition skew."""

import json
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsift.operators.ordering import key_at_position, take_first_rows
from cardsift.operators.running import (
    DistinctSpec,
    RunningAggregateSpec,
    with_position,
    with_prior_totals,
)
from cardsift.operators.slicing import MAX_SLICES, SLICE, Slicing
from cardsift.sources.storage import materialize
from cardsift.sources.tables import create_small_dataframe

RUNNING_AGGREGATES = (
    RunningAggregateSpec(
        sums={"total": "value"},
        maxima={"largest": "value"},
        distinct=DistinctSpec("kind", "is_first", "kinds"),
    ),
    RunningAggregateSpec(
        sums={"same_kind": "1"},
        distinct=DistinctSpec("value", "is_new_value", "kind_values"),
        within=("kind",),
    ),
)

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, 'é"\\', "rare"]),
        st.sampled_from([None, "a", "b", "c"]),
        st.one_of(st.none(), st.integers(-20, 20)),
    ),
    min_size=150,
    max_size=300,
)


def compute_running_aggregates_brute_force(rows: list[tuple]) -> list[tuple]:
    results = []
    for i, (key, kind, value) in enumerate(rows):
        prior_rows = [row for row in rows[:i] if row[0] == key]
        values = [row[2] for row in prior_rows if row[2] is not None]
        seen_kinds = {row[1] for row in prior_rows}
        kind_values = [row[2] for row in prior_rows if row[1] == kind]
        key_aggregates = (
            sum(values),
            max(values, default=None),
            int(kind not in seen_kinds),
            len(seen_kinds),
        )
        results.append(
            (
                *key_aggregates,
                len(kind_values),
                int(value not in kind_values),
                len(set(kind_values)),
            )
        )
    return results


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(ROWS)
def test_sliced_totals_equal_brute_force(spark, as_if_huge, rows):
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    df = create_small_dataframe(
        spark, indexed_rows[::-1], "place int, owner string, kind string, value int"
    )
    slicing = Slicing.measure(df, ["owner"], ["place"])
    totals_df = with_prior_totals(df, slicing, *RUNNING_AGGREGATES).orderBy("place")
    assert slicing.cuts
    assert totals_df.select(
        *RUNNING_AGGREGATES[0].outputs, *RUNNING_AGGREGATES[1].outputs
    ).collect() == compute_running_aggregates_brute_force(rows)


def get_largest_task_share(df) -> float:
    """Return the largest partition's fraction of rows, hashing all columns so the optimizer cannot prune windows."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(2_000_000).selectExpr(
        "id", "if(id % 4 = 0, id div 400, -1) AS owner"
    )
    slicing = Slicing.measure(df, ["owner"], ["id"])
    counts_df = with_prior_totals(
        df, slicing, RunningAggregateSpec(sums={"earlier": "1"})
    )
    assert len(slicing.slices_by_hash) == 1
    assert get_largest_task_share(counts_df) < 0.25
    assert counts_df.filter("owner = -1 AND earlier <> id - id div 4 - 1").isEmpty()


def test_small_groups_are_not_sliced(spark):
    assert not Slicing.measure(
        spark.range(500_000).selectExpr("id", "id % 500 AS owner"), ["owner"], ["id"]
    ).splits


def test_slice_boundary_count_depends_on_partition_count_not_row_count(
    spark, as_if_huge
):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(Slicing.measure(spark.range(200_000), [], ["id"]).cuts)
        == 16 * num_partitions
    )


def test_query_planning_is_fast_with_max_slices(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(
        "cardsift.operators.slicing.HOT_GROUPS_PER_PARTITION", MAX_SLICES
    )
    df = materialize(spark.range(300_000).selectExpr("id", "id % 3 AS owner"))
    slicing = Slicing.measure(df, ["owner"], ["id"])
    joined_df = slicing.lookup(
        slicing.assign(df), df.filter("id < 3").selectExpr("owner", "1 AS found")
    )
    start_time = time.monotonic()
    joined_df.filter(f"{SLICE} > 5").explain()
    assert time.monotonic() - start_time < 10
    # The sample for each of the three groups may end with a partial slice.
    assert MAX_SLICES - 3 < len(slicing.cuts) <= MAX_SLICES


def test_salted_lookup_matches_each_row_once(spark, as_if_huge):
    df = spark.range(4_000).selectExpr("id", "if(id % 4 = 0, id, 8) AS owner")
    lookup_df = spark.range(0, 4_000, 8).selectExpr(
        "int(id) AS owner", "string(id) AS name"
    )
    slicing = Slicing.measure(df, ["owner"], ["id"])
    joined_df = slicing.lookup(slicing.assign(df), lookup_df).select("id", "name")
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "owner", "left").select("id", "name").collect()
    )


@pytest.mark.parametrize("size", [5, 32, 63, 64, 75])
def test_slice_id_equals_count_of_boundaries_at_or_before_row(spark, as_if_huge, size):
    slicing = Slicing.measure(spark.range(size), [], ["id"])
    bounds = [json.loads(bound)["id"] for bound in slicing.cuts]
    assert slicing.assign(spark.range(size)).collect() == [
        (n, sum(bound <= n for bound in bounds)) for n in range(size)
    ]


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), "position", ["id"]).collect() == []


@pytest.mark.parametrize("count", [0, 333, 500, 501])
def test_take_first_rows_is_exact_for_consecutive_64_bit_keys(spark, as_if_huge, count):
    df = spark.range(500).selectExpr(f"{2**62} + id * 7 % 500 AS txn_id")
    assert sorted(take_first_rows(df, count).collect()) == [
        (2**62 + i, i) for i in range(min(count, 500))
    ]


def test_key_at_position_returns_none_when_out_of_range(spark):
    assert key_at_position(spark.range(3), 3, key="id") is None
