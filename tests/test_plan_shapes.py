"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from cardsift.operators.features import pack_features
from cardsift.operators.joins import MAX_BROADCAST_BYTES_SETTING, broadcast_if_small
from cardsift.operators.slicing import Slicing
from cardsift.plans import evaluation, features, features_sql, ingest, reports
from cardsift.plans.inputs import Inputs
from cardsift.session import PLANNER_SETTINGS
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import session_settings


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_main_input_shuffles(plan_text: str) -> int:
    """Count the shuffles between the plan root and the first scan (the left input of every join and union)."""
    return plan_text[: plan_text.index("FileScan")].count("Exchange ")


def test_payments_are_shuffled_once_for_all_windows_and_joins(
    spark, awkward_tables, as_if_huge, plan
):
    plan_text = plan(Inputs(spark, awkward_tables).features)
    assert plan_text.count("SortMergeJoin") == 2
    assert count_main_input_shuffles(plan_text) == 1
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, _slice#", plan_text)
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan_text)


def test_card_join_preserves_salted_partitioning(
    spark, awkward_tables, as_if_huge, plan
):
    plan_text = plan(features.card_features(spark, awkward_tables))
    assert count_main_input_shuffles(plan_text) == 1
    assert "_slice" in re.search("Exchange .*", plan_text)[0]


def test_skewed_holder_with_many_cards_is_sliced_by_card(
    spark, awkward_tables, as_if_huge, plan, monkeypatch
):
    monkeypatch.setattr("cardsift.operators.joins.MAX_CARD_COPIES", 10)
    df = pack_features(Inputs(spark, awkward_tables).features)
    assert re.search(
        r"hashpartitioning\(user_id#\d+L, card_id#\d+L, _slice#",
        re.search("Exchange .*", plan(df))[0],
    )
    assert_same_rows(df, run_sql(features_sql.FEATURE_TABLE, awkward_tables))


def test_small_dimensions_are_joined_without_shuffling_payments(
    spark, small_tables, plan
):
    assert (
        count_main_input_shuffles(plan(ingest.join_wide_table(spark, small_tables)))
        == 0
    )


@pytest.mark.parametrize(
    "job", [ingest.chronological_order, evaluation.pr_curve, reports.describe_features]
)
def test_global_ordering_avoids_single_partition_bottleneck(
    spark, awkward_tables, as_if_huge, plan, job
):
    plan_text = plan(job(spark, awkward_tables))
    assert re.search(r"Exchange hashpartitioning\(.*_slice#", plan_text)
    assert not re.search("NestedLoop|Cartesian", plan_text)
    # Only per-slice aggregates may be shuffled to a single partition.
    for child_node in re.findall(r"SinglePartition.*\n(.*)", plan_text):
        assert re.search(r"HashAggregate\(keys=\[_slice#\d+\]", child_node)


def test_unused_columns_are_pruned_from_scans(spark, small_tables, plan):
    schemas = re.findall(
        "ReadSchema: (.*)",
        plan(features.amount_features(spark, small_tables), "formatted"),
    )
    assert schemas == [
        "struct<txn_id:bigint,txn_year:int,txn_month:int,txn_day:int,txn_time:string,amount:string>"
    ]
    lift_plan = plan(reports.flag_lift(spark, small_tables), "formatted")
    assert not re.search("card_number|cvv:|person|merchant_name", lift_plan)


def test_history_job_prunes_unused_windows(spark, small_tables, plan):
    assert plan(features.spend_history(spark, small_tables)).count("Window ") == 1


def test_row_limit_filter_is_pushed_down_to_scan(spark, small_tables, plan):
    plan_text = plan(ingest.first_rows(spark, small_tables, 10), "formatted")
    assert re.search(r"PushedFilters: .*LessThan\(txn_id", plan_text)


def test_hot_keys_are_detected_when_downsampling_for_many_partitions(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("cardsift.operators.slicing.MANY_PARTITIONS", 1)
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    slicing = Slicing.measure(df, ["key"], ["id"])
    assert df.filter(slicing.is_hot).count() == 30_000 and len(slicing.cuts) > 30


def test_sliced_feature_build_scans_payments_four_times(
    spark, awkward_tables, as_if_huge, tmp_path
):
    def get_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        queries = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            query.executionId(): query.physicalPlanDescription()
            for query in map(queries.apply, range(queries.size()))
        }

    last_execution_id = max(get_plans(), default=-1)
    features.build_feature_table(spark, awkward_tables, tmp_path).write.format(
        "noop"
    ).mode("overwrite").save()
    scan_count = 0
    for plan_text in (
        text
        for execution_id, text in get_plans().items()
        if execution_id > last_execution_id
    ):
        node_ids = re.findall(
            r"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation: .*card_txns", plan_text
        )
        scan_count += sum(
            f"({node_id})\n" in plan_text.partition("== Initial Plan ==")[0]
            for node_id in node_ids
        )
    assert scan_count == 4


def test_job_leaves_session_config_unchanged(spark, small_tables, tmp_path):
    session = spark.newSession()
    for name in PLANNER_SETTINGS:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    features.build_feature_table(session, small_tables, tmp_path)
    assert session.conf.getAll == original_conf


def test_table_is_broadcast_only_if_measured_size_is_within_limit(spark, plan):
    large_df = spark.range(10**9)
    summary_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS note")
    assert "BroadcastHashJoin" in plan(
        large_df.join(broadcast_if_small(summary_df), "id")
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "50000"}):
        assert "Broadcast" not in plan(
            large_df.join(broadcast_if_small(summary_df), "id")
        )
