"""Tests that task count scales with table size and task size stays bounded, for any session partition count."""

import re
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest

from cardsift.operators.features import pack_features
from cardsift.operators.running import with_prior_sums
from cardsift.operators.scaling import Scaler
from cardsift.operators.slicing import Slicing
from cardsift.plans import checkpoint, diagnostics, features_sql, reports
from cardsift.plans.inputs import Inputs
from cardsift.session import PLANNER_SETTINGS, TASK_ROWS_SETTING
from cardsift.sources.incremental import UpsertTable
from cardsift.sources.storage import materialize, write_table
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import session_settings


def get_partition_sizes(df) -> list[int]:
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .value_counts()
        .field(1)
        .to_pylist()
    )


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_running_total_partition_size_stays_bounded_as_table_grows(
    spark, as_if_huge, size
):
    df = spark.range(size).selectExpr("id", "id DIV 20 AS key")
    with session_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        totals_df = with_prior_sums(df, ["key"], ["id"], {"before": "1"})
    assert max(get_partition_sizes(totals_df)) < 2_000
    assert totals_df.filter("before = id % 20").count() == size


def test_group_over_task_row_limit_is_sliced_despite_small_fraction_of_rows(
    spark, as_if_huge
):
    df = spark.range(200_000).selectExpr("id", "if(id % 100 = 0, -1, id) AS key")
    with session_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        slicing = Slicing.measure(df, ["key"], ["id"])
    assert slicing.tasks == pytest.approx(200, rel=0.1)
    assert df.filter(slicing.is_hot).count() == 2_000


@pytest.mark.parametrize("unset", [(), tuple(PLANNER_SETTINGS)])
def test_joins_preserve_history_partition_count(
    spark, awkward_tables, as_if_huge, unset
):
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith(("spark.cardsift", "spark.sql.autoBroadcast")):
            session.conf.set(name, value)
    for name in unset:
        session.conf.unset(name)
    inputs = Inputs(session, awkward_tables)
    session.conf.set(TASK_ROWS_SETTING, inputs.payments.count() // 20)
    features_df = pack_features(inputs.features)
    assert len(get_partition_sizes(features_df)) > 12
    assert_same_rows(features_df, run_sql(features_sql.FEATURE_TABLE, awkward_tables))


def default_session(spark):
    """Create a session without the library's planner settings, simulating a user-provided session."""
    session = spark.newSession()
    for name in PLANNER_SETTINGS:
        session.conf.unset(name)
    return session


@contextmanager
def recorded_queries(spark):
    """Yield a list that is populated on exit with the plan and modified configs of each query in the ``with`` block."""

    def get_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        queries = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        return [queries.apply(index) for index in range(queries.size())]

    last_execution_id = max(
        (query.executionId() for query in get_executions()), default=-1
    )
    query_details = []
    yield query_details
    new_queries = (
        query for query in get_executions() if query.executionId() > last_execution_id
    )
    query_details += (
        f"{query.physicalPlanDescription()}\n{query.modifiedConfigs().toString()}"
        for query in new_queries
    )


def test_table_writes_apply_planner_settings_in_default_session(
    spark, tmp_path, monkeypatch
):
    # Spark records only the settings that differ from those the application started with.
    monkeypatch.setitem(PLANNER_SETTINGS, "spark.sql.codegen.hugeMethodLimit", "7999")
    session = default_session(spark)
    original_conf = session.conf.getAll
    with recorded_queries(spark) as queries:
        write_table(materialize(session.range(3)), f"{tmp_path}/table")
    assert len(queries) == 2 and all(
        "hugeMethodLimit -> 7999" in query for query in queries
    )
    assert session.conf.getAll == original_conf


def get_shuffle_partition_counts(
    spark, job, data_dir: str, partition_keys: str
) -> set[int]:
    """Return the partition counts of the job's shuffles on these keys, with tasks sized so the payments need 30."""
    settings = {TASK_ROWS_SETTING: str(Inputs(spark, data_dir).payments.count() // 30)}
    with session_settings(spark, settings), recorded_queries(spark) as queries:
        job(spark, data_dir).write.format("noop").mode("overwrite").save()
    shuffles = re.findall(
        r"hashpartitioning\(([\w, ]+), (\d+)\)",
        re.sub(r"#\d+L?", "", "\n".join(queries)),
    )
    return {int(count) for columns, count in shuffles if columns == partition_keys}


def test_refresh_aggregates_prior_years_in_enough_partitions(
    spark, awkward_tables, tmp_path
):
    job = partial(checkpoint.refresh_latest_year, output_dir=tmp_path)
    assert (
        min(get_shuffle_partition_counts(spark, job, awkward_tables, "user_id, mcc"))
        >= 30
    )


def test_feature_drift_counts_values_in_enough_partitions(spark, awkward_tables):
    assert (
        min(
            get_shuffle_partition_counts(
                spark,
                diagnostics.feature_drift,
                awkward_tables,
                "txn_year, feature, value",
            )
        )
        >= 30
    )


def test_describe_features_counts_values_in_enough_partitions(spark, awkward_tables):
    assert (
        min(
            get_shuffle_partition_counts(
                spark, reports.describe_features, awkward_tables, "feature, value"
            )
        )
        >= 30
    )


def test_upsert_table_selects_latest_versions_with_bounded_partition_size(
    spark, tmp_path
):
    table = UpsertTable(f"{tmp_path}/table", keys=("id",))
    for batch_id in range(2):
        table.write(
            batch_id,
            spark.range(10_000 * batch_id, 30_000).selectExpr(
                "id", f"{batch_id} AS version"
            ),
        )
    with session_settings(spark, {TASK_ROWS_SETTING: "2000"}):
        current_df = table.current(spark)
    assert max(get_partition_sizes(current_df)) < 2_000
    assert (
        current_df.count()
        == current_df.filter("version = int(id >= 10000)").count()
        == 30_000
    )


def test_scaler_codegen_stays_under_jit_method_limit_in_default_session(spark):
    session, num_features = default_session(spark), 59
    feature_exprs = ", ".join(
        f"double(nullif(id, {index}))" for index in range(num_features)
    )
    matrix_df = session.range(3).selectExpr(f"array({feature_exprs}) AS features")
    scaled_df = Scaler(np.ones(num_features), np.full(num_features, 2.0)).transform(
        matrix_df
    )
    debug_package = getattr(
        getattr(session._jvm.org.apache.spark.sql.execution.debug, "package$"),
        "MODULE$",
    )
    generated_code = debug_package.codegenString(
        scaled_df._jdf.queryExecution().executedPlan()
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000
    assert scaled_df.collect()[2].features == [0.5, 0.5, -0.5] + [0.5] * (
        num_features - 3
    )


def test_card_day_aggregation_for_skewed_holders_uses_enough_partitions(
    spark, awkward_tables, as_if_huge
):
    def derive_features(spark, data_dir):
        return Inputs(spark, data_dir).features.limit(0)

    grain = "user_id, _slice, card_id, txn_date, merchant_state, mcc"
    assert (
        min(get_shuffle_partition_counts(spark, derive_features, awkward_tables, grain))
        >= 25
    )


@pytest.mark.parametrize("job", [reports.flag_lift, reports.flag_lift_by_year])
def test_card_day_totals_propagate_across_slices_in_enough_partitions(
    spark, awkward_tables, as_if_huge, job
):
    assert (
        min(
            get_shuffle_partition_counts(
                spark, job, awkward_tables, "user_id, card_id, txn_date"
            )
        )
        >= 25
    )
