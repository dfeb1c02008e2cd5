"""Tests that streaming results match batch results, regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsift.errors import SchemaError
from cardsift.plans import ingest_sql
from cardsift.sources.incremental import UpsertTable
from cardsift.sources.storage import default_output
from cardsift.sources.tables import SCORES, TXNS
from cardsift.streaming import history, history_sql, monitors, monitors_sql
from cardsift.streaming.ingest import stream_ingest_payments
from cardsift.streaming.runner import FILES_PER_BATCH_SETTING, ROCKSDB_STATE_SETTINGS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import session_settings
from tests.made_up import append_table_file, make_payment, write_tables

PAYMENT_STREAMS = {
    stream_ingest_payments: ingest_sql.WIDE_TABLE,
    monitors.stream_daily_fraud_rate: monitors_sql.DAILY_FRAUD_RATE,
    monitors.stream_flag_lift: monitors_sql.HISTORY_FREE_LIFT,
    monitors.stream_holder_profiles: monitors_sql.HOLDER_PROFILES,
    history.stream_card_day_alerts: history_sql.CARD_DAY_ALERTS,
    history.stream_spend_history: history_sql.HOLDER_HISTORY,
    history.stream_risk_rules: history_sql.RULE_SCORES,
}


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        yield


def split_into_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def write_with_dimension_tables(data_dir: Path, txns: list[dict]) -> str:
    return write_tables(
        data_dir, txns, made_up.make_edge_case_cards(), made_up.make_edge_case_holders()
    )


@pytest.mark.parametrize("job", PAYMENT_STREAMS, ids=lambda job: job.__name__)
def test_restarted_stream_processes_late_files(spark, as_if_huge, tmp_path, job):
    first_batch, late_batch = split_into_batches(made_up.make_edge_case_payments(), 2)
    data_dir = write_with_dimension_tables(tmp_path / "in", first_batch)
    assert_same_rows(job(spark, data_dir), run_sql(PAYMENT_STREAMS[job], data_dir))

    append_table_file(data_dir, TXNS, late_batch)
    assert_same_rows(job(spark, data_dir), run_sql(PAYMENT_STREAMS[job], data_dir))
    commits = Path(urlparse(default_output(spark, data_dir)).path).glob(
        "*/*/progress/commits/[0-9]"
    )
    assert sorted(commit.name for commit in commits) == ["0", "1"]


def test_stream_reprocesses_input_when_processed_file_is_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path, [make_payment(0)])
    monitors.stream_daily_fraud_rate(spark, data_dir)
    pq.write_table(
        made_up.as_arrow(TXNS, [make_payment(1), make_payment(2)]),
        f"{TXNS.path(data_dir)}/part-000.parquet",
    )
    assert monitors.stream_daily_fraud_rate(spark, data_dir).first().payments == 2


@pytest.mark.parametrize(
    "chosen",
    [
        None,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    ],
)
def test_unbounded_state_uses_rocksdb_unless_provider_is_configured(
    spark, tmp_path, chosen
):
    (conf_key,) = ROCKSDB_STATE_SETTINGS
    with session_settings(spark, {conf_key: chosen} if chosen else {}):
        monitors.stream_holder_profiles(
            spark, write_tables(tmp_path / "in", [make_payment(0)]), tmp_path
        )
        assert spark.conf.get(conf_key, None) == chosen
    assert (chosen or ROCKSDB_STATE_SETTINGS[conf_key]) in (
        tmp_path / "holder_profiles/progress/offsets/0"
    ).read_text()


def test_streaming_single_file_table_is_idempotent(spark, small_tables, tmp_path):
    for _ in range(2):
        wide_df = stream_ingest_payments(spark, small_tables, tmp_path)
        quarantine_df = spark.read.parquet(
            f"{tmp_path}/ingest_payments/quarantine"
        ).drop("batch")
        assert_same_rows(wide_df, run_sql(ingest_sql.WIDE_TABLE, small_tables))
        assert_same_rows(quarantine_df, run_sql(ingest_sql.REJECTED_TXNS, small_tables))


def test_stream_reads_table_partitioned_by_year(spark, awkward_tables, tmp_path):
    TXNS.read(spark, awkward_tables).write.partitionBy("txn_year").parquet(
        TXNS.path(tmp_path)
    )
    daily_rates_df = monitors.stream_daily_fraud_rate(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        daily_rates_df, run_sql(monitors_sql.DAILY_FRAUD_RATE, awkward_tables)
    )


def test_stream_raises_schema_error_on_missing_column(spark, awkward_tables, tmp_path):
    TXNS.read(spark, awkward_tables).drop("amount").write.parquet(TXNS.path(tmp_path))
    with pytest.raises(SchemaError, match="amount"):
        monitors.stream_daily_fraud_rate(spark, tmp_path, tmp_path / "out")


def test_batch_retry_is_idempotent_after_post_write_failure(
    spark, tmp_path, monkeypatch
):
    first_batch, *remaining_batches = split_into_batches(
        made_up.make_edge_case_payments(), 3
    )
    data_dir = write_with_dimension_tables(tmp_path / "in", first_batch)
    output_dir = tmp_path / "out"
    for batch_rows in remaining_batches:
        append_table_file(data_dir, TXNS, batch_rows)
    original_write = UpsertTable.write

    def write_then_fail(table, batch_id, df):
        original_write(table, batch_id, df)
        if batch_id == 1:
            raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(UpsertTable, "write", write_then_fail)
        history.stream_spend_history(spark, data_dir, output_dir)

    assert_same_rows(
        history.stream_spend_history(spark, data_dir, output_dir),
        run_sql(history_sql.HOLDER_HISTORY, data_dir),
    )


def test_late_payment_rewrites_only_subsequent_rows(spark, tmp_path):
    on_time = [
        make_payment(0, txn_day=1),
        make_payment(1, txn_day=3),
        make_payment(2, txn_day=4),
        make_payment(3, user_id=5, txn_day=9),
    ]
    data_dir = write_tables(tmp_path / "in", on_time)
    history.stream_spend_history(spark, data_dir, tmp_path)
    append_table_file(data_dir, TXNS, [make_payment(4, txn_day=2)])

    counts = {
        row.txn_id: row.prior_count
        for row in history.stream_spend_history(spark, data_dir, tmp_path).collect()
    }
    rewritten_df = spark.read.parquet(f"{tmp_path}/spend_history/results/batch=1")
    assert counts == {0: 0, 4: 1, 1: 2, 2: 3, 3: 0}
    assert {row.txn_id for row in rewritten_df.collect()} == {4, 1, 2}


def test_model_quality_deduplicates_across_batches(spark, tmp_path):
    first_batch, second_batch = split_into_batches(made_up.make_edge_case_scores(), 2)
    data_dir = write_tables(tmp_path / "in", scores=first_batch)
    append_table_file(data_dir, SCORES, second_batch)
    expected = run_sql(monitors_sql.MODEL_QUALITY, data_dir)
    assert_same_rows(monitors.stream_model_quality(spark, data_dir, tmp_path), expected)

    append_table_file(data_dir, SCORES, first_batch)
    assert_same_rows(monitors.stream_model_quality(spark, data_dir, tmp_path), expected)


def test_model_quality_preserves_threshold_after_restart(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", scores=[made_up.score(0, 0.9, 1), made_up.score(1, 0.5, 0)]
    )
    monitors.stream_model_quality(spark, data_dir)
    append_table_file(
        data_dir, SCORES, [made_up.score(case_id, 0.1, 1) for case_id in range(2, 12)]
    )

    monthly_metrics = monitors.stream_model_quality(spark, data_dir).first()
    assert (
        monthly_metrics.tp,
        monthly_metrics.fp,
        monthly_metrics.fn,
        monthly_metrics.tn,
    ) == (1, 0, 10, 1)
