"""Tests for checkpoint reuse, recovery and incremental updates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsift.plans import checkpoint, checkpoint_sql, loads, loads_sql
from cardsift.plans.inputs import Inputs
from cardsift.plans.preparation import prepare_experiment
from cardsift.settings import Settings
from cardsift.sources import model_table
from cardsift.sources.incremental import UpsertTable
from cardsift.sources.model_table import MODEL_TABLE, ModelTableStore
from cardsift.sources.storage import materialize
from cardsift.sources.tables import TXNS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import append_table_file, make_payment, write_tables


@pytest.fixture
def stored(spark, tmp_path) -> tuple[str, str]:
    """Write the raw tables and their model table, and return the input and output directories."""
    txns = [
        make_payment(txn_id, txn_year=2016 + txn_id % 4, amount=f"${txn_id}")
        for txn_id in range(20)
    ]
    input_dir = write_tables(
        tmp_path / "in", txns, [made_up.make_card()], [made_up.make_holder()]
    )
    output_dir = f"{tmp_path}/out"
    checkpoint.write_model_table(spark, input_dir, output_dir)
    return input_dir, output_dir


def get_data_file_mtimes(output_dir: str, year_glob: str = "*") -> dict[Path, int]:
    files = Path(MODEL_TABLE.path(output_dir)).glob(f"txn_year={year_glob}/*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}


def assert_resumes_correctly(spark, input_dir: str, output_dir: str) -> None:
    resumed_df = checkpoint.resume_from_checkpoint(spark, input_dir, output_dir)
    assert_same_rows(resumed_df, run_sql(checkpoint_sql.YEAR_TOTALS, input_dir))


def test_complete_table_is_reused_even_without_raw_tables(spark, stored, tmp_path):
    input_dir, output_dir = stored
    original_mtimes = get_data_file_mtimes(output_dir)
    assert_resumes_correctly(spark, input_dir, output_dir)
    resumed_df = checkpoint.resume_from_checkpoint(spark, tmp_path / "gone", output_dir)
    assert_same_rows(resumed_df, run_sql(checkpoint_sql.YEAR_TOTALS, input_dir))
    assert get_data_file_mtimes(output_dir) == original_mtimes


def test_corrupted_table_is_rebuilt(spark, stored):
    input_dir, output_dir = stored
    next(iter(get_data_file_mtimes(output_dir))).write_bytes(b"cut short")
    assert_resumes_correctly(spark, input_dir, output_dir)


def test_partially_written_table_is_rebuilt(spark, stored, monkeypatch):
    input_dir, output_dir = stored
    original_write = model_table.write_table

    def write_partial_then_fail(df, path, **options):
        original_write(df.filter("txn_id < 10"), path, **options)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(model_table, "write_table", write_partial_then_fail)
        checkpoint.write_model_table(spark, input_dir, output_dir)
    assert_resumes_correctly(spark, input_dir, output_dir)


def test_schema_mismatch_fails_verification(spark, stored, monkeypatch):
    store = ModelTableStore(spark, stored[1])
    assert store.verified_source() is not None
    monkeypatch.setitem(MODEL_TABLE.columns, "rule_score", "double")
    assert store.verified_source() is None


def test_different_input_triggers_full_overwrite(spark, stored, tmp_path):
    other_input_dir = write_tables(
        tmp_path / "other", [make_payment(99, txn_year=2001)]
    )
    assert_resumes_correctly(spark, other_input_dir, stored[1])


def test_refreshing_latest_year_preserves_other_partitions(spark, stored):
    input_dir, output_dir = stored
    closed_year_mtimes = get_data_file_mtimes(output_dir, "201[678]")
    append_table_file(
        input_dir, TXNS, [make_payment(50, txn_year=2019, txn_month=1, amount="$500")]
    )
    for _ in range(2):
        refreshed_df = checkpoint.refresh_latest_year(spark, input_dir, output_dir)
        assert_same_rows(refreshed_df, run_sql(checkpoint_sql.LATEST_YEAR, input_dir))
    assert_resumes_correctly(spark, input_dir, output_dir)
    assert get_data_file_mtimes(output_dir, "201[678]") == closed_year_mtimes


def test_late_data_in_closed_year_keeps_table_stale(spark, stored):
    input_dir, output_dir = stored
    append_table_file(input_dir, TXNS, [make_payment(50, txn_year=2016)])
    checkpoint.refresh_latest_year(spark, input_dir, output_dir)
    assert not checkpoint.has_current_model_table(Inputs(spark, input_dir), output_dir)


def test_updated_amount_in_closed_year_keeps_table_stale(spark, stored):
    input_dir, output_dir = stored
    txns = [
        make_payment(txn_id, txn_year=2016 + txn_id % 4, amount=f"${txn_id or 9}")
        for txn_id in range(20)
    ]
    pq.write_table(
        made_up.as_arrow(TXNS, txns), f"{TXNS.path(input_dir)}/part-000.parquet"
    )
    for _ in range(2):
        checkpoint.refresh_latest_year(spark, input_dir, output_dir)
        assert not checkpoint.has_current_model_table(
            Inputs(spark, input_dir), output_dir
        )
    assert_resumes_correctly(spark, input_dir, output_dir)


def test_refreshing_changed_earlier_year_leaves_later_years_stale(spark, stored):
    input_dir, output_dir = stored
    append_table_file(input_dir, TXNS, [make_payment(50, txn_year=2017)])
    checkpoint.refresh_latest_year(spark, input_dir, output_dir, year=2017)
    assert not checkpoint.has_current_model_table(Inputs(spark, input_dir), output_dir)


def test_failed_refresh_is_retried_without_rewriting_closed_years(spark, stored):
    input_dir, output_dir = stored
    closed_year_mtimes = get_data_file_mtimes(output_dir, "201[678]")
    store = ModelTableStore(spark, output_dir)
    failing_df = materialize(store.read()).withColumn(
        "mcc", F.raise_error("stopped on purpose").cast("int")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        store.replace_year(2019, failing_df, {}, {})
    assert store.verified_source() is None

    assert_same_rows(
        checkpoint.refresh_latest_year(spark, input_dir, output_dir),
        run_sql(checkpoint_sql.LATEST_YEAR, input_dir),
    )
    assert_resumes_correctly(spark, input_dir, output_dir)
    assert get_data_file_mtimes(output_dir, "201[678]") == closed_year_mtimes


def test_second_experiment_reuses_features_and_category_codes(
    spark, stored, monkeypatch
):
    first_experiment = prepare_experiment(spark, *stored)
    monkeypatch.delattr(Inputs, "features")
    monkeypatch.delattr(checkpoint, "learn_category_codes")
    assert_same_rows(prepare_experiment(spark, *stored).matrix, first_experiment.matrix)


def test_changed_settings_invalidate_checkpoint(spark, stored):
    totals_df = checkpoint.resume_from_checkpoint(
        spark, *stored, Settings(rule_points={"is_working_hours": 7})
    )
    assert [row.rule_score_total for row in totals_df.collect()] == [35] * 4
    assert_resumes_correctly(spark, *stored)


def test_history_feature_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    expected = run_sql(loads_sql.MERGED_HISTORY, awkward_tables)
    for _ in range(2):
        assert_same_rows(
            loads.upsert_history_features(spark, awkward_tables, tmp_path), expected
        )

    loads.merge_load(Inputs(spark, awkward_tables).payments, str(tmp_path))
    merged_df = loads.read_history_features(spark, str(tmp_path))
    assert_same_rows(
        merged_df.filter("action = 'unchanged'").drop("action"),
        expected.drop_columns("action"),
    )


def test_readers_skip_uncommitted_batch(spark, tmp_path):
    table = UpsertTable(str(tmp_path), keys=("id",))
    table.write(0, spark.range(3).selectExpr("id", "'old' AS value"))
    table.write(1, spark.range(2, 4).selectExpr("id", "'new' AS value"))
    spark.range(9).selectExpr("id", "'unfinished' AS value").write.parquet(
        f"{tmp_path}/batch=2"
    )
    assert sorted(table.current(spark).collect()) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_readers_use_snapshot_instead_of_compacted_batches(spark, tmp_path):
    table = UpsertTable(f"{tmp_path}/table", keys=("id",))
    for batch_id in range(4):
        table.write(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS version"
            ),
        )
        table.compact(spark, min_batches=3)
        assert sorted(table.current(spark).collect()) == [
            (key, min(key, batch_id)) for key in range(batch_id + 2)
        ]
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.current(spark).inputFiles()
    }
    assert scanned_dirs == {"table_snapshots/batch=2", "table/batch=3"}
