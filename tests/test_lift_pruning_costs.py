"""Tests that lift-based feature pruning writes its wide table only once."""

from cardsift.operators.features import prune
from cardsift.plans import reports
from cardsift.plans.inputs import Inputs
from cardsift.sources import storage
from tests.comparison import assert_same_rows


def track_scratch_columns(monkeypatch) -> set[str]:
    """Return a set that accumulates the column names of all subsequently written scratch tables."""
    columns = set()
    original_write = storage._write_scratch

    def record_and_write(df):
        columns.update(df.columns)
        return original_write(df)

    monkeypatch.setattr(storage, "_write_scratch", record_and_write)
    return columns


def test_pruned_table_is_written_without_scratch_copy(
    spark, awkward_tables, tmp_path, monkeypatch
):
    scratch_columns = track_scratch_columns(monkeypatch)
    report_rows = reports.prune_by_lift(spark, awkward_tables, tmp_path).collect()
    assert scratch_columns and "txn_id" not in scratch_columns
    expected_df = prune(
        Inputs(spark, awkward_tables).features,
        [row.flag for row in report_rows if row.kept_by_rule],
    )
    actual_df = spark.read.parquet(f"{tmp_path}/model_table_by_lift")
    assert set(actual_df.columns) == set(expected_df.columns)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
