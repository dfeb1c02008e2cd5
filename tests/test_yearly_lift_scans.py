"""Tests that scan parallelism in the yearly lift report scales with the number of payments."""

from cardsift.plans import reports
from tests.test_scan_sizes import measure_largest_scan_task


def test_flag_lift_by_year_limits_rows_per_scan_task(spark, tmp_path):
    max_task_rows, rows_per_core = measure_largest_scan_task(
        spark, reports.flag_lift_by_year, tmp_path
    )
    assert 0 < max_task_rows <= rows_per_core / 2
