"""Tests that scan parallelism scales with the number of payments, regardless of compression ratio."""

from pathlib import Path
from unittest.mock import patch

from cardsift.plans import preparation
from cardsift.session import TASK_ROWS_SETTING
from cardsift.sources.tables import TXNS
from tests import made_up


def measure_largest_scan_task(spark, job, data_dir: Path) -> tuple[int, int]:
    """Return the maximum rows read by a task that shuffles every input row, and the number of payments per core."""
    rows_per_core, sc = 400, spark.sparkContext
    rows = [
        made_up.make_payment(
            i,
            user_id=i // 5,
            txn_year=2018 + i % 10 // 9,
            is_fraud="No" if i % 7 else "Yes",
        )
        for i in range(rows_per_core * sc.defaultParallelism)
    ]
    made_up.write_tables(
        data_dir, cards=[made_up.make_card()], holders=[made_up.make_holder(0)]
    )
    for start in range(0, len(rows), 20):
        made_up.append_table_file(data_dir, TXNS, rows[start : start + 20])
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 140)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    sc.setLocalProperty("spark.jobGroup.id", str(data_dir))
    try:
        with patch("cardsift.session.SORTS_PER_SCAN", 1):
            job(session, str(data_dir)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    task_row_counts = []
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(data_dir)))
    for stage_id in {
        stage_id for job_info in job_infos for stage_id in job_info.stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            if (
                rows_read := metrics.inputMetrics().recordsRead()
            ) == metrics.shuffleWriteMetrics().recordsWritten():
                task_row_counts.append(rows_read)
    assert sum(task_row_counts) >= len(rows)
    return max(task_row_counts), rows_per_core


def test_fit_scaler_limits_rows_per_scan_task(spark, tmp_path):
    max_task_rows, rows_per_core = measure_largest_scan_task(
        spark, preparation.fit_scaler, tmp_path
    )
    assert 0 < max_task_rows <= rows_per_core / 2
