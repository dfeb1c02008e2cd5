"""Spark tuning settings for these jobs. None of them affects results, and jobs restore the session config."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression is slow on tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One study generates more classes than the default cache holds, and each miss costs a recompile and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Tuned for data that fits on a single machine: many short tasks over small files.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}

PLANNER_SETTINGS = {
    # The JVM never JIT-compiles methods above this size. A stage with 70 features exceeds it and would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets the card join reuse the cardholder partitioning from the history windows, avoiding another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# The history windows and joins run several sorts in one task, which together use about 3 KB per payment.
TASK_ROWS_SETTING = "spark.cardsift.taskRows"
TASK_ROWS = 250_000
# A task that only scans and shuffles buffers each row once, so it can handle several times as many rows.
SORTS_PER_SCAN = 4


def get_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows with bounded memory per task."""
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping any that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tuned_planner(spark: SparkSession) -> AbstractContextManager[None]:
    """Use ``PLANNER_SETTINGS`` as defaults within a ``with`` block, including on an externally created session."""
    return unless_chosen(spark, PLANNER_SETTINGS)


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``num_partitions`` shuffle partitions within a ``with`` block. Small partitions are coalesced.

    Upstream scans also get more partitions. Spark sizes those by compressed bytes, which can mean millions of
    payments each, and a task buffers all its partial aggregates and, in a wide shuffle, all its rows until it ends.
    """
    overrides = {}
    scan_partitions = math.ceil(num_partitions / SORTS_PER_SCAN)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    if scan_partitions > spark.sparkContext.defaultParallelism:
        overrides["spark.sql.files.minPartitionNum"] = str(scan_partitions)
    return unless_chosen(spark, overrides)


def shuffle_partitions_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Use enough scan and shuffle partitions for ``row_count`` rows within a ``with`` block."""
    return min_shuffle_partitions(spark, get_task_count(spark, row_count))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("cardsift").config(
        map=STARTUP_SETTINGS | PLANNER_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
