"""Tests that joins on summaries too large to broadcast avoid partition skew and return the same rows."""

import pytest
from pyspark.sql import functions as F

from cardsift.operators.joins import Summary
from cardsift.streaming import monitors, monitors_sql
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_spread_across_partitions_without_aqe(
    spark, huge_summaries, how
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 4 > 0 THEN 1 WHEN id > 99 THEN id % 999 END AS key"
    )
    summary_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Summary.of(summary_df).join_to(skewed_df, ["key"], ["id"], how)
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 7_500
        )
    assert_same_rows(joined_df, skewed_df.join(summary_df, "key", how))


def test_salted_stream_static_join_matches_reference_sql(
    spark, small_tables, huge_summaries, tmp_path
):
    quality_df = monitors.stream_model_quality(spark, small_tables, tmp_path)
    assert_same_rows(quality_df, run_sql(monitors_sql.MODEL_QUALITY, small_tables))
