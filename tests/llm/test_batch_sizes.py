"""Test that the pipeline sends small Arrow batches to Python UDFs, regardless of the consumer's session config."""

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F


def test_masking_limits_arrow_batch_size(spark, monkeypatch):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    batch_bytes_udf = F.arrow_udf(get_batch_bytes, "bigint")
    monkeypatch.setattr(
        corpus_pipeline,
        "mask_personal_data",
        lambda docs: docs.withColumn("held", batch_bytes_udf("text")),
    )
    docs = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id || ' words ', 500) AS text"
    )
    original_conf = spark.conf.getAll
    row_count, max_batch_bytes = (
        corpus_pipeline.mask_identifiers(spark, docs, "")
        .selectExpr("count(*)", "max(held)")
        .first()
    )
    assert row_count == 2_000 and max_batch_bytes < 2 << 20
    assert spark.conf.getAll == original_conf
