"""Streaming validation and enrichment of incoming payments."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.cleaning import invalid_payments, clean_payments
from cardsift.operators.joins import build_wide_table
from cardsift.streaming.runner import TXNS_AND_DIMENSIONS, StreamJob


def enriched_stream(job: StreamJob) -> DataFrame:
    """Join valid incoming payments to cards and cardholders, using existing files to detect skewed cardholder keys."""
    inputs = job.inputs
    return build_wide_table(
        clean_payments(job.source()),
        inputs.cards,
        inputs.holders,
        typical=inputs.raw_txns,
    )


def stream_ingest_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming payment exactly once to the wide table, or quarantine it with its rejection reasons."""
    job = StreamJob(
        "ingest_payments", spark, input_dir, output_dir, TXNS_AND_DIMENSIONS
    )

    def enrich_batch(raw_df: DataFrame) -> DataFrame:
        return build_wide_table(
            clean_payments(raw_df), job.inputs.cards, job.inputs.holders, typical=raw_df
        )

    return job.append(
        job.source(), {"quarantine": invalid_payments, "wide_table": enrich_batch}
    )["wide_table"]
