"""Jobs that clean, join and order the three raw tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import to_aliased_columns
from cardsift.operators.cleaning import IS_VALID, RAW_FRAUD, invalid_payments
from cardsift.operators.joins import coverage_by_year
from cardsift.operators.ordering import take_first_rows, time_and_input_positions
from cardsift.plans.inputs import Inputs
from cardsift.sources.storage import scratch_table, write_json, write_table

log = logging.getLogger(__name__)


def publish_counts(spark: SparkSession, output: str, step: str, counts: dict) -> None:
    """Log a step's counts and write them to ``counts/<step>.json`` in the output directory."""
    log.info(
        "%s: %s", step, ", ".join(f"{name}={value}" for name, value in counts.items())
    )
    write_json(spark, f"{output}/counts/{step}.json", counts)


class ValidationResult(NamedTuple):
    """Quarantined rows, valid and rejected counts, and a digest of each year's valid payments."""

    rejected: DataFrame
    counts: dict[str, int]
    year_digests: dict[str, str]


def quarantine_payments(raw_df: DataFrame, output: str) -> ValidationResult:
    """Write invalid payments to the quarantine table and publish valid and rejected counts, in one pass.

    Valid payments are aggregated to one row per year before the shuffle. The digests are independent of row order.
    """
    agg_exprs = {
        "size": "count(*)",
        "frauds": f"count_if({RAW_FRAUD})",
        "digest": "bit_xor(xxhash64(*))",
    }
    grouped = raw_df.groupBy(
        "txn_year",
        *to_aliased_columns(
            {"invalid": f"if({IS_VALID}, NULL, struct({', '.join(raw_df.columns)}))"}
        ),
    )
    with scratch_table(grouped.agg(*to_aliased_columns(agg_exprs))) as aggregated_df:
        invalid_df = aggregated_df.filter("invalid IS NOT NULL").selectExpr(
            "inline(array_repeat(invalid, int(size)))"
        )
        rejected_df = write_table(
            invalid_payments(invalid_df), f"{output}/quarantine/payments"
        )
        yearly_stats = aggregated_df.filter("invalid IS NULL").drop("invalid").collect()
    rejected_stats = rejected_df.selectExpr(
        *(f"{agg_exprs[name]} AS {name}" for name in ("size", "frauds"))
    ).first()
    valid_count = sum(row.size for row in yearly_stats)
    valid_fraud_count = sum(row.frauds for row in yearly_stats)
    counts = {
        "raw_rows": valid_count + rejected_stats.size,
        "raw_frauds": valid_fraud_count + rejected_stats.frauds,
        "kept_rows": valid_count,
        "kept_frauds": valid_fraud_count,
        "rejected_rows": rejected_stats.size,
    }
    publish_counts(raw_df.sparkSession, output, "cleaning", counts)
    return ValidationResult(
        rejected_df,
        counts,
        {str(row.txn_year): f"{row.size}:{row.digest}" for row in yearly_stats},
    )


def clean_txns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned valid payments. Invalid payments are quarantined instead of failing the job."""
    inputs = Inputs(spark, input_dir)
    quarantine_payments(inputs.raw_txns, inputs.output(output_dir, "clean_txns"))
    return inputs.payments


def rejected_txns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine payments with an unparseable date, time or amount, with all rejection reasons so they can be fixed."""
    inputs = Inputs(spark, input_dir)
    return quarantine_payments(
        inputs.raw_txns, inputs.output(output_dir, "rejected_txns")
    ).rejected


def clean_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per card, with the credit limit, month and yes/no fields parsed into typed columns."""
    return Inputs(spark, input_dir).cards


def clean_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per cardholder, with the income and debt fields parsed into typed columns."""
    return Inputs(spark, input_dir).holders


def join_wide_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join valid payments to cards and cardholders, excluding PII and sensitive columns."""
    return Inputs(spark, input_dir).wide


def join_coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payments per year with no matching card or cardholder, a duplicate card, or a date outside the card's validity."""
    inputs = Inputs(spark, input_dir)
    return coverage_by_year(inputs.payments, inputs.raw_cards, inputs.raw_holders)


def first_rows(
    spark: SparkSession, input_dir: str, max_rows: int = 1_000_000
) -> DataFrame:
    """Return the first ``max_rows`` raw payments in file order, with consecutive row numbers, for a trial run."""
    return take_first_rows(Inputs(spark, input_dir).raw_txns, max_rows)


def chronological_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each payment's position when sorted by cardholder and time, its input position and a late-arrival flag."""
    return time_and_input_positions(Inputs(spark, input_dir).payments)
