"""Jobs that checkpoint the model table, resume from the checkpoint, and refresh a single year partition."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import to_aliased_columns
from cardsift.models.experiment import Experiment
from cardsift.operators.features import (
    feature_table,
    pack_features,
    prune,
    with_settings,
)
from cardsift.operators.history import aggregate_holder_totals
from cardsift.operators.matrix import CODES_SCHEMA, learn_category_codes
from cardsift.operators.split import TRAIN_QUANTILE, ClassCounts, YearSplit
from cardsift.plans.ingest import ValidationResult, publish_counts, quarantine_payments
from cardsift.plans.inputs import Inputs
from cardsift.session import shuffle_partitions_for_rows
from cardsift.settings import DEFAULT_SETTINGS, Settings
from cardsift.sources.model_table import ModelTableStore
from cardsift.sources.storage import count_files_and_bytes, scratch_scope, write_table
from cardsift.sources.tables import TXNS

log = logging.getLogger(__name__)


def load_split(store: ModelTableStore, quantile: float = TRAIN_QUANTILE) -> YearSplit:
    """Return the train/test split of a stored model table, caching the per-year counts in its manifest."""
    if "years" not in store.manifest():
        store.annotate(years=YearSplit.of(store.read()).years)
    counts_by_year = {
        int(year): ClassCounts(*counts)
        for year, counts in store.manifest()["years"].items()
    }
    return YearSplit.from_years(counts_by_year, quantile)


def load_experiment(
    store: ModelTableStore, quantile: float = TRAIN_QUANTILE
) -> Experiment:
    """Create an experiment from a stored model table. Category codes are fitted once and stored next to the table."""
    spark = store.spark
    model_df = store.read()
    codes_path = f"{store.folder}/{store.table.name}_codes"
    if store.manifest().get("codes") != count_files_and_bytes(spark, codes_path):
        with scratch_scope(spark):
            write_table(learn_category_codes(model_df), codes_path)
        store.annotate(codes=count_files_and_bytes(spark, codes_path))
    codes_df = spark.read.schema(CODES_SCHEMA).parquet(codes_path)
    return Experiment.on(model_df, split=load_split(store, quantile), codes=codes_df)


def store_model_table(
    store: ModelTableStore,
    features: DataFrame,
    source: dict,
    validation: ValidationResult,
) -> None:
    """Prune and write the features for input version ``source``, then publish the counts."""
    with shuffle_partitions_for_rows(store.spark, validation.counts["kept_rows"]):
        store.write(prune(features), source, validation.year_digests)
    yearly_counts = load_split(store).years.values()
    metrics = {
        "model_rows": sum(counts.rows for counts in yearly_counts),
        "frauds": sum(counts.frauds for counts in yearly_counts),
        "dropped_columns": len(features.columns) - len(store.table.columns),
    }
    publish_counts(store.spark, store.folder, store.table.name, metrics)


def build_model_table(inputs: Inputs, output_dir: str) -> ModelTableStore:
    """Quarantine invalid payments, then build and store the model table from the raw tables."""
    store = ModelTableStore(inputs.spark, output_dir)
    source = inputs.version()
    store_model_table(
        store, inputs.features, source, quarantine_payments(inputs.raw_txns, output_dir)
    )
    return store


def _is_same_input(stored: dict, current: dict, ignoring: str | None = None) -> bool:
    """Return whether two input versions match. Deleted raw tables do not count as a change."""
    current_files = {
        table: files
        for table, files in current["files"].items()
        if files and table != ignoring
    }
    return stored == current | {"files": stored["files"] | current_files}


def has_current_model_table(inputs: Inputs, output_dir: str) -> bool:
    """Return whether a complete model table is stored for the current input version and settings."""
    stored_version = ModelTableStore(inputs.spark, output_dir).verified_source()
    return stored_version is not None and _is_same_input(
        stored_version, inputs.version()
    )


def get_or_build_model_table(inputs: Inputs, output_dir: str) -> ModelTableStore:
    """Return the stored model table, building it first if it is missing, partially written, corrupt or stale."""
    if not has_current_model_table(inputs, output_dir):
        return build_model_table(inputs, output_dir)
    log.info("Reusing the model table in %s.", output_dir)
    return ModelTableStore(inputs.spark, output_dir)


def write_model_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Prune the feature table using the default column list, store it, and read it back in packed form."""
    inputs = Inputs(spark, input_dir, settings=settings)
    return pack_features(build_model_table(inputs, inputs.output(output_dir)).read())


def resume_from_checkpoint(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report the model table's totals and class balance by year and split, reusing the checkpoint if it is valid."""
    inputs = Inputs(spark, input_dir, settings=settings)
    store = get_or_build_model_table(inputs, inputs.output(output_dir))
    aggregations = {
        "n_rows": "count(*)",
        "frauds": "count_if(is_fraud = 1)",
        "amount_total": "sum(amount)",
        "rule_score_total": "sum(rule_score)",
    }
    split_df = load_split(store, settings.split_quantile).mark(store.read())
    return split_df.groupBy("txn_year", "split").agg(*to_aliased_columns(aggregations))


def refresh_latest_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute one year partition of the model table, by default the latest, using all earlier years as history.

    The table is considered up to date afterwards only if nothing that the other years depend on has changed.
    """
    inputs = Inputs(spark, input_dir, settings=settings)
    store = ModelTableStore(spark, inputs.output(output_dir))
    input_version = inputs.version()
    validation = quarantine_payments(inputs.raw_txns, store.folder)
    digests = validation.year_digests
    year = max(map(int, digests), default=0) if year is None else year
    if store.verified_source(but_for=year) is None:
        store_model_table(store, inputs.features, input_version, validation)

    manifest = store.manifest()
    changed_years = {int(y) for y, _ in manifest["digests"].items() ^ digests.items()}
    # A changed year also invalidates all later years, whose history features depend on it.
    stale_years = changed_years | {
        y for y in map(int, digests) if any(y > changed for changed in changed_years)
    }
    if stale_years - {year} or not _is_same_input(
        manifest["source"], input_version, ignoring=TXNS.name
    ):
        log.warning(
            "More than the payments of %d has changed, so the other years stay out of date.",
            year,
        )
        input_version, digests = (
            manifest["source"] | {"mixed": True},
            manifest["digests"],
        )

    year_df = inputs.payments.filter(f"txn_year = {year}")
    history_df = inputs.payments.filter(f"txn_year < {year}")
    with scratch_scope(spark), shuffle_partitions_for_rows(
        spark, validation.counts["kept_rows"]
    ):
        features = feature_table(
            year_df,
            inputs.cards,
            inputs.holders,
            earlier_days=aggregate_holder_totals(history_df),
        )
        store.replace_year(
            year, prune(with_settings(features, settings)), input_version, digests
        )
    return pack_features(store.read().filter(f"txn_year = {year}"))
