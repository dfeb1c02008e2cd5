"""Model table preprocessing: train/test split, category encoding, feature matrix, scaling and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns
from cardsift.models.experiment import Experiment
from cardsift.operators import matrix, profiling
from cardsift.operators.correlation import pairwise_correlations
from cardsift.operators.matrix import MODEL_FEATURES
from cardsift.operators.scaling import ClassMoments, compute_scaler_stats
from cardsift.operators.split import TRAIN_QUANTILE, YearSplit, balanced_class_weights
from cardsift.plans.checkpoint import get_or_build_model_table, load_experiment
from cardsift.plans.inputs import Inputs
from cardsift.settings import DEFAULT_SETTINGS, Settings

MATRIX_COLUMNS = ("txn_id", "split", "label", "features")
NUM_FEATURES = len(MODEL_FEATURES)


def prepare_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Experiment:
    """Load an experiment from the stored model table, recomputing features only if the table is missing or stale."""
    inputs = Inputs(spark, input_dir, settings=settings)
    return load_experiment(
        get_or_build_model_table(inputs, inputs.output(output_dir)),
        settings.split_quantile,
    )


def temporal_split(
    spark: SparkSession, input_dir: str, quantile: float = TRAIN_QUANTILE
) -> DataFrame:
    """Assign each payment to 'train' or 'test'. The last training year is the year at ``quantile`` of all payments."""
    payments = Inputs(spark, input_dir).payments
    split = YearSplit.of(payments, quantile)
    return split.mark(
        payments.select(
            "txn_id", "txn_year", F.lit(split.cut_year).cast("int").alias("cut_year")
        )
    )


def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute class weights that balance fraud and non-fraud in the training set."""
    return balanced_class_weights(Inputs(spark, input_dir).payments)


def category_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the integer encodings of card brand, card type and gender used by the models."""
    return matrix.learn_category_codes(Inputs(spark, input_dir).wide)


def feature_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the numeric feature matrix: label, train/test split and the 59 unscaled features, sorted by name."""
    experiment = prepare_experiment(spark, input_dir)
    return experiment.split.mark(experiment.matrix).select(*MATRIX_COLUMNS)


def fit_scaler(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit each feature's centre and scale on the training set only."""
    return compute_scaler_stats(
        prepare_experiment(spark, input_dir).train_rows, MODEL_FEATURES
    )


def scaled_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the feature matrix for both splits, imputed and standardised with the training statistics."""
    experiment = prepare_experiment(spark, input_dir)
    scaled_df = (
        ClassMoments.of(experiment.train_rows, NUM_FEATURES)
        .scaler()
        .transform(experiment.matrix)
    )
    return experiment.split.mark(scaled_df).select(*MATRIX_COLUMNS)


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations on the training set to identify redundant model features."""
    train_df = prepare_experiment(spark, input_dir).train_rows
    return pairwise_correlations(
        with_sql_columns(
            train_df, {"features": matrix.fill_nulls_expr(NUM_FEATURES, 0)}
        ),
        MODEL_FEATURES,
    )


def approx_describe_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile all model features for the train and test splits in one pass, with approximate quartiles."""
    return profiling.describe_approximately(
        feature_matrix(spark, input_dir), MODEL_FEATURES, by=["split"]
    )
