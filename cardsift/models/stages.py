"""Pre- and post-processing stages. They are saved with the classifier, so a reloaded model applies the same steps."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from cardsift.functions.scalars import sigmoid
from cardsift.operators.scaling import Scaler


def replace_features(expr: str) -> SQLTransformer:
    """Build a stage that replaces the ``features`` array with a SQL expression, for imputation or scaling."""
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (features), {expr} AS features FROM __THIS__"
    )


def build_formula_pipeline(scaler: Scaler, terms: Sequence[str]) -> PipelineModel:
    """Build a model that computes ``log_odds`` as a sum of SQL terms over the scaled features."""
    log_odds_query = f"SELECT *, {' + '.join(terms)} AS log_odds FROM __THIS__"
    scoring_stage = SQLTransformer(
        statement=f"SELECT *, {sigmoid('log_odds')} AS score FROM ({log_odds_query})"
    )
    return PipelineModel([replace_features(scaler.scaled_features), scoring_stage])


class FeaturesToVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Converts the ``features`` array to the vector type that Spark ML estimators expect."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector("features"))


class FraudProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Extracts the positive-class probability of a Spark ML classifier as ``score``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", vector_to_array("probability")[1])
