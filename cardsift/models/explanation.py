"""Feature contributions that explain a linear model's alerts to the reviewing analyst."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import array_of, with_sql_columns, double_literal
from cardsift.models.training import FittedModel

RANKING_DIGITS = 6


def top_feature_contributions(
    matrix_df: DataFrame,
    model: FittedModel,
    feature_names: Sequence[str],
    threshold: float,
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` feature contributions to the log-odds of each payment scoring at least ``threshold``.

    A contribution is the feature's weight times its scaled value, so it is relative to the mean training payment.
    """
    if model.weights is None:
        raise ValueError("Only the alerts of a linear model can be explained.")
    # The pipeline overwrites ``features`` with the scaled values.
    alerts_df = model.pipeline.transform(
        with_sql_columns(matrix_df, {"unscaled": "features"})
    ).filter(F.col("score") >= threshold)
    contributions = array_of(
        (
            f"{double_literal(weight)} * features[{index}]"
            for index, weight in enumerate(model.weights)
        ),
        "DOUBLE",
    )
    reason_struct = f"(-round(term, {RANKING_DIGITS}) AS place, names[i] AS feature, unscaled[i] AS value, term AS term)"
    top_reasons = f"slice(sort_array(transform({contributions}, (term, i) -> {reason_struct})), 1, {top_k})"
    return (
        alerts_df.withColumn("names", F.lit(list(feature_names)))
        .selectExpr("txn_id", "score", f"posexplode({top_reasons}) AS (rank, reason)")
        .selectExpr(
            "txn_id",
            "rank + 1 AS reason_rank",
            "reason.feature",
            "reason.value AS feature_value",
            "reason.term AS contribution",
            "score",
        )
    )
