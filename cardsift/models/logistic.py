"""Class-balanced logistic regression with an L2 penalty."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from cardsift.functions.scalars import log_loss, double_literal
from cardsift.models.newton import Solution, solve_newton
from cardsift.models.stages import FeaturesToVector, build_formula_pipeline
from cardsift.models.training import FittedModel, TrainingSet
from cardsift.sources.tables import create_small_dataframe

LOSS_WEIGHT = 0.1
MAX_ITERATIONS = 300


def _solve(train: TrainingSet, loss_weight: float, max_iterations: int) -> Solution:
    if not train.suits_spark_ml:
        return solve_newton(train, loss_weight, max_iterations)
    estimator = LogisticRegression(
        # Spark ML normalizes the loss by the sum of the weights, which equals the row count.
        regParam=1 / (loss_weight * train.counts.rows),
        standardization=False,
        maxIter=max_iterations,
        weightCol="weight",
    )
    model = estimator.fit(
        FeaturesToVector().transform(train.scaler.transform(train.rows))
    )
    return Solution(
        model.coefficients.toArray(), model.intercept, model.summary.totalIterations
    )


def _build_pipeline(solution: Solution, train: TrainingSet) -> PipelineModel:
    terms = [
        f"{double_literal(value)} * features[{index}]"
        for index, value in enumerate(solution.coefficients)
    ]
    return build_formula_pipeline(
        train.scaler, [*terms, double_literal(solution.intercept)]
    )


def fit_logistic(
    train: TrainingSet,
    loss_weight: float = LOSS_WEIGHT,
    max_iterations: int = MAX_ITERATIONS,
) -> FittedModel:
    """Fit by minimizing ``loss_weight`` times the total weighted log-loss, plus half the squared coefficient norm."""
    solution = _solve(train, loss_weight, max_iterations)
    return FittedModel(_build_pipeline(solution, train), weights=solution.coefficients)


def coefficient_table(
    train: TrainingSet,
    loss_weight: float = LOSS_WEIGHT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the model and return its intercept and scaled-feature weights, with the objective and iteration count."""
    solution = _solve(train, loss_weight, max_iterations)
    coefficients, intercept, iterations, total_loss = solution
    if total_loss is None:
        predictions_df = _build_pipeline(solution, train).transform(train.rows)
        total_loss = predictions_df.selectExpr(
            f"sum(weight * {log_loss('log_odds', 'label')})"
        ).first()[0]
    objective = loss_weight * total_loss + float(coefficients @ coefficients) / 2
    terms = [*zip(train.features, coefficients), ("intercept", intercept)]
    return create_small_dataframe(
        train.rows.sparkSession,
        [(term, float(value), objective, iterations) for term, value in terms],
        "term string, coefficient double, objective double, iterations int",
    )
