"""Model diagnostics: feature drift, alert explanations, and sensitivity analysis of the settings."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.models.experiment import Experiment, Trainer
from cardsift.models.explanation import top_feature_contributions
from cardsift.models.gaussian import fit_discriminant, fit_discriminants
from cardsift.operators.drift import psi_by_year
from cardsift.operators.evaluation import evaluate
from cardsift.operators.features import FLAGS, LABEL
from cardsift.operators.joins import Summary
from cardsift.operators.lift import lift_report
from cardsift.operators.matrix import MODEL_FEATURES, learn_category_codes, to_matrix
from cardsift.operators.split import YearSplit
from cardsift.plans.inputs import Inputs
from cardsift.plans.preparation import prepare_experiment
from cardsift.session import shuffle_partitions_for_rows, tuned_planner
from cardsift.settings import RULE_POINTS, DEFAULT_SETTINGS, Settings
from cardsift.sources.storage import materialize, scratch_scope
from cardsift.sources.tables import create_small_dataframe

SCENARIOS = {
    "default": DEFAULT_SETTINGS,
    "split": Settings(split_quantile=0.7),
    "lift": Settings(strong_lift_above=3),
    "limits": Settings(
        near_limit_above=0.5,
        low_fico_below=700,
        high_debt_above=1,
        many_cards_from=3,
        high_velocity_above=3,
    ),
    "points": Settings(rule_points=dict.fromkeys(RULE_POINTS, 1)),
}

_SENSITIVITY_SCHEMA = """scenario string, cut_year int, train_rows bigint, test_rows bigint, flags_on bigint, strong_flags int,
    rule_score_total bigint, rule_average_precision double, average_precision double"""


def feature_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each model feature's population stability index (PSI) per year, relative to the training years."""
    experiment = prepare_experiment(spark, input_dir, output_dir, settings)
    with scratch_scope(spark):
        return materialize(
            psi_by_year(experiment.matrix, experiment.features, experiment.split),
            as_result=True,
        )


def explain_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reasons: int = 3,
    linear_model: Trainer = fit_discriminant,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top feature contributions for each test payment that a linear model flags at its best threshold."""
    experiment = prepare_experiment(spark, input_dir, output_dir, settings)
    model = experiment.fit(linear_model, cache=False)
    with scratch_scope(spark):
        threshold = (
            evaluate(experiment.test_scores({"linear": model})).first().threshold
        )
    return top_feature_contributions(
        experiment.test_rows, model, experiment.features, threshold, reasons
    )


def _with_variants(
    table: DataFrame, scenarios: Mapping[str, Settings]
) -> tuple[DataFrame, dict[str, dict[str, str]]]:
    """Add the settings-dependent columns once per distinct feature config.

    Returns the extended DataFrame and, for each scenario, a mapping from base column names to that scenario's columns.
    """
    feature_configs = []
    column_maps = {}
    identity_map = {name: name for name in table.columns}
    for scenario, settings in scenarios.items():
        if is_new := settings.features not in feature_configs:
            feature_configs.append(settings.features)
        variant_columns = {
            name: f"{name}_{feature_configs.index(settings.features)}"
            for name in settings.features
        }
        if is_new:
            table = with_sql_columns(
                with_sql_columns(table, settings.flags), settings.rules
            )
            table = with_sql_columns(
                table, {variant: name for name, variant in variant_columns.items()}
            )
        column_maps[scenario] = identity_map | variant_columns
    return table, column_maps


def _compute_average_precisions(
    table: DataFrame,
    codes: Summary,
    split: YearSplit,
    column_maps: Mapping[str, Mapping[str, str]],
) -> dict[str, tuple[float, float]]:
    """Return each scenario's average precision for the rule score and the discriminant.

    The scenarios all use the same split, so they share passes over the data.
    """
    variants = {
        cols["rule_score"]: tuple(cols[name] for name in MODEL_FEATURES)
        for cols in column_maps.values()
    }
    all_features = tuple(dict.fromkeys(chain.from_iterable(variants.values())))
    subsets = [
        [all_features.index(name) for name in features]
        for features in variants.values()
    ]
    experiment = Experiment(
        to_matrix(table, codes, all_features), codes, split, all_features
    )
    models = experiment.fit(partial(fit_discriminants, subsets=subsets), cache=False)
    test_df = table.filter(f"NOT {split.is_train}")
    score_dfs = []
    for (rule_col, features), model in zip(variants.items(), models):
        scored_df = model.score(to_matrix(test_df, codes, features))
        score_dfs.append(
            scored_df.selectExpr(
                f"'discriminant {rule_col}' AS model", "label", "score"
            )
        )
        score_dfs.append(
            test_df.selectExpr(
                f"'{rule_col}' AS model",
                f"{LABEL} AS label",
                f"double({rule_col}) AS score",
            )
        )
    with scratch_scope(table.sparkSession):
        metrics = dict(
            evaluate(reduce(DataFrame.unionByName, score_dfs))
            .select("model", "average_precision")
            .collect()
        )
    return {
        name: (
            metrics[cols["rule_score"]],
            metrics[f"discriminant {cols['rule_score']}"],
        )
        for name, cols in column_maps.items()
    }


def _evaluate_scenarios(
    base_df: DataFrame, years: Mapping, scenarios: Mapping[str, Settings]
) -> Iterator[tuple]:
    """Yield one row of metrics per scenario, starting from features computed with the default settings."""
    variants_df, column_maps = _with_variants(base_df, scenarios)
    flag_cols = [cols[name] for cols in column_maps.values() for name in FLAGS]
    lift_by_flag = {
        row.flag: row for row in lift_report(variants_df, flag_cols).collect()
    }
    rule_cols = [cols["rule_score"] for cols in column_maps.values()]
    rule_totals = variants_df.select(
        *to_aliased_columns({name: f"sum({name})" for name in rule_cols})
    ).first()
    splits = {
        name: YearSplit.from_years(years, settings.split_quantile)
        for name, settings in scenarios.items()
    }
    codes = Summary.of(learn_category_codes(base_df))
    avg_precisions = dict.fromkeys(scenarios, (None, None))
    for split in {split.cut_year: split for split in splits.values()}.values():
        if split.has_both_classes and split.test.rows:
            split_column_maps = {
                name: cols
                for name, cols in column_maps.items()
                if splits[name] == split
            }
            avg_precisions |= _compute_average_precisions(
                variants_df, codes, split, split_column_maps
            )
    for name, settings in scenarios.items():
        split, lift_rows = splits[name], [
            lift_by_flag[column_maps[name][flag]] for flag in FLAGS
        ]
        num_strong_flags = sum(
            row.lift is not None and row.lift > settings.strong_lift_above
            for row in lift_rows
        )
        totals = (
            sum(row.n_on for row in lift_rows),
            num_strong_flags,
            rule_totals[column_maps[name]["rule_score"]],
        )
        yield name, split.cut_year, split.train.rows, split.test.rows, *totals, *avg_precisions[
            name
        ]


def settings_sensitivity(
    spark: SparkSession, input_dir: str, scenarios: Mapping[str, Settings] = SCENARIOS
) -> DataFrame:
    """Compare the split, flags, rule score and discriminant across scenarios. Base features are computed only once."""
    inputs = Inputs(spark, input_dir)
    with scratch_scope(spark), tuned_planner(spark), shuffle_partitions_for_rows(
        spark, inputs.raw_txns.count()
    ):
        base_df = materialize(
            inputs.features.select(
                *dict.fromkeys(("txn_id", LABEL, *MODEL_FEATURES, *FLAGS))
            )
        )
        years = YearSplit.of(base_df).years
        results = (
            list(_evaluate_scenarios(base_df, years, scenarios))
            if years and scenarios
            else []
        )
        return create_small_dataframe(spark, results, _SENSITIVITY_SCHEMA)
