"""Streaming jobs whose results depend on payment history, so late payments update previously emitted rows.

Each micro-batch is appended to a payment log. The batch operators recompute each affected cardholder or card-day
from its earliest day with a new payment, using aggregates for earlier days. Changed rows are upserted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import with_sql_columns, flag, to_aliased_columns
from cardsift.models.gaussian import fit_discriminant
from cardsift.models.saved import FraudModel
from cardsift.operators import history
from cardsift.operators.cleaning import clean_payments
from cardsift.operators.evaluation import evaluate
from cardsift.operators.features import feature_table
from cardsift.operators.joins import SENSITIVE_COLUMNS
from cardsift.operators.revisions import (
    CARD_DAY_KEY,
    HOLDER_KEY,
    IS_CHANGED,
    AffectedGroups,
    PaymentLog,
)
from cardsift.plans.preparation import prepare_experiment
from cardsift.settings import DEFAULT_SETTINGS
from cardsift.streaming.runner import TXNS_AND_DIMENSIONS, StreamJob


def _upsert_affected_groups(
    job: StreamJob,
    group_key: tuple[str, ...],
    transform: Callable[[AffectedGroups], DataFrame],
    keys: tuple[str, ...] = ("txn_id",),
    logged: tuple[str, ...] = ("*",),
) -> DataFrame:
    """Apply ``transform`` to each batch's affected groups and upsert the result. The log stores ``logged`` columns."""
    payment_log = PaymentLog(f"{job.folder}/payment_log", group_key)
    payments = clean_payments(job.source()).drop(*SENSITIVE_COLUMNS).select(*logged)
    return job.upsert(
        payments,
        "results",
        keys,
        lambda batch_df, batch_id: transform(payment_log.admit(batch_id, batch_df)),
    )


def stream_spend_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming payments with spending, online and category history."""

    def compute_holder_history(affected: AffectedGroups) -> DataFrame:
        history_df = history.with_history(
            affected.payments, [history.HOLDER_HISTORY], affected.earlier_days
        )
        return history_df.filter(IS_CHANGED).selectExpr(
            "txn_id", "user_id", *history.HOLDER_HISTORY_COLUMNS
        )

    job = StreamJob("spend_history", spark, input_dir, output_dir)
    return _upsert_affected_groups(
        job, HOLDER_KEY, compute_holder_history, logged=history.HISTORY_INPUTS
    )


def stream_card_day_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on cards with at least seven payments or multiple merchant states in one calendar day."""

    def compute_alerts(affected: AffectedGroups) -> DataFrame:
        count_aggs = {
            "payments": "count(*)",
            "states": "count(DISTINCT coalesce(merchant_state, ''))",
        }
        alert_flags = {
            "is_high_velocity": flag(
                f"payments - 1 > {DEFAULT_SETTINGS.high_velocity_above}"
            ),
            "is_multi_state": flag("states > 1"),
        }
        card_days = with_sql_columns(
            affected.payments.groupBy(*CARD_DAY_KEY).agg(
                *to_aliased_columns(count_aggs)
            ),
            alert_flags,
        )
        # Counts only increase, so an alert never needs to be retracted.
        return card_days.filter("is_high_velocity = 1 OR is_multi_state = 1")

    job = StreamJob("card_day_alerts", spark, input_dir, output_dir)
    return _upsert_affected_groups(
        job,
        CARD_DAY_KEY,
        compute_alerts,
        keys=CARD_DAY_KEY,
        logged=history.HISTORY_INPUTS,
    )


def stream_risk_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rule scores for incoming payments from static card and cardholder data and same-day card velocity."""
    job = StreamJob("risk_rules", spark, input_dir, output_dir, TXNS_AND_DIMENSIONS)
    cards = job.inputs.cards
    holders = job.inputs.holders

    def compute_rule_scores(affected: AffectedGroups) -> DataFrame:
        changed_df = feature_table(
            affected.payments, cards, holders, history=[history.CARD_DAY_HISTORY]
        ).filter(IS_CHANGED)
        return changed_df.selectExpr(
            "txn_id",
            "card_day_prior_count",
            "is_high_velocity",
            "is_triple_risk",
            "rule_score",
        )

    return _upsert_affected_groups(job, CARD_DAY_KEY, compute_rule_scores)


def _get_or_fit_discriminant(job: StreamJob) -> str:
    """Return the folder of the job's discriminant model, fitting and saving it on the first run only."""
    model_name = "discriminant"
    model_dir = f"{job.folder}/model"
    if not FraudModel.is_saved(job.spark, model_dir):
        experiment = prepare_experiment(job.spark, job.inputs.folder)
        classifier = experiment.fit(fit_discriminant, cache=False)
        threshold = (
            evaluate(experiment.test_scores({model_name: classifier})).first().threshold
        )
        experiment.bundle(model_name, classifier, threshold).save(model_dir)
    return model_dir


def stream_model_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming payments with a saved model, by default a discriminant fitted on the input beforehand.

    Payments from the model's training years only feed the history features, so they are aggregated without sorting.
    """
    job = StreamJob("model_scores", spark, input_dir, output_dir, TXNS_AND_DIMENSIONS)
    cards = job.inputs.cards
    holders = job.inputs.holders
    model = FraudModel.load(spark, model_dir or _get_or_fit_discriminant(job))

    def compute_model_scores(affected: AffectedGroups) -> DataFrame:
        prior_totals = history.aggregate_holder_totals(
            affected.payments.filter(f"txn_year <= {model.cut_year}")
        )
        if affected.earlier_days is not None:
            prior_totals = prior_totals.unionByName(affected.earlier_days)
        post_cutoff_df = affected.payments.filter(f"txn_year > {model.cut_year}")
        changed_df = feature_table(
            post_cutoff_df, cards, holders, earlier_days=prior_totals
        ).filter(IS_CHANGED)
        return model.score(changed_df).select("txn_id", "label", "score")

    return _upsert_affected_groups(job, HOLDER_KEY, compute_model_scores)
