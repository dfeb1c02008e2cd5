"""Train classifiers on the earlier years of a model table and evaluate them on the later years."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import array_of, with_sql_columns
from cardsift.models.baseline import fit_baseline
from cardsift.models.boosting import fit_boosting
from cardsift.models.gaussian import fit_discriminant, fit_naive_bayes
from cardsift.models.logistic import fit_logistic
from cardsift.models.neural_net import fit_neural_net
from cardsift.models.saved import FraudModel
from cardsift.models.training import (
    SEED,
    FittedModel,
    TrainingSet,
    cached,
    shuffle_deterministically,
    run_concurrently,
)
from cardsift.models.trees import fit_forest, fit_tree
from cardsift.operators.evaluation import BASELINE, evaluate
from cardsift.operators.joins import Summary
from cardsift.operators.matrix import (
    MODEL_FEATURES,
    learn_category_codes,
    get_payment_key_columns,
    to_matrix,
)
from cardsift.operators.split import YearSplit
from cardsift.session import tuned_planner
from cardsift.sources.tables import create_small_dataframe

Trainer = Callable[[TrainingSet], FittedModel]

CONCURRENT_FITS = 4
# Spark ML keeps a copy of the rows for each running fit. Above this row count, a single fit saturates the cluster.
MAX_CONCURRENT_ROWS = 4_000_000
# About 0.5 GB of cache. Any more would make Spark ML's own copy of the rows spill to disk.
MAX_CACHED_ROWS = 1_000_000


def standard_trainers(seed: int = SEED) -> dict[str, Trainer]:
    """Return default trainers for the baseline and the seven classifiers, slowest first so that they start first."""
    return {
        "boosting": partial(fit_boosting, seed=seed),
        "forest": partial(fit_forest, seed=seed),
        "neural_net": partial(fit_neural_net, seed=seed),
        "logistic": fit_logistic,
        "tree": partial(fit_tree, seed=seed),
        "discriminant": fit_discriminant,
        "naive_bayes": fit_naive_bayes,
        BASELINE: partial(fit_baseline, seed=seed),
    }


@dataclass(frozen=True)
class Experiment:
    """A model table encoded as a feature matrix, with a time-based train/test split."""

    matrix: DataFrame
    codes: Summary
    split: YearSplit
    features: tuple[str, ...]

    @classmethod
    def on(
        cls,
        model_table: DataFrame,
        features: tuple[str, ...] = MODEL_FEATURES,
        split: YearSplit | None = None,
        codes: DataFrame | None = None,
    ) -> "Experiment":
        """Create an experiment, computing the split and category codes unless they are provided.

        The table is scanned several times, so it should be materialized.
        """
        category_codes = Summary.of(
            learn_category_codes(model_table) if codes is None else codes
        )
        return cls(
            to_matrix(model_table, category_codes, features),
            category_codes,
            split or YearSplit.of(model_table),
            features,
        )

    def with_only(self, features: tuple[str, ...]) -> "Experiment":
        """Return a copy of this experiment restricted to the given features."""
        selected_features = array_of(
            (f"features[{self.features.index(name)}]" for name in features), "DOUBLE"
        )
        return replace(
            self,
            matrix=with_sql_columns(self.matrix, {"features": selected_features}),
            features=features,
        )

    @property
    def train_rows(self) -> DataFrame:
        return self.matrix.filter(self.split.is_train)

    @property
    def test_rows(self) -> DataFrame:
        return self.matrix.filter(f"NOT {self.split.is_train}")

    @property
    def is_small(self) -> bool:
        """Whether the training set is small enough to be worth caching, even for a trainer that makes few passes."""
        return self.split.train.rows <= MAX_CACHED_ROWS

    @contextmanager
    def training_set(self, cache: bool = True) -> Iterator[TrainingSet]:
        """Yield the training set. With ``cache``, it is shuffled and cached for the duration of the ``with`` block."""
        cache_context = (
            cached(shuffle_deterministically(self.train_rows, self.split.train.rows))
            if cache
            else nullcontext(self.matrix)
        )
        with tuned_planner(self.matrix.sparkSession), cache_context as df:
            yield TrainingSet.of(df, self.split, self.features)

    def fit[Result](
        self, trainer: Callable[[TrainingSet], Result], cache: bool = True
    ) -> Result:
        """Fit one classifier, after validating that it can be both trained and tested.

        For a trainer that makes only one or two passes, or keeps its own copy of the data, disabling ``cache`` is
        cheaper because it also skips the shuffle.
        """
        self.split.require_test_rows()
        with self.training_set(cache) as train:
            return trainer(train)

    def fit_all(self, trainers: Mapping[str, Trainer]) -> dict[str, FittedModel]:
        """Fit several classifiers concurrently on the same training set.

        A large training set is neither shuffled nor cached, since each iterative trainer keeps its own compact copy.
        """
        self.split.require_test_rows()
        with self.training_set(cache=self.is_small) as train:
            train.warm_up()
            models = run_concurrently(
                self.matrix.sparkSession,
                lambda fit: fit(train),
                trainers.values(),
                CONCURRENT_FITS,
            )
        return dict(zip(trainers, models))

    def test_scores(self, models: Mapping[str, FittedModel]) -> DataFrame:
        """Score every test payment with each model."""
        score_dfs = (
            model.score(self.test_rows).withColumn("model", F.lit(name))
            for name, model in models.items()
        )
        return reduce(DataFrame.unionByName, score_dfs).select(
            "model", *get_payment_key_columns(self.matrix), "label", "score"
        )

    def bundle(
        self, name: str, classifier: FittedModel, threshold: float
    ) -> FraudModel:
        """Package a classifier with this experiment's preprocessing so that it can be saved."""
        return FraudModel(
            name, classifier, self.codes, self.features, threshold, self.split.cut_year
        )

    def walk_forward(self, trainer: Trainer = fit_logistic) -> DataFrame:
        """Run walk-forward validation: evaluate each year with a model trained only on earlier years.

        Years whose training data lacks a class are skipped. A large matrix is neither shuffled nor cached: each fold
        reads its own years from the materialized table.
        """
        spark = self.matrix.sparkSession
        years = self.split.years
        splits = {
            year: YearSplit(years, cut_year=year - 1)
            for year in sorted(years, reverse=True)
        }
        folds = {
            year: split for year, split in splits.items() if split.has_both_classes
        }
        fold_sizes_df = create_small_dataframe(
            spark,
            [(year, *split.train, *years[year]) for year, split in folds.items()],
            "test_year int, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint",
        )
        if not folds:
            return fold_sizes_df.withColumn("average_precision", F.lit(0.0))

        parallelism = max(
            1,
            min(
                CONCURRENT_FITS,
                MAX_CONCURRENT_ROWS
                // max(split.train.rows for split in folds.values()),
            ),
        )
        total_rows = sum(count.rows for count in years.values())
        cache_context = (
            cached(shuffle_deterministically(self.matrix, total_rows))
            if total_rows <= MAX_CACHED_ROWS
            else nullcontext(self.matrix)
        )
        with tuned_planner(spark), cache_context as df:
            training_sets = [
                TrainingSet.of(df, split, self.features) for split in folds.values()
            ]
            models = run_concurrently(spark, trainer, training_sets, parallelism)
            score_dfs = (
                model.score(df.filter(f"txn_year = {year}"))
                for year, model in zip(folds, models)
            )
            metrics_df = evaluate(
                reduce(DataFrame.unionByName, score_dfs), by=["txn_year"]
            )
        return fold_sizes_df.join(
            metrics_df.selectExpr("txn_year AS test_year", "average_precision"),
            "test_year",
        )
