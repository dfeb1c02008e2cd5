"""Tests that training avoids unnecessary scans and copies of its input data."""

import re
import threading
from dataclasses import replace

import numpy as np
import pytest
from cardsift.plans import diagnostics
from tests.made_up import make_payment, write_tables
from tests.test_models import make_small_experiment
from tests.test_task_sizes import recorded_queries


@pytest.fixture(scope="module")
def experiment(spark):
    rng = np.random.default_rng(3)
    years = np.repeat([2016, 2017, 2018], [400, 400, 100])
    features = rng.normal(size=(900, 4)) * [1, 2, 30, 0]
    labels = (features[:, 0] + features[:, 1] + rng.normal(size=900) > 2).astype(int)
    return make_small_experiment(
        spark, list(zip(years.tolist(), labels.tolist(), features.tolist()))
    )


@pytest.fixture(scope="module")
def two_years(tmp_path_factory) -> str:
    labels = ["Yes", "No", "No"] * 20
    payments = [
        make_payment(i, txn_year=2018 + i // 55, amount=f"${i}", is_fraud=label)
        for i, label in enumerate(labels)
    ]
    return write_tables(tmp_path_factory.mktemp("two_years") / "tables", payments)


def test_explain_alerts_does_not_cache_feature_matrix(spark, two_years):
    with recorded_queries(spark) as queries:
        assert diagnostics.explain_alerts(spark, two_years).collect()
    assert not any("InMemoryRelation" in query for query in queries)
