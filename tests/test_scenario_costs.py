"""Tests that sensitivity scenarios share scans of the payment data."""

from cardsift.plans.diagnostics import SCENARIOS, settings_sensitivity
from tests.made_up import make_payment, write_tables
from tests.test_task_sizes import recorded_queries


def test_scenarios_with_same_split_share_training_scans(spark, tmp_path):
    labels = ["Yes", "No", "No"] * 20
    payments = [
        make_payment(i, txn_year=2018 + i // 55, amount=f"${i}", is_fraud=label)
        for i, label in enumerate(labels)
    ]
    scenarios = {
        name: SCENARIOS[name] for name in ("default", "lift", "limits", "points")
    }
    with recorded_queries(spark) as queries:
        results = settings_sensitivity(
            spark, write_tables(tmp_path / "tables", payments), scenarios
        ).collect()
    assert {
        row.scenario for row in results if row.average_precision is not None
    } == set(scenarios)
    assert sum("MapInArrow" in query for query in queries) == 1
    assert sum("frauds_off" in query for query in queries) == 1
