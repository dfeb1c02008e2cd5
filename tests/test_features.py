"""Tests for hand-computed feature values and the invariants that prevent data leakage."""

from datetime import date

import pytest

from cardsift.operators import features
from cardsift.operators.cleaning import clean_cards, clean_holders, clean_payments
from cardsift.operators.history import with_history
from cardsift.operators.matrix import MODEL_FEATURES
from cardsift.sources.model_table import MODEL_TABLE
from cardsift.sources.tables import CARDS, HOLDERS, TXNS
from tests import made_up
from tests.comparison import assert_same_rows
from tests.conftest import session_settings
from tests.made_up import to_dataframe, make_card, make_holder, make_payment


def on(txn_date: date) -> dict:
    return {
        "txn_year": txn_date.year,
        "txn_month": txn_date.month,
        "txn_day": txn_date.day,
    }


# Each case is (feature name, raw overrides for the default payment, card and holder, expected value).
FEATURE_CASES = [
    ("is_charm_price", {"amount": "$10.95"}, 1),
    ("is_charm_price", {"amount": "$-0.03"}, 1),
    ("is_charm_price", {"amount": "$-9.99"}, 0),
    ("is_whole_amount", {"amount": "$-100.00"}, 1),
    ("is_multiple_100", {"amount": "$-100.00"}, 0),
    ("is_multiple_50", {"amount": "$0"}, 0),
    ("is_working_hours", {"txn_time": "18:59"}, 1),
    ("day_part", {"txn_time": "18:00"}, "evening"),
    ("day_of_week", on(date(2024, 1, 7)), 6),
    ("hour_of_week", on(date(2024, 1, 7)) | {"txn_time": "23:00"}, 167),
    ("is_other_state", {"merchant_state": None}, 1),
    ("is_other_state", {"merchant_state": "", "home_state": ""}, 1),
    ("is_out_of_state", {"merchant_state": "Italy"}, 0),
    ("is_foreign", {"merchant_state": None}, 0),
    ("is_foreign", {"merchant_state": "PR"}, 1),
    ("is_foreign", {"merchant_state": "DC"}, 0),
    ("has_cvv_error", {"errors": "Bad PIN,Bad CVV"}, 1),
    ("amount_to_limit", {"amount": "$50", "credit_limit": "$0"}, 0),
    ("amount_to_limit", {"amount": "$900", "credit_limit": "$100"}, 5),
    ("is_near_limit", {"amount": "$0.28", "credit_limit": "$0.35"}, 0),
    (
        "is_near_limit",
        {"amount": "$7999999999.97", "credit_limit": "$9999999999.95"},
        1,
    ),
    ("limit_headroom", {"amount": "$-50", "credit_limit": "$100"}, 1),
    ("days_to_expiry", on(date(2020, 2, 2)), -1),
    ("days_to_expiry", on(date(2024, 2, 2)), -365),
    ("days_to_expiry", {"expires": None}, None),
    ("card_age_months", on(date(2020, 2, 15)) | {"opened": "1/2020"}, 1.5),
    ("pin_age_years", {"pin_year": -(2**31)}, 2019 + 2**31),
    ("income_to_area", {"area_income": "$0"}, 1),
    ("amount_to_daily_income", {"amount": "$-100", "yearly_income": "$1200"}, 0),
    ("amount_to_monthly_income", {"amount": "$-100", "yearly_income": "$1200"}, 1),
    ("has_apartment", {"apartment": "  "}, 0),
    ("fico_tier", {"fico": 579}, "poor"),
    ("fico_tier", {"fico": 580}, "fair"),
    ("fico_tier", {"fico": 851}, None),
    (
        "rule_score",
        {
            "merchant_state": "Italy",
            "txn_time": "3:00",
            "errors": "Bad PIN,Bad CVV",
            "amount": "$999",
        },
        9,
    ),
]


def build_feature_table(spark, txns, cards, holders):
    return features.feature_table(
        clean_payments(to_dataframe(spark, TXNS, txns)),
        clean_cards(to_dataframe(spark, CARDS, cards)),
        clean_holders(to_dataframe(spark, HOLDERS, holders)),
    )


def collect_history_features(spark, txns) -> list:
    return (
        with_history(clean_payments(to_dataframe(spark, TXNS, txns)))
        .orderBy("user_id", "prior_count")
        .collect()
    )


@pytest.fixture(scope="module")
def case_rows(spark):
    overrides = [
        case[1] | {"user_id": index} for index, case in enumerate(FEATURE_CASES)
    ]
    txns = [make_payment(index, **fields) for index, fields in enumerate(overrides)] + [
        make_payment(-1, user_id=-1)
    ]
    cards = [make_card(**fields) for fields in overrides]
    holders = [make_holder(**fields) for fields in overrides]
    return {
        row.txn_id: row
        for row in build_feature_table(spark, txns, cards, holders).collect()
    }


@pytest.mark.parametrize(
    "index", range(len(FEATURE_CASES)), ids=[case[0] for case in FEATURE_CASES]
)
def test_feature_matches_expected_value(case_rows, index):
    name, _, expected = FEATURE_CASES[index]
    assert case_rows[index][name] == expected


def test_payment_without_matching_card_or_holder_is_retained(case_rows):
    row = case_rows[-1]
    assert (
        row.has_chip,
        row.amount_to_limit,
        row.card_age_months,
        row.has_apartment,
    ) == (0, 0, None, 1)
    assert {row[name] for name in features.FLAGS} == {0, 1}


def test_column_lists_match_model_table_schema(case_rows):
    assert (
        len(features.FLAGS),
        len(features.NUMERIC_FEATURES),
        len(features.get_columns_to_drop()),
    ) == (39, 29, 34)
    assert set(case_rows[0].asDict()) - set(features.get_columns_to_drop()) == set(
        MODEL_TABLE.columns
    )
    assert len(MODEL_FEATURES) == 59
    assert set(MODEL_FEATURES) <= set(MODEL_TABLE.columns) - {"txn_id", "is_fraud"}


def test_history_is_ordered_by_time_then_card_then_arrival(spark):
    rows = collect_history_features(
        spark,
        [
            make_payment(0, txn_time="8:00", amount="$10", mcc=1),
            make_payment(1, txn_time="09:00", amount="$50", mcc=1, card_id=1),
            make_payment(2, txn_time="9:00", amount="$-30", mcc=2, merchant_state=None),
            make_payment(3, txn_time="23:59", amount="$50", mcc=3),
            make_payment(
                4,
                txn_time="00:00",
                amount="$900",
                mcc=3,
                merchant_state="NY",
                txn_day=10,
            ),
        ],
    )
    expected = {
        "txn_id": [0, 2, 1, 3, 4],
        "prior_mean": [0, 10, 20, 30, 35],
        "prior_std": pytest.approx([0, 0, 10, 16.329932, 16.583124]),
        "prior_max": [0, 10, 30, 50, 50],
        "amount_zscore": pytest.approx([0, 0, 3, 1.224745, 10]),
        "is_new_max": [0, 1, 1, 0, 1],
        "prior_mcc_count": [0, 1, 2, 2, 3],
        "card_day_prior_count": [0, 1, 0, 2, 0],
        "card_day_state_count": [1, 2, 1, 2, 1],
    }
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_prior_std_is_numerically_stable_for_large_similar_amounts(spark, as_if_huge):
    amounts = ["$9999999999.98"] * 199 + ["$9999999999.99"] * 2
    rows = collect_history_features(
        spark,
        [make_payment(index, amount=amount) for index, amount in enumerate(amounts)],
    )
    assert {row.prior_std for row in rows[:-1]} == {0}
    assert rows[-1].prior_std == pytest.approx(0.01 * 199**0.5 / 200, rel=1e-12)
    assert [row.is_high_velocity for row in rows[5:7]] == [0, 1]


def test_online_share_of_exactly_five_percent_is_not_unusual(spark):
    def make_history(user_id: int, offline_count: int) -> list[dict]:
        channels = [
            "Online Transaction",
            *["Chip Transaction"] * offline_count,
            "Online Transaction",
        ]
        return [
            make_payment(100 * user_id + index, user_id=user_id, channel=channel)
            for index, channel in enumerate(channels)
        ]

    assert [
        row.user_id
        for row in collect_history_features(
            spark, make_history(1, 19) + make_history(2, 20)
        )
        if row.is_unusual_online
    ] == [2]


def test_features_ignore_labels_future_payments_and_row_order(spark):
    txns = made_up.make_edge_case_payments()
    cards = made_up.make_edge_case_cards()
    holders = made_up.make_edge_case_holders()
    past_txns = [
        row | {"is_fraud": "Yes"} for row in reversed(txns) if row["txn_year"] <= 2017
    ]
    assert_same_rows(
        build_feature_table(spark, past_txns, cards, holders).drop("is_fraud"),
        build_feature_table(spark, txns, cards, holders)
        .filter("txn_year <= 2017")
        .drop("is_fraud"),
        tolerance=0,
    )


def test_features_do_not_depend_on_ansi_mode_or_time_zone(spark):
    inputs = (
        made_up.make_edge_case_payments(),
        made_up.make_edge_case_cards(),
        made_up.make_edge_case_holders(),
    )
    expected = build_feature_table(spark, *inputs).toArrow()
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    ):
        assert_same_rows(build_feature_table(spark, *inputs), expected, tolerance=0)
