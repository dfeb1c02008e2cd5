"""Tests for lift, train/test split and profiling reports, using tables small enough to verify by hand."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.functions.scalars import rounded_quotient
from cardsift.operators import profiling
from cardsift.operators.features import FLAGS
from cardsift.operators.matrix import MODEL_FEATURES
from cardsift.operators.split import quantile_year
from cardsift.plans import ingest_sql, preparation, preparation_sql, reports
from cardsift.sources.model_table import MODEL_TABLE
from cardsift.sources.storage import read_json
from cardsift.sources.tables import create_small_dataframe
from tests.comparison import run_sql
from tests.made_up import make_payment, write_tables


def test_rounded_quotient_rounds_exact_value_half_to_even(spark):
    pairs = [(dividend, 200) for dividend in range(700)] + [
        (2, 3),
        (10**15 * 301 + 1, 10**15 * 200),
        (5, 0),
    ]
    rounded_df = create_small_dataframe(spark, pairs, "a bigint, b bigint").selectExpr(
        "a", "b", rounded_quotient("a", "b", 2)
    )
    for dividend, divisor, value in rounded_df.collect():
        assert value == (
            float(round(Fraction(dividend, divisor), 2)) if divisor else None
        )


@pytest.mark.parametrize(
    ("rows_by_year", "cut_year"),
    [
        ({2018: 1, 2019: 1, 2020: 1}, 2019),
        ({2000: 1, 2020: 1}, 2017),
        ({2010: 17, 2011: 4}, 2011),
        ({}, None),
    ],
)
def test_cutoff_year_is_interpolated_quantile(rows_by_year, cut_year):
    assert quantile_year(rows_by_year, 0.85) == cut_year


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1990, 2030), st.integers(1, 40), min_size=1))
def test_cutoff_year_matches_numpy_quantile(rows_by_year):
    years = np.repeat(list(rows_by_year), list(rows_by_year.values()))
    assert quantile_year(rows_by_year, 0.85) == int(np.quantile(years, 0.85) + 1e-9)


def test_class_balance_includes_empty_test_split(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [
            make_payment(0),
            make_payment(1, is_fraud="Yes"),
            make_payment(2, is_fraud="Yes", amount=""),
        ],
    )
    assert sorted(reports.class_balance(spark, data_dir).collect()) == [
        ("raw", 3, 2, 1, 2 / 3),
        ("test", 0, 0, 0, None),
        ("train", 2, 1, 1, 0.5),
        ("valid", 2, 1, 1, 0.5),
    ]


@pytest.mark.parametrize(
    ("job", "size", "every_row"),
    [
        (reports.flag_lift, 39, "n_on = 0 AND rate_on IS NULL AND lift = 0"),
        (preparation.fit_scaler, 59, "n_missing = 0 AND center = 0 AND scale = 1"),
        (preparation.feature_correlations, 1711, "correlation IS NULL"),
    ],
)
def test_reports_return_default_rows_when_no_payments_are_valid(
    spark, tmp_path, job, size, every_row
):
    report_df = job(spark, write_tables(tmp_path, [make_payment(0, amount=None)]))
    assert report_df.selectExpr(every_row).collect() == [(True,)] * size


def test_describe_approximately_handles_all_null_column(spark):
    matrix_df = create_small_dataframe(
        spark, [([1.0, None],)], "features array<double>"
    )
    assert sorted(
        profiling.describe_approximately(matrix_df, ["one", "zero"]).collect()
    ) == [
        ("one", 1, 0, 1, 1, 1, 1, 1, 1),
        ("zero", 0, 1, None, None, None, None, None, None),
    ]


def test_describe_exactly_handles_sparse_columns(spark):
    rows = [(1, None, None), (2, 0.1, None), (4, None, None), (8, None, None)]
    df = create_small_dataframe(spark, rows, "four double, one double, zero double")
    assert sorted(profiling.describe_exactly(df, df.columns).collect()) == [
        ("four", 4, 3.75, pytest.approx(3.095696), 1, 1.75, 3, 5, 8),
        ("one", 1, 0.1, None, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("zero", 0, None, None, None, None, None, None, None),
    ]


def test_prune_by_lift_writes_only_selected_flags(spark, small_tables, tmp_path):
    selected_flags = {
        row.flag
        for row in reports.prune_by_lift(spark, small_tables, tmp_path).collect()
        if row.kept_by_rule
    }
    pruned_df = spark.read.parquet(f"{tmp_path}/model_table_by_lift")
    assert (
        set(pruned_df.columns) == set(MODEL_TABLE.columns) - set(FLAGS) | selected_flags
    )
    assert pruned_df.count() == run_sql(ingest_sql.CLEAN_TXNS, small_tables).num_rows
    assert read_json(spark, f"{tmp_path}/kept_flags.json") == {
        "kept_flags": sorted(selected_flags)
    }


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, medium_tables):
    matrix_pdf = run_sql(preparation_sql.FEATURE_MATRIX, medium_tables).to_pandas()
    features_by_split = {
        split: np.stack(split_pdf.features)
        for split, split_pdf in matrix_pdf.groupby("split")
    }
    profile = preparation.approx_describe_features(spark, medium_tables).collect()
    assert len(profile) == 2 * len(MODEL_FEATURES)
    for row in profile:
        column = features_by_split[row.split][:, MODEL_FEATURES.index(row.feature)]
        values = column[~np.isnan(column)]
        assert (row.n_values, row.n_missing) == (len(values), len(column) - len(values))
        exact_stats = values.mean(), values.min(), values.max()
        assert (row.mean_value, row.min_value, row.max_value) == pytest.approx(
            exact_stats
        )
        for name, probability in profiling.QUARTILES.items():
            epsilon = 1e-9 * abs(row[name])
            assert (
                np.sum(values < row[name] - epsilon)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                np.sum(values <= row[name] + epsilon)
                >= (probability - 0.001) * len(values) - 1
            )


def test_text_cardinality_is_within_five_percent(spark, medium_tables):
    wide_table = run_sql(ingest_sql.WIDE_TABLE, medium_tables)
    estimates = reports.approx_text_cardinality(spark, medium_tables).collect()
    assert [row.column_name for row in estimates] == list(reports.TEXT_COLUMNS)
    for row in estimates:
        values = [text for text in wide_table[row.column_name].to_pylist() if text]
        assert row.n_values == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
