"""Convert the model table to numeric model input: encode categories and assemble the feature array."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardsift.errors import SchemaError
from cardsift.functions.scalars import array_of, flag, double_literal
from cardsift.operators.features import (
    SELECTED_FLAGS,
    LABEL,
    NUMERIC_FEATURES,
    REDUNDANT_COLUMNS,
)
from cardsift.operators.joins import Summary
from cardsift.operators.running import with_prior_sums
from cardsift.sources.storage import materialize

CATEGORY_FEATURES = ("card_brand", "card_type", "gender")
UNKNOWN_CATEGORY = -1
CODES_SCHEMA = "feature string, category string, code int, payments bigint"
# Inline up to this many codes in the query. Joins would build a hash table and copy every row once per feature.
MAX_INLINE_CODES = 64

# Numeric input columns that models use unchanged. Cities, states and ZIP codes are excluded: their cardinality is
# too high to encode, and the geography flags already summarise them.
INPUT_FEATURES = (
    "card_id",
    "txn_year",
    "txn_month",
    "txn_day",
    "amount",
    "mcc",
    "cards_issued",
    "credit_limit",
    "pin_year",
    "current_age",
    "retirement_age",
    "area_income",
    "yearly_income",
    "total_debt",
    "fico",
    "num_cards",
)
MODEL_FEATURES = tuple(
    sorted(
        {*INPUT_FEATURES, *CATEGORY_FEATURES, *SELECTED_FLAGS, *NUMERIC_FEATURES}
        - {*REDUNDANT_COLUMNS}
    )
)


def get_payment_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns of a payment. ``txn_id`` is only unique within a delivery."""
    return [name for name in ("delivery_id", "txn_id") if name in df.columns]


def get_usable_features(model_table: DataFrame) -> tuple[str, ...]:
    """Return the categorical and numeric features of a table with custom pruning, excluding keys and the label."""
    numeric_columns = {
        field.name
        for field in model_table.schema
        if isinstance(field.dataType, NumericType)
    }
    return tuple(
        sorted(
            (numeric_columns | set(CATEGORY_FEATURES))
            - {"delivery_id", "txn_id", "user_id", LABEL}
        )
    )


def learn_category_codes(
    df: DataFrame,
    features: Sequence[str] = CATEGORY_FEATURES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Assign 0-based codes to each feature's values in code point order. Null becomes an empty string with code -1.

    ``scope`` lists the columns that identify a dataset. Each dataset is encoded independently.
    """
    unpivoted_df = df.unpivot(list(scope), list(features), "feature", "category")
    counts_df = materialize(
        unpivoted_df.groupBy(*scope, "feature", "category").agg(
            F.count("*").alias("payments")
        )
    )
    ranked_df = with_prior_sums(
        counts_df,
        [*scope, "feature"],
        ["category"],
        {"place": flag("category IS NOT NULL")},
    )
    code_expr = (
        f"CASE WHEN category IS NULL THEN {UNKNOWN_CATEGORY} ELSE int(place) END"
    )
    return ranked_df.selectExpr(
        *scope,
        "feature",
        "coalesce(category, '') AS category",
        f"{code_expr} AS code",
        "payments",
    )


def _inline_codes(codes: Summary) -> dict[str, str] | None:
    """Return a SQL encoding expression per categorical feature, or None if there are too many codes to inline."""
    if not codes.is_small:
        return None
    known_codes = codes.table.filter(f"code <> {UNKNOWN_CATEGORY}").selectExpr(
        "feature", "hex(category)", "code"
    )
    if len(known_codes := known_codes.take(MAX_INLINE_CODES + 1)) > MAX_INLINE_CODES:
        return None

    def build_case_expr(name: str) -> str:
        cases = [
            f"WHEN string(X'{hex_value}') THEN {code}"
            for feature, hex_value, code in sorted(known_codes)
            if feature == name
        ]
        return (
            f"CASE {name} {' '.join(cases)} ELSE {UNKNOWN_CATEGORY} END"
            if cases
            else str(UNKNOWN_CATEGORY)
        )

    return {name: build_case_expr(name) for name in CATEGORY_FEATURES}


def to_matrix(
    df: DataFrame,
    codes: Summary,
    features: Sequence[str] = MODEL_FEATURES,
    scope: Sequence[str] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the payment key, ``txn_year``, ``label`` and the features as an array of doubles, preserving nulls.

    ``codes`` comes from ``learn_category_codes``; unknown categories get -1. ``passthrough_columns`` are kept as is.
    """
    if missing := sorted(set(features) - set(df.columns)):
        raise SchemaError(
            f"The input lacks these model features: {', '.join(missing)}."
        )
    encoded_df = df
    key_columns = get_payment_key_columns(df)
    feature_exprs = {name: name for name in features}
    inline_exprs = None if scope else _inline_codes(codes)
    for name in CATEGORY_FEATURES:
        if name in feature_exprs and inline_exprs:
            feature_exprs[name] = inline_exprs[name]
        elif name in feature_exprs:
            lookup_df = codes.table.filter(f"feature = '{name}'")
            lookup_df = lookup_df.selectExpr(
                *scope, f"category AS {name}", f"code AS {name}_code"
            )
            encoded_df = replace(codes, table=lookup_df).join_to(
                encoded_df, [*scope, name], key_columns, "left", typical=df
            )
            feature_exprs[name] = f"coalesce({name}_code, {UNKNOWN_CATEGORY})"
    array_expr = array_of(feature_exprs.values(), "DOUBLE")
    return encoded_df.selectExpr(
        *key_columns,
        "txn_year",
        f"{LABEL} AS label",
        f"{array_expr} AS features",
        *passthrough_columns,
    )


def fill_nulls_expr(num_features: int, fill_value: float) -> str:
    """Return SQL for the ``features`` array with nulls replaced by ``fill_value``."""
    return array_of(
        (
            f"coalesce(features[{index}], {double_literal(fill_value)})"
            for index in range(num_features)
        ),
        "DOUBLE",
    )
