"""Profiling statistics for checking feature distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.scalars import array_of, with_sql_columns, to_aliased_columns
from cardsift.operators.features import FLAGS
from cardsift.operators.running import RunningAggregateSpec, with_prior_totals
from cardsift.operators.slicing import Slicing
from cardsift.sources.storage import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
QUANTILE_SKETCH_SIZE = 8192
SKETCH_MERGERS = 256
SKETCH_BITS = 14

_BIT = "double(getbit(bigint(value), bit))"


def with_feature_name(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the index in the ``feature`` column with the feature name."""
    return df.withColumn(
        "feature", F.split(F.lit(",".join(features)), ",")[F.col("feature")]
    )


def _quantile_expr(quantile: float) -> str:
    """Return SQL that linearly interpolates between the two sorted values around position ``quantile * (n - 1)``."""
    position = f"({quantile} * (n_values - 1))"
    low, high = (
        f"max(CASE WHEN below <= {round_fn}({position}) THEN value END)"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({position} % 1) * ({high} - {low})"


def with_cumulative_counts(
    counts_df: DataFrame, total_exprs: Mapping[str, str]
) -> DataFrame:
    """Add the cumulative count of preceding values (``below``) and per-feature totals.

    ``counts_df`` should be materialized and hold a count ``n`` per feature and value.
    """
    slicing = Slicing.measure(counts_df, ["feature"], ["value"])
    ranked_df = with_prior_totals(
        counts_df, slicing, RunningAggregateSpec(sums={"below": "n"})
    )
    return slicing.lookup(
        ranked_df, counts_df.groupBy("feature").agg(*to_aliased_columns(total_exprs))
    )


def _value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count occurrences per feature and value in a single pass.

    Flags are packed into one bitmask, so each flag value has one output row per flag combination it occurs in.
    """
    flag_indices = [index for index, name in enumerate(features) if name in FLAGS]
    columns = {
        index: name for index, name in enumerate(features) if index not in flag_indices
    }
    columns[-1] = (
        " + ".join(
            f"{1 << bit}L * {features[index]}" for bit, index in enumerate(flag_indices)
        )
        or "0"
    )
    stack_args = ", ".join(f"{index}, double({sql})" for index, sql in columns.items())
    grouped = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    ).groupBy("feature", "value")
    bits_expr = f"transform({array_of(map(str, flag_indices), 'INT')}, (place, bit) -> (place AS feature, {_BIT} AS value))"
    unpack_expr = (
        f"inline(if(feature = -1, {bits_expr}, array(struct(feature, value))))"
    )
    counts_df = grouped.agg(F.count("value").alias("n")).selectExpr(unpack_expr, "n")
    zero_counts_df = df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)", "0L"
    )
    return counts_df.union(zero_counts_df)


def describe_exactly(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature.

    Spark's ``percentile`` collects all distinct values of a column in one task. This instead counts them, ranks them
    with a sliced running total and selects by rank, so the result is exact at any cardinality.
    """
    total_exprs = {
        "n_values": "sum(n)",
        "mean_value": "if(min(value) = max(value), min(value), sum(value * n) / sum(n))",
    }
    ranked_df = with_cumulative_counts(
        materialize(_value_counts(df, features)), total_exprs
    )
    stat_exprs = {
        "std_value": "sqrt(try_divide(sum(n * pow(value - mean_value, 2)), n_values - 1))",
        "min_value": "min(value)",
        **{name: _quantile_expr(quantile) for name, quantile in QUARTILES.items()},
        "max_value": "max(value)",
    }
    return with_feature_name(
        ranked_df.groupBy("feature", *total_exprs).agg(*to_aliased_columns(stat_exprs)),
        features,
    )


def describe_approximately(
    matrix: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Profile the ``features`` array in a single pass. Only the quartiles are approximate.

    They come from KLL sketches, whose rank error at the default size is under 0.04% with 99% confidence. Sketches
    are merged in two stages, so that no task receives one from every input partition.
    """

    def build_partial_agg(value: str) -> str:
        return (
            f"(count({value}) AS n, sum({value}) AS total, min({value}) AS lowest, max({value}) AS highest, "
            f"kll_sketch_agg_double({value}, {sketch_size}) AS sketch)"
        )

    partial_aggs = ", ".join(
        build_partial_agg(f"features[{index}]") for index in range(len(features))
    )
    partials_df = (
        with_sql_columns(matrix, {"merger": f"spark_partition_id() % {SKETCH_MERGERS}"})
        .groupBy(*by, "merger")
        .agg(
            *to_aliased_columns(
                {"n_rows": "count(*)", "parts": f"array({partial_aggs})"}
            )
        )
        .selectExpr(*by, "n_rows", "posexplode(parts) AS (feature, part)")
    )
    merge_exprs = {
        "n_values": "sum(part.n)",
        "n_missing": "sum(n_rows - part.n)",
        "mean_value": "try_divide(sum(part.total), sum(part.n))",
        "min_value": "min(part.lowest)",
        "max_value": "max(part.highest)",
        "sketch": f"kll_merge_agg_double(part.sketch, {sketch_size})",
    }
    quartile_exprs = (
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {quantile}D), NULL) AS {name}"
        for name, quantile in QUARTILES.items()
    )
    profile_df = with_feature_name(
        partials_df.groupBy(*by, "feature").agg(*to_aliased_columns(merge_exprs)),
        features,
    )
    return profile_df.selectExpr(
        "* EXCEPT (max_value, sketch)", *quartile_exprs, "max_value"
    )


def top_flag_combinations(df: DataFrame, flags: Sequence[str], top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent flag combinations, breaking ties by ascending flag values."""
    order = [F.desc("payments"), *flags]
    top_df = (
        df.groupBy(*flags)
        .agg(F.count("*").alias("payments"))
        .orderBy(*order)
        .limit(top_n)
    )
    return top_df.withColumn(
        "combination_rank", F.row_number().over(Window.orderBy(*order))
    )


def flag_totals(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count the payments that have each flag set."""
    totals_df = df.agg(
        *to_aliased_columns({name: f"count_if({name} = 1)" for name in flags})
    )
    return totals_df.unpivot([], list(flags), "flag", "payments")


def text_cardinality(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count each string column's non-empty values and estimate their cardinality (standard error 0.8% at 14 bits)."""
    normalized_df = with_sql_columns(
        df, {name: f"nullif({name}, '')" for name in columns}
    )
    stat_exprs = (
        f"('{name}' AS column_name, count({name}) AS n_values, "
        f"hll_sketch_estimate(hll_sketch_agg({name}, {sketch_bits})) AS distinct_estimate)"
        for name in columns
    )
    return normalized_df.selectExpr(
        f"array({', '.join(stat_exprs)}) AS columns"
    ).selectExpr("inline(columns)")
