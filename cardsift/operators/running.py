"""Exact running aggregates over groups of any size, with a single shuffle of the input rows.

Each slice of a group is a regular window partition. For skewed groups, the totals of preceding slices are
pre-aggregated and prepended to each slice as *seed rows*. The window functions include these rows, which are
dropped afterwards. No join or broadcast is needed.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cardsift.functions.scalars import with_sql_columns, flag, to_aliased_columns
from cardsift.operators.slicing import SLICE, Slicing, repartition_by_keys
from cardsift.session import min_shuffle_partitions
from cardsift.sources.storage import materialize

_IS_DATA = "_is_data"
_FINALIZED_SLICE = -1
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class DistinctSpec:
    """Specifies a running distinct count of ``column``, treating null as a value.

    ``first_flag`` names the 0/1 output column that marks a value's first occurrence. ``prior_count`` names the output
    column that counts the distinct values in preceding rows.
    """

    column: str
    first_flag: str
    prior_count: str


@dataclass(frozen=True)
class RunningAggregateSpec:
    """Specifies aggregates over each row's preceding rows, as mappings from output column to SQL expression.

    With no preceding rows, a sum is 0 and a maximum is null. ``within`` lists window partition columns to use in
    addition to the group keys.
    """

    sums: dict[str, str] = field(default_factory=dict)
    maxima: dict[str, str] = field(default_factory=dict)
    distinct: DistinctSpec | None = None
    within: tuple[str, ...] = ()

    @property
    def aggregates(self) -> dict[str, str]:
        """The SQL aggregate function for each sum and maximum column."""
        return dict.fromkeys(self.sums, "sum") | dict.fromkeys(self.maxima, "max")

    @property
    def outputs(self) -> list[str]:
        distinct_outputs = (
            [self.distinct.first_flag, self.distinct.prior_count]
            if self.distinct
            else []
        )
        return [*self.sums, *self.maxima, *distinct_outputs]


def _merge_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *to_aliased_columns(
            {name: f"{agg_fn}({name})" for name, agg_fn in aggregates.items()}
        )
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its aggregate over the preceding rows of the group."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = (
        f"{partition_clause} ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME}"
    )
    return with_sql_columns(
        df,
        {
            name: f"{agg_fn}({name}) OVER ({window})"
            for name, agg_fn in aggregates.items()
        },
    )


def _aggregate_preceding_slices(
    summary_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return the totals of the preceding slices for each group and slice. The window processes one row per slice."""
    return _aggregate_preceding_rows(
        _merge_aggregates(summary_df, [*keys, SLICE], aggregates),
        keys,
        [SLICE],
        aggregates,
    )


def _pre_aggregate(
    sliced_df: DataFrame, slicing: Slicing, specs: Sequence[RunningAggregateSpec]
) -> DataFrame:
    """Pre-aggregate rows at the finest grain required by any type of seed row."""
    grain = dict.fromkeys([*slicing.keys, SLICE])
    input_exprs = {}
    aggregates = {}
    for spec in specs:
        grain |= dict.fromkeys(spec.within)
        for name, sql in (spec.sums | spec.maxima).items():
            input_exprs[name] = (
                f"if({SLICE} = {_FINALIZED_SLICE}, {name}, {sql})"
                if name in sliced_df.columns
                else sql
            )
        aggregates |= spec.aggregates
        if distinct := spec.distinct:
            grain[distinct.column] = None
            input_exprs[distinct.first_flag], aggregates[distinct.first_flag] = (
                "1",
                "max",
            )
    summary_df = _merge_aggregates(
        with_sql_columns(sliced_df, input_exprs), list(grain), aggregates
    )
    is_reused = len(specs) > 1 or specs[0].distinct is not None
    with min_shuffle_partitions(sliced_df.sparkSession, slicing.tasks):
        return materialize(summary_df) if is_reused else summary_df


def _get_multi_slice_rows(
    sliced_df: DataFrame, slicing: Slicing, settled: DataFrame | None
) -> DataFrame | None:
    """Return the rows of groups that span multiple slices. ``settled`` rows form a slice that precedes all others."""
    if settled is None:
        return sliced_df.filter(slicing.is_hot) if slicing.splits else None
    active_df = (
        sliced_df if slicing.splits else with_sql_columns(sliced_df, {SLICE: "0"})
    )
    return active_df.unionByName(
        with_sql_columns(settled, {SLICE: str(_FINALIZED_SLICE)}),
        allowMissingColumns=True,
    )


def _build_seed_rows(
    summary_df: DataFrame, slicing: Slicing, spec: RunningAggregateSpec
) -> Iterator[DataFrame]:
    """Yield each slice's seed rows: prior sums and maxima, its previously seen values and the prior distinct count."""
    keys = [*slicing.keys, *spec.within]
    if spec.within:
        # The number of these groups grows with the input, so size one shuffle to match and reuse it for all steps below.
        summary_df = repartition_by_keys(summary_df, keys, slicing.tasks)
    if spec.aggregates:
        yield _aggregate_preceding_slices(summary_df, keys, spec.aggregates).dropna(
            how="all", subset=list(spec.aggregates)
        )
    if distinct := spec.distinct:
        seen_df = _aggregate_preceding_slices(
            summary_df, [*keys, distinct.column], {distinct.first_flag: "max"}
        )
        yield seen_df.dropna(subset=[distinct.first_flag])
        new_values_df = with_sql_columns(
            seen_df, {distinct.prior_count: flag(f"{distinct.first_flag} IS NULL")}
        )
        yield _aggregate_preceding_slices(
            new_values_df, keys, {distinct.prior_count: "sum"}
        ).dropna(subset=[distinct.prior_count])


def _apply_running_aggregates(
    df: DataFrame, slicing: Slicing, spec: RunningAggregateSpec
) -> DataFrame:
    """Apply a spec's window functions. Data rows contribute their own values; seed rows contribute prior totals."""
    keys = [*slicing.columns, *spec.within]
    order_by = [_IS_DATA, *slicing.order]
    aggregates = spec.aggregates
    input_exprs = {
        name: f"if({_IS_DATA}, {sql}, {name})"
        for name, sql in (spec.sums | spec.maxima).items()
    }
    if distinct := spec.distinct:
        seen_column = distinct.first_flag
        df = with_sql_columns(df, {seen_column: f"if({_IS_DATA}, 1, {seen_column})"})
        df = _aggregate_preceding_rows(
            df, [*keys, distinct.column], order_by, {seen_column: "max"}
        )
        input_exprs[distinct.first_flag] = flag(f"{seen_column} IS NULL")
        input_exprs[distinct.prior_count] = (
            f"if({_IS_DATA}, {input_exprs[distinct.first_flag]}, {distinct.prior_count})"
        )
        aggregates[distinct.prior_count] = "sum"
    df = _aggregate_preceding_rows(
        with_sql_columns(df, input_exprs), keys, order_by, aggregates
    )
    return with_sql_columns(
        df,
        {
            name: f"coalesce({name}, 0)"
            for name, agg_fn in aggregates.items()
            if agg_fn == "sum"
        },
    )


def with_prior_totals(
    df: DataFrame,
    slicing: Slicing,
    *specs: RunningAggregateSpec,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Add each spec's output columns, computed over the preceding rows of each row's group.

    ``settled`` holds finalized rows that precede all others in their group and produce no output rows. They are only
    aggregated, never sorted, and may be pre-aggregated under the specs' output names. ``df`` may be read twice, so
    materialize it first if it is expensive to compute. The result keeps its slice ids and partitioning, so
    ``slicing.lookup`` can follow without another shuffle.
    """
    sliced_df = slicing.assign(df)
    output_columns = [name for spec in specs for name in spec.outputs]
    df = with_sql_columns(
        sliced_df, {_IS_DATA: "true"} | dict.fromkeys(output_columns, "NULL")
    )
    if (
        multi_slice_df := _get_multi_slice_rows(sliced_df, slicing, settled)
    ) is not None:
        summary_df = _pre_aggregate(multi_slice_df, slicing, specs)
        # Seed rows are null in all other columns, so they sort first and do not affect other aggregates.
        for spec in specs:
            for seed_df in _build_seed_rows(summary_df, slicing, spec):
                df = df.unionByName(seed_df, allowMissingColumns=True)

    df = repartition_by_keys(df, slicing.columns, slicing.tasks)
    for spec in specs:
        df = _apply_running_aggregates(df, slicing, spec)
    return df.filter(_IS_DATA).selectExpr(*sliced_df.columns, *output_columns)


def with_prior_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add sums over the preceding rows of each group; ``order_by`` must be unique within a group."""
    return with_prior_totals(
        df, Slicing.measure(df, keys, order_by), RunningAggregateSpec(sums=sums)
    ).drop(SLICE)


def with_position(
    df: DataFrame, output_column: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based position in its group, or in the whole table if there are no keys."""
    return with_prior_sums(df, keys, order_by, {output_column: "1"})
