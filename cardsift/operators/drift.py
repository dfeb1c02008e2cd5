"""Feature drift: the population stability index (PSI) of each feature per year, relative to the training years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.operators.profiling import with_cumulative_counts, with_feature_name
from cardsift.operators.split import YearSplit
from cardsift.session import shuffle_partitions_for_rows
from cardsift.sources.storage import materialize

BINS = 10
EDGE_TOLERANCE = 1e-9
MIN_BIN_FRACTION = 0.0001

_NULL_BIN = -1


def _bin_edges(train_counts_df: DataFrame) -> DataFrame:
    """Compute the exact deciles of each feature's training values."""
    cumulative_df = with_cumulative_counts(
        materialize(train_counts_df), {"n_values": "sum(n)"}
    )
    decile_rank = f"(tenth * n_values + {BINS - 1}) DIV {BINS}"
    deciles_df = cumulative_df.selectExpr(
        "*", f"explode(sequence(1, {BINS - 1})) AS tenth"
    )
    edges_df = deciles_df.filter(f"{decile_rank} - below BETWEEN 1 AND n")
    return edges_df.groupBy("feature").agg(F.collect_list("value").alias("edges"))


def psi_by_year(
    matrix: DataFrame, features: Sequence[str], split: YearSplit
) -> DataFrame:
    """Compute the PSI for each feature and year, binning by training deciles with a separate bin for nulls.

    The matrix is scanned once to count distinct values. All later steps use those counts.
    """
    values_df = matrix.selectExpr(
        "txn_year", "posexplode(features) AS (feature, value)"
    )
    with shuffle_partitions_for_rows(
        matrix.sparkSession, split.train.rows + split.test.rows
    ):
        counts_df = materialize(
            values_df.groupBy("txn_year", "feature", "value").agg(
                *to_aliased_columns({"n": "count(*)"})
            )
        )
        train_groups = counts_df.filter(
            f"{split.is_train} AND value IS NOT NULL"
        ).groupBy("feature", "value")
        # Safe to broadcast: there is one row of edges per feature, regardless of data size.
        edges_df = F.broadcast(
            _bin_edges(train_groups.agg(*to_aliased_columns({"n": "sum(n)"})))
        )
    bin_expr = f"coalesce(array_size(filter(edges, edge -> value - edge > {EDGE_TOLERANCE}D)), 0)"
    binned_df = with_sql_columns(
        counts_df.join(edges_df, "feature", "left"),
        {"bin": f"if(value IS NULL, {_NULL_BIN}, {bin_expr})"},
    )

    bin_ids = range(_NULL_BIN, BINS)
    bin_count_exprs = {
        f"bin_{index}": f"sum(if(bin = {bin_id}, n, 0))"
        for index, bin_id in enumerate(bin_ids)
    }
    yearly_df = binned_df.groupBy("txn_year", "feature").agg(
        *to_aliased_columns({"n_rows": "sum(n)"} | bin_count_exprs)
    )

    def build_psi_term(count_column: str) -> str:
        train_fraction = f"sum(if({split.is_train}, {count_column}, 0)) OVER (PARTITION BY feature) / {max(split.train.rows, 1)}"
        actual, expected = (
            f"greatest({fraction}, {MIN_BIN_FRACTION}D)"
            for fraction in (f"{count_column} / n_rows", train_fraction)
        )
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    report_exprs = {
        "split": split.side,
        "n_rows": "n_rows",
        "n_missing": "bin_0",
        "psi": " + ".join(map(build_psi_term, bin_count_exprs)),
    }
    report_df = yearly_df.select(
        "txn_year", "feature", *to_aliased_columns(report_exprs)
    )
    return with_feature_name(report_df, features)
