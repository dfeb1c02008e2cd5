"""Distributed connected components for graphs of any size, using iterative hooking and contraction."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.joins import Summary
from cardsift.sources.storage import materialize, scratch_scope


def relabel(df: DataFrame, components_df: DataFrame, *columns: str) -> DataFrame:
    """Replace nodes in ``columns`` with labels from the materialized ``components_df``. Unmatched nodes are unchanged.

    The hub of a star graph appears in most rows and skews the join, so labels too large to broadcast use a salted join.
    The salt comes from the original rows, because a star's edges become identical once one endpoint is relabelled.
    """
    summary = Summary.of_stored(components_df)
    relabelled_df = original_df = df.selectExpr("*", "xxhash64(*) AS _row_hash")
    for column in columns:
        labels = replace(
            summary,
            table=components_df.selectExpr(f"node AS {column}", "component AS _label"),
        )
        joined_df = labels.join_to(
            relabelled_df,
            [column],
            spread_by=["_row_hash"],
            how="left",
            typical=original_df,
        )
        relabelled_df = joined_df.withColumn(column, F.coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled_df.select(*df.columns)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _resolve_roots(parents_df: DataFrame) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping. Each iteration halves the depth."""
    parents_df = materialize(parents_df)
    while True:
        updated_df = materialize(
            relabel(
                parents_df.withColumn("parent", F.col("component")),
                parents_df,
                "component",
            )
        )
        parents_df = updated_df.drop("parent")
        if updated_df.filter("parent <> component").isEmpty():
            return parents_df


def connected_components(
    edges_df: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable via edges ``(a, b)``. Roots are omitted.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees, so the iteration count
    is logarithmic. Every step is materialized, and none collects a whole component or a node's adjacency list.
    ``known`` is a previous result to update incrementally with the new edges.
    """
    with scratch_scope(edges_df.sparkSession):
        active_edges_df = _canonicalize_edges(edges_df)
        components_df = (
            active_edges_df.toDF("node", "component").limit(0)
            if known is None
            else known
        )
        while not active_edges_df.isEmpty():
            roots_df = _resolve_roots(
                active_edges_df.groupBy(F.col("a").alias("node")).agg(
                    F.min("b").alias("component")
                )
            )
            components_df = materialize(
                relabel(components_df, roots_df, "component").unionByName(roots_df)
            )
            active_edges_df = _canonicalize_edges(
                relabel(active_edges_df, roots_df, "a", "b")
            )
        return materialize(components_df, as_result=True)
