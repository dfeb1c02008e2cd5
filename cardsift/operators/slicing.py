"""Skew handling: split hot keys into ordered slices so no window or join sends all rows of a hot key to one task.

One company account can hold a third of all payments, and one model or one file a third of all rows. A small sample
identifies the hot keys and their slice boundaries. The boundaries are embedded in the plan as literals, so a retried
task assigns every row to the same slice. They only affect load balancing: any boundaries give the same results.

The sample also estimates the row count, so that a larger table gets more tasks rather than larger ones.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsift.session import get_task_count
from cardsift.sources.storage import scratch_table

SLICE = "_slice"

# A group is hot if it has at least this many rows and also fills a quarter of an average shuffle partition.
HOT_GROUP_ROWS_SETTING = "spark.cardsift.hotGroupRows"
HOT_GROUP_ROWS = 50_000
HOT_GROUPS_PER_PARTITION = 4
# If the session has too few partitions for its data, assume more, so a group that fills half a task is always hot.
MAX_TASKS_PER_PARTITION = 2

# Slices are several times smaller than the hot group threshold, so hash partitioning distributes them evenly.
SAMPLES_PER_HOT_GROUP = 32
SAMPLES_PER_SLICE = 8
MAX_SLICES = 32_768
SAMPLE_REDUCERS = 8

# More shuffle partitions than this imply a dataset whose initial sample is too large for SAMPLE_REDUCERS reducers.
MANY_PARTITIONS = 256


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], min_tasks: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into at least ``min_tasks`` partitions.

    By default, Spark is capped at the session's partition count and coalesces partitions by their compressed size.
    """
    if min_tasks <= 1:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(math.ceil(min_tasks / cores) * cores, *keys)


@contextmanager
def _bounded_sample(
    rows: DataFrame, partitions: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a uniform sample in which the smallest hot group has about ``SAMPLES_PER_HOT_GROUP`` rows.

    Also yields a SQL aggregate expression that estimates the row count of ``rows`` from the sample.
    """
    hot_group_rows = int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(HOT_GROUP_ROWS))
    )
    sample_size = min(
        HOT_GROUPS_PER_PARTITION * partitions * SAMPLES_PER_HOT_GROUP,
        MAX_SLICES * SAMPLES_PER_SLICE,
    )
    fraction = min(1.0, SAMPLES_PER_HOT_GROUP / hot_group_rows)
    sample_df = rows.sample(fraction=fraction, seed=0)
    with ExitStack() as stack:
        if partitions > MANY_PARTITIONS:
            # Materialize and count the sample so it can be reduced to about twice the target size before the shuffle.
            sample_df = stack.enter_context(scratch_table(sample_df))
            keep_fraction = 2 * sample_size / max(sample_df.count(), 2 * sample_size)
            sample_df, fraction = (
                sample_df.sample(fraction=keep_fraction, seed=1),
                fraction * keep_fraction,
            )
        # Applying the limit on a few reducers bounds the final task's input, regardless of the number of input splits.
        shuffled_df = sample_df.selectExpr("*", "xxhash64(*) AS _draw").repartition(
            SAMPLE_REDUCERS, "_draw"
        )
        # If the limit is reached, the fraction of sampled rows retained equals the fraction of the hash range covered.
        hash_coverage = f"if(count(*) < {sample_size}, 1D, greatest(max(_draw) / {2**64}D + 0.5D, 1e-9))"
        yield shuffled_df.orderBy("_draw").limit(
            sample_size
        ), f"count(*) / {hash_coverage} / {fraction}D"


def _compute_slice_boundaries(
    points_df: DataFrame, order: Sequence[str], partitions: int
) -> tuple[list[Row], int]:
    """Return the sampled slice boundaries of hot groups in ascending order, and the task count for the full input."""
    with _bounded_sample(points_df, partitions) as (sample_df, row_count_expr):
        ranked_df = sample_df.selectExpr(
            "_hash",
            "_draw",
            f"to_json(struct(_hash, {', '.join(order)})) AS point",
            "count(*) OVER (PARTITION BY _hash) AS group_size",
            f"row_number() OVER (PARTITION BY _hash ORDER BY {', '.join(order)}) AS rank",
        )
        is_boundary = (
            f"group_size >= {SAMPLES_PER_HOT_GROUP} AND rank % {SAMPLES_PER_SLICE} = 0"
        )
        boundaries_expr = f"sort_array(collect_list(struct(_hash, rank, point)) FILTER (WHERE {is_boundary}))"
        ((boundaries, row_count),) = ranked_df.selectExpr(
            boundaries_expr, row_count_expr
        ).collect()
    return boundaries, min(
        get_task_count(points_df.sparkSession, row_count), MAX_SLICES
    )


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for a table's hot groups. There are at most ``MAX_SLICES``, regardless of table size.

    A row's *point* is the hash of its keys followed by its order columns. ``cuts`` holds the boundary points as JSON
    in ascending order, and a row's slice ID is the number of boundaries at or below its point. Hash collisions are
    harmless: colliding keys share their boundaries. ``tasks`` is the number of tasks the sampled table needs.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    key_hash: str
    point_type: str
    cuts: tuple[str, ...]
    slices_by_hash: Mapping[int, tuple[int, int]]
    tasks: int = 1

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Slicing":
        """Compute slice boundaries from a sample of ``rows``, grouped by ``keys`` and sorted by ``order``.

        ``order`` must be unique within a group. Without keys the whole table is one group. Runs one query that reads
        only the named columns, and reruns it with a larger sample if the table is too large for the session's
        partition count.
        """
        dtypes = dict(rows.dtypes)
        key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys) or 0})"
        points_df = rows.selectExpr(f"{key_hash} AS _hash", *order)
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        boundaries, num_tasks = _compute_slice_boundaries(points_df, order, partitions)
        if (
            required_partitions := math.ceil(num_tasks / MAX_TASKS_PER_PARTITION)
        ) > partitions:
            boundaries, num_tasks = _compute_slice_boundaries(
                points_df, order, required_partitions
            )
        slices_by_hash = {}
        for index, (hot_hash, _, _) in enumerate(boundaries):
            first_slice, _ = slices_by_hash.get(hot_hash, (index, None))
            slices_by_hash[hot_hash] = (first_slice, index + 1)
        point_type = points_df.schema.simpleString()
        boundary_points = tuple(row.point for row in boundaries)
        return cls(
            tuple(keys),
            tuple(order),
            key_hash,
            point_type,
            boundary_points,
            slices_by_hash,
            num_tasks,
        )

    @property
    def splits(self) -> bool:
        """Whether slicing is needed. False if partitioning by the keys alone is balanced enough."""
        return bool(self.cuts) or not self.keys

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition columns: the keys, plus the slice ID if slicing is needed."""
        return (*self.keys, SLICE) if self.splits else self.keys

    @property
    def is_hot(self) -> str:
        """The SQL predicate that matches rows in hot groups."""
        return (
            f"{self.key_hash} IN ({', '.join(map(str, self.slices_by_hash))})"
            if self.keys
            else "true"
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, which is non-decreasing in its group's sort order and 0 for unsliced groups.

        This is a binary search with one projection per level. Projections are compiled, whereas a higher-order
        function would be interpreted and cost more than the shuffle that follows.
        """
        if not self.splits:
            return rows
        point_expr = f"CASE WHEN {self.is_hot} THEN struct({self.key_hash} AS _hash, {', '.join(self.order)}) END"
        rows = rows.selectExpr("*", "0 AS _path", f"{point_expr} AS _point")
        for height in reversed(range(max(len(self.cuts), 1).bit_length())):
            pivots = self.cuts[2**height - 1 :: 2 ** (height + 1)]
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{','.join(pivots)}]"), f"array<{self.point_type}>"
                ),
                "_path",
            )
            rows = rows.withColumn(
                "_path",
                2 * F.col("_path") + F.when(F.col("_point") >= pivot, 1).otherwise(0),
            )
        # explode() stops the optimizer from inlining the projections, which would double the expression at each level.
        return rows.selectExpr(
            "* EXCEPT (_path, _point)", f"explode(array(_path)) AS {SLICE}"
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per slice of its group. ``df`` must contain the key columns."""
        if not self.splits:
            return df
        slice_map = (
            f"from_json('{json.dumps(self.slices_by_hash)}', 'map<string, array<int>>')"
        )
        slice_range = (
            f"if({self.is_hot}, {slice_map}[string({self.key_hash})], array(0, 0))"
        )
        return df.selectExpr(
            "*", f"explode(sequence({slice_range}[0], {slice_range}[1])) AS {SLICE}"
        )

    def copies(self, df: DataFrame) -> int:
        """Count the rows in the hot groups of ``df`` after replication."""
        return self.spread(df.filter(self.is_hot)).count() if self.splits else 0

    def lookup(
        self,
        sliced_df: DataFrame,
        lookup_df: DataFrame,
        also_on: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Join ``lookup_df`` to the output of ``assign`` on the keys and ``also_on``, using the slice ID as a salt.

        Only lookup rows for hot groups are replicated, once per slice. No broadcast is forced: Spark broadcasts
        the lookup table if it is under the size threshold, and otherwise the salt balances the shuffle join.
        """
        if self.tasks > 1:
            # Spark shuffles sliced_df to match, unless it can reuse the existing partitioning.
            lookup_df = repartition_by_keys(
                self.spread(lookup_df), [*self.columns, *also_on], self.tasks
            )
        elif self.splits:
            # Without the repartition, Spark might reuse an existing partitioning by the keys and defeat the salting.
            lookup_df = self.spread(lookup_df).repartition(*self.columns)
        return sliced_df.join(lookup_df, [*self.columns, *also_on], how)
