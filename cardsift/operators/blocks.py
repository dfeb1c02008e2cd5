"""Per-partition Arrow batch processing, for the few steps that Spark's built-in operators cannot express."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.session import tuned_planner


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Return a 2D NumPy view of a column of equal-length arrays. The column must not contain nulls."""
    return arrays.flatten().to_numpy().reshape(len(arrays), width)


def sum_over_partitions(
    df: DataFrame, partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Return the element-wise sum of the fixed-size vectors that ``partition_func`` computes, one per partition.

    Elements are summed in a shuffle, so the driver collects only one vector regardless of the partition count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(partition_func(batches), dtype=np.float64).ravel()
        yield pa.record_batch(
            {"slot": np.arange(vector.size, dtype=np.int32), "value": vector}
        )

    totals_df = (
        df.mapInArrow(compute_partial_sums, "slot int, value double")
        .groupBy("slot")
        .sum("value")
    )
    with tuned_planner(df.sparkSession):
        return totals_df.toArrow().sort_by("slot").column(1).to_numpy()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated row would otherwise skew one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
