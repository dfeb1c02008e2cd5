"""Helpers that run NumPy and Arrow kernels over text in chunks of a few megabytes to bound memory use per task."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.session import unless_chosen

CHUNK_BYTES = 2 << 20
# Just under a power of two, because batch buffers grow by doubling.
BATCH_BYTES = 960 << 10

# Takes input columns and returns output columns keyed by name, as Arrow arrays, NumPy arrays or lists.
Kernel = Callable[..., Mapping]


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 with the Unicode replacement character so that Python can decode the column."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 1 MB for queries that run inside the ``with`` block.

    Spark defaults to 10,000 rows per batch, and a task holds several copies of a batch, all off-heap.
    """
    return unless_chosen(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _iter_chunks(columns: list[pa.Array], chunk_bytes: int) -> Iterator[list[pa.Array]]:
    """Yield chunks of consecutive rows, sized by the first column. Oversized rows are never split.

    Unused memory is released after each chunk because Arrow's pool retains it and workers are reused across stages.
    """
    is_list = pa.types.is_list(columns[0].type)
    row_sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(columns[0])
        .fill_null(0)
        .to_numpy()
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(row_sizes, dtype=np.int64) // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(row_sizes)]):
        yield [column[start:end] for column in columns]
        pa.default_memory_pool().release_unused()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    temp_name = "_fields"
    while temp_name in map(str.lower, df.columns):
        temp_name += "_"
    # explode() stops the optimizer from re-evaluating the struct for each field or inside a downstream filter.
    nested_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    return (
        nested_df.drop(*nested_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *input_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns ``kernel`` computes from ``input_cols``, one result per row. Other columns stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield results chunk by chunk so that neither Python nor the JVM buffers a whole batch's output."""
        for batch in batches:
            for chunk in _iter_chunks(
                list(batch) if isinstance(batch, tuple) else [batch], chunk_bytes
            ):
                yield pa.record_batch(
                    kernel(*chunk), schema=arrow_schema
                ).to_struct_array()

    return with_struct_fields(df, F.arrow_udf(apply_kernel, spark_schema)(*input_cols))


def flat_map(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``kernel`` to all columns of ``df``, producing any number of output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_bytes):
                yield pa.record_batch(kernel(*chunk), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, spark_schema)


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Build a list array with one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive ``offsets``, which must run from 0 to ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums
