"""Parquet tables written in numbered batches, so interrupted loads and micro-batches can be safely retried."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.scalars import with_sql_columns
from cardsift.operators.slicing import repartition_by_keys
from cardsift.session import get_task_count
from cardsift.sources.storage import (
    child_names,
    exists,
    count_files_and_bytes,
    write_json,
    write_table,
)

BATCH = "batch"
BATCHES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class BatchedTable:
    """A table with one folder per batch. Rewriting a batch overwrites it, and readers skip incomplete batches."""

    path: str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder(batch_id)}/_COMPLETE"

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a batch, mark it complete and return a DataFrame backed by the written files."""
        stored_df = write_table(df, self.folder(batch_id), partition_by)
        write_json(df.sparkSession, self._marker(batch_id), {})
        return stored_df

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the IDs of complete batches. Batches are written in order, so only the latest need checking."""
        names = child_names(spark, self.path)
        batch_ids = sorted(
            int(name.removeprefix(f"{BATCH}="))
            for name in names
            if name.startswith(f"{BATCH}=")
        )
        while batch_ids and not exists(spark, self._marker(batch_ids[-1])):
            batch_ids.pop()
        return batch_ids

    def size(self, spark: SparkSession, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            count_files_and_bytes(spark, self.folder(batch_id))[1]
            for batch_id in batch_ids
        )

    def read(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        return spark.read.option("basePath", self.path).parquet(
            *map(self.folder, batch_ids)
        )


@dataclass(frozen=True)
class UpsertTable(BatchedTable):
    """A merge-on-read table with one current row per key.

    A batch holds only inserted and updated rows, and the latest version of each key is current. Upsert cost is
    therefore proportional to the changed rows, even though a late payment can affect any year of the table.
    """

    keys: tuple[str, ...]

    @property
    def _snapshots(self) -> BatchedTable:
        return BatchedTable(f"{self.path}_snapshots")

    def _live_parts(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches written after it."""
        snapshot_ids = self._snapshots.batches(spark)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.batches(spark)
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def current_versions(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, with the ID of the batch or snapshot that contains it."""
        snapshot_ids, batch_ids = self._live_parts(spark)
        sources = ((self._snapshots, snapshot_ids), (self, batch_ids))
        dfs = [table.read(spark, ids) for table, ids in sources if ids]
        if not dfs:
            raise FileNotFoundError(f"No complete batch is stored in {self.path}.")
        versions = reduce(DataFrame.unionByName, dfs)
        if len(snapshot_ids + batch_ids) == 1:
            return versions
        versions = repartition_by_keys(
            versions, self.keys, get_task_count(spark, versions.count())
        )
        version_rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {BATCH} DESC)"
        return (
            with_sql_columns(versions, {"_age": version_rank_expr})
            .filter("_age = 1")
            .drop("_age")
        )

    def current(self, spark: SparkSession) -> DataFrame:
        return self.current_versions(spark).drop(BATCH)

    def compact(
        self, spark: SparkSession, min_batches: int = BATCHES_PER_SNAPSHOT
    ) -> None:
        """Compact the current rows into a snapshot once at least ``min_batches`` new batches have accumulated.

        The batches must also total at least half the size of the last snapshot, which bounds write amplification to a
        small factor. Older snapshots and the compacted batches are no longer read and may be expired.
        """
        snapshot_ids, batch_ids = self._live_parts(spark)
        if len(batch_ids) >= min_batches and 2 * self.size(
            spark, batch_ids
        ) >= self._snapshots.size(spark, snapshot_ids):
            self._snapshots.write(batch_ids[-1], self.current(spark))
