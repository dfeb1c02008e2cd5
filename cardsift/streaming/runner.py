"""Read input tables as streams and process all available data.

Each job checkpoints its offsets and state in its output directory. When restarted with the same directory, it
processes only new files and replays any interrupted batch with the same batch ID and rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardsift.plans.inputs import Inputs
from cardsift.session import unless_chosen
from cardsift.sources.incremental import BATCH, BatchedTable, UpsertTable
from cardsift.sources.storage import (
    child_names,
    is_folder,
    list_files,
    read_json,
    scratch_scope,
    write_json,
)
from cardsift.sources.tables import CARDS, HOLDERS, TXNS, Table

log = logging.getLogger(__name__)

FILES_PER_BATCH_SETTING = "spark.cardsift.filesPerBatch"
FILES_PER_BATCH = 1_000

TXNS_AND_DIMENSIONS = (TXNS, CARDS, HOLDERS)

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class StreamJob:
    """Manage the sources, sinks and checkpoint of a streaming job.

    If no output directory is given, one is derived from the input path, and the job resumes there as files are added.
    Spark's file source does not detect modified or deleted files. If a previously read file in ``tables`` has changed
    or is missing, the job starts from scratch in a new directory. With an explicit output directory, it only warns.

    Set ``state_grows`` when state grows with the input. It is then stored off-heap in RocksDB, unless the session
    already configures a state store provider.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        tables: Sequence[Table] = (TXNS,),
        state_grows: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, input_dir)
        self.tables = tables
        self.settings = ROCKSDB_STATE_SETTINGS if state_grows else {}
        base_dir = f"{self.inputs.output(output_dir)}/{name}"
        num_run_dirs = len(child_names(spark, base_dir))
        self.folder = base_dir if output_dir else f"{base_dir}/{max(num_run_dirs, 1)}"
        seen_files = read_json(spark, f"{self.folder}/input_files.json") or {}
        current_files = self._input_files() if seen_files else {}
        if changed_files := [
            file
            for file, metadata in seen_files.items()
            if current_files.get(file) != metadata
        ]:
            log.warning(
                "%d files read by %s have changed or gone, such as %s.",
                len(changed_files),
                name,
                changed_files[0],
            )
            self.folder = base_dir if output_dir else f"{base_dir}/{num_run_dirs + 1}"

    def _input_files(self) -> dict[str, list[int]]:
        files_by_table = {
            table.name: list_files(self.spark, table.path(self.inputs.folder))
            for table in self.tables
        }
        return {
            table + file: metadata
            for table, files in files_by_table.items()
            for file, metadata in files.items()
        }

    def source(self, table: Table = TXNS) -> DataFrame:
        """Read a table as a stream with its declared schema. The table may be a single file or a directory."""
        # Validate the schema of existing files first, since a stream would read a missing column as null.
        table.read(self.spark, self.inputs.folder)
        path = table.path(self.inputs.folder)
        if not is_folder(self.spark, path):
            # The file source accepts only directories and globs, so express a single file as a glob.
            path = path.removesuffix(".parquet") + "[.]parquet"
        files_per_batch = self.spark.conf.get(
            FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)
        )
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path).selectExpr(*table.columns)

    def _run(
        self, writer: DataStreamWriter, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(batch_df, batch_id)

        initial_files = self._input_files()
        write_json(self.spark, f"{self.folder}/input_files.json", initial_files)
        writer = writer.foreachBatch(write_batch_with_cleanup).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with unless_chosen(self.spark, self.settings):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
            write_json(
                self.spark,
                f"{self.folder}/input_files.json",
                self._input_files() | initial_files,
            )

    def append(
        self, df: DataFrame, transforms: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Append each transform's output to its named table with exactly-once semantics, and return the tables.

        A single query writes all tables, so they always cover the same input files.
        """
        tables = {name: BatchedTable(f"{self.folder}/{name}") for name in transforms}

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            for name, transform in transforms.items():
                tables[name].write(batch_id, transform(batch_df))

        self._run(df.writeStream, write_batch)
        return {
            name: table.read(self.spark, table.batches(self.spark)).drop(BATCH)
            for name, table in tables.items()
        }

    def keep_report(self, agg_df: DataFrame, name: str) -> DataFrame:
        """Write a full snapshot of a small streaming aggregate after each batch, and return the latest one.

        Each snapshot has its own directory, so the latest complete snapshot can be read at any time.
        """
        snapshots = BatchedTable(f"{self.folder}/{name}")
        self._run(
            agg_df.writeStream.outputMode("complete"),
            lambda df, batch_id: snapshots.write(batch_id, df),
        )
        return snapshots.read(self.spark, snapshots.batches(self.spark)[-1:]).drop(
            BATCH
        )

    def upsert(
        self,
        df: DataFrame,
        name: str,
        keys: tuple[str, ...],
        to_changes: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
    ) -> DataFrame:
        """Apply ``to_changes`` to each batch, upsert the result, and return the table's current rows."""
        table = UpsertTable(f"{self.folder}/{name}", keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.write(batch_id, to_changes(batch_df, batch_id))
            table.compact(self.spark)

        self._run(df.writeStream.outputMode("update"), write_batch)
        return table.current(self.spark)
