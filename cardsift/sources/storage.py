"""Storage helpers for job data. Paths use the Hadoop FileSystem API, so any URI that Spark can write to works."""

import hashlib
import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsift import __version__
from cardsift.errors import ConfigurationError
from cardsift.functions.scalars import quoted
from cardsift.session import is_local, tuned_planner, unless_chosen

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Recursively list the data files at a path, mapping each relative path to its size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_stats = {}
    stack = [("", fs.getFileStatus(hadoop_path))] if fs.exists(hadoop_path) else []
    while stack:
        relative_path, status = stack.pop()
        if status.isDirectory():
            children = (
                (child.getPath().getName(), child)
                for child in fs.listStatus(status.getPath())
            )
            stack += (
                (f"{relative_path}/{name}", child)
                for name, child in children
                if not name.startswith(("_", "."))
            )
        else:
            file_stats[relative_path] = [status.getLen(), status.getModificationTime()]
    return file_stats


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the ``list_files`` output to detect changes without reading data. Return None if there are no files."""
    file_stats = list_files(spark, path)
    return (
        hashlib.sha256(json.dumps(file_stats, sort_keys=True).encode()).hexdigest()
        if file_stats
        else None
    )


def count_files_and_bytes(spark: SparkSession, path: str) -> list[int]:
    """Return the file count and total size in bytes at or below a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return [0, 0]
    summary = fs.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document. Return None if it is missing or malformed, such as after a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(sc.master):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/cardsift-{__version__}"


def default_output(spark: SparkSession, input_dir: str, *identity) -> str:
    """Return a job's default output folder.

    Its name depends only on the input path and ``identity``, so later runs can find earlier output.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, input_dir)
    job_key = json.dumps([fs.makeQualified(hadoop_path).toString(), *identity])
    return f"{shared_folder(spark)}/outputs/{hashlib.sha256(job_key.encode()).hexdigest()[:16]}"


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Ensure that writing to ``path`` can only overwrite data written by this library.

    A hidden marker file next to the path records ownership. Outside the shared folder, an existing path without a
    marker raises ``FileExistsError``.
    """
    folder, name = posixpath.split(path)
    marker_path = posixpath.join(folder, f".{name}.cardsift")
    if path.startswith(f"{shared_folder(spark)}/") or exists(spark, marker_path):
        return
    if exists(spark, path):
        raise FileExistsError(
            f"{path} was not written by cardsift and is left alone. Choose another output folder."
        )
    write_json(spark, marker_path, {})


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    claim_output_path(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    with tuned_planner(rows.sparkSession):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/scratch/{uuid.uuid4().hex}"


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = _new_scratch_path(spark)
    with tuned_planner(spark), unless_chosen(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), path


def _remove_scratch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, as_result: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder so they can be reused without recomputation.

    This truncates the lineage, survives executor loss and gives Spark an accurate size for join planning.
    The table has a unique path and is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    With ``as_result``, it outlives the innermost scope so it can be returned to that scope's caller.
    """
    stored_df, path = _write_scratch(rows)
    if scopes := _scratch_scopes.get()[: -1 if as_result else None]:
        scopes[-1].append(path)
    else:
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        fs.deleteOnExit(hadoop_path)
    return stored_df


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    stored_df, path = _write_scratch(rows)
    try:
        yield stored_df
    finally:
        _remove_scratch(rows.sparkSession, path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it when the ``with`` block exits."""
    path = _new_scratch_path(spark)
    try:
        yield path
    finally:
        _remove_scratch(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in a ``with`` block on exit. DataFrames backed by them must not outlive it."""
    scratch_paths = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_paths))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for path in scratch_paths:
            _remove_scratch(spark, path)
