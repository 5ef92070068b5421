"""Hadoop file system utilities, Parquet footer statistics and scratch directories for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HIDDEN = ("_", ".")
# The driver reads footers sequentially, so above this limit fall back to a Spark job on the executors.
_MAX_FOOTERS = 256
_MADE_IN_BLOCK: ContextVar[list["Scratch"]] = ContextVar("made_in_block")


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def list_file_sizes(spark: SparkSession, folders: Iterable[str]) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file directly under ``folders``, keyed by path."""
    resolved_paths = (_resolve_path(spark, folder) for folder in folders)
    files = (
        status
        for fs, hadoop_path in resolved_paths
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    visible_files = (
        status for status in files if not status.getPath().getName().startswith(_HIDDEN)
    )
    return {status.getPath().toString(): status.getLen() for status in visible_files}


@lru_cache(maxsize=1)
def _make_parquet_opener(context: SparkContext):
    """Return a function that opens a Parquet file by URI. Cached, as JVM class lookups cost far more than a footer read."""
    (path_class, hadoop_conf), parquet = (
        _get_hadoop_handles(context),
        context._jvm.org.apache.parquet,
    )
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    open_file = parquet.hadoop.ParquetFileReader.open
    options_builder = parquet.HadoopReadOptions.builder

    def open_parquet(uri: str):
        return closing(
            open_file(
                input_file(path_class(unquote(uri)), hadoop_conf),
                options_builder(hadoop_conf).build(),
            )
        )

    return open_parquet


def count_rows_per_file(scan_df: DataFrame) -> dict[str, int]:
    """Return the row count of each file in an unfiltered Parquet scan, keyed by URI. Empty files are omitted.

    Counts come from the footers, so no rows are read and no Spark job runs unless there are over ``_MAX_FOOTERS`` files.
    """
    files, row_counts = scan_df.inputFiles(), {}
    if len(files) > _MAX_FOOTERS:
        return dict(scan_df.groupBy("_metadata.file_path").count().collect())
    for file in files:
        with _make_parquet_opener(scan_df.sparkSession.sparkContext)(file) as reader:
            if row_count := reader.getRecordCount():
                row_counts[file] = row_count
    return row_counts


def _read_row_group_maxima(scan_df: DataFrame, column: str) -> Iterator[int | None]:
    """Yield the column's maximum in each row group, or ``None`` if the footer statistics have none."""
    for file in scan_df.inputFiles():
        with _make_parquet_opener(scan_df.sparkSession.sparkContext)(file) as reader:
            row_groups = reader.getRowGroups()
        # Convert to arrays, because Py4J ends iteration over a Java list with an expensive exception.
        for chunks in (
            row_group.getColumns().toArray() for row_group in row_groups.toArray()
        ):
            column_stats = (
                chunk.getStatistics()
                for chunk in chunks
                if chunk.getPath().toDotString() == column
            )
            yield next(
                (
                    int(stats.maxAsString())
                    for stats in column_stats
                    if stats.hasNonNullValue()
                ),
                None,
            )


def get_column_max(scan_df: DataFrame, column: str) -> int | None:
    """Return the maximum of an integer column in an unfiltered Parquet scan, or ``None`` if it has no values.

    Uses footer statistics. Rows are read only if a row group has no maximum or there are over ``_MAX_FOOTERS`` row groups.
    """
    row_group_maxima = list(
        islice(_read_row_group_maxima(scan_df, column), _MAX_FOOTERS + 1)
    )
    if len(row_group_maxima) > _MAX_FOOTERS or None in row_group_maxima:
        return scan_df.agg(F.max(column)).first()[0]
    return max(row_group_maxima, default=None)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. Raises ``FileExistsError`` if the target already exists."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    # If a concurrent writer created the target first, the rename nests the source inside it.
    if exists(spark, f"{target}/{source_path.getName()}"):
        raise FileExistsError(target)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden files in ``source`` to ``target`` one at a time. If interrupted, call again to resume."""
    for name in list_names(spark, source):
        (fs, source_path), (_, target_path) = _resolve_path(
            spark, f"{source}/{name}"
        ), _resolve_path(spark, f"{target}/{name}")
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"could not move {name} from {source} to {target}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newslake-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory that is private to this run.

    It is created under the shared checkpoint directory unless ``parent`` is given, so its contents survive executor
    loss. It is deleted on exit from its own ``with`` block or an enclosing ``removing_scratch`` block, or otherwise
    when the application ends.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.path = f"{parent or shared_folder(spark)}/newslake-{uuid.uuid4().hex}"
        self._system, self._own_folder = _resolve_path(spark, self.path)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)
        _MADE_IN_BLOCK.get([]).append(self)

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory."""
        return f"{self.path}/{name}"

    def save(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back, which gives the optimizer accurate size statistics."""
        path = self.folder(uuid.uuid4().hex)
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. DataFrames saved in it can no longer be read."""
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


@contextmanager
def removing_scratch() -> Iterator[None]:
    """Delete all scratch directories created in the block on exit. Write any final output before leaving the block.

    In a long-lived session, wrap each query in this, or its intermediate tables remain until the session ends.
    """
    scratch_dirs: list[Scratch] = []
    token = _MADE_IN_BLOCK.set(scratch_dirs)
    try:
        yield
    finally:
        _MADE_IN_BLOCK.reset(token)
        for scratch in scratch_dirs:
            scratch.discard()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a new scratch directory and reading them back."""
    return Scratch(rows.sparkSession).save(rows, compression)
