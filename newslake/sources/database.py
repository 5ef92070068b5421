"""A namespace of versioned Parquet tables under one root folder."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newslake.operators.cleaning import empty_dataframe
from newslake.operators.deltas import Growth
from newslake.sources.folders import (
    Scratch,
    exists,
    list_names,
    move_folder,
    read_text_file,
    write_text_file,
)

log = logging.getLogger(__name__)

_KEPT_FOLDERS = "_kept_folders.json"


def sequence_label(number: int) -> str:
    """Zero-pad a number so that folder names sort in numeric order."""
    return f"{number:08d}"


def mark_of(folders: Sequence[str]) -> str:
    """Return a fingerprint of a table's state. Written folders are immutable, so their paths identify their rows."""
    return f"{len(folders)}.{hashlib.sha256(json.dumps(folders).encode()).hexdigest()[:24]}"


def folders_added_since(folders: list[str], fingerprint: str) -> list[str] | None:
    """Return the folders appended since a ``mark_of`` fingerprint was taken, or ``None`` if any were removed."""
    previous_count = int(fingerprint.partition(".")[0])
    return (
        folders[previous_count:]
        if mark_of(folders[:previous_count]) == fingerprint
        else None
    )


class Database:
    """A set of named tables, each stored as ``<path>/<table>/<version>/<batch>/*.parquet``.

    Appending adds a batch folder and replacing adds a version folder. Both are staged and then committed by
    rename, so a failed write changes nothing, a table can be overwritten by a query that reads it, and active
    readers keep their files. A table supplied as a single ``<path>/<table>.parquet`` is treated as version 0.
    A version created by ``replace_folders`` still references some folders from earlier versions.
    Assumes a single writer per table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Database":
        """Create an empty database in the shared scratch folder for the lifetime of the application."""
        return cls(spark, Scratch(spark).path)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.locations(table))

    def batches(self, table: str) -> list[str]:
        """List the batch labels in the table's current version, in ascending order."""
        return list_names(self.spark, self._version_folder(table, self._version(table)))

    def locations(self, table: str) -> list[str]:
        """List the data paths of the table's current version."""
        version = self._version(table)
        batch_paths = self._contents(self._batch_folders(table, version))
        return batch_paths if version else self._initial_locations(table) + batch_paths

    def superseded(self, table: str) -> list[str]:
        """List the folders referenced only by earlier versions. Deleting them is left to a retention policy."""
        current_paths = self.locations(table)

        def find_unreferenced(folder: str) -> list[str]:
            if any(location.startswith(f"{folder}/") for location in current_paths):
                return [
                    path
                    for name in list_names(self.spark, folder)
                    for path in find_unreferenced(f"{folder}/{name}")
                ]
            return [] if folder in current_paths else [folder]

        return [
            path
            for version in self._versions(table)[:-1]
            for path in find_unreferenced(self._version_folder(table, version))
        ]

    def read(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``batches``. Later writes do not affect the result."""
        if batches is None:
            return self._scan(table, self.locations(table))
        folders = self._batch_folders(table, self._version(table))
        return self._scan(
            table,
            self._contents(
                {batch: folders[batch] for batch in folders if batch in batches}
            ),
        )

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Read a subset of the table's ``locations``. An empty list yields an empty DataFrame."""
        if folders:
            return self._scan(table, folders)
        return (
            empty_dataframe(self.spark, self._schemas[table])
            if table in self._schemas
            else self.read(table).limit(0)
        )

    def growth(
        self, table: str, folders: list[str], added_folders: list[str]
    ) -> Growth:
        """Split ``folders`` into existing and new rows, given the trailing folders from ``folders_added_since``."""
        return Growth(
            self.read_folders(table, folders[: len(folders) - len(added_folders)]),
            self.read_folders(table, added_folders),
        )

    def create_views(self, tables: Iterable[str]) -> None:
        """Register a snapshot of each table as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Create a table from ``df``, creating the database folder if needed. Fails if the table exists."""
        self.require_absent(table)
        return self.replace(table, df)

    def require_absent(self, *tables: str) -> None:
        """Raise ``FileExistsError`` if any of the tables exists."""
        for table in tables:
            if self.has(table):
                raise FileExistsError(f"table {table} already exists in {self.path}")

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append ``df`` as a new batch. The label must be unused and defaults to the next sequence number."""
        batch = batch or sequence_label(len(self.batches(table)) + 1)
        with self._pending() as staging:
            self._write(table, df, staging.folder(batch))
            self.attach(table, staging.folder(batch), batch)
        return self.read(table)

    def attach(self, table: str, folder: str, batch: str) -> None:
        """Move a fully written folder of Parquet files into the table as a batch."""
        move_folder(
            self.spark,
            folder,
            f"{self._version_folder(table, self._version(table))}/{batch}",
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        batch: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        self.publish(
            table, lambda folder: self._write(table, df, folder, partition_by), batch
        )
        return self.read(table)

    def replace_folders(
        self, table: str, folders: Iterable[str], df: DataFrame, partition_by: str
    ) -> None:
        """Replace a subset of the table's ``locations`` with ``df``, writing one folder per ``partition_by`` value.

        The new version references the other locations in a manifest instead of copying them. The partition column
        is not stored.
        """
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in self.locations(table) if folder not in replaced_folders
        ]
        manifest = [
            (folder.startswith(f"{self.path}/"), folder.removeprefix(f"{self.path}/"))
            for folder in retained_folders
        ]

        def write_batch(batch_folder: str) -> None:
            self._write(table, df, batch_folder, [partition_by])
            self._schemas[table] = StructType(
                [field for field in self._schemas[table] if field.name != partition_by]
            )
            if not retained_folders and not list_names(self.spark, batch_folder):
                self._write(
                    table,
                    empty_dataframe(self.spark, self._schemas[table]),
                    f"{batch_folder}/empty",
                )
            write_text_file(
                self.spark, f"{batch_folder}/{_KEPT_FOLDERS}", json.dumps(manifest)
            )

        self.publish(table, write_batch, sequence_label(0))

    def publish(
        self, name: str, write_fn: Callable[[str], None], batch: str | None = None
    ) -> None:
        """Call ``write_fn`` with a staging folder and commit its output (e.g. a model) as the next version."""
        with self._pending() as staging:
            write_fn(staging.folder(batch or sequence_label(1)))
            move_folder(
                self.spark,
                staging.path,
                self._version_folder(name, self._version(name) + 1),
            )
        log.info("published %s in %s", name, self.path)

    def _versions(self, table: str) -> list[int]:
        return [
            int(name)
            for name in list_names(self.spark, f"{self.path}/{table}")
            if name.isdigit()
        ]

    def _version(self, table: str) -> int:
        return max(self._versions(table), default=0)

    def _version_folder(self, table: str, version: int) -> str:
        return f"{self.path}/{table}/{sequence_label(version)}"

    def _batch_folders(self, table: str, version: int) -> dict[str, str]:
        folder = self._version_folder(table, version)
        return {batch: f"{folder}/{batch}" for batch in list_names(self.spark, folder)}

    def _contents(self, batch_folders: dict[str, str]) -> list[str]:
        """Resolve batches to data paths. A batch is a single folder unless ``replace_folders`` wrote it."""
        data_paths = []
        for batch, folder in batch_folders.items():
            if batch == sequence_label(0) and (
                manifest_json := read_text_file(self.spark, f"{folder}/{_KEPT_FOLDERS}")
            ):
                data_paths += [
                    f"{self.path}/{path}" if is_relative else path
                    for is_relative, path in json.loads(manifest_json)
                ]
                data_paths += [
                    f"{folder}/{name}" for name in list_names(self.spark, folder)
                ]
            else:
                data_paths.append(folder)
        return data_paths

    def _initial_locations(self, table: str) -> list[str]:
        initial_path = f"{self.path}/{table}.parquet"
        return [initial_path] if exists(self.spark, initial_path) else []

    def _pending(self) -> Scratch:
        return Scratch(self.spark, parent=f"{self.path}/_pending")

    def _write(
        self, table: str, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        self._schemas[table] = df.schema

    def _scan(self, table: str, locations: list[str]) -> DataFrame:
        if not locations:
            raise FileNotFoundError(f"no table {table} in {self.path}")
        reader = self.spark.read
        return (
            reader.schema(self._schemas[table]) if table in self._schemas else reader
        ).parquet(*locations)
