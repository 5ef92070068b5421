"""The eight-table star schema that all loads write to and all reports read from."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newslake.operators.cleaning import conform_to_schema, empty_dataframe
from newslake.schemas import LOOKUP_COLUMNS, STORE_TABLES
from newslake.sources.database import Database, sequence_label
from newslake.sources.folders import (
    Scratch,
    exists,
    get_column_max,
    list_names,
    make_folder,
    move_folder,
)


def _write_store_table(
    table: str, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a store table's rows as Parquet, with a Bloom filter on its lookup column if it has one."""
    writer = conform_to_schema(
        df,
        StructType([*STORE_TABLES[table], *(df.schema[name] for name in partition_by)]),
    ).write
    if lookup_column := LOOKUP_COLUMNS.get(table):
        bloom_options = {
            f"enabled#{lookup_column}": True,
            f"fpp#{lookup_column}": 0.0001,
            "adaptive.enabled": True,
        }
        writer = writer.options(
            **{
                f"parquet.bloom.filter.{name}": value
                for name, value in bloom_options.items()
            }
        )
    writer.parquet(folder, partitionBy=list(partition_by) or None)


@dataclass(frozen=True)
class StagedLoad:
    """A staging area that holds one load's new rows until they have been written for every table."""

    label: str
    folder: str

    def add(self, table: str, df: DataFrame) -> None:
        """Stage new rows for a table, matching columns by name."""
        _write_store_table(table, df, f"{self.folder}/{table}")


class Store(Database):
    """A database of eight tables with declared schemas and atomic multi-table appends.

    A store with a ``base`` is a working copy (a shallow clone): it starts with the base's rows without copying
    any files, and its changes never affect the base.
    """

    def __init__(self, spark: SparkSession, path: str, base: "Store | None" = None):
        super().__init__(spark, path)
        self.base = base
        self._schemas.update(STORE_TABLES)

    @classmethod
    def create_if_absent(cls, spark: SparkSession, path: str) -> "Store":
        """Open the store at ``path``, creating any missing tables as empty tables."""
        store = cls(spark, path)
        for table in STORE_TABLES:
            make_folder(spark, f"{store.path}/{table}")
        return store

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in a shared scratch directory that lasts until the application ends."""
        return cls.create_if_absent(spark, Scratch(spark).path)

    def working_copy(self, path: str | None = None) -> "Store":
        """Return a shallow clone for testing changes, temporary by default. This store must not change while it is in use."""
        return Store(self.spark, path or Scratch(self.spark).path, base=self)

    def loads(self) -> list[str]:
        """Return the labels of all committed loads, oldest first. Each load's rows form the batch with the same label."""
        return (self.base.loads() if self.base else []) + list_names(
            self.spark, f"{self.path}/_loads"
        )

    def next_load(self) -> str:
        """Return the label for the load that follows all committed loads. Call this before reading the tables."""
        label = sequence_label(len(self.loads()) + 1)
        self.recover()
        return label

    @contextmanager
    def new_load(self, label: str) -> Iterator[StagedLoad]:
        """Append to several tables atomically, so that a failure at any point neither loses nor duplicates rows.

        The block stages the new rows. A single rename then commits the load, and only after that are its
        directories moved into their tables. A failure before the commit leaves the store unchanged; after it,
        ``recover`` moves the remaining directories. If a concurrent load has committed the same label, the
        rename raises ``FileExistsError`` and nothing is appended.
        """
        with self._pending() as staging:
            yield StagedLoad(label, staging.path)
            move_folder(self.spark, staging.path, f"{self.path}/_loads/{label}")
        self.recover()

    def recover(self) -> None:
        """Complete the latest load if it was interrupted after its commit. Every job that writes calls this first."""
        for label in self._latest_load():
            load_dir = f"{self.path}/_loads/{label}"
            pending_tables = list_names(self.spark, load_dir)
            for table in STORE_TABLES:
                if table in pending_tables:
                    self.attach(table, f"{load_dir}/{table}", label)

    def publish(
        self, name: str, write: Callable[[str], None], batch: str | None = None
    ) -> None:
        """Publish a new table version. The batch label defaults to 0, which no load uses."""
        super().publish(name, write, batch or sequence_label(0))

    def highest_id(self, table: str, id_column: str) -> int:
        """Return the table's maximum id, after which new ids are assigned, or 0 if the table is empty.

        Data directories are immutable, so the result is cached under a hash of their paths. Later calls reuse
        the cached value and read only the directories added since.
        """
        locations = self.locations(table)
        digest = hashlib.sha256()
        cache_paths = []
        for location in locations:
            digest.update(location.encode() + b"\n")
            cache_paths.append(
                f"{self.path}/_highest_ids/{table}/{digest.hexdigest()[:32]}"
            )
        num_cached, max_ids = len(cache_paths), []
        while num_cached and not (
            max_ids := [
                int(name)
                for name in list_names(self.spark, cache_paths[num_cached - 1])
            ]
        ):
            num_cached -= 1
        if num_cached < len(cache_paths):
            if (
                uncached_max := get_column_max(
                    self._scan(table, locations[num_cached:]), id_column
                )
            ) is not None:
                max_ids.append(uncached_max)
            if max_ids:
                make_folder(self.spark, f"{cache_paths[-1]}/{max(max_ids)}")
        return max(max_ids, default=0)

    def _latest_load(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_loads")[-1:]

    def _batch_folders(self, table: str, version: int) -> dict[str, str]:
        """Return the batch directories by label, including committed data not yet moved into the table."""
        load_dirs = {
            label: f"{self.path}/_loads/{label}/{table}"
            for label in self._latest_load()
        }
        pending_dirs = {
            label: folder
            for label, folder in load_dirs.items()
            if exists(self.spark, folder)
        }
        return dict(
            sorted((pending_dirs | super()._batch_folders(table, version)).items())
        )

    def _initial_locations(self, table: str) -> list[str]:
        return (
            self.base.locations(table)
            if self.base
            else super()._initial_locations(table)
        )

    def _is_created(self, table: str) -> bool:
        return exists(self.spark, f"{self.path}/{table}") or bool(
            self.base and self.base._is_created(table)
        )

    def _write(
        self, table: str, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        if table in STORE_TABLES:
            _write_store_table(table, df, folder, partition_by)
        else:
            super()._write(table, df, folder, partition_by)

    def _scan(self, table: str, locations: list[str]) -> DataFrame:
        if (
            not locations
            and table in STORE_TABLES
            and (self._is_created(table) or self.has(table))
        ):
            return empty_dataframe(self.spark, STORE_TABLES[table])
        return super()._scan(table, locations)
