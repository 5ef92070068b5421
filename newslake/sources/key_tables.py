"""Hash-partitioned key indexes for finding a batch's existing keys without a full scan or file listing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.sizing import estimated_bytes
from newslake.schemas import AUTHOR_NAME_FIELDS, KEYWORD_FIELDS, LOOKUP_COLUMNS
from newslake.sources.database import Database, folders_added_since, mark_of
from newslake.sources.folders import exists, list_names

# Session config key for the target partition size in bytes.
PARTITION_BYTES_CONF = "spark.newslake.keys.partitionBytes"
_DEFAULT_PARTITION_BYTES = 4 << 20
# Caps both the number of partition directories and the number of prefixes a lookup collects to the driver.
_MAX_PREFIX_BITS = 18
_PREFIX_COLUMN = "key_prefix"
_STORE_KEYS = {
    "articles": (("_id",), None),
    "authors": (AUTHOR_NAME_FIELDS, "authorid"),
    "keywords": (KEYWORD_FIELDS, "keyword_id"),
}


class _Snapshot(NamedTuple):
    """An index snapshot: its root ``folder``, hash prefix length in ``bits``, and ``recent`` unindexed table directories."""

    folder: str
    bits: int
    recent: list[str]


@dataclass(frozen=True)
class KeyTable:
    """An index of a table's distinct ``key`` values and the minimum ``id_column`` of each, stored as ``<table>_keys``.

    The index is partitioned by a hash prefix of ``column``, whose length is chosen to meet the target partition size.
    A batch therefore reads at most one partition per key, regardless of table size. The index is a snapshot:
    directories appended to the table later are read directly, and the snapshot is ignored once the table is rewritten.
    Lookups are therefore correct even if the index is stale.
    """

    database: Database
    table: str
    column: str = "_id"
    key: Sequence[str] = ("_id",)
    id_column: str | None = None

    def candidates(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the stored keys and ids that match the batch on ``column``. Null is treated as ``''``."""
        if not (snapshot := self._snapshot()):
            return self.database.read(self.table).selectExpr(*self._columns)
        snapshot_dir, prefix_bits, unindexed_dirs = snapshot
        batch_partitions = {
            f"{_PREFIX_COLUMN}={prefix}"
            for [prefix] in batch_df.select(self._prefix(prefix_bits))
            .distinct()
            .collect()
        }
        if 2 * len(batch_partitions) > 2**prefix_bits:
            existing_partitions = batch_partitions.intersection(
                list_names(self.database.spark, snapshot_dir)
            )
        else:
            existing_partitions = {
                name
                for name in batch_partitions
                if exists(self.database.spark, f"{snapshot_dir}/{name}")
            }
        return self._keys(
            [f"{snapshot_dir}/{name}" for name in sorted(existing_partitions)]
            + unindexed_dirs
        )

    def refresh(self) -> None:
        """Rebuild the index once the cumulative cost of reading unindexed directories is about that of a rebuild."""
        _, prefix_bits, unindexed_dirs = self._snapshot() or (
            None,
            0,
            self.database.locations(self.table),
        )
        if (
            unindexed_dirs
            and (num_partitions := self._partitions(unindexed_dirs)) > 1
            and num_partitions * len(unindexed_dirs) > 1 << prefix_bits
        ):
            self.rebuild()

    def rebuild(self, min_bits: int = 1) -> None:
        """Rebuild the index from the table's current contents."""
        folders = self.database.locations(self.table)
        prefix_bits = min(
            math.ceil(math.log2(max(self._partitions(folders), 1 << min_bits))),
            _MAX_PREFIX_BITS,
        )
        keys_df = self._keys(folders)
        if self.id_column:
            keys_df = keys_df.groupBy(*self.key).agg(
                F.min(self.id_column).alias(self.id_column)
            )
        partitioned_df = (
            keys_df.distinct()
            .withColumn(_PREFIX_COLUMN, self._prefix(prefix_bits))
            .hint("rebalance", _PREFIX_COLUMN)
        )
        sorted_df = partitioned_df.sortWithinPartitions(_PREFIX_COLUMN, self.column)
        self.database.publish(
            f"{self.table}_keys",
            sorted_df.write.partitionBy(_PREFIX_COLUMN).parquet,
            f"{mark_of(folders)}-{prefix_bits}",
        )

    def _snapshot(self) -> _Snapshot | None:
        for snapshot_dir in self.database.locations(f"{self.table}_keys"):
            marker, prefix_bits = snapshot_dir.rpartition("/")[2].split("-")
            if (
                unindexed_dirs := folders_added_since(
                    self.database.locations(self.table), marker
                )
            ) is not None:
                return _Snapshot(snapshot_dir, int(prefix_bits), unindexed_dirs)
        return None

    @property
    def _columns(self) -> list[str]:
        return [*self.key, self.id_column] if self.id_column else list(self.key)

    def _keys(self, folders: list[str]) -> DataFrame:
        return self.database.read_folders(self.table, folders).selectExpr(
            *self._columns
        )

    def _partitions(self, folders: list[str]) -> float:
        partition_bytes = int(
            self.database.spark.conf.get(
                PARTITION_BYTES_CONF, str(_DEFAULT_PARTITION_BYTES)
            )
        )
        return estimated_bytes(self._keys(folders)) / partition_bytes

    def _prefix(self, prefix_bits: int) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.coalesce(self.column, F.lit(""))), 64 - prefix_bits
        )


def get_key_table(store: Database, table: str) -> KeyTable:
    """Return the key index that loads use to look up the store's ``articles``, ``authors`` or ``keywords``."""
    return KeyTable(store, table, LOOKUP_COLUMNS[table], *_STORE_KEYS[table])
