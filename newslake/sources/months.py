"""An articles table partitioned by publication month, with support for overwriting individual partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_date
from newslake.sources.database import Database

MONTH_COLUMN = "publication_month"
# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publication_month(pub_date: Column | str = "pub_date") -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``, or null for undated articles."""
    return format_month(utc_date(pub_date)).alias(MONTH_COLUMN)


def _collect_months(articles_df: DataFrame) -> set[str | None]:
    return {
        month
        for [month] in articles_df.select(publication_month()).distinct().collect()
    }


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table with ``_id`` and ``pub_date`` columns, stored as monthly partitions plus unpartitioned directories.

    Loads append unpartitioned directories, which may contain any month. The next ``revise`` call partitions them.
    """

    database: Database
    table: str = "articles"

    def start(self, articles_df: DataFrame) -> None:
        """Overwrite the whole table with ``articles_df``."""
        self._replace(self.database.locations(self.table), articles_df)

    def months_holding(self, ids_df: DataFrame) -> set[str | None]:
        """Return the months that contain any ``_id`` in ``ids_df``. Scans only two columns."""
        return _collect_months(
            self.database.read(self.table).join(
                ids_df.select("_id"), "_id", "left_semi"
            )
        )

    def read(self, months: Collection[str | None]) -> DataFrame:
        """Read the articles for ``months`` with their ``publication_month``. Other partitions' files are not listed."""
        df = self.database.read_folders(self.table, self._folders(months)).withColumn(
            MONTH_COLUMN, publication_month()
        )
        return df.where(
            F.coalesce(MONTH_COLUMN, F.lit(_NULL_PARTITION)).isin(
                [month or _NULL_PARTITION for month in months]
            )
        )

    def revise(
        self,
        months: Collection[str | None],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the rows of ``months`` and any unpartitioned rows, and overwrite them with the result.

        Files in other partitions are untouched. The change is atomic, so an article that moves to another month is
        never missing or duplicated. Partitions left empty are dropped.
        """
        folders = self._folders(months)
        self._replace(
            folders, transform(self.database.read_folders(self.table, folders))
        )

    def undivided(self) -> list[str]:
        """Return the unpartitioned directories, which may contain any month."""
        return self._folders([])

    def divide(self) -> None:
        """Merge the unpartitioned rows into their monthly partitions."""
        unpartitioned_df = self.database.read_folders(self.table, self.undivided())
        self.revise(_collect_months(unpartitioned_df), lambda df: df)

    def _folders(self, months: Collection[str | None]) -> list[str]:
        target_partitions = {
            f"{MONTH_COLUMN}={month or _NULL_PARTITION}" for month in months
        }
        basenames = {
            folder: folder.rpartition("/")[2]
            for folder in self.database.locations(self.table)
        }
        return [
            folder
            for folder, name in basenames.items()
            if name in target_partitions or not name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _replace(self, folders: list[str], df: DataFrame) -> None:
        partitioned_df = df.withColumn(MONTH_COLUMN, publication_month()).hint(
            "rebalance", MONTH_COLUMN
        )
        self.database.replace_folders(self.table, folders, partitioned_df, MONTH_COLUMN)
