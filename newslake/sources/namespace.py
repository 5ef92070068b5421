"""Publish the store's tables to the Spark catalog for SQL access, bucketed for shuffle-free joins."""

import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import quote_identifier
from newslake.operators.cleaning import conform_to_schema
from newslake.operators.sizing import estimated_bytes
from newslake.schemas import STORE_TABLES
from newslake.session import run_concurrently
from newslake.sources.database import (
    Database,
    folders_added_since,
    mark_of,
    sequence_label,
)
from newslake.sources.folders import (
    Scratch,
    list_names,
    make_folder,
    move_files,
    move_folder,
)
from newslake.sources.store import Store

# Each table's most common join key. ``sections`` does not grow, so it is not bucketed.
BUCKET_COLUMNS = {
    "articles": "_id",
    "headlines": "highlight_id",
    "article_facts": "article_id",
    "authors": "authorid",
    "article_authors": "articleid",
    "keywords": "keyword_id",
    "article_keywords": "article_id",
}
_BUCKET_BYTES = 512 << 20
_LABEL_PREFIX = "buckets-"
# Commit log next to a table's files, hidden from readers. Each commit's directory name records the store data it covers.
_STEPS_FOLDER = "_steps"


class Namespace:
    """A catalog namespace, created if missing, with tables stored under ``path`` or the namespace's own location.

    The tables are external, and each publish creates a new ``Database`` version. Publishing therefore never deletes
    files, a failed publish leaves each table intact, and the tables can be re-registered from the directories alone.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.name = quote_identifier(name)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name}"
            + (" LOCATION :path" if path else ""),
            {"path": path},
        )
        self.files = Database(
            spark, path or spark.catalog.getDatabase(self.name).locationUri
        )

    def tables(self) -> list[str]:
        """Return the names of the namespace's non-temporary tables."""
        return [
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
            if not row.isTemporary
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table by name. Mirrors ``Store.read``, so ``plans.reports`` accepts either a namespace or a store."""
        return self.spark.table(self._qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the table's buckets, matching columns by name."""
        conformed_df = conform_to_schema(df, STORE_TABLES[table])
        _repartition_by_bucket(
            conformed_df, table, self._buckets(table)
        ).write.insertInto(self._qualified(table))

    def publish(self, store: Store, buckets: int | None = None) -> None:
        """Overwrite all eight tables from the store. They share one bucket count, derived from data size by default."""
        for table in STORE_TABLES:
            self._require_replaceable(table)
        store.recover()
        if not buckets:
            max_table_bytes = max(
                estimated_bytes(store.read(table)) for table in STORE_TABLES
            )
            buckets = 1 << math.ceil(math.log2(max(max_table_bytes / _BUCKET_BYTES, 8)))
        run_concurrently(
            self.spark,
            [partial(self._replace, store, table, buckets) for table in STORE_TABLES],
        )
        self.register()

    def update(self, store: Store) -> None:
        """Incrementally update the published tables, writing only the store's new rows to their buckets.

        A table rewritten by a repair or correction is republished in full and loses any rows appended through the
        catalog; all other tables keep their files. Readers may see a partial update while files are being moved. An
        interrupted update is completed by the next one without duplicating rows.
        """
        store.recover()
        run_concurrently(
            self.spark, [partial(self._update, store, table) for table in STORE_TABLES]
        )
        self.register()

    def register(self) -> None:
        """Register the latest published files in the catalog without reading them. Required in sessions with no metastore."""
        for table, schema in STORE_TABLES.items():
            buckets = self._buckets(table)
            bucket_column = BUCKET_COLUMNS.get(table)
            bucket_clause = (
                f"CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {buckets} BUCKETS"
                if bucket_column
                else ""
            )
            table_ddl = f"{self._qualified(table)} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder"
            self._require_replaceable(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
            self.spark.sql(
                f"CREATE TABLE {table_ddl}", {"folder": self.files.locations(table)[0]}
            )

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{quote_identifier(table)}"

    def _buckets(self, table: str) -> int:
        for label in self.files.batches(table):
            return int(label.removeprefix(_LABEL_PREFIX))
        raise FileNotFoundError(f"{table} has not been published in {self.files.path}")

    def _require_replaceable(self, table: str) -> None:
        catalog = self.spark.catalog
        name = self._qualified(table)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is not an external table, so replacing it would destroy it"
            )

    def _replace(self, store: Store, table: str, buckets: int) -> None:
        source_dirs = store.locations(table)

        def write_version(folder: str) -> None:
            self._write(table, store.read_folders(table, source_dirs), buckets, folder)
            make_folder(
                self.spark,
                f"{folder}/{_STEPS_FOLDER}/{sequence_label(0)}-{mark_of(source_dirs)}",
            )

        self.files.publish(table, write_version, f"{_LABEL_PREFIX}{buckets}")

    def _update(self, store: Store, table: str) -> None:
        """Stage the new files, commit them with a single rename, and only then move them into the table."""
        buckets, [table_dir], source_dirs = (
            self._buckets(table),
            self.files.locations(table),
            store.locations(table),
        )
        commits = list_names(self.spark, f"{table_dir}/{_STEPS_FOLDER}")
        new_dirs = None
        if commits:
            move_files(
                self.spark, f"{table_dir}/{_STEPS_FOLDER}/{commits[-1]}", table_dir
            )
            new_dirs = folders_added_since(source_dirs, commits[-1].partition("-")[2])
        if new_dirs is None:
            self._replace(store, table, buckets)
        elif new_dirs:
            commit_dir = f"{table_dir}/{_STEPS_FOLDER}/{sequence_label(len(commits))}-{mark_of(source_dirs)}"
            with Scratch(self.spark, parent=f"{self.files.path}/_pending") as staging:
                self._write(
                    table,
                    store.read_folders(table, new_dirs),
                    buckets,
                    staging.folder(table),
                )
                move_folder(self.spark, staging.folder(table), commit_dir)
            move_files(self.spark, commit_dir, table_dir)

    def _write(self, table: str, df: DataFrame, buckets: int, folder: str) -> None:
        """Write files through an external staging table, since Spark only writes bucketed output to tables."""
        writer = _repartition_by_bucket(df, table, buckets).write
        staging_table = self._qualified(f"staging_{uuid.uuid4().hex}")
        if bucket_column := BUCKET_COLUMNS.get(table):
            writer = writer.bucketBy(buckets, bucket_column).sortBy(bucket_column)
        writer.saveAsTable(staging_table, "parquet", path=folder)
        self.spark.sql(f"DROP TABLE {staging_table}")


def _repartition_by_bucket(df: DataFrame, table: str, buckets: int) -> DataFrame:
    """Repartition so that one task writes each bucket as one file, unless key skew makes it large enough to be split."""
    if table not in BUCKET_COLUMNS:
        return df
    bucket_id = F.pmod(F.hash(BUCKET_COLUMNS[table]), F.lit(buckets))
    return (
        df.withColumn("_bucket", bucket_id)
        .hint("rebalance", buckets, "_bucket")
        .drop("_bucket")
    )
