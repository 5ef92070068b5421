"""Recovery drills: interrupt a load on a working copy, resume it, and verify that no rows are lost or duplicated.

Run them after changing the file system or Spark version, since recovery relies on atomic renames.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from newslake.jobs.monthly import load_archive_documents, read_recorded_documents
from newslake.plans.audits import require_integrity
from newslake.plans.loads import read_snapshot, count_snapshot_rows
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import replay_in_batches
from newslake.sources.folders import Scratch
from newslake.sources.store import Store
from newslake.streaming.daily import start_daily_load


class LoadStopped(Exception):
    """Raised to deliberately interrupt a load during a recovery drill."""


class FaultInjectingStore(Store):
    """A handle on an existing store that allows ``max_appends`` table appends, then raises ``LoadStopped``."""

    def __init__(self, store: Store, max_appends: int):
        super().__init__(store.spark, store.path, store.base)
        self._tables_left = max_appends

    def attach(self, table: str, folder: str, batch: str) -> None:
        if not self._tables_left:
            raise LoadStopped(f"stopped before {table}")
        self._tables_left -= 1
        super().attach(table, folder, batch)


def monthly_load_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Interrupt an archive load after ``stop_after`` tables, retry and replay it, and count rows added per table."""
    store = Store(spark, data_dir).working_copy()
    documents = read_recorded_documents(spark, data_dir)
    before = read_snapshot(store)
    try:
        load_archive_documents(FaultInjectingStore(store, stop_after), documents)
    except LoadStopped:
        load_archive_documents(store, documents)
    after_retry = read_snapshot(store)
    load_archive_documents(store, documents)
    require_integrity(store, store.loads())
    return count_snapshot_rows(
        rows_before=before, finished=after_retry, replayed=read_snapshot(store)
    ).selectExpr(
        "table_name",
        "rows_before",
        "finished - rows_before as rows_added",
        "replayed - finished as added_by_replay",
    )


def daily_load_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Interrupt feed batch 2 of 3 after ``stop_after`` tables, resume, and count rows added per table."""
    store = Store(spark, data_dir).working_copy()
    before = read_snapshot(store)
    with Scratch(spark) as scratch:
        landing_dir = scratch.folder("pages")
        checkpoint_dir = scratch.folder("checkpoint")
        for batch_number in replay_in_batches(
            read_deliveries(spark, data_dir, "daily_pages"), landing_dir, waves=3
        ):
            target_store = (
                FaultInjectingStore(store, stop_after) if batch_number == 2 else store
            )
            try:
                start_daily_load(
                    target_store, landing_dir, checkpoint_dir
                ).awaitTermination()
            except StreamingQueryException as exc:
                if LoadStopped.__name__ not in str(exc):
                    raise
    require_integrity(store, store.loads())
    return count_snapshot_rows(
        rows_before=before, finished=read_snapshot(store)
    ).selectExpr("table_name", "rows_before", "finished - rows_before as rows_added")
