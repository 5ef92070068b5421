"""Tests for scratch directories, databases and the store."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from newslake.session import run_concurrently
from newslake.sources.database import Database
from newslake.sources.folders import Scratch, removing_scratch, shared_folder
from newslake.sources.store import Store
from tests.support import list_files, collect_sorted_tuples


def test_scratch_uses_shared_dir_and_deletes_only_its_own_dir(spark):
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.path.startswith(shared_folder(spark))
            assert collect_sorted_tuples(scratch.save(spark.range(2))) == [(0,), (1,)]
        assert not Path(urlparse(scratch.path).path).exists()
        assert Path(urlparse(other_scratch.path).path).exists()


def test_scratch_cleanup_deletes_only_dirs_created_in_scope_across_threads(spark):
    outer_scratch = Scratch(spark)
    with removing_scratch():
        scoped_scratches = [
            Scratch(spark),
            *run_concurrently(spark, [lambda: Scratch(spark)]),
        ]
    dirs_exist = [
        Path(urlparse(scratch.path).path).exists()
        for scratch in (outer_scratch, *scoped_scratches, Scratch(spark))
    ]
    assert dirs_exist == [True, False, False, True]


def test_highest_id_scans_each_dir_once(spark, store, monkeypatch):
    scanned_dirs, original_scan = [], store._scan

    def write_and_get_max_id(write, section_id: int) -> int:
        write("sections", spark.sql(f"SELECT {section_id} AS section_id"))
        with monkeypatch.context() as patch:
            patch.setattr(
                store,
                "_scan",
                lambda table, folders: scanned_dirs.extend(folders)
                or original_scan(table, folders),
            )
            return max(store.highest_id("sections", "section_id") for _ in range(2))

    assert store.highest_id("sections", "section_id") == 0
    writes = [
        (store.append, 7),
        (store.append, 3),
        (store.append, 9),
        (store.replace, -2),
    ]
    assert [write_and_get_max_id(*write) for write in writes] == [7, 7, 9, -2]
    assert len(scanned_dirs) == len(set(scanned_dirs)) == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_create_fails_on_existing_table(spark, results):
    results.create("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        results.create("numbers", spark.range(5))
    assert Database(spark, results.path).read("numbers").count() == 2


def test_append_rejects_duplicate_batch_label(spark, results):
    results.append("numbers", spark.range(2), "first")
    results.append("numbers", spark.range(10, 11), "second")
    with pytest.raises(FileExistsError):
        results.append("numbers", spark.range(5), "first")
    assert collect_sorted_tuples(results.read("numbers")) == [(0,), (1,), (10,)]
    assert collect_sorted_tuples(results.read("numbers", ["second"])) == [(10,)]


def test_replace_can_read_from_same_table_and_keeps_old_snapshot_readable(
    spark, results
):
    original_df = results.create("numbers", spark.range(4))
    results.replace("numbers", original_df.where("id > 2"))
    assert collect_sorted_tuples(results.read("numbers")) == [(3,)]
    assert original_df.count() == 4
    assert len(results.superseded("numbers")) == 1


def test_failed_write_keeps_existing_table_and_leaves_no_partial_files(spark, results):
    results.create("numbers", spark.range(2))
    files_before = list_files(results.path)
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('on purpose'), id) as id"
    )
    for write in (results.replace, results.append):
        with pytest.raises(PySparkException, match="on purpose"):
            write("numbers", failing_df.coalesce(1))
    assert collect_sorted_tuples(results.read("numbers")) == [(0,), (1,)]
    assert list_files(results.path) == files_before


def test_missing_store_raises_but_new_store_is_empty(spark, store, tmp_path):
    assert (
        store.read("articles").count()
        == store.working_copy().read("articles").count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "misspelt").read("articles")


def test_working_copy_does_not_modify_base_store(spark, awkward_dir):
    files_before = list_files(awkward_dir)
    base_store = Store(spark, awkward_dir)
    working_copy = base_store.working_copy()
    working_copy.append("sections", spark.sql("SELECT -1 AS section_id"))
    working_copy.replace("authors", base_store.read("authors").limit(1))
    assert (
        working_copy.read("sections").count() == base_store.read("sections").count() + 1
    )
    assert (
        working_copy.read("authors").count() == 1 < base_store.read("authors").count()
    )
    assert list_files(awkward_dir) == files_before


def test_create_views_exposes_tables_to_spark_sql(spark, results):
    results.create("listed_numbers", spark.range(4))
    results.create_views(["listed_numbers"])
    assert collect_sorted_tuples(spark.sql("SELECT sum(id) FROM listed_numbers")) == [
        (6,)
    ]
