"""Tests for stored tables and scratch directories."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from orderloom.sources import filesystem, scratch, stored
from tests.support import assert_rows_equal, create_df, count_rows_across_readers

SCHEMA = "name string, value int"


def test_replace_leaves_plain_parquet_directory_without_stale_files(spark, warehouse):
    table = warehouse.table("t", SCHEMA, partition_by="name")
    table.replace(create_df(spark, SCHEMA, [("2026-01", 1), (None, 2)]), {"limit": 1})
    table.replace(create_df(spark, SCHEMA, [("007", 3)]), {"limit": 2})
    assert_rows_equal(table.read(), [("007", 3)])
    assert (
        table.notes() == {"limit": 2}
        and count_rows_across_readers(spark, warehouse.path("t")) == 1
    )
    assert len(list(Path(warehouse.root).rglob("*.parquet"))) == 1


def test_replace_archives_files_from_other_runs(spark, warehouse):
    Path(warehouse.path("t")).mkdir(parents=True)
    Path(warehouse.path("t"), "earlier.parquet").write_text("earlier")
    warehouse.table("t", SCHEMA).replace(create_df(spark, SCHEMA, [("a", 1)]))
    assert count_rows_across_readers(spark, warehouse.path("t")) == 1
    assert [
        file.read_text()
        for file in Path(warehouse.path(stored.RETIRED)).rglob("*.parquet")
    ] == ["earlier"]


@pytest.mark.parametrize("whole, renames", [(True, 3), (False, 6)])
def test_failure_at_any_rename_leaves_one_complete_version(
    spark, warehouse, monkeypatch, whole, renames
):
    table = warehouse.table("t", SCHEMA, partition_by="value")
    original_rename = filesystem.rename
    old_rows = [("gone", 1), ("old", None), ("same", 2)]
    new_rows = [("new", None)]
    for fail_at in range(renames):
        table.replace(create_df(spark, SCHEMA, old_rows))
        attempts = count()

        def rename_or_fail(*args):
            if next(attempts) == fail_at:
                raise OSError("stopped")
            original_rename(*args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(filesystem, "rename", rename_or_fail)
            new_df = create_df(spark, SCHEMA, new_rows)
            (
                table.replace(new_df)
                if whole
                else table.replace_partitions(new_df, [1, None])
            )
        assert_rows_equal(
            table.read(),
            (
                old_rows
                if fail_at == 0
                else new_rows if whole else [*new_rows, ("same", 2)]
            ),
        )


def test_table_does_not_exist_until_first_commit(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    staged_write = table.draft(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileNotFoundError):
        table.read()
    staged_write.release()
    assert_rows_equal(table.read(), [("a", 1)])


@pytest.mark.parametrize(
    "write", [stored.StoredTable.replace, stored.StoredTable.upsert]
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t", SCHEMA, key=["name"])
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    failing_col = (
        when(col("id") == 99, raise_error("stopped")).otherwise(0).alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(
            table,
            spark.range(100).select(
                col("id").cast("string").alias("name"), failing_col
            ),
        )
    assert_rows_equal(table.read(), [("a", 1)])
    write(table, create_df(spark, SCHEMA, [("a", 2)]))
    assert_rows_equal(table.read(), [("a", 2)])


def test_upsert_keeps_latest_value_per_key(spark, warehouse):
    table = warehouse.table("t", SCHEMA, key=["name"])
    expected = {}
    for updates in [
        {"a": 1, None: 1, "": 1},
        {None: 2, "b": 2},
        {"b": None, "a": 3},
        {},
        {None: 5},
    ]:
        table.upsert(create_df(spark, SCHEMA, updates.items()))
        expected |= updates
        assert_rows_equal(table.read(), expected.items())


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_stub_session("yarn", None))


def test_existing_directory_is_not_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_temp_folder(spark, str(tmp_path))
    filesystem.remove_early(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    before_dir = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_folder(spark, "test")
    after_dir = scratch.create_scratch_folder(spark, "test")
    assert [
        filesystem.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]
