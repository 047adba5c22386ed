"""Test that stored tables are plain files at a fixed path and that writes are atomic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stagewarden.storage import scratch
from stagewarden.storage.folders import Folder
from stagewarden.storage.ledger import RETENTION_WRITES
from stagewarden.storage.tables import (
    AppendOnlyTable,
    BucketedTable,
    StoredTable,
    replace_tables,
)
from tests.support.results import (
    list_part_files,
    read_sorted_tuples,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "it's a table"))


def read_ids(folder):
    return [row_id for (row_id,) in read_sorted_tuples(folder.path, "id")]


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their partitions."""
    return spark.range(0, 40, 1, 4).selectExpr(
        "IF(id = 39, raise_error('stopped'), id) AS id"
    )


def test_create_initializes_empty_table_and_preserves_existing_rows(spark, folder):
    schema = spark.range(0).schema
    assert (
        AppendOnlyTable(folder).create(schema).read().count() == 0
        and read_ids(folder) == []
    )
    AppendOnlyTable(folder).append(spark.range(2)).append(spark.range(1))
    assert collect_sorted_tuples(AppendOnlyTable(folder).create(schema).read()) == [
        (0,),
        (0,),
        (1,),
    ]
    assert spark.read.parquet(folder.path).count() == len(read_ids(folder)) == 3


@pytest.mark.parametrize("write", [AppendOnlyTable.replace, AppendOnlyTable.append])
def test_failed_write_preserves_existing_rows(spark, folder, write):
    AppendOnlyTable(folder).replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        write(AppendOnlyTable(folder), create_failing_df(spark))
    assert read_ids(folder) == [0, 1]


def test_cleanup_removes_only_superseded_files_from_current_run(spark, folder):
    StoredTable(folder).replace(spark.range(100, 101))
    table = StoredTable(folder)
    for row_id in range(RETENTION_WRITES + 3):
        table.replace(spark.range(row_id, row_id + 1))
    retained_ids = sorted(
        read_ids(Folder(spark, path)) for path in table.unused_folders()
    )
    assert (read_ids(folder), retained_ids) == ([4], [[2], [3], [100]])


def test_rejects_externally_written_folder(spark, folder):
    spark.range(1).write.parquet(folder.path)
    with pytest.raises(FileExistsError, match="not written by this library"):
        StoredTable(folder)


def test_conflicting_writer_fails_without_losing_committed_rows(spark, folder):
    first_writer = AppendOnlyTable(folder)
    second_writer = AppendOnlyTable(folder)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(7, 8))
    assert read_ids(folder) == [0]


def test_append_rejects_schema_mismatch(spark, folder):
    AppendOnlyTable(folder).append(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        AppendOnlyTable(folder).append(spark.range(1).toDF("other"))


def test_replace_tables_changes_nothing_if_any_write_fails(spark, folder):
    replace_tables(folder, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException, match="stopped"):
        replace_tables(folder, {"a": spark.range(9), "b": create_failing_df(spark)})
    assert [read_ids(folder / name) for name in "ab"] == [[0], [0]]


def test_only_affected_buckets_are_replaced(spark, folder):
    BucketedTable(folder, "id", count=4).replace_buckets(range(4), spark.range(40))
    files_before = list_part_files(folder.path)
    table = BucketedTable(folder, "id", count=9)
    (bucket,) = table.buckets.touched_by(spark.range(7, 8))
    table.replace_buckets([bucket], table.read_buckets([bucket]).where("id != 7"))
    assert read_ids(folder) == [row_id for row_id in range(40) if row_id != 7]
    changed_files = list_part_files(folder.path) ^ files_before
    assert {Path(file).parent.name for file in changed_files} == {f"bucket={bucket}"}
    table.replace_buckets(range(4), spark.range(0))
    assert read_ids(folder) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_removes_only_files_materialized_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_dfs = scratch.materialize_all(spark.range(2), outer_df)
    files_exist = [
        Folder(spark, df.inputFiles()[0]).exists() for df in (outer_df, *scoped_dfs)
    ]
    assert files_exist == [True, False, False]


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(1))
