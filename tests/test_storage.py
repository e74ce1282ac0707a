"""Atomic table writes and storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tagtide.storage.files import AtomicDirectoryWriter
from tagtide.storage.scratch import Workspace, cached, materialize, new_scratch_path
from tagtide.storage.tables import PartitionedTable, VersionedTable, Versions
from tagtide.storage.upserts import KeyedTable
from tests.rows import make_df, collect_sorted

KEY_VALUE_SCHEMA = "value int, key string"


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, KEY_VALUE_SCHEMA).coalesce(1)


def make_folder(path):
    Path(path).mkdir(parents=True)


def test_failed_write_keeps_previous_version_current(spark, output):
    def write_then_fail(staging_dir):
        make_key_value_df(spark, (2, "a")).write.parquet(staging_dir)
        raise InterruptedError

    table = VersionedTable(spark, output, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.replace(make_key_value_df(spark, (1, "a")))
    with pytest.raises(InterruptedError):
        table.versions.add(write_then_fail)
    assert collect_sorted(table.read()) == [(1, "a")]
    assert [path.name for path in Path(output).iterdir()] == ["version=1"]


def test_committed_directory_is_never_overwritten(spark, output):
    AtomicDirectoryWriter(spark, output).commit("taken", make_folder)
    with pytest.raises(FileExistsError):
        AtomicDirectoryWriter(spark, output).commit("taken", make_folder)


def test_writer_expires_only_its_own_versions(spark, output):
    Versions(spark, output).add(make_folder)
    versions = Versions(spark, output)
    for _ in range(10):
        versions.add(make_folder)
        versions.retire_old()
    assert versions.numbers() == [1, 7, 8, 9, 10, 11]


def test_reads_latest_version_of_each_partition(spark, output):
    table = PartitionedTable(spark, output, KEY_VALUE_SCHEMA, "key")
    Versions(spark, output).add(make_folder, 8)
    table.replace_partitions(make_key_value_df(spark, (1, "a"), (2, "b"), (3, None)))
    table.replace_partitions(make_key_value_df(spark, (4, "a")))
    assert collect_sorted(table.read()) == [(2, "b"), (3, None), (4, "a")]


def test_upsert_replaces_all_matching_rows_and_is_idempotent(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, (1, None), (2, None), (3, "b")))
    for _ in range(2):
        table.upsert(make_key_value_df(spark, (4, None)))
        assert collect_sorted(table.read()) == [(3, "b"), (4, None)]


def test_compacts_small_batches_without_changing_rows(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], merge_width=2)
    for batch_id in range(9):
        table.upsert(
            make_key_value_df(
                spark, (batch_id, "every"), (batch_id, f"only {batch_id}")
            )
        )
    insert_only_rows = [(batch_id, f"only {batch_id}") for batch_id in range(9)]
    assert collect_sorted(
        KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"]).read()
    ) == sorted([*insert_only_rows, (8, "every")])
    assert len(list(Path(output).iterdir())) < 9


def test_materialize_writes_to_shared_scratch_directory(spark):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    materialized_df = materialize(make_key_value_df(spark, (1, "a")))
    assert collect_sorted(materialized_df) == [(1, "a")]
    assert all(str(scratch_dir) in path for path in materialized_df.inputFiles())


def test_materialize_preserves_checkpoint_directory_setting(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    materialize(make_key_value_df(spark, (1, "a")))
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_workspace_deletes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    external_df = materialize(make_key_value_df(spark, (1, "a")))
    with Workspace() as workspace:
        released_df = workspace.save(external_df)
        retained_df = workspace.save(external_df)
        table_dirs = [
            get_table_dir(df) for df in (external_df, released_df, retained_df)
        ]
        workspace.release(external_df, released_df)
        assert [table_dir.exists() for table_dir in table_dirs] == [True, False, True]
    assert [table_dir.exists() for table_dir in table_dirs] == [True, False, False]


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/rows-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with cached(make_key_value_df(spark, (1, "a"))) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
