import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, when

from tallyhouse.errors import ColumnMismatchError, ConcurrentChangeError
from tallyhouse.sources import scratch
from tallyhouse.sources.keyed_tables import KeyedTable, read_table
from tallyhouse.sources.tables import Table
from tests.support import (
    SimulatedJobFailure,
    collect_multiset,
    create_df,
    stopped_before_publishing,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "with space" / "numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_and_append(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    previous_df = table.read()
    assert ids(table.replace(spark.range(5, 7))) == [5, 6]
    table.append(spark.range(6, 8))
    assert ids(table.read()) == [5, 6, 6, 7]
    assert ids(previous_df) == [0, 1, 2]
    assert len(table.superseded_folders()) == 1


def test_current_returns_latest_version(spark, table):
    for version in range(1, 40):
        table.start_empty(spark.range(1).schema, note={"step": version})
        assert (table.current().number, table.current().note) == (
            version,
            {"step": version},
        )


def test_append_rejects_schema_mismatch(spark, table):
    table.start_empty(spark.range(1).schema)
    assert ids(table.read()) == []
    with pytest.raises(ColumnMismatchError):
        table.append(spark.range(1).toDF("other"))


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(99).filter(assert_true(col("id") < 98, "bad row").isNull())
        )
    with stopped_before_publishing("numbers"):
        table.append(spark.range(9))
    assert ids(table.read()) == [0, 1, 2]


def test_conflicting_concurrent_write_is_rejected(spark, table):
    stale_write = table.prepare(spark.range(1))
    table.append(spark.range(5, 6))
    with pytest.raises(ConcurrentChangeError):
        table.append_prepared(stale_write)
    assert ids(table.read()) == [5]


def test_batches_are_staged_together_and_committed_in_order(spark, table):
    df = create_df(spark, [(5, 0), (6, 2), (7, 2)], "id bigint, step int")
    first_batch, empty_batch, last_batch = table.prepare_series(df, "step", 3)
    assert not table.exists()
    table.append_prepared(first_batch)
    with pytest.raises(ConcurrentChangeError):
        table.append_prepared(last_batch)
    table.append_prepared(empty_batch)
    assert collect_tuples(table.read()) == [(5,)]
    table.append_prepared(last_batch)
    assert ids(table.read()) == [5, 6, 7]


def test_partitions_are_read_and_dropped_independently(spark, table):
    table.replace(spark.range(5), when(col("id") < 2, "a/b").when(col("id") < 4, "c"))
    files = set(table.read().inputFiles())
    assert ids(table.read(["a/b", "absent"])) == [0, 1]
    remaining_df = table.drop_part("c")
    assert ids(remaining_df) == [0, 1, 4]
    assert set(remaining_df.inputFiles()) < files


def test_drop_partition_fails_on_unpartitioned_table(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not stored in parts"):
        table.drop_part("0")


def test_snapshot_and_source_change_independently(spark, table, tmp_path):
    table.replace(spark.range(2))
    snapshot = Table(spark, tmp_path / "snapshot")
    snapshot.snapshot_of(table)
    snapshot.append(spark.range(9, 10))
    assert ids(table.read()) == [0, 1]
    table.replace(spark.range(0))
    assert ids(snapshot.read()) == [0, 1, 9]


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.replace(spark.range(2))
    copied_df = Table(spark, shutil.copytree(table.path, tmp_path / "copied")).read()
    assert ids(copied_df) == [0, 1] and all(
        "/copied/" in path for path in copied_df.inputFiles()
    )


def test_metadata_is_committed_with_data(spark, table):
    table.append(spark.range(1), note={"step": "first"})
    table.append(spark.range(1), note={"step": "sécond"})
    assert sorted(collect_tuples(table.notes("step string"))) == [
        ("first",),
        ("sécond",),
    ]


@pytest.mark.parametrize("compact_after", [2, 99])
def test_upsert_keeps_latest_value_per_key(spark, table, compact_after):
    keyed_table = KeyedTable(table, ["key"], compact_after)
    expected = {"a": 0, None: 0, "z": 0}
    keyed_table.replace(create_df(spark, expected.items(), "key string, value int"))
    for changes in [
        {"a": 1, "b": 1},
        {None: 2},
        {},
        {"a": None, None: 3, "": 3},
        {"b": 4},
    ]:
        keyed_table.upsert(create_df(spark, changes.items(), "key string, value int"))
        expected |= changes
        assert collect_multiset(keyed_table.read()) == Counter(expected.items())
    assert collect_multiset(read_table(spark, table.path)) == Counter(expected.items())
    assert len(table.current().folders) <= compact_after


def test_small_upserts_do_not_rewrite_large_table(spark, table):
    keyed_table = KeyedTable(table, ["id"], compact_after=2)
    keyed_table.replace(spark.range(100))
    keyed_table.upsert(spark.range(100, 101), removed_keys=spark.range(2))
    keyed_table.upsert(spark.range(1))
    assert (
        ids(keyed_table.read()) == [0, *range(2, 101)]
        and not table.superseded_folders()
    )


def test_materialize_writes_to_shared_directory(spark):
    shared_uri = Path(scratch.shared_folder(spark).removeprefix("file:")).as_uri()
    df = scratch.materialize(spark.range(3))
    assert ids(df) == [0, 1, 2] and all(
        path.startswith(shared_uri) for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    def create_scratch_dir():
        return Path(scratch.scratch_folder(spark).removeprefix("file:"))

    existing_dir = create_scratch_dir()
    with pytest.raises(SimulatedJobFailure), scratch.scratch_scope():
        scoped_dir = create_scratch_dir()
        assert scoped_dir.exists()
        raise SimulatedJobFailure
    assert (
        existing_dir.exists()
        and create_scratch_dir().exists()
        and not scoped_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///work"
