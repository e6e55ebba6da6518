"""Tests for table storage: atomic commits, retention of replaced data and idempotent batch writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedmart.errors import ConfigurationError, MissingInputError, StorageError
from deedmart.session import create_local_dataframe
from deedmart.storage import keyed
from deedmart.storage.keyed import KeyedTable
from deedmart.storage.scratch import (
    CHECKPOINT_DIR,
    WAREHOUSE_DIR,
    CheckpointScope,
    checkpointed,
    get_shared_root,
)
from deedmart.storage.table import Table
from tests.builders import to_multiset, collect_as_dict, recorded_writes


def pairs(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, x int")


def content(df):
    return collect_as_dict(df, "key", "x")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_draft_is_not_visible_until_published(spark, table):
    draft = table.draft(pairs(spark, a=1))
    with pytest.raises(MissingInputError):
        table.read()
    table.publish(draft, {"origin": "test"})
    original_df = table.read()
    table.replace(original_df.withColumn("x", col("x") + 1))
    assert (content(original_df), content(table.read()), table.current().notes) == (
        {"a": 1},
        {"a": 2},
        {"origin": "test"},
    )


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    stale_draft = table.draft(pairs(spark, a=1))
    table.replace(pairs(spark, a=2))
    with pytest.raises(StorageError):
        table.publish(stale_draft)
    assert content(table.read()) == {"a": 2}


def test_partitions_are_replaced_dropped_and_read_independently(spark, table):
    table.replace(pairs(spark, a=1, b=2, c=3), col("key"))
    partition_a_files = table.read(["a"]).inputFiles()
    table.publish(table.draft(pairs(spark, b=20), col("key"), keep=["a"]))
    assert sorted(row.x for row in spark.read.parquet(table.location()).collect()) == [
        1,
        20,
    ]
    assert content(table.read()) == {"a": 1, "b": 20}
    assert table.read(["a"]).inputFiles() == partition_a_files
    assert content(table.read(["c"])) == {}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "table_part=b",
        "table_part=c",
    ]
    assert all(Path(folder).exists() for folder in table.unused_folders())


def test_keyed_table_upserts_deletes_and_ignores_replays_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PENDING_BATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batches = [
        (
            0,
            [("a", 1, False), ("b", 1, False), (None, 1, False)],
            {"a": 1, "b": 1, None: 1},
        ),
        (1, [("a", 2, False), ("never seen", 0, True)], {"a": 2, "b": 1, None: 1}),
        (2, [("b", 0, True)], {"a": 2, None: 1}),
        (2, [("b", 0, True)], {"a": 2, None: 1}),
        (3, [("c", 3, False)], {"a": 2, "c": 3, None: 1}),
        (4, [(None, 4, False), ("a", 0, True)], {"c": 3, None: 4}),
    ]
    for batch_id, changes, expected in batches:
        table.apply(
            create_local_dataframe(
                spark, changes, "key string, x int, deleted boolean"
            ),
            batch_id,
        )
        assert content(table.read()) == expected
        assert len(table.table.current().parts) <= 2


def test_checkpoints_are_written_to_shared_directory(spark):
    files = checkpointed(pairs(spark, a=1)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in path for path in files)


def test_checkpoint_scope_removes_only_its_own_superseded_checkpoints(spark):
    def all_exist(files):
        return all(Path(uri.removeprefix("file://")).exists() for uri in files)

    external_df = checkpointed(pairs(spark, a=1))
    with CheckpointScope(spark) as scope:
        first_df = scope.supersede(
            external_df, external_df.withColumn("x", col("x") + 1)
        )
        second_df = scope.supersede(first_df, first_df.withColumn("x", col("x") + 1))
        assert (
            all_exist(first_df.inputFiles()),
            all_exist(second_df.inputFiles()),
        ) == (False, True)
        result_df = scope.keep(scope.store(second_df))
    assert not all_exist(second_df.inputFiles())
    assert (content(external_df), content(result_df)) == ({"a": 1}, {"a": 3})


def test_bucketed_checkpoint_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    spark,
):
    original_tables = spark.catalog.listTables()
    with CheckpointScope(spark) as scope:
        totals_df = (
            scope.store(pairs(spark, a=1, b=2), ["key"])
            .groupBy("key")
            .agg(F.sum("x").alias("x"))
        )
        assert content(totals_df) == {"a": 1, "b": 2}
        assert (
            "Exchange" not in totals_df._jdf.queryExecution().executedPlan().toString()
        )
    assert spark.catalog.listTables() == original_tables


def test_shared_root_falls_back_to_warehouse_dir_if_accessible_to_executors():
    def resolve_root(master, warehouse_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return get_shared_root(
            SimpleNamespace(conf={WAREHOUSE_DIR: warehouse_dir}, sparkContext=context)
        )

    assert resolve_root("local[2]", "file:/data/warehouse") == "file:/data/warehouse"
    assert resolve_root("yarn", "hdfs:///warehouse") == "hdfs:///warehouse"
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR):
        resolve_root("yarn", "file:/data/warehouse")


@pytest.mark.parametrize("parts", [8, 40])
def test_write_skips_sort_for_few_partitions_and_always_creates_one_file_per_partition(
    spark, tmp_path, parts
):
    table = Table(spark, str(tmp_path))
    with recorded_writes() as writes:
        stored_df = table.replace(spark.range(400, numPartitions=1), col("id") % parts)
    assert [parts < write.sorted_from_parts for write in writes] == [parts == 8]
    assert (len(stored_df.inputFiles()), stored_df.count()) == (parts, 400)
    assert to_multiset(table.read(["3"])) == {
        (row_id,): 1 for row_id in range(3, 400, parts)
    }
