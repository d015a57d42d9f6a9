from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from factorloom.concurrency import map_concurrently
from factorloom.errors import CommitConflict, InvalidSetting
from factorloom.sources import warehouse
from factorloom.sources.files import ScratchFolder
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_shared_root,
    tidy,
)
from factorloom.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


@pytest.fixture
def house(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), {"left": "id bigint", "right": "id bigint"})


def test_tables_and_state_are_committed_atomically(spark, house):
    with house.transaction() as txn:
        txn.append("left", spark.range(2))
        txn.append("right", spark.range(3))
        txn.state["mark"] = 1
        assert txn.read("left").count() == 2
        assert house.read("left").isEmpty() and house.snapshot().state == {}
    assert (house.read("right").count(), house.snapshot().state) == (3, {"mark": 1})


def test_slice_reads_use_partition_pruning_across_all_parts(spark, tmp_path):
    hour_col = format_string("%d:00", col("id") % 3)
    events_warehouse = Warehouse(
        spark, str(tmp_path), {"events": "id bigint"}, slicing={"events": hour_col}
    )
    for start in (0, 3):
        with events_warehouse.transaction() as txn:
            txn.append("events", spark.range(start, start + 3))
    result_df = events_warehouse.snapshot().read("events", slices=["1:00", "7:00"])
    assert sorted(result_df.collect()) == [(1,), (4,)]
    scan = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "slice" in scan.partitionFilters().toString()
    assert events_warehouse.snapshot().read("events", slices=[]).isEmpty()


def test_failed_transaction_leaves_only_unused_folders(spark, house):
    with pytest.raises(ZeroDivisionError), house.transaction() as txn:
        txn.append("left", spark.range(2))
        raise ZeroDivisionError
    assert house.read("left").isEmpty()
    assert len(house.unused_folders()) == 1


def test_replace_preserves_snapshot_isolation_for_readers(spark, house):
    for label in (1, 2):
        with house.transaction() as txn:
            txn.append("left", spark.range(label, label + 1), label)
    snapshot_df = house.read("left")
    with house.transaction() as txn:
        txn.replace("left", spark.range(9, 10), label=1)
    assert collect_sorted_rows(snapshot_df) == [(1,), (2,)]
    assert collect_sorted_rows(house.read("left")) == [(2,), (9,)]


def test_concurrent_write_raises_commit_conflict(house):
    with pytest.raises(CommitConflict), house.transaction() as slow_txn:
        slow_txn.state["by"] = "slow"
        with house.transaction() as fast_txn:
            fast_txn.state["by"] = "fast"
    assert house.snapshot().state == {"by": "fast"}


def test_snapshot_finds_latest_commit_for_any_log_length(house):
    for version in range(1, 19):
        with house.transaction() as txn:
            txn.state["number"] = version
        assert house.snapshot().number == house.snapshot().state["number"] == version


def test_upserts_keep_one_row_per_key_through_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "_MOST_PARTS", 3)
    table = KeyedTable("values", "id bigint, value int", ("id",))
    keyed_warehouse = Warehouse(spark, str(tmp_path), table.schemas)
    expected = {}
    for value, (start, end) in enumerate(
        [(0, 6), (4, 8), (5, 6), (1, 5), (0, 0), (7, 9)]
    ):
        with keyed_warehouse.transaction() as txn:
            table.upsert(txn, spark.range(start, end).withColumn("value", lit(value)))
        expected |= dict.fromkeys(range(start, end), value)
        assert collect_sorted_rows(table.read(keyed_warehouse.snapshot())) == sorted(
            expected.items()
        )
        assert len(keyed_warehouse.snapshot().parts_of("values")) <= 3


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, house, monkeypatch
):
    monkeypatch.setattr(warehouse, "_MOST_PARTS", 3)
    for start, end in [(0, 100), (100, 101), (101, 102), (102, 103), (103, 104)]:
        with house.transaction() as txn:
            txn.append("left", spark.range(start, end))
    parts = house.snapshot().parts_of("left")
    assert [part["rows"] for part in parts] == [100, 3, 1]
    assert parts[0]["folder"].startswith("left/00000001")
    assert collect_sorted_rows(house.read("left")) == [(i,) for i in range(104)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3), total=F.sum("id"))
    with scratch_scope(spark):
        scoped_tables = map_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        assert all(table.folder.exists() for table in scoped_tables)
    assert not any(table.folder.exists() for table in scoped_tables)
    assert (outer_table.frame.count(), outer_table.rows, outer_table.metrics) == (
        3,
        3,
        {"total": 3},
    )
    assert str(outer_table.folder).startswith(get_shared_root(spark))


def test_tidy_deletes_scratch_tables_not_referenced_by_result(spark):
    tables = []

    @tidy
    def decrement_ids(df, steps):
        tables.append(materialize(df.selectExpr("id - 1 AS id")))
        return (
            decrement_ids(tables[-1].frame, steps - 1)
            if steps > 1
            else tables[-1].frame
        )

    assert collect_sorted_rows(decrement_ids(df=spark.range(5, 6), steps=3)) == [(2,)]
    assert [table.folder.exists() for table in tables] == [False, False, True]


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))
    assert Path(tmp_path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    mock_sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(InvalidSetting, match=CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(sparkContext=mock_sc, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=mock_sc, conf={CHECKPOINT_DIR: "hdfs:///shared"}
    )
    assert get_shared_root(configured_spark) == "hdfs:///shared"
    assert checkpoint_dirs == ["hdfs:///shared"]
