import json
import logging

import pytest
from factorloom.plans.maintenance import rewriting
from factorloom.plans.maintenance.inspection import audit_versions
from factorloom.sources.store_tables import STORE_TABLES
from factorloom.sources.table_store import TableStore, open_or_copy_store
from factorloom.sources.warehouse import Warehouse
from tests.support import make_model, run_sql, collect_sorted_rows


def test_publish_continues_entry_id_sequence_and_drops_orphaned_factors(
    spark, odd_dir, tmp_path
):
    store = open_or_copy_store(spark, odd_dir, str(tmp_path))
    vectors = {key: [1.0, 1.0, 1.0] for key in range(1000, 21_000)}
    store.publish(make_model(spark, vectors, vectors), 7)
    tables = store.tables()
    entry_ids_df = (
        tables.all_factors().select("entry_id").union(tables.models.select("entry_id"))
    )
    assert entry_ids_df.count() == entry_ids_df.distinct().count()
    assert tables.current().users.frame.count() == len(vectors)


def test_retention_reports_removed_rows_and_is_idempotent(
    spark, odd_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "factorloom")
    store = open_or_copy_store(spark, odd_dir, str(tmp_path))
    before = store.tables()
    removed_counts = rewriting.apply_retention(store)
    after = store.tables()
    assert removed_counts == {
        name: before.rows(name) - after.rows(name) for name in STORE_TABLES
    }
    assert collect_sorted_rows(
        audit_versions(store.tables()).select("model_id", "n_superseded", "status")
    ) == [
        (1, 0, "ok"),
        (2, 0, "ok"),
    ]
    assert store.next_version() == 8
    unused_folders = store.warehouse.unused_folders()
    assert len(unused_folders) == 3 and all(
        folder in caplog.text for folder in unused_folders
    )

    snapshot = store.warehouse.snapshot()
    assert rewriting.apply_retention(store) == dict.fromkeys(STORE_TABLES, 0)
    assert store.warehouse.snapshot() == snapshot


def test_renumbering_writes_all_tables_and_quarantines_orphaned_factors(
    spark, odd_dir, tmp_path
):
    rewriting.model_store_renumber(spark, odd_dir, str(tmp_path))
    models = (
        TableStore(spark, f"{tmp_path}/store")
        .tables()
        .models.orderBy("entry_id")
        .collect()
    )
    assert [(row.id, row.model_rank) for row in models] == list(
        enumerate([2, 3, 1, 2, 4, 3], 1)
    )

    quarantine_df = Warehouse(
        spark, f"{tmp_path}/quarantine", rewriting.QUARANTINE_SCHEMAS
    ).read("factors")
    expected = run_sql(
        odd_dir,
        "SELECT entry_id FROM (FROM user_factors UNION ALL FROM product_factors)"
        " WHERE model_id = 7 OR entry_id < (SELECT min(entry_id) FROM models) ORDER BY 1",
    )
    assert (
        sorted(row.entry_id for row in quarantine_df.collect())
        == expected["entry_id"].to_pylist()
    )
