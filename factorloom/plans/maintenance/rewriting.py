"""Jobs that rewrite a model store or copy it to another backend."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from factorloom.concurrency import map_concurrently, run_concurrently
from factorloom.functions.ratings import PRODUCT, USER, union_sides
from factorloom.operators.lookup import lookup
from factorloom.registry import job
from factorloom.sources.backends import open_store
from factorloom.sources.document_store import DocumentStore
from factorloom.sources.scratch import materialize, new_output_path, scratch_scope
from factorloom.sources.store_tables import (
    FACTOR_TABLES,
    StoreTables,
    load_current_model,
)
from factorloom.sources.table_store import TableStore, open_or_copy_store
from factorloom.sources.tables import FACTORS_SCHEMA
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_SCHEMAS = {"factors": f"side string, {FACTORS_SCHEMA}"}


def renumber_versions(
    source: StoreTables, target: TableStore, quarantine_path: str
) -> DataFrame:
    """Copy a store, assigning each publication a unique version number in write order.

    Superseded rows are dropped, and orphaned rows (those without a publication) are written to
    ``quarantine_path``. Returns the mapping of ``publication``, ``old_model_id`` and
    ``new_model_id``.
    """
    # The unpartitioned window is safe: there is only one row per publication.
    new_model_id = row_number().over(Window.orderBy("entry_id")).cast("bigint")
    numbered = source.models.withColumn("new_model_id", new_model_id)
    mapping = numbered.selectExpr(
        "entry_id AS publication", "id AS old_model_id", "new_model_id"
    )

    repaired = {"models": numbered.withColumn("id", col("new_model_id"))}
    for side, table in FACTOR_TABLES.items():
        factors = lookup(
            source.last_written(side),
            mapping,
            "publication",
            rows=source.rows("models"),
        )
        repaired[table] = factors.withColumn("model_id", col("new_model_id"))

    def quarantine_orphans() -> None:
        all_factors = union_sides(
            source.with_publication(USER), source.with_publication(PRODUCT)
        )
        with Warehouse(
            target.spark, quarantine_path, QUARANTINE_SCHEMAS
        ).transaction() as txn:
            write_result = txn.replace(
                "factors", all_factors.filter("publication IS NULL")
            )
        log.info("%d factor rows belong to no publication", write_result.rows)

    run_concurrently(
        target.spark, quarantine_orphans, lambda: target.load(StoreTables(repaired.get))
    )
    return mapping


def apply_retention(store: TableStore, max_versions: int = 2) -> dict[str, int]:
    """Retain only the live rows of the latest versions that have both user and item vectors.

    All three tables are updated in one commit. Returns the number of rows removed per table. The
    old files are left in place for active readers and logged for manual cleanup.
    """
    spark = store.spark
    tables = store.tables()
    snapshot = store.warehouse.snapshot()
    with scratch_scope(spark):
        users, items = map_concurrently(
            spark,
            lambda side: materialize(tables.live_vectors(side)).frame,
            FACTOR_TABLES,
        )
        vector_counts = (
            union_sides(users, items)
            .groupBy(col("model_id").alias("id"))
            .agg(
                *(
                    expr(f"count_if(side = '{s}') AS {table}")
                    for s, table in FACTOR_TABLES.items()
                )
            )
        )
        complete = vector_counts.filter("user_factors > 0 AND product_factors > 0")
        servable = tables.versions().join(complete, "id")
        retained = servable.orderBy(desc("entry_id")).take(max_versions)

        removed_counts = {"models": snapshot.rows("models") - len(retained)}
        for table in FACTOR_TABLES.values():
            removed_counts[table] = snapshot.rows(table) - sum(
                version[table] for version in retained
            )
        if any(removed_counts.values()):
            is_retained = col("model_id").isin([version.id for version in retained])
            retained_tables = {
                "models": tables.models.filter(
                    col("entry_id").isin([v.entry_id for v in retained])
                ),
                "user_factors": users.filter(is_retained),
                "product_factors": items.filter(is_retained),
            }
            store.load(StoreTables(retained_tables.get))
    log.info("rows removed per table: %s", removed_counts)
    for folder in store.warehouse.unused_folders():
        log.info("no longer in use: %s", folder)
    return removed_counts


def read_documents(store: DocumentStore) -> DataFrame:
    """Read all documents in a store, tagging each with its ``collection``."""
    snapshot = store.warehouse.snapshot()
    documents = snapshot.read("models").selectExpr(
        "'models' AS collection",
        "id",
        "id AS model_id",
        "rank AS model_rank",
        "created",
    )
    for name in store.COLLECTIONS.values():
        vectors = snapshot.read(name).withColumn("collection", lit(name))
        documents = documents.unionByName(vectors, allowMissingColumns=True)
    return documents


@job
def model_store_renumber(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a renumbered copy of a store whose version sequence was reset."""
    output = output or new_output_path(spark, "renumbered")
    source = StoreTables.in_folder(spark, data_dir)
    target = TableStore(spark, f"{output}/store")
    mapping = renumber_versions(source, target, f"{output}/quarantine")
    repaired = (
        target.tables().all_factors().withColumnRenamed("model_id", "new_model_id")
    )
    with_old_ids = lookup(repaired, mapping, "new_model_id", rows=source.rows("models"))
    return with_old_ids.select("new_model_id", "side", "id", "old_model_id", "features")


@job
def model_store_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune a copy of the store to its two latest servable versions."""
    store = open_or_copy_store(
        spark, data_dir, output or new_output_path(spark, "store")
    )
    apply_retention(store)
    return (
        store.tables()
        .all_factors()
        .select("model_id", "side", "id", "entry_id", "features")
    )


@job
def model_document_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the current model as JSON documents, then read them back and return them."""
    model = load_current_model(spark, data_dir)
    store = open_store(
        spark, output or new_output_path(spark, "documents"), backend="documents"
    )
    if model.version is not None:
        store.publish(model, model.version, created=model.created)
    return read_documents(store).filter(col("model_id") == model.version)
