"""Model store backed by Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from factorloom.concurrency import map_concurrently
from factorloom.errors import InvalidSetting
from factorloom.functions.ratings import USER, union_sides
from factorloom.limits import task_count
from factorloom.model import Vectors
from factorloom.operators.ordering import number_rows, number_written_rows
from factorloom.sources.model_store import ModelStore
from factorloom.sources.scratch import WriteResult
from factorloom.sources.store_tables import FACTOR_TABLES, STORE_TABLES, StoreTables
from factorloom.sources.tables import FACTORS_SCHEMA, MODELS_SCHEMA
from factorloom.sources.warehouse import Snapshot, Transaction


class TableStore(ModelStore):
    """Three Parquet tables that share a monotonically increasing ``entry_id`` sequence."""

    FORMAT = "parquet"
    SCHEMAS = {
        "models": MODELS_SCHEMA,
        **dict.fromkeys(FACTOR_TABLES.values(), f"{FACTORS_SCHEMA}, n_ratings bigint"),
    }

    def fitted_vectors(self) -> DataFrame:
        """Return the stored vectors produced by training, each with its ``n_ratings``."""
        stored = union_sides(
            *map(self.warehouse.snapshot().read, FACTOR_TABLES.values())
        )
        fitted = stored.filter("n_ratings IS NOT NULL")
        return fitted.select("model_id", "side", "id", "n_ratings", "features")

    def load(self, source: StoreTables) -> TableStore:
        """Overwrite the store tables with the rows from ``source`` in a single commit."""
        with self.warehouse.transaction() as txn:

            def copy_table(table: str) -> dict:
                metrics: dict[str, Column] = {
                    "last_entry_id": F.max("entry_id"),
                    "last_version": F.max("id" if table == "models" else "model_id"),
                }
                if table == "models":
                    metrics["versions"] = collect_set("id")
                return txn.replace(table, source.table(table), **metrics).metrics

            table_metrics = map_concurrently(self.spark, copy_table, STORE_TABLES)
            txn.state["versions"] = sorted(table_metrics[0]["versions"])
            for name in ("last_entry_id", "last_version"):
                maxima = [values.get(name) for values in (txn.state, *table_metrics)]
                txn.state[name] = max(
                    (value for value in maxima if value is not None), default=0
                )
        return self

    def upsert_vectors(self, version: int, side: str, vectors: Vectors) -> None:
        """Upsert vectors into a published version, superseding earlier rows for the same ids."""
        with self.warehouse.transaction() as txn:
            if version not in txn.state.get("versions", []):
                raise InvalidSetting(f"version {version} is not published")
            self._write_vectors(txn, version, {side: vectors})

    def remove_users(self, users: WriteResult) -> int:
        """Delete these distinct users' vectors from all versions and return the number deleted."""
        with self.warehouse.transaction() as txn:
            return txn.delete(
                "user_factors", WriteResult(users.frame.toDF("id"), users.rows)
            )

    def _open_version(
        self, txn: Transaction, version: int, rank: int, created: datetime
    ) -> tuple:
        if version <= txn.state.get("last_version", version - 1):
            # Loaded tables may contain orphaned vectors for this version, with no ``models`` row.
            for table in FACTOR_TABLES.values():
                txn.replace(table, txn.read(table).filter(col("model_id") != version))
        txn.state["last_entry_id"] = txn.state.get("last_entry_id", 0) + 1
        return txn.state["last_entry_id"], version, rank, created

    def _write_vectors(
        self,
        txn: Transaction,
        version: int,
        sides: dict[str, Vectors],
        **metrics: Column,
    ) -> list[WriteResult]:
        results = super()._write_vectors(
            txn, version, sides, last=F.max("entry_id"), **metrics
        )
        max_entry_ids = [result.metrics["last"] for result in results if result.rows]
        txn.state["last_entry_id"] = max(
            max_entry_ids, default=txn.state["last_entry_id"]
        )
        return results

    def _factor_rows(
        self, txn: Transaction, side: str, version: int, vectors: Vectors
    ) -> tuple[str, DataFrame]:
        """Build factor rows, interleaving entry ids because both sides are written concurrently."""
        first_entry_id = txn.state["last_entry_id"] + (1 if side == USER else 2)
        n_files = task_count(self.spark, vectors.max_rows)
        if vectors.is_written:
            numbered = number_written_rows(vectors.frame, n_files, "number")
        else:
            numbered = number_rows(vectors.frame, ["id"], n_files, "number")
        return FACTOR_TABLES[side], numbered.selectExpr(
            f"{first_entry_id}L + 2 * number AS entry_id",
            f"{version}L AS model_id",
            "*",
        )

    def _read(self, snapshot: Snapshot, table: str) -> DataFrame:
        return snapshot.read(table).drop("n_ratings")


def open_or_copy_store(spark: SparkSession, data_dir: str, path: str) -> TableStore:
    """Open the store at ``path``, initializing it from the tables in ``data_dir`` if it is new."""
    store = TableStore(spark, path)
    if store.warehouse.snapshot().number == 0:
        store.load(StoreTables.in_folder(spark, data_dir))
    return store
