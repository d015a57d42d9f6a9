"""Backend-independent publishing of versioned models.

Executors write the vectors directly. A version's vectors, ``models`` row and high-water mark are
committed atomically, so readers never see a partially written version.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from factorloom.concurrency import map_concurrently
from factorloom.errors import InvalidModel, VersionConflict
from factorloom.functions.ratings import PRODUCT, USER
from factorloom.functions.times import utc_now
from factorloom.functions.vectors import is_valid_vector
from factorloom.model import FactorModel, Vectors
from factorloom.params import AlsParams
from factorloom.sources.scratch import WriteResult
from factorloom.sources.store_tables import StoreTables
from factorloom.sources.tables import create_local_df
from factorloom.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

TRAININGS_SCHEMA = (
    "model_id bigint, reg_lambda double, iterations int, n_ratings bigint, n_new bigint,"
    " high_mark timestamp_ntz"
)


@dataclass(frozen=True)
class TrainingRun:
    """Training metadata for a version. ``high_mark`` is the latest rating timestamp it used."""

    reg_lambda: float
    iterations: int
    n_ratings: int
    n_new: int
    high_mark: datetime

    @classmethod
    def of(
        cls,
        params: AlsParams,
        n_ratings: int,
        high_mark: datetime,
        n_new: int | None = None,
    ) -> TrainingRun:
        """Create a training run from ALS parameters. ``n_new`` defaults to ``n_ratings``."""
        return cls(
            params.reg_lambda,
            params.iterations,
            n_ratings,
            n_new or n_ratings,
            high_mark,
        )


@dataclass(frozen=True)
class RollbackResult:
    """A rollback from version ``withdrawn`` to ``restored``, republished as ``published``."""

    withdrawn: int
    restored: int
    published: int


class ModelStore(ABC):
    """Base class for model publishing. Each backend defines the layout of the three tables."""

    FORMAT: ClassVar[str]
    OPTIONS: ClassVar[dict[str, str]] = {}
    SCHEMAS: ClassVar[dict[str, str]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schemas = {**self.SCHEMAS, "trainings": TRAININGS_SCHEMA}
        self.warehouse = Warehouse(spark, path, schemas, self.FORMAT, self.OPTIONS)

    def tables(self) -> StoreTables:
        """Return a snapshot of the currently committed versions."""
        return StoreTables(partial(self._read, self.warehouse.snapshot()))

    def trainings(self) -> DataFrame:
        """Return a :class:`TrainingRun` row for each version that was published with one."""
        return self.warehouse.read("trainings")

    def history(self) -> DataFrame:
        """Return each trained version's rank, :class:`TrainingRun` and stored vector counts."""
        tables = self.tables()
        vector_counts = (
            tables.all_factors()
            .groupBy("model_id")
            .agg(
                expr(f"count_if(side = '{USER}') AS n_users"),
                expr(f"count_if(side = '{PRODUCT}') AS n_items"),
            )
        )
        ranks = tables.models.selectExpr("id AS model_id", "model_rank")
        return ranks.join(self.trainings(), "model_id").join(vector_counts, "model_id")

    def next_version(self) -> int:
        """Return the highest version number ever stored, plus one."""
        return self.warehouse.snapshot().state.get("last_version", 0) + 1

    def mark(self) -> datetime | None:
        """Return the high-water mark (the latest rating timestamp trained on), if recorded."""
        high_mark = self.warehouse.snapshot().state.get("mark")
        return high_mark and datetime.fromisoformat(high_mark)

    def rollbacks(self) -> dict[int, RollbackResult]:
        """Return all recorded rollbacks, keyed by withdrawn version."""
        records = self.warehouse.snapshot().state.get("rollbacks", [])
        return {versions[0]: RollbackResult(*versions) for versions in records}

    def publish(
        self,
        model: FactorModel,
        version: int | None = None,
        *,
        training: TrainingRun | None = None,
        created: datetime | None = None,
        rollback: RollbackResult | None = None,
    ) -> int:
        """Publish a model as ``version`` (by default the next one) and return the version number.

        Published versions are immutable: republishing the same vectors is a no-op, and different
        vectors raise :class:`VersionConflict`.
        """
        version = self.next_version() if version is None else version
        with self.warehouse.transaction() as txn:
            state = txn.state
            if version in state.get("versions", []):
                if not _vectors_close(self.tables().version(version), model):
                    raise VersionConflict(
                        f"version {version} is published with other vectors"
                    )
                log.info("version %d is already published", version)
                return version
            model_row = self._open_version(
                txn, version, model.rank, created or utc_now()
            )
            self._write_vectors(txn, version, {USER: model.users, PRODUCT: model.items})
            self._write_listing(txn, version, model_row, training)
            state["versions"] = [*state.get("versions", []), version]
            state["last_version"] = max(version, state.get("last_version", version))
            if training:
                state["mark"] = training.high_mark.isoformat()
            if rollback:
                state["rollbacks"] = [*state.get("rollbacks", []), astuple(rollback)]
        log.info("published version %d to %s", version, self.warehouse.root)
        self.hand_over()
        return version

    def hand_over(self) -> None:
        """Export committed versions to the backend's external system, if any. Idempotent."""

    def _write_vectors(
        self,
        txn: Transaction,
        version: int,
        sides: dict[str, Vectors],
        **metrics: Column,
    ) -> list[WriteResult]:
        def write_side(side: str) -> WriteResult:
            table, df = self._factor_rows(txn, side, version, sides[side])
            rank = sides[side].rank
            invalid_count = count_if(~is_valid_vector("features", rank))
            result = txn.append(
                table, df, label=version, unsound=invalid_count, **metrics
            )
            if count := result.metrics["unsound"]:
                raise InvalidModel(
                    f"{count} vectors for {table} are not {rank} finite numbers"
                )
            return result

        return map_concurrently(self.spark, write_side, sides)

    def _write_listing(
        self,
        txn: Transaction,
        version: int,
        model_row: tuple,
        training: TrainingRun | None,
    ) -> None:
        row_by_table = {"models": model_row}
        if training:
            row_by_table["trainings"] = (version, *astuple(training))

        def write_row(table: str) -> WriteResult:
            schema = self.warehouse.schemas[table]
            return txn.append(
                table, create_local_df(self.spark, [row_by_table[table]], schema)
            )

        map_concurrently(self.spark, write_row, row_by_table)

    @abstractmethod
    def _open_version(
        self, txn: Transaction, version: int, rank: int, created: datetime
    ) -> tuple:
        """Prepare the store for a new version and return its ``models`` row."""

    @abstractmethod
    def _factor_rows(
        self, txn: Transaction, side: str, version: int, vectors: Vectors
    ) -> tuple[str, DataFrame]:
        """Return the target table for a side's vectors and the rows to append to it."""

    @abstractmethod
    def _read(self, snapshot: Snapshot, table: str) -> DataFrame:
        """Read one of the three store tables with the schema that :class:`StoreTables` expects."""


def _vectors_close(stored: FactorModel, candidate: FactorModel) -> bool:
    """Check whether two models match, allowing for floating-point differences between runs."""
    stored_df = stored.by_side().selectExpr("side", "id", "features AS old")
    joined = stored_df.join(candidate.by_side(), ["side", "id"], "full")
    max_abs_diff = "array_max(zip_with(old, features, (x, y) -> abs(x - y)))"
    is_close = expr(
        f"{max_abs_diff} <= 1e-9 * greatest(array_max(old), -array_min(old))"
    )
    return (
        stored.rank == candidate.rank
        and joined.filter(~is_close.eqNullSafe(True)).isEmpty()
    )
