"""Read models from the three store tables, handling duplicate and invalid rows from earlier runs.

Version numbers may have been reused, writes retried and vectors corrupted. Deduplication always
keeps the latest row, the one with the highest ``entry_id``. Vectors with non-finite values or the
wrong length are then dropped, with no fallback to an older row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lead

from factorloom.functions.ratings import PRODUCT, USER, union_sides
from factorloom.functions.vectors import is_valid_vector
from factorloom.model import FactorModel, ModelSet, Vectors
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import last_per_key
from factorloom.sources.tables import read_table

FACTOR_TABLES = {USER: "user_factors", PRODUCT: "product_factors"}
STORE_TABLES = ("models", *FACTOR_TABLES.values())


@dataclass(frozen=True)
class PublishedModel(FactorModel):
    """A stored model version. If none is found, it has no vectors and ``version`` is None."""

    version: int | None = None
    created: datetime | None = None


class StoreTables:
    """A read-only view of ``models``, ``user_factors`` and ``product_factors``."""

    def __init__(self, read_fn: Callable[[str], DataFrame]):
        self.table = cache(read_fn)
        self.rows = cache(lambda name: self.table(name).count())

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> StoreTables:
        return cls(partial(read_table, spark, data_dir))

    @property
    def models(self) -> DataFrame:
        return self.table("models")

    def factors(self, side: str) -> DataFrame:
        return self.table(FACTOR_TABLES[side])

    def all_factors(self) -> DataFrame:
        """Return the unfiltered union of both factor tables, with a ``side`` column."""
        return union_sides(self.factors(USER), self.factors(PRODUCT))

    def versions(self) -> DataFrame:
        """Return the latest ``models`` row for each version."""
        return last_per_key(self.models, ["id"], ["entry_id"])

    def greatest_version(self) -> int:
        """Return the highest version in ``models``, or 0 if the table is empty."""
        return self.models.agg(expr("coalesce(max(id), 0)")).first()[0]

    def current(self) -> PublishedModel:
        """Return the most recently published model, which may not have the highest version."""
        return self._models_of(self.models, 1)[0]

    def version(self, model_id: int) -> PublishedModel:
        """Return the model with the given version number."""
        return self._models_of(self.models.filter(col("id") == model_id), 1)[0]

    def newest(self, count: int) -> list[PublishedModel]:
        """Return the latest ``count`` distinct versions, newest first, padded with empty models."""
        return self._models_of(self.versions(), count)

    def live_vectors(self, side: str) -> DataFrame:
        """Return factor rows for versions in ``models``, excluding superseded or invalid rows."""
        ranks = self.versions().selectExpr("id AS model_id", "model_rank")
        latest = last_per_key(self.factors(side), ["model_id", "id"], ["entry_id"])
        joined = lookup(latest, ranks, "model_id", rows=self.rows("models"))
        return joined.filter(is_valid_vector("features", col("model_rank"))).drop(
            "model_rank"
        )

    def with_publication(self, side: str) -> DataFrame:
        """Return factor rows with the ``publication`` that wrote them and its ``model_rank``.

        ``publication`` is the ``entry_id`` of the latest preceding ``models`` row for the same
        version, or null if there is none. It distinguishes runs that reused a version number.
        """
        next_entry = lead("entry_id").over(Window.partitionBy("id").orderBy("entry_id"))
        spans = self.models.withColumn("until", next_entry).groupBy(
            col("id").alias("model_id")
        )
        spans = spans.agg(
            expr("collect_list(struct(entry_id, until, model_rank)) AS spans")
        )
        factors = self.factors(side)
        joined = lookup(
            factors, spans, "model_id", "left", rows=self.rows("models"), width=6
        )
        in_span = "s.entry_id < entry_id AND (s.until IS NULL OR entry_id <= s.until)"
        span = expr(f"get(filter(spans, s -> {in_span}), 0)")
        return joined.withColumn("span", span).selectExpr(
            *factors.columns, "span.entry_id AS publication", "span.model_rank"
        )

    def last_written(self, side: str) -> DataFrame:
        """Return the latest row per ``publication`` and id, including invalid vectors."""
        published = self.with_publication(side).filter("publication IS NOT NULL")
        return last_per_key(published, ["publication", "id"], ["entry_id"])

    def published_vectors(self, side: str) -> DataFrame:
        """Like :meth:`live_vectors`, but per ``publication`` instead of per version."""
        return self.last_written(side).filter(
            is_valid_vector("features", col("model_rank"))
        )

    def greatest_rank(self) -> int:
        return self.models.agg(expr("coalesce(max(model_rank), 1)")).first()[0]

    def every_version(self) -> ModelSet:
        """Return all versions in ``models`` as one model set. Their ranks may differ."""
        rank = self.greatest_rank()
        users, items = (
            Vectors(self.live_vectors(side), rank, partial(self.rows, table))
            for side, table in FACTOR_TABLES.items()
        )
        return ModelSet(users, items)

    def _models_of(self, models_df: DataFrame, count: int) -> list[PublishedModel]:
        models = [
            PublishedModel(
                self._vectors(USER, row.id, row.model_rank),
                self._vectors(PRODUCT, row.id, row.model_rank),
                row.id,
                row.created,
            )
            for row in models_df.orderBy(desc("entry_id")).take(count)
        ]
        missing = range(len(models), count)
        return models + [
            PublishedModel.empty(models_df.sparkSession, rank=1) for _ in missing
        ]

    def _vectors(self, side: str, version: int, rank: int) -> Vectors:
        factors = self.factors(side).filter(f"model_id = {version}L")
        latest = factors.groupBy("id").agg(
            expr("max_by(features, entry_id) AS features")
        )
        return Vectors(
            latest.filter(is_valid_vector("features", rank)), rank, factors.count
        )


def load_current_model(spark: SparkSession, data_dir: str) -> PublishedModel:
    """Load the most recently published model from a data directory."""
    return StoreTables.in_folder(spark, data_dir).current()
