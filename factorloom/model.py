"""Factor models stored as user and item DataFrames, with batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from factorloom.functions.ratings import PAIR_KEYS, union_sides
from factorloom.functions.vectors import dot, l2_normalise
from factorloom.limits import fits_broadcast
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import create_local_df


class Vectors:
    """A model's user or item vectors: a ``frame`` with one ``id`` and ``features`` row per id.

    ``max_rows`` is an upper bound on the row count, used to decide whether to broadcast. If it is
    a callable, it is evaluated lazily. Fitted vectors also have an ``n_ratings`` column.
    ``is_written`` means that the frame is a plain file scan, so its row order is deterministic.
    """

    def __init__(
        self,
        frame: DataFrame,
        rank: int,
        max_rows: int | Callable[[], int],
        *,
        is_written: bool = False,
    ):
        self.frame = frame
        self.rank = rank
        self.is_written = is_written
        self._bound = max_rows

    @cached_property
    def max_rows(self) -> int:
        return self._bound() if callable(self._bound) else self._bound

    @staticmethod
    def row_width(rank: int) -> int:
        """Return the row size in 8-byte words: up to two keys, the array header and elements."""
        return rank + 5

    @property
    def width(self) -> int:
        return self.row_width(self.rank)

    def pinned(self) -> Vectors:
        """Return a materialized copy, for jobs that read the vectors repeatedly."""
        materialized = materialize(self.frame)
        return Vectors(materialized.frame, self.rank, materialized.rows)

    def directions(self) -> Vectors:
        """Return the L2-normalised vectors, dropping zero vectors."""
        return Vectors(
            l2_normalise(self.frame, self.rank), self.rank, lambda: self.max_rows
        )

    def attach(
        self,
        facts: DataFrame,
        key: str,
        output_col: str = "features",
        how: str = "inner",
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join the vectors to ``facts`` on ``key``, adding them as ``output_col``."""
        vectors_df = self.frame.selectExpr(f"id AS {key}", f"features AS {output_col}")
        return lookup(
            facts,
            vectors_df,
            key,
            how,
            rows=self.max_rows,
            width=self.width,
            hot_keys=hot_keys,
        )


@dataclass(frozen=True)
class FactorModel:
    """User and item vectors whose dot product is the predicted rating."""

    users: Vectors
    items: Vectors

    @classmethod
    def empty(cls, spark: SparkSession, rank: int) -> FactorModel:
        """Create a model with no users or items."""
        empty_df = create_local_df(
            spark, [], "id bigint, n_ratings bigint, features array<double>"
        )
        return cls(Vectors(empty_df, rank, 0), Vectors(empty_df, rank, 0))

    @property
    def rank(self) -> int:
        return self.users.rank

    def pinned(self) -> FactorModel:
        """Return a copy with both sides materialized by :meth:`~Vectors.pinned`."""
        return replace(self, users=self.users.pinned(), items=self.items.pinned())

    def by_side(self) -> DataFrame:
        """Union the user and item vectors into one DataFrame with a ``side`` column."""
        return union_sides(self.users.frame, self.items.frame)

    def score(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a prediction column, dropping rows whose user or item has no vector."""
        return self._with_score(pairs, output_col, "inner").select(
            *pairs.columns, output_col
        )

    def score_or_null(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a nullable prediction, ``user_known`` and ``item_known``, keeping every row."""
        known_flags = {
            f"{side}_known": isnotnull(f"_{side}") for side in ("user", "item")
        }
        return (
            self._with_score(pairs, output_col, "left")
            .withColumns(known_flags)
            .drop("_user", "_item")
        )

    def _with_score(self, pairs: DataFrame, output_col: str, how: str) -> DataFrame:
        hot_keys = HotKeys(pairs)
        # Join the broadcast side last, so that its vectors are not shuffled with every row.
        sides = [(self.items, "item"), (self.users, "user")]
        if fits_broadcast(pairs.sparkSession, self.items.max_rows, self.items.width):
            sides.reverse()
        other_cols = [column for column in pairs.columns if column not in PAIR_KEYS]
        for vectors, side in sides:
            pairs = vectors.attach(pairs, f"{side}_id", f"_{side}", how, hot_keys)
        pairs = pairs.select(*PAIR_KEYS, *other_cols, "_item", "_user")
        return pairs.withColumn(output_col, dot("_user", "_item", self.rank))


@dataclass(frozen=True)
class ModelSet:
    """Multiple models stored in one pair of DataFrames, identified by a ``model_id`` column.

    ``sizes`` holds upper bounds on each model's user and item counts, where known.
    """

    users: Vectors
    items: Vectors
    sizes: Mapping[int, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def of(cls, models: Sequence[FactorModel]) -> ModelSet:
        """Combine models of the same rank, assigning model ids from 0."""

        def union_vectors(vector_sets: list[Vectors]) -> Vectors:
            frames = (
                v.frame.withColumn("model_id", lit(i))
                for i, v in enumerate(vector_sets)
            )
            max_rows = sum(v.max_rows for v in vector_sets)
            is_written = all(v.is_written for v in vector_sets)
            frame = reduce(DataFrame.unionByName, frames)
            return Vectors(frame, vector_sets[0].rank, max_rows, is_written=is_written)

        return cls(
            union_vectors([model.users for model in models]),
            union_vectors([model.items for model in models]),
            {
                i: (model.users.max_rows, model.items.max_rows)
                for i, model in enumerate(models)
            },
        )

    def model(self, model_id: int) -> FactorModel:
        def select_vectors(vectors: Vectors, max_rows: int) -> Vectors:
            model_df = vectors.frame.filter(f"model_id = {model_id}").drop("model_id")
            return Vectors(
                model_df, vectors.rank, max_rows, is_written=vectors.is_written
            )

        sizes = self.sizes.get(model_id) or (self.users.max_rows, self.items.max_rows)
        return FactorModel(*map(select_vectors, (self.users, self.items), sizes))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score each pair with every model that has its vectors, adding ``model_id`` and ``score``.

        If ``pairs`` has a ``model_id`` column, each row is scored by that model only.
        """
        joined = pairs
        for side, vectors in (("user", self.users), ("item", self.items)):
            vectors_df = vectors.frame.selectExpr(
                "model_id", f"id AS {side}_id", f"features AS _{side}"
            )
            join_keys = [
                name for name in ("model_id", f"{side}_id") if name in joined.columns
            ]
            joined = lookup(
                joined,
                vectors_df,
                join_keys,
                rows=vectors.max_rows,
                width=vectors.width,
            )
        score = dot("_user", "_item", self.users.rank).alias("score")
        return joined.select(
            *(c for c in pairs.columns if c != "model_id"), "model_id", score
        )
