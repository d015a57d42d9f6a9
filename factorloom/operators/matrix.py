"""Cached ratings that training joins with a new user or item table on every iteration."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property
from math import ceil
from threading import Lock

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from factorloom.concurrency import map_concurrently
from factorloom.functions.ratings import OTHER_SIDE, PAIR_KEYS, SIDE_KEYS
from factorloom.limits import fits_broadcast, task_count, task_rows
from factorloom.operators.blocks import BlockPartitioning
from factorloom.operators.frequent import find_frequent_keys
from factorloom.operators.lookup import HotKeys, skew_join
from factorloom.sources.scratch import cached

# Relative to one plain rating: the memory a rating uses while it is aggregated for several models,
# and the cost of shuffling an id's sums.
_RATING_WEIGHT, _SUMS_WEIGHT = 4, 2
# Number of packed ratings that fit in the memory of one plain rating.
_PACKED_PER_ROW = 8
# A block is built as one row, which has to stay below 2 GB however much memory a task may use.
_MAX_RATINGS_PER_BLOCK = 40_000_000
# Each extra block replicates many vectors, so exceed this count only when memory requires it.
_BLOCKS_FOR_SPEED = 4
# An id is hot if its ratings reach these fractions of a block and of all ratings, respectively.
_HOT_BLOCK_SHARE = 1 / 4
_SMALLEST_HOT_SHARE = 1 / 10_000


class RatingMatrix(ExitStack):
    """Context manager for valid ratings, each assigned to a numbered ``part`` such as a fold.

    Each layout is shuffled once on first use and stays cached, with its lineage, until the
    ``with`` block ends. Pass ``n_ratings`` if it is already known. With ``add_repeats``,
    :meth:`blocks` sums duplicate ratings into one rating per pair and part.
    """

    def __init__(
        self,
        ratings: DataFrame,
        part: Column | None = None,
        n_ratings: int | None = None,
        *,
        add_repeats: bool = False,
    ):
        super().__init__()
        self.spark = ratings.sparkSession
        part = lit(0) if part is None else zeroifnull(part)
        self.ratings = ratings.select(
            *PAIR_KEYS, "rating", part.cast("bigint").alias("part")
        )
        self._n_ratings = n_ratings
        self._add_repeats = add_repeats
        self._hot_keys = HotKeys(self.ratings)
        self._layouts: dict[tuple[str, str], DataFrame] = {}
        self._blocks: tuple[BlockPartitioning, dict[str, DataFrame]] | None = None
        self._lock = Lock()

    def blocks(self) -> tuple[BlockPartitioning, dict[str, DataFrame]]:
        """Return the block partitioning and the cached blocks of each side."""
        with self._lock:
            if self._blocks is None:
                partitioning = self._choose_blocking()
                layouts = {
                    side: self._arrange(partitioning, side).sortWithinPartitions(
                        "block"
                    )
                    for side in SIDE_KEYS
                }
                for layout in layouts.values():
                    self.enter_context(cached(layout))
                # Spark only uses a cached table's partitioning once the cache is materialized.
                map_concurrently(self.spark, DataFrame.count, layouts.values())
                self._blocks = partitioning, layouts
            return self._blocks

    def in_order_of(self, side: str) -> DataFrame:
        """Range-partition the ratings evenly by a side's ids. A hot id can span many partitions."""
        key = SIDE_KEYS[side]
        partner_key = SIDE_KEYS[OTHER_SIDE[side]]

        def build_layout() -> DataFrame:
            source = self._layouts.get(("ranges", partner_key), self.ratings)
            # Salt with the source partition id so that even duplicate rows can be split up.
            salted = source.withColumn("_origin", spark_partition_id())
            partitioned = salted.repartitionByRange(
                self._tasks, key, partner_key, "_origin"
            )
            return partitioned.select(
                key, partner_key, "rating", "part"
            ).sortWithinPartitions(key)

        return self._layout("ranges", key, build_layout)

    def with_partners(
        self,
        side: str,
        partners: DataFrame,
        how: str = "inner",
        *,
        rows: int,
        width: int,
        n_ids: int | None = None,
    ) -> DataFrame:
        """Join a table of the other side, leaving the result ready for aggregation by ``side``.

        ``rows`` and ``width`` bound the table's size. If it can be broadcast, the join shuffles no
        ratings. Otherwise the table is shuffled to match the ratings' partitioning. The result is
        then repartitioned, unless the side's ``n_ids`` is small enough for map-side aggregation to
        be effective.
        """
        key = SIDE_KEYS[side]
        partner_key = SIDE_KEYS[OTHER_SIDE[side]]
        if fits_broadcast(self.spark, rows, width):
            return self.in_order_of(side).join(broadcast(partners), partner_key, how)

        is_hot = self._hot_keys.is_hot([partner_key])
        partitioned = self.ratings.filter(~is_hot).repartition(self._tasks, partner_key)
        hot_df = self._layout("hot", partner_key, lambda: self.ratings.filter(is_hot))
        cold_df = self._layout(
            "cold", partner_key, lambda: partitioned.sortWithinPartitions(partner_key)
        )
        joined = skew_join(hot_df, cold_df, partners, is_hot, [partner_key], how)
        if n_ids is not None and n_ids * _SUMS_WEIGHT * self._tasks <= self.size:
            return joined
        salt = when(self._hot_keys.is_hot([key]), spark_partition_id())
        return (
            joined.withColumn("_salt", salt)
            .repartition(self._tasks, key, "_salt")
            .drop("_salt")
        )

    @cached_property
    def size(self) -> int:
        """The number of ratings."""
        return self._n_ratings or self.ratings.count()

    @cached_property
    def id_counts(self) -> list[int]:
        """The approximate distinct user and item counts, padded to slightly overestimate."""
        estimates = self.ratings.agg(
            *(approx_count_distinct(key, 0.03) for key in PAIR_KEYS)
        )
        return [ceil(1.1 * count) for count in estimates.first()]

    @cached_property
    def _tasks(self) -> int:
        return task_count(self.spark, self.size, _RATING_WEIGHT)

    def _choose_blocking(self) -> BlockPartitioning:
        min_blocks = ceil(
            self.size
            / min(task_rows(self.spark) * _PACKED_PER_ROW, _MAX_RATINGS_PER_BLOCK)
        )
        n_blocks, frequent = max(min_blocks, min(self._tasks, _BLOCKS_FOR_SPEED)), []
        if n_blocks > 1:
            support = max(_HOT_BLOCK_SHARE / n_blocks, _SMALLEST_HOT_SHARE)
            keys = {f"hot_{side}": key for side, key in SIDE_KEYS.items()}
            frequent = find_frequent_keys(self.ratings, support, **keys).collect()

        def get_hot_ids(side: str) -> np.ndarray:
            return np.array(
                sorted(e.item for row in frequent for e in row[f"hot_{side}"]), np.int64
            )

        return BlockPartitioning(
            n_blocks, {side: get_hot_ids(side) for side in SIDE_KEYS}, self._add_repeats
        )

    def _arrange(self, partitioning: BlockPartitioning, side: str) -> DataFrame:
        return partitioning.arrange(self.ratings, side)

    def _layout(
        self, kind: str, key: str, build_layout: Callable[[], DataFrame]
    ) -> DataFrame:
        with self._lock:
            if (kind, key) not in self._layouts:
                self._layouts[kind, key] = self.enter_context(cached(build_layout()))
            return self._layouts[kind, key]
