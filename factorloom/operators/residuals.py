"""Model residuals over a rating matrix, reusing the matrix's existing block layout."""

from collections.abc import Iterator
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, substr, try_divide

from factorloom.functions.arrays import to_matrix
from factorloom.functions.ratings import OTHER_SIDE, PRODUCT, USER
from factorloom.model import FactorModel, Vectors
from factorloom.operators.blocks import (
    MESSAGE_SCHEMA,
    BlockPartitioning,
    BlockMessage,
    BlockMessages,
    pack,
    messages_to_table,
)
from factorloom.operators.matrix import RatingMatrix


class Residuals(RatingMatrix):
    """The ratings of an open matrix minus a model's predictions.

    The model must cover every id in the matrix. The matrix's blocks are reused, each co-located
    with the factor vectors it needs.
    """

    def __init__(self, matrix: RatingMatrix, model: FactorModel):
        super().__init__(matrix.ratings, col("part"), matrix.size)
        self._matrix, self._model = matrix, model

    def mean(self) -> float | None:
        """Return the mean residual, or None if there are no ratings."""

        def sum_residuals(layout: pa.Table) -> pa.Table:
            chunks = BlockMessages(layout).ratings()
            return pa.table({"total": [fsum(values.sum() for *_, values, _ in chunks)]})

        totals = (
            self.blocks()[1][USER]
            .groupBy("block")
            .applyInArrow(sum_residuals, "total double")
        )
        return totals.agg(try_divide(F.sum("total"), lit(self.size))).first()[0]

    def _choose_blocking(self) -> BlockPartitioning:
        return self._matrix.blocks()[0]

    def _arrange(self, partitioning: BlockPartitioning, side: str) -> DataFrame:
        messages = self._spread(USER, self._model.users).union(
            self._spread(PRODUCT, self._model.items)
        )
        side_messages = messages.filter(col("kind").startswith(side))
        unprefixed = side_messages.withColumn(
            "kind", substr("kind", lit(len(side) + 2))
        )
        return partitioning.deliver(self._matrix.blocks()[1][side].union(unprefixed))

    def _spread(self, side: str, vectors: Vectors) -> DataFrame:
        """Pack one side's vectors into block messages, prefixing ``kind`` with the target side."""
        (partitioning, layouts), rank = self._matrix.blocks(), vectors.rank
        partner_kind = f"{OTHER_SIDE[side]} partner base"

        def build_messages(
            block: int, layout: BlockMessages, factors: pa.Table
        ) -> Iterator[BlockMessage]:
            factors = factors.sort_by("id")
            ids = factors["id"].to_numpy()
            features = to_matrix(factors["features"], rank)
            indices = [np.empty(0, np.intp)]
            for chunk_no, (chunk_ids, *_) in layout.numbered("ratings"):
                indices.append(ids.searchsorted(chunk_ids))
                yield BlockMessage(
                    block, f"{side} base", 0, chunk_no, pack(features[indices[-1]])
                )
            row_index = np.concatenate(indices)
            for target, (route, _) in layout.numbered("routes"):
                yield BlockMessage(
                    target, partner_kind, 0, block, pack(features[row_index[route]])
                )
            hot_features = features[ids.searchsorted(partitioning.hot[side])]
            yield BlockMessage(
                block, partner_kind, 0, partitioning.count, pack(hot_features)
            )

        def process_block(key: tuple, layout: pa.Table, factors: pa.Table) -> pa.Table:
            return messages_to_table(
                build_messages(key[0].as_py(), BlockMessages(layout), factors)
            )

        block_col = explode(partitioning.homes(side, "id")).alias("block")
        factors = partitioning.deliver(
            vectors.frame.select(block_col, "id", "features")
        ).groupBy("block")
        return (
            layouts[side]
            .groupBy("block")
            .cogroup(factors)
            .applyInArrow(process_block, MESSAGE_SCHEMA)
        )
