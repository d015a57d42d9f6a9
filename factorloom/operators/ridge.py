"""Ridge regression for one side's factor vectors, holding the other side's vectors fixed.

An id's optimal vector depends on its ratings only through the sums in its normal equations. These
sums are partially aggregated before the shuffle and can be merged later, so an item with a billion
ratings costs its reducer no more than any other, and a stream can update them incrementally.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from factorloom.functions.arrays import from_matrix, to_matrix
from factorloom.functions.least_squares import solve_nonnegative, solve_systems


def expand_features(vectors: DataFrame, rank: int) -> DataFrame:
    """Add one column per element of ``features``, as input to :func:`normal_equation_sums`.

    The columns are non-nullable so that the generated code skips a null check in every sum.
    """
    feature_exprs = (
        f"coalesce(get(features, {dim}), 0D) AS _x{dim}" for dim in range(rank)
    )
    return vectors.selectExpr("*", *feature_exprs)


def normal_equation_sums(
    rank: int, weight: str | None = None, target: str = "rating"
) -> list[Column]:
    """Build the ``n_ratings``, ``gram`` and ``moment`` aggregates over expanded feature columns.

    Each rating adds ``weight`` times the outer product of the other side's vector to ``gram``, and
    ``target`` times that vector to ``moment``.
    """
    feature_cols = [f"_x{dim}" for dim in range(rank)]
    return [
        expr("count(*) AS n_ratings"),
        expr(f"{_upper_triangle(feature_cols, weight)} AS gram"),
        expr(
            f"{_array_of_sums(f'coalesce({target}, 0D) * {x}' for x in feature_cols)} AS moment"
        ),
    ]


def solve(
    sums: DataFrame, rank: int, reg_lambda: float | Column, nonnegative: bool = False
) -> DataFrame:
    """Solve for the ``features`` that minimise squared error + lambda * n_ratings * ||x||^2."""
    rows, cols = np.triu_indices(rank)
    solver = solve_nonnegative if nonnegative else solve_systems

    @arrow_udf("array<double>")
    def solve_ridge(penalty: pa.Array, gram: pa.Array, moment: pa.Array) -> pa.Array:
        systems = np.empty((len(gram), rank, rank))
        systems[:, rows, cols] = systems[:, cols, rows] = to_matrix(gram, len(rows))
        systems += penalty.to_numpy()[:, None, None] * np.eye(rank)
        return from_matrix(solver(systems, to_matrix(moment, rank)))

    features = solve_ridge(col("n_ratings") * reg_lambda, "gram", "moment")
    passthrough_cols = [name for name in sums.columns if name not in ("gram", "moment")]
    return sums.select(*passthrough_cols, features.alias("features"))


def _upper_triangle(feature_cols: list[str], weight: str | None) -> str:
    pairs = combinations_with_replacement(feature_cols, 2)
    return _array_of_sums(" * ".join(filter(None, (weight, a, b))) for a, b in pairs)


def _array_of_sums(terms: Iterable[str]) -> str:
    return f"array({', '.join(f'sum({term})' for term in terms)})"
