"""Fit factor models by alternating least squares.

There is a single solver, so a model depends only on the ratings and the parameters, not on the
size of the data or of the cluster.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factorloom.concurrency import map_concurrently
from factorloom.functions.least_squares import solve_nonnegative, solve_systems
from factorloom.functions.sampling import uniform_of_ids
from factorloom.limits import max_broadcast_rows
from factorloom.model import FactorModel, ModelSet, Vectors
from factorloom.operators.alternation import fit_errors, fit_vectors
from factorloom.operators.matrix import RatingMatrix
from factorloom.params import AlsParams, FitSpec, shared_params

# Overhead per id in a block, in 8-byte words, on top of the id's vector.
_ROUTING_WIDTH = 4


class LeastSquares:
    """Update rule that minimises squared error + lambda * n_ratings * norm² for each id.

    With implicit feedback, unrated pairs also contribute, through the other side's Gram matrix
    rather than by enumeration. Users are initialised to ``initial_vector``, or randomly by default.
    """

    def __init__(self, fit: FitSpec, initial_vector: Sequence[float] | None = None):
        self.rank = fit.params.rank
        self.unseen = fit.unseen
        self.n_terms = self.rank * (self.rank + 3) // 2
        self.needs_gram = fit.params.is_implicit
        self._params = fit.params
        self._first_vector = initial_vector

    def first(self, ids: np.ndarray) -> np.ndarray:
        """Return initial vectors. Random ones have roughly unit norm and are fixed by id and seed.

        Random elements are all positive, like ratings. With mixed signs, the first iterations would
        be spent converging on a consistent sign.
        """
        if self._first_vector is not None:
            return np.tile(np.array(self._first_vector, np.float64), (len(ids), 1))
        seed = self._params.seed
        scale = np.sqrt(3 / self.rank)
        return np.stack(
            [uniform_of_ids(ids, seed, d, scale=scale) for d in range(self.rank)], 1
        )

    def terms(self, partners: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Return each rating's normal equation terms: upper triangle, then right-hand side."""
        weighted, targets = partners, ratings
        if self._params.is_implicit:
            extra_confidence = self._params.confidence * ratings
            weighted = partners * extra_confidence
            targets = 1 + extra_confidence
        terms = np.empty((self.n_terms, len(ratings)))
        offset = 0
        for dim in range(self.rank):
            np.multiply(
                weighted[dim],
                partners[dim:],
                out=terms[offset : offset + self.rank - dim],
            )
            offset += self.rank - dim
        np.multiply(targets, partners, out=terms[offset:])
        return terms

    def solve(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        rows, cols = np.triu_indices(self.rank)
        term_index = np.empty((self.rank, self.rank), np.intp)
        diagonal = np.arange(self.rank)
        term_index[rows, cols] = term_index[cols, rows] = np.arange(len(rows))
        systems = sums.take(term_index, axis=1)
        if self.needs_gram:
            systems += gram
        systems[:, diagonal, diagonal] += (counts * self._params.reg_lambda)[:, None]
        solver = solve_nonnegative if self._params.nonnegative else solve_systems
        return solver(systems, sums[:, len(rows) :])


def fit_als(
    ratings: DataFrame,
    params: AlsParams,
    n_ratings: int | None = None,
    *,
    add_repeats: bool = False,
) -> FactorModel:
    """Fit an ALS model on valid ratings. Every id with a rating gets a vector.

    Duplicate pairs count separately, unless ``add_repeats`` is set to sum them into one rating.
    """
    with RatingMatrix(ratings, n_ratings=n_ratings, add_repeats=add_repeats) as matrix:
        return fit_models(matrix, [FitSpec(params)]).model(0)


def fit_models(matrix: RatingMatrix, fits: Sequence[FitSpec]) -> ModelSet:
    """Fit multiple models on one rating matrix. Each ``model_id`` is an index into ``fits``.

    Each model is fully independent of its held-out rows and of the other fits.
    """
    iterations = shared_params(fits).iterations
    batches = _map_fit_batches(
        matrix, fits, lambda _, rules: fit_vectors(matrix, rules, iterations)
    )
    if len(batches) == 1:
        return batches[0]
    return ModelSet.of(
        [batch.model(model_id) for batch in batches for model_id in batch.sizes]
    )


def evaluate_fits(
    matrix: RatingMatrix,
    fits: Sequence[FitSpec],
    iterations: Collection[int] | None = None,
) -> DataFrame:
    """Fit like :func:`fit_models`, but return the partial aggregates from :func:`fit_errors`.

    The models are evaluated after each of the ``iterations``, by default only after the last one.
    """
    iterations = iterations or [shared_params(fits).iterations]

    def evaluate_batch(first_model_id: int, rules: list[LeastSquares]) -> DataFrame:
        errors = fit_errors(matrix, rules, iterations)
        return errors.withColumn("model_id", col("model_id") + first_model_id)

    return reduce(DataFrame.unionByName, _map_fit_batches(matrix, fits, evaluate_batch))


def max_fits_per_batch(matrix: RatingMatrix, fits: Sequence[FitSpec]) -> int:
    """Return how many fits can share stages while each task stays within the broadcast limit."""
    width = Vectors.row_width(shared_params(fits).rank) + _ROUTING_WIDTH
    max_rows = max_broadcast_rows(matrix.spark, width)
    if len(fits) == 1 or matrix.size * len(fits) <= max_rows:
        return len(fits)
    return max(1, min(len(fits), max_rows // max(1, *matrix.id_counts)))


def _map_fit_batches(
    matrix: RatingMatrix, fits: Sequence[FitSpec], func: Callable
) -> list:
    """Call ``func`` with each batch's start index and rules, concurrently on idle cores."""
    batch_size = max_fits_per_batch(matrix, fits)
    rules = [LeastSquares(fit) for fit in fits]
    starts = range(0, len(fits), batch_size)
    if len(starts) == 1:
        return [func(0, rules)]
    return map_concurrently(
        matrix.spark, lambda i: func(i, rules[i : i + batch_size]), starts
    )
