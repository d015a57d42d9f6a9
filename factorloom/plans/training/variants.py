"""Alternative models for the ratings: bias baseline and biased, non-negative and implicit ALS."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit

from factorloom.model import FactorModel, Vectors
from factorloom.operators.als import fit_als, fit_models
from factorloom.operators.alternation import fit_vectors
from factorloom.operators.averages import DAMPING
from factorloom.operators.matrix import RatingMatrix
from factorloom.operators.residuals import Residuals
from factorloom.params import THOROUGH_FIT_PARAMS, AlsParams, FitSpec
from factorloom.registry import job
from factorloom.sources.tables import read_valid_ratings

# Implicit ALS confidence weight (alpha) added for each rating of a user-item pair.
CONFIDENCE = 10.0


@dataclass(frozen=True)
class _DampedMean:
    """Update rule for :func:`fit_biases`. Each bias is represented as a one-element vector."""

    mean: float | None
    damping: float

    rank = n_terms = 1
    unseen = range(0)
    needs_gram = False

    def first(self, ids: np.ndarray) -> np.ndarray:
        return np.zeros((len(ids), 1))

    def terms(self, fixed_biases: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        return ratings - self.mean - fixed_biases

    def solve(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        return sums / (counts + self.damping)[:, None]


def fit_biases(
    ratings: DataFrame, damping: float = DAMPING, passes: int = 10
) -> DataFrame:
    """Fit user and item biases relative to the ``global_mean`` using alternating updates.

    Each id's ``bias`` is its mean residual after subtracting the other side's biases, shrunk
    toward zero as if it had ``damping`` additional ratings with zero residual.
    """
    n_ratings, mean = ratings.agg(count("*"), avg("rating")).first()
    global_mean = lit(mean).cast("double").alias("global_mean")
    with RatingMatrix(ratings, n_ratings=n_ratings) as matrix:
        fitted = (
            fit_vectors(matrix, [_DampedMean(mean, damping)], passes).model(0).by_side()
        )
    return fitted.select(
        "side", "id", "n_ratings", global_mean, expr("features[0] AS bias")
    )


def fit_with_biases(
    ratings: DataFrame, params: AlsParams = THOROUGH_FIT_PARAMS, damping: float = 5.0
) -> FactorModel:
    """Fit user and item biases, then fit latent factors to the residuals.

    The initial biases absorb some of the preference signal, so both are refitted, with the biases
    trained on the residuals of the initial factors. The biases add two elements to every vector,
    so a prediction is still a plain dot product and the model can be published like any other.
    """
    n_ratings, mean = ratings.agg(count("*"), avg("rating")).first()
    with RatingMatrix(ratings, n_ratings=n_ratings) as matrix:

        def fit_factors(biases: FactorModel) -> FactorModel:
            with Residuals(matrix, biases) as bias_residuals:
                return fit_models(bias_residuals, [FitSpec(params)]).model(0)

        initial_factors = fit_factors(_fit_bias_model(matrix, mean, damping))
        with Residuals(matrix, initial_factors) as factor_residuals:
            biases = _fit_bias_model(factor_residuals, factor_residuals.mean(), damping)
        factors = fit_factors(biases)

    def add_bias(vectors: Vectors, bias_vectors: Vectors) -> Vectors:
        joined = vectors.frame.join(
            bias_vectors.frame.selectExpr("id", "features AS added"), "id"
        )
        df = joined.selectExpr("id", "n_ratings", "concat(features, added) AS features")
        return Vectors(df, params.rank + 2, vectors.max_rows)

    return FactorModel(
        add_bias(factors.users, biases.users), add_bias(factors.items, biases.items)
    )


def _fit_bias_model(
    matrix: RatingMatrix, mean: float | None, damping: float
) -> FactorModel:
    """Fit a rank-2 model that predicts the global mean plus the user and item biases."""
    biases = fit_vectors(matrix, [_DampedMean(mean, damping)], iterations=2).model(0)
    bias, one = col("features")[0], lit(1.0)

    def with_features(vectors: Vectors, *elements: Column) -> Vectors:
        df = vectors.frame.withColumn("features", array(*elements))
        return Vectors(df, len(elements), vectors.max_rows)

    users = with_features(biases.users, bias + lit(mean).cast("double"), one)
    return FactorModel(users, with_features(biases.items, one, bias))


@job
def als_with_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS with user and item biases to stabilize predictions for ids with few ratings."""
    return fit_with_biases(read_valid_ratings(spark, data_dir)).by_side()


@job
def bias_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias-only baseline that separates user rating tendencies from item quality."""
    return fit_biases(read_valid_ratings(spark, data_dir))


@job
def als_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-negative ALS, whose latent factors can be interpreted as additive preferences."""
    params = replace(THOROUGH_FIT_PARAMS, nonnegative=True)
    return fit_als(read_valid_ratings(spark, data_dir), params).by_side()


@job
def als_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit implicit-feedback ALS, with confidence based on each user-item pair's rating count."""
    events = read_valid_ratings(spark, data_dir).withColumn("rating", lit(1.0))
    model = fit_als(
        events, replace(THOROUGH_FIT_PARAMS, confidence=CONFIDENCE), add_repeats=True
    )
    return model.by_side().withColumnRenamed("n_ratings", "n_partners")
