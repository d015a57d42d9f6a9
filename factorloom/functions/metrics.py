"""Error metrics and bucketing expressions for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from factorloom.functions.ratings import PAIR_KEYS


def rmse(prediction_col: str = "score") -> Column:
    """Compute the RMSE against ``rating``; null rather than zero if there are no predictions."""
    return expr(f"sqrt(avg(pow(rating - {prediction_col}, 2)))")


def total_scored(condition: str) -> Column:
    """Count the scored ratings across the fit subtotals that match ``condition``."""
    return expr(f"coalesce(sum(n_scored) FILTER (WHERE {condition}), 0)")


def total_rmse(
    condition: str, error_expr: str = "squared_error", weight: str = "1D"
) -> Column:
    """Compute the RMSE across the fit subtotals that match ``condition``; null if none match."""
    error_sum, count_sum = (
        f"sum({weight} * ({term})) FILTER (WHERE {condition})"
        for term in (error_expr, "n_scored")
    )
    return expr(f"sqrt({error_sum} / {count_sum})")


def summarise_pairs(ratings_df: DataFrame) -> DataFrame:
    """Aggregate ratings by user-item pair into ``n_ratings``, ``mean_rating`` and ``scatter``.

    ``scatter`` is the sum of squared deviations from the mean. Each pair has a single prediction,
    so these three statistics determine its error exactly. A pair with d ratings is then scored
    once instead of fanning out to d * d rows in a join.
    """
    return ratings_df.groupBy(*PAIR_KEYS).agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS mean_rating"),
        expr("var_pop(rating) * count(*) AS scatter"),
    )


def pair_squared_error(prediction_col: str = "score") -> Column:
    """Compute the sum of squared errors for an aggregated user-item pair."""
    return expr(f"scatter + n_ratings * pow(mean_rating - {prediction_col}, 2)")


def row_weighted_rmse(prediction_col: str = "score") -> Column:
    """Compute the RMSE over aggregated pairs, weighting all ratings equally."""
    return sqrt(F.sum(pair_squared_error(prediction_col)) / F.sum("n_ratings"))


def pair_weighted_rmse(prediction_col: str = "score") -> Column:
    """Compute the RMSE over aggregated pairs, weighting each rating by its pair's rating count.

    This equals the RMSE after joining ratings to their predictions on user and item.
    """
    weight = col("n_ratings").cast("double")
    return sqrt(
        F.sum(weight * pair_squared_error(prediction_col)) / F.sum(weight * weight)
    )


def power_of_two_floor(count_col: str) -> Column:
    """Round a count down to a power of two; 0 for zero or null."""
    return expr(f"IF({count_col} > 0, shiftleft(1L, length(bin({count_col})) - 1), 0L)")
