"""Drift in predictions, recommendations, errors and factor vectors between model versions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, min_by, try_divide

from factorloom.concurrency import map_concurrently
from factorloom.functions.ratings import PAIR_KEYS
from factorloom.functions.vectors import dot
from factorloom.model import FactorModel, Vectors
from factorloom.plans.serving.recommendations import recommend_items
from factorloom.registry import job
from factorloom.sources.scratch import materialize
from factorloom.sources.store_tables import StoreTables
from factorloom.sources.tables import read_table, read_valid_feed

# Critical value, in standard errors, for a two-sided test at the 5% significance level.
SIGNIFICANCE_Z_SCORE = 1.96


def measure_prediction_drift(
    old: FactorModel, new: FactorModel, requests: DataFrame
) -> DataFrame:
    """Measure prediction drift per item over the requested pairs that both models can score.

    Predictions are compared instead of vectors because the models may differ in basis or rank.
    """
    scored = new.score(old.score(requests.select(*PAIR_KEYS).distinct(), "old"), "new")
    return scored.groupBy("item_id").agg(
        expr("count(*) AS n_pairs"),
        expr("avg(new - old) AS mean_shift"),
        expr("sqrt(avg(pow(new - old, 2))) AS rms_shift"),
        expr("max(abs(new - old)) AS max_abs_shift"),
    )


def compare_top_items(old: FactorModel, new: FactorModel) -> DataFrame:
    """Count retained and new recommendations per user, and report each model's top item."""

    def get_top_items(model: FactorModel) -> DataFrame:
        return (
            recommend_items(model, rated=None)
            .groupBy("user_id")
            .agg(collect_list("item_id"), min_by("item_id", "position"))
        )

    old_recs, new_recs = map_concurrently(
        new.users.frame.sparkSession, get_top_items, [old, new]
    )
    old_recs = old_recs.toDF("user_id", "old_items", "old_top_item")
    new_recs = new_recs.toDF("user_id", "new_items", "new_top_item")
    return old_recs.join(new_recs, "user_id").selectExpr(
        "user_id",
        "size(array_intersect(new_items, old_items)) AS n_kept",
        "size(array_except(new_items, old_items)) AS n_entered",
        "old_top_item",
        "new_top_item",
    )


def compare_model_errors(
    old: FactorModel, new: FactorModel, held_out: DataFrame
) -> DataFrame:
    """Return one row with the MSE difference (new minus old) and a significance ``verdict``.

    Only rows that both models can score are used. A user's errors are correlated, so
    ``standard_error`` is a leave-one-user-out jackknife estimate. A difference driven by a single
    highly active user is therefore 'unclear', regardless of that user's rating count.
    """
    scored = new.score(old.score(held_out, "old"), "new")
    user_errors = materialize(
        scored.groupBy("user_id").agg(
            expr("count(*) AS n"),
            expr("sum(pow(rating - old, 2)) AS old"),
            expr("sum(pow(rating - new, 2)) AS new"),
        ),
        gap=expr("coalesce(sum(new - old), 0)"),
        n=expr("coalesce(sum(n), 0)"),
    )
    leave_one_out = user_errors.metrics["gap"] - expr("new - old"), user_errors.metrics[
        "n"
    ] - col("n")
    return user_errors.frame.withColumn(
        "gap_of_others", try_divide(*leave_one_out)
    ).selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(n), 0) AS n_compared",
        "sqrt(sum(old) / sum(n)) AS old_rmse",
        "sqrt(sum(new) / sum(n)) AS new_rmse",
        "sum(new - old) / sum(n) AS mse_gap",
        "sqrt((count(*) - 1) * var_pop(gap_of_others)) AS standard_error",
        f"CASE WHEN abs(mse_gap) > {SIGNIFICANCE_Z_SCORE}D * standard_error"
        " THEN IF(mse_gap < 0, 'better', 'worse') ELSE 'unclear' END AS verdict",
    )


def compute_vector_drift(old: Vectors, new: Vectors) -> DataFrame:
    """Compute Euclidean ``distance`` and cosine ``similarity`` per shared ``id`` after alignment.

    The models may differ in basis or rank, so the old vectors are first aligned to the new ones
    by orthogonal Procrustes, using the SVD of their summed outer products.
    """
    joined = materialize(
        old.frame.selectExpr("id", "features AS old").join(
            new.frame.selectExpr("id", "features AS new"), "id"
        ),
        **{
            f"{a}_{b}": expr(f"coalesce(sum(old[{a}] * new[{b}]), 0)")
            for a, b in np.ndindex(old.rank, new.rank)
        },
    )
    outer_sum = [
        [joined.metrics[f"{a}_{b}"] for b in range(new.rank)] for a in range(old.rank)
    ]
    u, _, vt = np.linalg.svd(outer_sum, full_matrices=False)
    dot_terms = (
        f"{weight}D * old[{a}] * new[{b}]" for (a, b), weight in np.ndenumerate(u @ vt)
    )
    dot_products = joined.frame.select(
        "id",
        dot("old", "old", old.rank).alias("old_squared"),
        dot("new", "new", new.rank).alias("new_squared"),
        expr(" + ".join(dot_terms)).alias("aligned"),
    )
    return dot_products.selectExpr(
        "id",
        "sqrt(abs(old_squared + new_squared - 2 * aligned)) AS distance",
        "try_divide(aligned, sqrt(old_squared * new_squared)) AS similarity",
    )


@job
def version_error_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the latest version is significantly better or worse than the previous one."""
    new, old = StoreTables.in_folder(spark, data_dir).newest(2)
    return compare_model_errors(old, new, read_valid_feed(spark, data_dir))


@job
def item_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure item vector drift between the latest two versions, after alignment."""
    new, old = StoreTables.in_folder(spark, data_dir).newest(2)
    return compute_vector_drift(old.items, new.items).withColumnRenamed("id", "item_id")


@job
def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction drift per item between the latest two versions."""
    new, old = StoreTables.in_folder(spark, data_dir).newest(2)
    return measure_prediction_drift(
        old, new, read_table(spark, data_dir, "score_requests")
    )


@job
def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in each user's top-10 recommendations between the latest two versions."""
    new, old = StoreTables.in_folder(spark, data_dir).newest(2)
    return compare_top_items(old, new)
