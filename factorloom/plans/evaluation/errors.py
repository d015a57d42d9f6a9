"""Prediction error metrics on ratings that arrived after training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from factorloom.functions.metrics import (
    pair_squared_error,
    pair_weighted_rmse,
    power_of_two_floor,
    rmse,
    row_weighted_rmse,
    summarise_pairs,
)
from factorloom.functions.ratings import (
    HIGHEST_RATING,
    LIKED_FROM,
    PAIR_KEYS,
    PRODUCT,
    USER,
)
from factorloom.model import FactorModel
from factorloom.operators.averages import Averages
from factorloom.registry import job
from factorloom.sources.scratch import materialize
from factorloom.sources.store_tables import StoreTables, load_current_model
from factorloom.sources.tables import read_valid_feed, read_valid_ratings

BASELINE_DAMPINGS = (1, 5, 25)
PERCENTILES = (10, 50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def _is_best(tiebreak_col: str) -> Column:
    """Flag the lowest non-null ``rmse`` in a table with one row per model or trial."""
    row_number = F.row_number().over(
        Window.orderBy(asc_nulls_last("rmse"), tiebreak_col)
    )
    return (row_number == 1) & isnotnull("rmse")


def compute_pair_errors(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Compute each user-item pair's row count and squared error in a ratings-predictions join."""
    return model.score(summarise_pairs(held_out)).select(
        *PAIR_KEYS,
        "n_ratings",
        expr("n_ratings * n_ratings AS n_matches"),
        "mean_rating",
        "score",
        (col("n_ratings") * pair_squared_error()).alias("squared_error"),
    )


def compare_versions(tables: StoreTables, held_out: DataFrame) -> DataFrame:
    """Compute pair-weighted ``rmse`` and plain ``row_rmse`` per published version in one pass."""
    errors = (
        tables.every_version()
        .score(summarise_pairs(held_out))
        .groupBy("model_id")
        .agg(
            F.sum("n_ratings").alias("n_scored"),
            pair_weighted_rmse().alias("rmse"),
            row_weighted_rmse().alias("row_rmse"),
        )
    )
    model_ids = tables.models.selectExpr("id AS model_id").distinct()
    version_metrics = model_ids.join(errors, "model_id", "left").fillna(0, "n_scored")
    return version_metrics.withColumn("best", _is_best("model_id"))


def compute_error_percentiles(
    tables: StoreTables, held_out: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of each version's absolute error using mergeable sketches."""
    quantiles = [pct / 100 for pct in percentiles]
    sketch = percentile_approx(
        expr("abs(score - rating)"), quantiles, _PERCENTILE_ACCURACY
    )
    by_version = (
        tables.every_version()
        .score(held_out.select(*PAIR_KEYS, "rating"))
        .groupBy("model_id")
        .agg(expr("count(*) AS n_scored"), sketch.alias("abs_error"))
        .withColumn("pct", lit(list(percentiles)))
    )
    exploded = by_version.select(
        "model_id", "n_scored", inline(arrays_zip("pct", "abs_error"))
    )
    return exploded.select("model_id", "pct", "n_scored", "abs_error")


def compute_errors_by_activity(
    model: FactorModel, ratings: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Compute coverage and error per power-of-two bucket of users' historical rating counts."""
    activity = ratings.groupBy("user_id").agg(expr("count(*) AS activity"))
    user_errors = (
        model.score_or_null(held_out)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(score) AS n_scored"),
            expr("sum(pow(rating - score, 2)) AS squared"),
            expr("sum(abs(rating - score)) AS absolute"),
        )
    )
    return (
        user_errors.join(activity, "user_id", "left")
        .groupBy(power_of_two_floor("activity").alias("activity_from"))
        .agg(
            expr("count(*) AS n_users"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_scored) AS n_scored"),
            expr("sqrt(try_divide(sum(squared), sum(n_scored))) AS rmse"),
            expr("try_divide(sum(absolute), sum(n_scored)) AS mae"),
        )
    )


def compute_errors_by_item(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Compute each item's mean error, RMSE and share of the total squared error."""
    item_errors = materialize(
        model.score(held_out)
        .groupBy("item_id")
        .agg(
            expr("count(*) AS n_scored"),
            expr("avg(score - rating) AS mean_error"),
            rmse().alias("rmse"),
            expr("sum(pow(score - rating, 2)) AS squared"),
        ),
        total=F.sum("squared"),
    )
    error_share = try_divide(
        "squared", lit(item_errors.metrics["total"]).cast("double")
    )
    return item_errors.frame.withColumn("error_share", error_share).drop("squared")


def compute_calibration(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Aggregate actual ratings per half-star bucket of predicted score."""
    bucket = expr(f"int(floor(2 * least(greatest(score, 0), {HIGHEST_RATING})))").alias(
        "band"
    )
    return (
        model.score(held_out)
        .groupBy(bucket)
        .agg(
            expr("count(*) AS n_scored"),
            expr("avg(score) AS mean_score"),
            expr("avg(rating) AS mean_rating"),
            expr(f"count_if(rating >= {LIKED_FROM}) / count(*) AS liked_share"),
        )
    )


def compare_baselines(
    ratings: DataFrame, held_out: DataFrame, dampings: Sequence[int] = BASELINE_DAMPINGS
) -> DataFrame:
    """Compute the pair-weighted RMSE of the global mean and of damped item and user means."""
    averages = Averages(ratings)
    trials = [("global", None, averages.overall)] + [
        (predictor, damping, coalesce(averages.damped(side, damping), averages.overall))
        for predictor, side in (("item", PRODUCT), ("user", USER))
        for damping in dampings
    ]
    predictions = averages.attach(summarise_pairs(held_out)).withColumn(
        "guesses", array(*(prediction for _, _, prediction in trials))
    )
    trial_metrics = [
        struct(
            lit(index + 1).alias("trial_no"),
            lit(predictor).alias("predictor"),
            lit(damping).cast("int").alias("damping"),
            expr("coalesce(sum(n_ratings), 0) AS n_scored"),
            pair_weighted_rmse(f"guesses[{index}]").alias("rmse"),
        )
        for index, (predictor, damping, _) in enumerate(trials)
    ]
    results = predictions.agg(array(*trial_metrics).alias("trials")).select(
        inline("trials")
    )
    return results.withColumn("best", _is_best("trial_no"))


@job
def actual_predicted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join held-out ratings to predictions and report each pair's contribution to the error."""
    return compute_pair_errors(
        load_current_model(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored version on held-out ratings and flag the one with the lowest RMSE."""
    return compare_versions(
        StoreTables.in_folder(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate absolute error percentiles for every stored version."""
    return compute_error_percentiles(
        StoreTables.in_folder(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and error by users' historical rating counts."""
    ratings = read_valid_ratings(spark, data_dir)
    feed = read_valid_feed(spark, data_dir)
    return compute_errors_by_activity(
        load_current_model(spark, data_dir), ratings, feed
    )


@job
def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's error per item and each item's share of the total."""
    return compute_errors_by_item(
        load_current_model(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of predicted scores against actual ratings."""
    return compute_calibration(
        load_current_model(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune mean-based predictors to establish the baseline RMSE for factor models."""
    return compare_baselines(
        read_valid_ratings(spark, data_dir), read_valid_feed(spark, data_dir)
    )
