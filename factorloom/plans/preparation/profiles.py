"""Profile the rating matrix: user and item statistics, skew and growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union_agg

from factorloom.functions.ratings import PAIR_KEYS, PRODUCT, USER, by_side
from factorloom.operators.frequent import find_frequent_keys
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import last_per_key, running_totals
from factorloom.registry import job
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import read_valid_ratings

_NODE_KEY = ["side", "id"]
# HyperLogLog with 2^14 registers estimates a distinct count with a standard error of 0.8%.
_HLL_BITS = 14


def profile_ids(ratings: DataFrame) -> DataFrame:
    """Compute rating counts, mean, exact median, stddev and time range per user and per item."""
    ratings_by_side = by_side(ratings, "rating", "rated_at")
    stats = ratings_by_side.groupBy(*_NODE_KEY).agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS mean_rating"),
        expr("stddev_pop(rating) AS stddev_rating"),
        expr("min(rated_at) AS first_at"),
        expr("max(rated_at) AS last_at"),
    )
    pairs = by_side(ratings.select(*PAIR_KEYS).distinct())
    degrees = pairs.groupBy(*_NODE_KEY).agg(expr("count(*) AS n_partners"))

    # Derive the median from each id's histogram: average the values where the cumulative count
    # crosses 50%.
    histogram = ratings_by_side.groupBy(*_NODE_KEY, "rating").count()
    cumulative = running_totals(histogram, _NODE_KEY, ["rating"], reached=col("count"))
    median_bins = cumulative.join(stats, _NODE_KEY).filter(
        "2 * reached >= n_ratings AND 2 * (reached - count) <= n_ratings"
    )
    profiles = median_bins.groupBy(*stats.columns).agg(
        expr("avg(rating) AS median_rating")
    )
    return profiles.join(degrees, _NODE_KEY).selectExpr(
        *_NODE_KEY,
        "n_ratings",
        f"try_divide(n_ratings, {ratings.count()}L) AS share",
        "n_partners",
        "mean_rating",
        "median_rating",
        "stddev_rating",
        "first_at",
        "last_at",
    )


def compute_rater_agreement(ratings: DataFrame) -> DataFrame:
    """Compare each user's latest ratings with the leave-one-out mean rating of the same items.

    Items with a single rater are excluded. ``correlation`` is null if either series has zero
    variance. A large deviation with a negative correlation suggests a fake or careless account.
    """
    deduplicated = last_per_key(ratings, PAIR_KEYS, ["rated_at", "rating_id"])
    latest = materialize(deduplicated.select(*PAIR_KEYS, "rating"))
    totals = latest.frame.groupBy("item_id").agg(
        expr("count(*) n"), expr("sum(rating) total")
    )
    co_rated_items = materialize(totals.filter("n > 1"))
    joined = lookup(
        latest.frame, co_rated_items.frame, "item_id", rows=co_rated_items.rows
    )
    stddev_product = "stddev_pop(rating) * stddev_pop(consensus)"
    return (
        joined.withColumn("consensus", expr("(total - rating) / (n - 1)"))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_compared"),
            expr("avg(rating - consensus) AS mean_offset"),
            expr("avg(abs(rating - consensus)) AS mean_deviation"),
            expr(
                f"try_divide(covar_pop(rating, consensus), {stddev_product}) AS correlation"
            ),
        )
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find ids with roughly ``min_share`` of the ratings or more, with estimated ``n_ratings``."""
    heavy_hitters = find_frequent_keys(
        ratings, min_share, users="user_id", items="item_id"
    ).selectExpr(
        "n_total", f"stack(2, '{USER}', users, '{PRODUCT}', items) AS (side, frequent)"
    )
    return heavy_hitters.selectExpr(
        "side", "inline(frequent) AS (id, n_ratings)", "n_total"
    )


def compute_matrix_growth(ratings: DataFrame) -> DataFrame:
    """Compute cumulative monthly counts of ratings and of distinct users, items and pairs.

    Rating counts are exact; distinct counts are approximate. Each month is aggregated into three
    fixed-size HyperLogLog sketches, so the ordered window only has to merge sketches.
    """
    hll_keys = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_pairs": "xxhash64(user_id, item_id)",
    }
    month = expr("trunc(CAST(rated_at AS date), 'month')").alias("month_start")
    monthly = ratings.groupBy(month).agg(
        expr("count(*) AS n_ratings"),
        *(
            expr(f"hll_sketch_agg({key}, {_HLL_BITS}) AS {name}")
            for name, key in hll_keys.items()
        ),
    )
    running_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.select(
        "month_start",
        F.sum("n_ratings").over(running_window).alias("n_ratings"),
        *(
            hll_sketch_estimate(hll_union_agg(n).over(running_window)).alias(n)
            for n in hll_keys
        ),
    )


@job
def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and distribution of ratings for every user and item."""
    return profile_ids(read_valid_ratings(spark, data_dir))


@job
def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's deviation from the consensus to detect accounts that distort training."""
    return compute_rater_agreement(read_valid_ratings(spark, data_dir))


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for roughly 0.5% of the ratings or more."""
    return find_heavy_hitters(read_valid_ratings(spark, data_dir))


@job
def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the rating matrix month by month, for capacity planning."""
    return compute_matrix_growth(read_valid_ratings(spark, data_dir))
