"""Ranking quality and diversity metrics for recommendations."""

from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from factorloom.functions.metrics import power_of_two_floor
from factorloom.functions.ratings import LIKED_FROM, PAIR_KEYS, is_finite
from factorloom.model import FactorModel, Vectors
from factorloom.operators.concordance import count_concordant_pairs
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import last_per_key
from factorloom.plans.serving.recommendations import LIST_LENGTH, recommend_items
from factorloom.registry import job
from factorloom.sources.scratch import materialize
from factorloom.sources.store_tables import load_current_model
from factorloom.sources.tables import read_table, read_valid_feed


def evaluate_recommendations(
    model: FactorModel, rated: DataFrame, held_out: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user.

    An item is relevant if the user had not rated it before and liked it in ``held_out``.
    Recommendations are only generated for users with at least one relevant item.
    """
    liked = held_out.filter(is_finite("rating") & (col("rating") >= LIKED_FROM))
    liked = liked.select(*PAIR_KEYS).dropna().distinct()
    relevant = materialize(
        liked.join(rated.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti")
    )
    relevant_counts = relevant.frame.groupBy("user_id").count().toDF("id", "n_relevant")
    eval_users = model.users.frame.join(relevant_counts, "id")

    user_vectors = Vectors(
        eval_users, model.rank, min(relevant.rows, model.users.max_rows)
    )
    recs = recommend_items(FactorModel(user_vectors, model.items), rated, k)
    hits = (
        recs.join(relevant.frame, PAIR_KEYS)
        .groupBy("user_id")
        .agg(
            expr("int(count(*)) AS n_hits"), expr("sum(1 / log2(position + 1)) AS gain")
        )
    )
    ideal_dcgs = lit(list(accumulate(1 / log2(index + 2) for index in range(k))))
    ideal_dcg = get(ideal_dcgs, expr(f"int(least(n_relevant, {k})) - 1"))
    return (
        eval_users.selectExpr("id AS user_id", "n_relevant")
        .join(hits, "user_id", "left")
        .fillna(0, ["n_hits", "gain"])
        .select(
            "user_id",
            "n_relevant",
            "n_hits",
            expr(f"n_hits / {k} AS precision_at_{k}"),
            expr(f"n_hits / n_relevant AS recall_at_{k}"),
            (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def compute_pairwise_accuracy(model: FactorModel, feed: DataFrame) -> DataFrame:
    """Compute, per user, the fraction of differently rated item pairs that are ranked correctly."""
    latest_ratings = last_per_key(
        feed, PAIR_KEYS, ["rated_at", "rating_id", "delivery_no"]
    )
    pair_counts = count_concordant_pairs(
        model.score(latest_ratings), "user_id", "rating", "score"
    )
    return pair_counts.withColumn("accuracy", expr("(n_agree + n_tied / 2) / n_pairs"))


def compute_item_exposure(model: FactorModel, rated: DataFrame) -> DataFrame:
    """Count recommendation slots per power-of-two bucket of item popularity (distinct raters)."""
    slots = (
        recommend_items(model, rated)
        .groupBy("item_id")
        .agg(expr("count(*) AS n_slots"))
    )
    items = model.items.frame.selectExpr("id AS item_id")
    # There are at most 64 power-of-two buckets, so the unpartitioned window is cheap.
    return (
        items.join(_count_raters_per_item(rated), "item_id", "left")
        .join(slots, "item_id", "left")
        .groupBy(power_of_two_floor("n_raters").alias("raters_from"))
        .agg(
            expr("count(*) AS n_items"),
            expr("count(n_slots) AS n_recommended"),
            expr("coalesce(sum(n_slots), 0) AS n_slots"),
        )
        .withColumn("slot_share", expr("try_divide(n_slots, sum(n_slots) OVER ())"))
    )


def compute_list_diversity(model: FactorModel, rated: DataFrame) -> DataFrame:
    """Compute each user's mean intra-list cosine similarity and mean raters per recommended item.

    The squared norm of a sum of n unit vectors is n plus the cosines of all ordered pairs, which
    avoids a self-join. Zero vectors cannot be normalised and are excluded from ``mean_similarity``.
    """
    unit_vectors = model.items.directions().frame
    items = (
        model.items.frame.select("id")
        .join(unit_vectors.select("id", "features"), "id", "left")
        .withColumnRenamed("id", "item_id")
        .join(_count_raters_per_item(rated), "item_id", "left")
    )
    recs = materialize(recommend_items(model, rated).select(*PAIR_KEYS)).frame
    enriched = lookup(
        recs, items, "item_id", rows=model.items.max_rows, width=model.items.width
    )
    squared_norm = " + ".join(
        f"pow(sum(features[{dim}]), 2)" for dim in range(model.rank)
    )
    n = "count(features)"
    return enriched.groupBy("user_id").agg(
        expr("int(count(*)) AS n_listed"),
        expr(f"try_divide({squared_norm} - {n}, {n} * ({n} - 1)) AS mean_similarity"),
        expr("avg(coalesce(n_raters, 0)) AS mean_raters"),
    )


def _count_raters_per_item(rated: DataFrame) -> DataFrame:
    pairs = rated.select(*PAIR_KEYS).dropna().distinct()
    return pairs.groupBy("item_id").agg(expr("count(*) AS n_raters"))


@job
def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the diversity and popularity bias of each user's top-10 recommendations."""
    return compute_list_diversity(
        load_current_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


@job
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top-10 recommendations against the items they later liked."""
    rated, held_out = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    return evaluate_recommendations(
        load_current_model(spark, data_dir), rated, held_out
    )


@job
def pairwise_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise ranking accuracy per user on held-out ratings."""
    return compute_pairwise_accuracy(
        load_current_model(spark, data_dir), read_valid_feed(spark, data_dir)
    )


@job
def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how recommendations are distributed between long-tail and popular items."""
    return compute_item_exposure(
        load_current_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
