"""Batch scoring of prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit, when

from factorloom.functions.ratings import PAIR_KEYS, PRODUCT, SIDE_KEYS, USER
from factorloom.functions.vectors import dot
from factorloom.model import FactorModel
from factorloom.operators.asof import asof_join_backward
from factorloom.operators.averages import Averages
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.operators.ordering import running_totals
from factorloom.registry import job
from factorloom.sources.store_tables import (
    FACTOR_TABLES,
    StoreTables,
    load_current_model,
)
from factorloom.sources.tables import read_table, read_valid_ratings


def score_or_fall_back(
    model: FactorModel, averages: Averages, pairs: DataFrame
) -> DataFrame:
    """Add a ``score`` to every row, and a ``basis`` column identifying its source.

    Uses the model prediction when both ids are in the model. Otherwise falls back to the item's
    damped mean, the user's damped mean or the global mean, in that order.
    """
    enriched = averages.attach(model.score_or_null(pairs, "predicted"), HotKeys(pairs))
    scores_by_basis = {
        "model": col("predicted"),
        "item_mean": averages.damped(PRODUCT),
        "user_mean": averages.damped(USER),
    }
    basis_exprs = (
        when(value.isNotNull(), name) for name, value in scores_by_basis.items()
    )
    return enriched.select(
        *pairs.columns,
        coalesce(*basis_exprs, lit("global_mean")).alias("basis"),
        coalesce(*scores_by_basis.values(), averages.overall).alias("score"),
    )


def score_point_in_time(tables: StoreTables, requests: DataFrame) -> DataFrame:
    """Add the ``publication`` active as of ``requested_at``, its ``model_id`` and its ``score``."""
    history = tables.models.selectExpr(
        "created", "entry_id AS publication", "id AS model_id"
    )
    joined = asof_join_backward(
        requests, "requested_at", history, "created", "publication"
    )
    rank = tables.greatest_rank()
    hot_keys = HotKeys(joined)
    for side in (PRODUCT, USER):
        key = SIDE_KEYS[side]
        vectors = tables.published_vectors(side).selectExpr(
            "publication", f"id AS {key}", f"features AS _{side}"
        )
        n_rows = tables.rows(FACTOR_TABLES[side])
        join_keys = ["publication", key]
        joined = lookup(
            joined,
            vectors,
            join_keys,
            "left",
            rows=n_rows,
            width=rank + 5,
            hot_keys=hot_keys,
        )
    score = dot(f"_{USER}", f"_{PRODUCT}", rank).alias("score")
    return joined.select(*requests.columns, "publication", "model_id", score)


def rank_lists(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Rank the distinct items per user and request time by descending score, with nulls last."""
    partition_keys = ["user_id", "requested_at"]
    candidates = requests.select(*partition_keys, "item_id").dropna().distinct()
    scored = model.score_or_null(candidates).select(*partition_keys, "item_id", "score")
    order_by = [desc_nulls_last("score"), "item_id"]
    ranked = running_totals(scored, partition_keys, order_by, position=lit(1))
    return ranked.withColumn("position", col("position").cast("int"))


def compute_daily_coverage(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Count scorable requests per day, and break down the unscorable ones by cause."""
    is_valid = "user_id IS NOT NULL AND item_id IS NOT NULL"
    conditions = {
        "n_invalid": f"NOT ({is_valid})",
        "n_scorable": "user_known AND item_known",
        "n_unknown_user": f"{is_valid} AND NOT user_known AND item_known",
        "n_unknown_item": f"{is_valid} AND user_known AND NOT item_known",
        "n_unknown_both": f"{is_valid} AND NOT user_known AND NOT item_known",
    }
    day = col("requested_at").cast("date").alias("request_day")
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    scored = model.score_or_null(requests)
    daily = scored.groupBy(day).agg(expr("count(*) AS n_requests"), *counts)
    return daily.withColumn("coverage", expr("n_scorable / n_requests"))


def _read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


@job
def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every request whose user and item are both in the current model."""
    model = load_current_model(spark, data_dir)
    version = lit(model.version).cast("bigint").alias("model_id")
    return model.score(_read_score_requests(spark, data_dir)).select(
        "request_id", *PAIR_KEYS, version, "score"
    )


@job
def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to damped means when the model has no prediction."""
    requests = (
        _read_score_requests(spark, data_dir)
        .select("request_id", *PAIR_KEYS)
        .distinct()
    )
    averages = Averages(read_valid_ratings(spark, data_dir))
    return score_or_fall_back(load_current_model(spark, data_dir), averages, requests)


@job
def score_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model that was being served at request time."""
    tables = StoreTables.in_folder(spark, data_dir)
    scored = score_point_in_time(
        tables, _read_score_requests(spark, data_dir).distinct()
    )
    return scored.selectExpr(
        "request_id", "publication AS model_entry_id", "model_id", "score"
    )


@job
def rank_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each requested list of items by predicted score, with no limit on list length."""
    return rank_lists(
        load_current_model(spark, data_dir), _read_score_requests(spark, data_dir)
    )


@job
def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that batch scoring drops, by day and cause."""
    return compute_daily_coverage(
        load_current_model(spark, data_dir),
        _read_score_requests(spark, data_dir).distinct(),
    )
