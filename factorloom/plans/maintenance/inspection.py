"""Read-only checks on the model store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, max_by, size, when

from factorloom.functions.ratings import PRODUCT, USER, by_side
from factorloom.functions.times import is_after
from factorloom.functions.vectors import all_finite
from factorloom.model import FactorModel
from factorloom.registry import job
from factorloom.sources.store_tables import (
    PublishedModel,
    StoreTables,
    load_current_model,
)
from factorloom.sources.tables import read_valid_ratings


def audit_versions(tables: StoreTables) -> DataFrame:
    """Return counts and a ``status`` for every version found in any of the three store tables."""
    # Reduce each vector to its size (-1 if it is not finite) to avoid shuffling arrays.
    length = when(all_finite("features"), size("features")).otherwise(-1)
    counts_by_length = (
        tables.all_factors()
        .groupBy("model_id", "side", "id")
        .agg(expr("count(*) AS n_rows"), max_by(length, "entry_id").alias("length"))
        .groupBy("model_id", "side", "length")
        .agg(expr("count(*) AS n_ids"), expr("sum(n_rows) AS n_rows"))
    )
    published_models = tables.models.groupBy(col("id").alias("model_id")).agg(
        expr("count(*) AS n_publications"),
        expr("max_by(model_rank, entry_id) AS model_rank"),
    )
    versions = (
        published_models.join(counts_by_length, "model_id", "full")
        .fillna(0, ["n_publications", "n_ids", "n_rows"])
        .groupBy("model_id", "n_publications", "model_rank")
        .agg(
            expr(f"sum(IF(side = '{USER}', n_ids, 0)) AS n_users"),
            expr(f"sum(IF(side = '{PRODUCT}', n_ids, 0)) AS n_items"),
            expr("sum(n_rows - n_ids) AS n_superseded"),
            expr(
                "sum(IF(length = model_rank AND length >= 0, 0, n_ids)) AS n_unusable"
            ),
        )
    )
    status = (
        when(expr("n_publications = 0"), "orphaned")
        .when(expr("n_users = 0 OR n_items = 0"), "incomplete")
        .when(expr("n_publications > 1"), "reused")
        .when(expr("n_unusable > 0"), "damaged")
        .otherwise("ok")
    )
    return versions.withColumn("status", status)


def find_stale_vectors(model: PublishedModel, ratings: DataFrame) -> DataFrame:
    """Return stale ids with a ``state`` of 'orphan', 'missing', 'new' or 'outdated'."""
    is_after_model = is_after("rated_at", model.created)
    counts = (
        by_side(ratings, "rated_at")
        .groupBy("side", "id")
        .agg(
            count_if(~is_after_model).alias("n_before"),
            count_if(is_after_model).alias("n_after"),
        )
    )
    vector_ids = model.by_side().selectExpr("side", "id", "true AS has_vector")
    state = (
        when(expr("n_before + n_after = 0"), "orphan")
        .when(expr("has_vector IS NULL AND n_before > 0"), "missing")
        .when(expr("has_vector IS NULL"), "new")
        .when(expr("n_after > 0"), "outdated")
    )
    all_ids = counts.join(vector_ids, ["side", "id"], "full").fillna(
        0, ["n_before", "n_after"]
    )
    return (
        all_ids.withColumn("state", state)
        .filter("state IS NOT NULL")
        .drop("has_vector")
    )


def compute_second_moments(model: FactorModel) -> DataFrame:
    """Compute the mean product and covariance of each pair of latent dimensions, per side."""
    dim_pairs = ", ".join(
        f"{a + 1}, {b + 1}, get(features, {a}), get(features, {b})"
        for a in range(model.rank)
        for b in range(a, model.rank)
    )
    n_pairs = model.rank * (model.rank + 1) // 2
    stack_expr = f"stack({n_pairs}, {dim_pairs}) AS (dim_a, dim_b, a, b)"
    unpivoted = model.by_side().selectExpr("side", stack_expr)
    return unpivoted.groupBy("side", "dim_a", "dim_b").agg(
        expr("count(*) AS n_vectors"),
        expr("avg(a * b) AS mean_product"),
        expr("covar_pop(a, b) AS covariance"),
    )


@job
def model_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored versions for missing user or item factors, reused ids and invalid vectors."""
    return audit_versions(StoreTables.in_folder(spark, data_dir))


@job
def model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and items whose vectors retraining would add, update or remove."""
    return find_stale_vectors(
        load_current_model(spark, data_dir), read_valid_ratings(spark, data_dir)
    )


@job
def factor_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report factor covariances to show whether the current model uses all latent dimensions."""
    return compute_second_moments(load_current_model(spark, data_dir))
