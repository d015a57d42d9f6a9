"""Update the published model through challenger evaluation, warm starts and item fold-in."""

import logging
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, get

from factorloom.concurrency import run_concurrently
from factorloom.functions.metrics import rmse
from factorloom.functions.ratings import PAIR_KEYS, PRODUCT
from factorloom.functions.vectors import explode_dimensions
from factorloom.model import FactorModel, Vectors
from factorloom.operators.als import LeastSquares, fit_als
from factorloom.operators.alternation import fit_vectors
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.operators.matrix import RatingMatrix
from factorloom.operators.ridge import normal_equation_sums, solve, expand_features
from factorloom.params import QUICK_FIT_PARAMS, THOROUGH_FIT_PARAMS, AlsParams, FitSpec
from factorloom.registry import job
from factorloom.sources.model_store import ModelStore, TrainingRun
from factorloom.sources.scratch import materialize, new_output_path
from factorloom.sources.store_tables import StoreTables
from factorloom.sources.table_store import TableStore, open_or_copy_store
from factorloom.sources.tables import (
    create_local_df,
    read_valid_feed,
    read_valid_ratings,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChallengerResult:
    """The result of evaluating a challenger against the current model."""

    n_compared: int
    current_rmse: float | None
    challenger_rmse: float | None
    published: bool
    serving_model_id: int | None


def train_and_publish_if_better(
    store: ModelStore,
    ratings: DataFrame,
    holdout: DataFrame,
    params: AlsParams = THOROUGH_FIT_PARAMS,
) -> ChallengerResult:
    """Train a challenger on ``ratings`` and publish it only if it improves RMSE on ``holdout``.

    The challenger and the current model are evaluated on the same rows: those that both can score
    and whose ``rating_id`` is not in the training set. This excludes updates and duplicates of
    training rows.
    """
    tables = store.tables()
    current = tables.current()
    n_ratings, high_water_mark = ratings.agg(count("*"), F.max("rated_at")).first()
    challenger = fit_als(ratings, params, n_ratings)

    unseen = lookup(
        holdout, ratings.select("rating_id"), "rating_id", "left_anti", rows=n_ratings
    )
    # Scoring reads its input more than once, so materialize it to avoid recomputing upstream joins.
    unseen = materialize(unseen.select(*PAIR_KEYS, "rating")).frame
    scored = challenger.score(
        materialize(current.score(unseen, "current")).frame, "challenger"
    )
    n_compared, current_rmse, challenger_rmse = scored.agg(
        count("*"), rmse("current"), rmse("challenger")
    ).first()
    log.info(
        "RMSE on %d ratings: current %s, challenger %s",
        n_compared,
        current_rmse,
        challenger_rmse,
    )
    if not (n_compared and challenger_rmse < current_rmse):
        return ChallengerResult(
            n_compared, current_rmse, challenger_rmse, False, current.version
        )
    training_run = TrainingRun.of(params, n_ratings, high_water_mark)
    version = store.publish(
        challenger, tables.greatest_version() + 1, training=training_run
    )
    return ChallengerResult(n_compared, current_rmse, challenger_rmse, True, version)


def warm_start(
    ratings: DataFrame, users: Vectors, params: AlsParams = QUICK_FIT_PARAMS
) -> FactorModel | None:
    """Warm-start training from published user vectors, initializing new users to the mean vector.

    The result shares the latent space of the original model. Returns None if there are no initial
    vectors or no ratings.
    """
    mean_vector = array(*(avg(get("features", dim)) for dim in range(users.rank)))
    n_ratings, initial_users = run_concurrently(
        ratings.sparkSession,
        ratings.count,
        lambda: materialize(users.frame, mean=mean_vector),
    )
    if initial_users.rows == 0 or n_ratings == 0:
        return None
    update_rule = LeastSquares(
        FitSpec(replace(params, rank=users.rank)), initial_users.metrics["mean"]
    )
    with RatingMatrix(ratings, n_ratings=n_ratings) as matrix:
        return fit_vectors(
            matrix, [update_rule], params.iterations, initial_users.frame
        ).model(0)


def fold_in_items(
    model: FactorModel,
    ratings: DataFrame,
    reg_lambda: float = QUICK_FIT_PARAMS.reg_lambda,
) -> Vectors:
    """Compute vectors for items missing from the model, using ratings from its existing users."""
    hot_keys = HotKeys(ratings)
    new_item_ratings = model.items.attach(
        ratings, "item_id", how="left_anti", hot_keys=hot_keys
    )
    joined = model.users.attach(new_item_ratings, "user_id", hot_keys=hot_keys)
    sums = (
        expand_features(joined, model.rank)
        .groupBy("item_id")
        .agg(*normal_equation_sums(model.rank))
    )
    vectors = materialize(
        solve(sums, model.rank, reg_lambda).withColumnRenamed("item_id", "id")
    )
    return Vectors(vectors.frame, model.rank, vectors.rows)


def _read_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_valid_feed(spark, data_dir).drop("delivery_no")
    return read_valid_ratings(spark, data_dir).unionByName(feed)


@job
def publish_if_better(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model and publish it to a copy of the store only if it outperforms the current one."""
    store = open_or_copy_store(
        spark, data_dir, output or new_output_path(spark, "store")
    )
    result = train_and_publish_if_better(
        store, read_valid_ratings(spark, data_dir), read_valid_feed(spark, data_dir)
    )
    return create_local_df(
        spark,
        [astuple(result)],
        "n_compared bigint, current_rmse double, challenger_rmse double, published boolean,"
        " serving_model_id bigint",
    )


@job
def als_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain for two iterations from the published vectors, and publish the next version."""
    tables = StoreTables.in_folder(spark, data_dir)
    model = warm_start(_read_all_ratings(spark, data_dir), tables.current().users)
    if model is None:
        model = FactorModel.empty(spark, rank=1)
    else:
        store = TableStore(spark, output or new_output_path(spark, "store"))
        store.publish(model, tables.greatest_version() + 1)
    return explode_dimensions(model.by_side(), "side", "id")


@job
def fold_in_new_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute vectors for new items and upsert them into a copy of the current model version."""
    current = StoreTables.in_folder(spark, data_dir).current()
    store = TableStore(spark, output or new_output_path(spark, "store"))

    def copy_version() -> None:
        if current.version is not None:
            store.publish(current, current.version, created=current.created)

    new_vectors, _ = run_concurrently(
        spark,
        lambda: fold_in_items(current, _read_all_ratings(spark, data_dir)),
        copy_version,
    )
    if new_vectors.max_rows:
        store.upsert_vectors(current.version, PRODUCT, new_vectors)
    return explode_dimensions(
        new_vectors.frame.withColumnRenamed("id", "item_id"), "item_id"
    )
