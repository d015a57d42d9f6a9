"""Apply user erasure requests to the ratings log and every stored model version."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from factorloom.functions.ratings import by_side
from factorloom.operators.als import fit_als
from factorloom.params import QUICK_FIT_PARAMS, AlsParams
from factorloom.registry import job
from factorloom.sources.model_store import ModelStore, TrainingRun
from factorloom.sources.ratings_log import PERSONAL_TABLES, RatingsLog
from factorloom.sources.scratch import new_output_path
from factorloom.sources.table_store import TableStore, open_or_copy_store
from factorloom.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Counts of rows ``removed`` per table, and ``retired`` directories that may still hold them.

    No table references those directories any more. Erasure is complete only once an operator
    deletes them.
    """

    removed: dict[str, int]
    retired: list[str]


def erase_users(
    ratings_log: RatingsLog, store: TableStore, requests: DataFrame
) -> ErasureResult:
    """Delete every ``user_id`` in ``requests`` and exclude those users from future ingestion.

    The log and the store are each updated in a single commit. The log records all erased users and
    the store is checked against that list, so a run that fails between commits is safe to retry.
    """
    removed_counts = ratings_log.erase(requests)
    removed_counts["user_factors"] = store.remove_users(ratings_log.erased_users())
    retired_dirs = ratings_log.warehouse.unused_folders(*PERSONAL_TABLES)
    retired_dirs += store.warehouse.unused_folders("user_factors")
    log.info("rows removed per table: %s", removed_counts)
    for path in retired_dirs:
        log.warning("retired, but may still hold erased users: %s", path)
    return ErasureResult(removed_counts, retired_dirs)


def retrain_if_changed(
    ratings_log: RatingsLog, store: ModelStore, params: AlsParams = QUICK_FIT_PARAMS
) -> int | None:
    """Retrain on the full log and publish, unless it is empty or unchanged since the last run."""
    n_ratings = sum(batch.rows for batch in ratings_log.intakes())
    watermark = ratings_log.mark()
    last_run = store.trainings().orderBy(desc("model_id")).first()
    if (
        n_ratings == 0
        or last_run
        and (last_run.n_ratings, last_run.high_mark) == (n_ratings, watermark)
    ):
        return None
    model = fit_als(ratings_log.ratings(), params, n_ratings)
    return store.publish(model, training=TrainingRun.of(params, n_ratings, watermark))


@job
def forget_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase users from copies of the log and the store, and retrain without them.

    Return one row per version, side and id remaining in the store, with its factor row count,
    logged rating count and most recently written vector.
    """
    output = output or new_output_path(spark, "erasure")
    ratings_log = RatingsLog(spark, f"{output}/log")
    ratings_log.start_from(read_table(spark, data_dir, "ratings"))
    store = open_or_copy_store(spark, data_dir, f"{output}/store")
    erase_users(ratings_log, store, read_table(spark, data_dir, "erasure_requests"))
    ratings_log.pull(read_table(spark, data_dir, "rating_feed"))
    retrain_if_changed(ratings_log, store)

    stored_factors = (
        store.tables()
        .all_factors()
        .groupBy("model_id", "side", "id")
        .agg(
            expr("count(*) AS n_stored"), expr("max_by(features, entry_id) AS features")
        )
    )
    rating_counts = by_side(ratings_log.ratings()).groupBy("side", "id").count()
    return stored_factors.join(rating_counts, ["side", "id"], "left").selectExpr(
        "model_id",
        "side",
        "id",
        "n_stored",
        "coalesce(count, 0) AS n_logged",
        "features",
    )
