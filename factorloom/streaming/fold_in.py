"""Refresh user vectors between retrains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from factorloom.functions.ratings import filter_usable
from factorloom.functions.vectors import explode_dimensions
from factorloom.model import Vectors
from factorloom.operators.lookup import HotKeys
from factorloom.operators.ridge import normal_equation_sums, solve, expand_features
from factorloom.params import QUICK_FIT_PARAMS
from factorloom.registry import job
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import new_output_path
from factorloom.sources.store_tables import load_current_model
from factorloom.sources.tables import read_ratings, stream_ratings, table_path
from factorloom.sources.warehouse import Transaction, Warehouse
from factorloom.streaming.consumer import MicroBatchConsumer
from factorloom.streaming.replay import replay_feed


class UserFoldIn(MicroBatchConsumer):
    """Recomputes the vector of each user with new ratings, holding the item vectors fixed.

    Each user's history is held in streaming state as a fixed number of sums, so batch cost does not
    grow with history. The Parquet ratings under ``history`` are included in the first batch. The
    sums are only valid for one set of item vectors, so use a separate directory per model version.
    """

    TABLE = KeyedTable(
        "user_vectors",
        "user_id bigint, n_ratings bigint, features array<double>",
        ("user_id",),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        items: Vectors,
        history: str,
        reg_lambda: float = QUICK_FIT_PARAMS.reg_lambda,
    ):
        super().__init__(Warehouse(spark, path, self.TABLE.schemas))
        self.items = items.pinned()
        self.history = history
        self.reg_lambda = reg_lambda

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        history_df = stream_ratings(self.spark, self.history)
        ratings_df = filter_usable(
            stream_df.unionByName(history_df, allowMissingColumns=True)
        )
        # Skewed keys cannot be detected in a stream up front, so estimate them from the history.
        hot_keys = HotKeys(read_ratings(self.spark, self.history))
        features_df = expand_features(
            self.items.attach(ratings_df, "item_id", hot_keys=hot_keys), self.items.rank
        )
        return features_df.groupBy("user_id").agg(*self._state()).filter("is_active")

    def _state(self) -> list[Column]:
        """Return the per-user aggregates held in streaming state."""
        return [
            *normal_equation_sums(self.items.rank),
            expr("count(delivery_no) > 0 AS is_active"),
        ]

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        self.TABLE.upsert(txn, solve(batch_df, self.items.rank, self.reg_lambda))

    def read(self) -> DataFrame:
        """Return the refreshed vectors: ``user_id``, ``n_ratings`` and ``features``."""
        return self.TABLE.read(self.warehouse.snapshot())


@job
def stream_user_fold_in(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh user vectors as new ratings arrive, without waiting for a retrain."""
    output = output or new_output_path(spark, "fold-in")
    items = load_current_model(spark, data_dir).items
    history_path = table_path(data_dir, "ratings")
    fold_in = UserFoldIn(spark, f"{output}/users", items, history_path)
    for stream_df in replay_feed(spark, data_dir, output):
        fold_in.drain(stream_df)
    return explode_dimensions(fold_in.read(), "user_id")
