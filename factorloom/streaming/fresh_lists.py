"""Keep each user's recommendations up to date between retrains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from factorloom.functions.ratings import filter_usable
from factorloom.model import FactorModel, Vectors
from factorloom.operators.ridge import solve
from factorloom.plans.serving.recommendations import recommend_items
from factorloom.registry import job
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import materialize, new_output_path
from factorloom.sources.store_tables import PublishedModel, load_current_model
from factorloom.sources.tables import read_ratings, table_path
from factorloom.sources.warehouse import Transaction
from factorloom.streaming.fold_in import UserFoldIn
from factorloom.streaming.replay import replay_feed


class RecommendationUpdater(UserFoldIn):
    """Recomputes recommendations for each user with new ratings, using their folded-in vector.

    Each list is stored as one row, so it is replaced atomically. Streaming state holds each user's
    rated items (bounded by the model's catalogue) alongside their sums, so no batch rescans history.
    """

    TABLE = KeyedTable(
        "lists",
        "user_id bigint, model_id bigint, refreshed boolean,"
        " items array<struct<position: int, item_id: bigint, score: double>>",
        ("user_id",),
    )

    def __init__(
        self, spark: SparkSession, path: str, model: PublishedModel, history: str
    ):
        """Open the warehouse and, if it is new, backfill recommendations for the model's users."""
        super().__init__(spark, path, model.items, history)
        self.version = model.version
        with self.warehouse.transaction() as txn:
            if txn.number == 1:
                rated_df = filter_usable(read_ratings(spark, history))
                self._replace_lists(txn, model.users, rated_df, refreshed=False)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        solved = materialize(solve(batch_df, self.items.rank, self.reg_lambda))
        vectors_df = solved.frame.selectExpr("user_id AS id", "features")
        rated_df = solved.frame.selectExpr("user_id", "explode(rated) AS item_id")
        users = Vectors(vectors_df, self.items.rank, solved.rows)
        self._replace_lists(txn, users, rated_df, refreshed=True)

    def read(self) -> DataFrame:
        """Return one row per user and recommended item.

        Columns: ``model_id``, ``user_id``, ``position``, ``item_id``, ``score`` and ``refreshed``.
        """
        return (
            super()
            .read()
            .selectExpr("model_id", "user_id", "inline(items)", "refreshed")
        )

    def _state(self) -> list[Column]:
        return [*super()._state(), expr("collect_set(item_id) AS rated")]

    def _replace_lists(
        self, txn: Transaction, users: Vectors, rated_df: DataFrame, refreshed: bool
    ) -> None:
        """Upsert each user's recommendations. A user who has rated every item gets an empty list."""
        recommendations_df = recommend_items(FactorModel(users, self.items), rated_df)
        entries_df = recommendations_df.selectExpr(
            "user_id", "struct(position, item_id, score) AS entry"
        )
        lists_df = (
            entries_df.unionByName(
                users.frame.selectExpr("id AS user_id"), allowMissingColumns=True
            )
            .groupBy("user_id")
            .agg(expr("sort_array(collect_list(entry)) AS items"))
            .withColumns({"model_id": lit(self.version), "refreshed": lit(refreshed)})
        )
        self.TABLE.upsert(txn, lists_df)


@job
def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the top ten recommendations of new and existing users as their ratings arrive."""
    output = output or new_output_path(spark, "fresh-lists")
    model = load_current_model(spark, data_dir)
    history_path = table_path(data_dir, "ratings")
    updater = RecommendationUpdater(spark, f"{output}/lists", model, history_path)
    for stream_df in replay_feed(spark, data_dir, output):
        updater.drain(stream_df)
    return updater.read().drop("model_id")
