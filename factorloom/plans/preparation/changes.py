"""Deduplicate, merge and reconcile repeated, updated and late-arriving ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from factorloom.functions.ratings import PAIR_KEYS, RATING_COLUMNS
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import last_per_key, top_per_key
from factorloom.registry import job
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import materialize, new_output_path
from factorloom.sources.tables import (
    RATINGS_SCHEMA,
    read_table,
    read_valid_feed,
    read_valid_ratings,
)
from factorloom.sources.warehouse import Warehouse

_CONTENT_EXPR = "struct(user_id, item_id, rating, rated_at)"


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user-item pair, with ``n_ratings`` and ``previous_rating``."""
    latest_two = top_per_key(
        ratings, PAIR_KEYS, [desc("rated_at"), desc("rating_id")], 2
    )
    latest = latest_two.groupBy(*PAIR_KEYS).agg(
        *(
            expr(f"max({name}) FILTER (WHERE position = 1) AS {name}")
            for name in ("rating_id", "rating", "rated_at")
        ),
        expr("count(*) AS up_to_two"),
        expr("max(rating) FILTER (WHERE position = 2) AS previous_rating"),
    )
    frequent_pairs = ratings.groupBy(*PAIR_KEYS).count().filter("count > 2")
    return latest.join(frequent_pairs, PAIR_KEYS, "left").selectExpr(
        *PAIR_KEYS,
        "rating_id",
        "rating",
        "rated_at",
        "coalesce(count, up_to_two) AS n_ratings",
        "previous_rating",
    )


class RatingsMirror:
    """A persisted replica of the source ratings, kept in sync by upserting on ``rating_id``.

    The ``outcome`` column records the last merge action applied to a row: 'inserted' or 'updated'.
    Rows from the initial load are marked 'unchanged'.
    """

    TABLE = KeyedTable("ratings", f"{RATINGS_SCHEMA}, outcome string", ("rating_id",))

    def __init__(self, spark: SparkSession, path: str):
        self.warehouse = Warehouse(spark, path, self.TABLE.schemas)

    def start_from(self, ratings: DataFrame) -> None:
        """Run the initial load from ``ratings``, unless the mirror already exists."""
        with self.warehouse.transaction() as txn:
            if txn.number == 1:
                self.TABLE.upsert(txn, ratings.withColumn("outcome", lit("unchanged")))

    def merge(self, feed: DataFrame) -> int:
        """Upsert each id's latest delivery, skipping unchanged rows; return the number written."""
        updates = materialize(last_per_key(feed, ["rating_id"], ["delivery_no"]))
        with self.warehouse.transaction() as txn:
            existing = self.TABLE.read_keys(txn, updates)
            existing_content = existing.selectExpr(
                "rating_id", f"{_CONTENT_EXPR} AS held"
            )
            joined = updates.frame.join(existing_content, "rating_id", "left")
            changed = joined.filter(f"NOT held <=> {_CONTENT_EXPR}")
            outcome = "IF(held IS NULL, 'inserted', 'updated') AS outcome"
            write_result = self.TABLE.upsert(
                txn, changed.selectExpr(*RATING_COLUMNS, outcome)
            )
        updates.release()
        return write_result.rows

    def read(self) -> DataFrame:
        return self.TABLE.read(self.warehouse.snapshot())


def reconcile_log(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Find rating ids that high-water mark polling leaves 'missing', 'stale' or 'counted_twice'.

    Both inputs must contain only valid rows. The source of truth for an id is its latest delivery,
    or its original row if it has no delivery.
    """
    all_ratings = ratings.unionByName(feed, allowMissingColumns=True)
    # The unpartitioned window is safe: there is only one row per poll.
    prior_polls = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_times = all_ratings.groupBy("delivery_no").agg(expr("max(rated_at) AS newest"))
    watermarks = materialize(
        max_times.select("delivery_no", F.max("newest").over(prior_polls).alias("mark"))
    )

    # Only ids that appear in the feed can have discrepancies.
    deliveries = lookup(feed, watermarks.frame, "delivery_no", rows=watermarks.rows)
    originals = ratings.join(
        feed.select("rating_id").distinct(), "rating_id", "left_semi"
    )
    row_versions = (
        originals.unionByName(deliveries, allowMissingColumns=True)
        .groupBy(*RATING_COLUMNS)
        .agg(
            expr("max(delivery_no) AS delivery_no"),
            expr("count_if(mark IS NULL OR rated_at > mark) AS times_logged"),
        )
    )
    latest = last_per_key(
        row_versions, ["rating_id"], ["delivery_no"], n_logged=F.sum("times_logged")
    )
    finding = (
        "CASE WHEN n_logged = 0 THEN 'missing' WHEN times_logged = 0 THEN 'stale'"
        " WHEN n_logged > 1 THEN 'counted_twice' END AS finding"
    )
    return latest.selectExpr("rating_id", *PAIR_KEYS, "n_logged", finding).filter(
        "finding IS NOT NULL"
    )


@job
def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user-item pair."""
    return get_latest_ratings(read_valid_ratings(spark, data_dir))


@job
def ratings_merge_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a replica of the ratings, including updates and late-arriving rows."""
    mirror = RatingsMirror(spark, output or new_output_path(spark, "mirror"))
    mirror.start_from(read_table(spark, data_dir, "ratings"))
    mirror.merge(read_table(spark, data_dir, "rating_feed"))
    return mirror.read()


@job
def ratings_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ratings that high-water mark polling misses, leaves stale or double-counts."""
    return reconcile_log(
        read_valid_ratings(spark, data_dir), read_valid_feed(spark, data_dir)
    )
