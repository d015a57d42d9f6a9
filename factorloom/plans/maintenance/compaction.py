"""Compact the small files that each poll adds to the ratings log, to keep reads fast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from factorloom.functions.ratings import PRODUCT, USER, by_side
from factorloom.functions.times import count_watermarks_passed
from factorloom.registry import job
from factorloom.sources.ratings_log import RatingsLog
from factorloom.sources.scratch import new_output_path
from factorloom.sources.tables import read_table


def summarize_training_sets_by_month(ratings_log: RatingsLog) -> DataFrame:
    """Compute monthly statistics for the log as of each ingested batch, numbered from 1.

    A row counts from the batch that ingested it onwards, and an id from its first batch within the
    month. The log is therefore aggregated once, and only the totals are exploded across later
    versions.
    """
    watermarks = [batch.mark for batch in ratings_log.intakes()]
    ratings = ratings_log.ratings().withColumns(
        {
            "since": count_watermarks_passed("rated_at", watermarks) + 1,
            "month_start": trunc(col("rated_at").cast("date"), "month"),
        }
    )
    totals = ratings.groupBy("month_start", "since").agg(
        expr("count(*) AS n_ratings"),
        expr("sum(rating) AS total"),
        expr("max(rated_at) AS last_at"),
    )
    new_id_counts = (
        by_side(ratings, "month_start", "since")
        .groupBy("month_start", "side", "id")
        .agg(expr("min(since) AS since"))
        .groupBy("month_start", "since")
        .agg(
            expr(f"count_if(side = '{USER}') AS n_users"),
            expr(f"count_if(side = '{PRODUCT}') AS n_items"),
        )
    )
    return (
        totals.join(new_id_counts, ["month_start", "since"], "left")
        .withColumn(
            "model_id", expr(f"explode(sequence(bigint(since), {len(watermarks)}L))")
        )
        .groupBy("model_id", "month_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_ratings", "n_users", "n_items")),
            expr("sum(total) / sum(n_ratings) AS mean_rating"),
            expr("max(last_at) AS last_at"),
        )
    )


@job
def ratings_log_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed incrementally, compact the log, and summarise each version's training set."""
    ratings_log = RatingsLog(spark, output or new_output_path(spark, "ratings-log"))
    ratings_log.start_from(read_table(spark, data_dir, "ratings"))
    feed = read_table(spark, data_dir, "rating_feed")
    for delivery_no, old_watermark, new_watermark in ratings_log.marks_by_delivery(
        feed, ratings_log.mark()
    ):
        if new_watermark != old_watermark:
            ratings_log.pull(feed.filter(col("delivery_no") == delivery_no))
    ratings_log.compact()
    return summarize_training_sets_by_month(ratings_log)
