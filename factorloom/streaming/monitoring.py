"""Daily metrics over the ratings stream that stay exact with late or duplicate records.

No watermark is set, because late records must still be counted. Records are deduplicated using
streaming state, and each micro-batch updates the stored totals of only the affected days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    desc,
    expr,
    unix_date,
)

from factorloom.functions.ratings import RATING_COLUMNS, filter_usable
from factorloom.model import FactorModel
from factorloom.operators.ordering import top_per_key
from factorloom.registry import job
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.scratch import WriteResult, materialize, new_output_path
from factorloom.sources.store_tables import load_current_model
from factorloom.sources.warehouse import Transaction, Warehouse
from factorloom.streaming.consumer import MicroBatchConsumer
from factorloom.streaming.repeats import first_sightings
from factorloom.streaming.replay import replay_feed


def _deduplicate_valid_ratings(stream_df: DataFrame) -> DataFrame:
    return first_sightings(filter_usable(stream_df).select(*RATING_COLUMNS))


def _increment_totals(
    table: KeyedTable, txn: Transaction, increments: WriteResult
) -> None:
    """Add a batch's totals to the stored totals for the same keys and upsert the result."""
    metric_columns = [
        name for name in increments.frame.columns if name not in table.keys
    ]
    combined_df = table.read_keys(txn, increments).unionByName(increments.frame)
    sum_exprs = (F.sum(name).alias(name) for name in metric_columns)
    table.upsert(txn, combined_df.groupBy(*table.keys).agg(*sum_exprs))


class DailyErrorMonitor(MicroBatchConsumer):
    """Tracks a model's coverage and prediction error on incoming ratings, by event date."""

    TABLE = KeyedTable(
        "daily_error",
        "rated_day date, n_ratings bigint, n_scored bigint, error double, squared_error double",
        ("rated_day",),
    )

    def __init__(self, spark: SparkSession, path: str, model: FactorModel):
        super().__init__(Warehouse(spark, path, self.TABLE.schemas))
        self.model = model.pinned()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_valid_ratings(stream_df)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        scored_df = self.model.score_or_null(materialize(batch_df).frame)
        daily_totals_df = scored_df.groupBy(
            col("rated_at").cast("date").alias("rated_day")
        ).agg(
            expr("count(*) AS n_ratings"),
            expr("count(score) AS n_scored"),
            expr("sum(score - rating) AS error"),
            expr("sum(pow(score - rating, 2)) AS squared_error"),
        )
        _increment_totals(self.TABLE, txn, materialize(daily_totals_df))

    def read(self) -> DataFrame:
        return self.TABLE.read(self.warehouse.snapshot()).selectExpr(
            "rated_day",
            "n_ratings",
            "n_scored",
            "try_divide(error, n_scored) AS mean_error",
            "sqrt(try_divide(squared_error, n_scored)) AS rmse",
        )


class TrendingItems(MicroBatchConsumer):
    """Tracks the most-rated items in each midnight-aligned sliding window of ``days`` days.

    Daily counts are partitioned by week, so each batch reads only the weeks its windows overlap.
    """

    DAYS = "day int, item_id bigint, n_ratings bigint, total double"
    LEADERS = KeyedTable(
        "trending",
        "window_start timestamp_ntz, position int, item_id bigint, n_ratings bigint,"
        " mean_rating double",
        ("window_start", "position"),
    )

    def __init__(self, spark: SparkSession, path: str, days: int = 7, count: int = 10):
        schemas = {"item_days": self.DAYS, **self.LEADERS.schemas}
        partition_exprs = {"item_days": expr("floor(day / 7)")}
        super().__init__(Warehouse(spark, path, schemas, slicing=partition_exprs))
        self.days, self.count = days, count

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_valid_ratings(stream_df)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        epoch_day = unix_date(col("rated_at").cast("date")).alias("day")
        batch_counts_df = batch_df.groupBy(epoch_day, "item_id").agg(
            expr("count(*) AS n_ratings"), expr("sum(rating) AS total")
        )
        # These driver-side sets are bounded by the number of calendar days, not the batch size.
        affected_days = txn.append(
            "item_days", batch_counts_df, days=collect_set("day")
        ).metrics["days"]
        start_days = {
            day - offset for day in affected_days for offset in range(self.days)
        }
        required_days = {
            start + offset for start in start_days for offset in range(self.days)
        }

        daily_counts_df = txn.read(
            "item_days", slices={day // 7 for day in required_days}
        )
        window_start = (
            date_from_unix_date("start").cast("timestamp_ntz").alias("window_start")
        )
        windows_df = (
            daily_counts_df.filter(col("day").isin(required_days))
            .withColumn("start", expr(f"explode(sequence(day - {self.days - 1}, day))"))
            .filter(col("start").isin(start_days))
            .groupBy(window_start, "item_id")
            .agg(
                expr("sum(n_ratings) AS n_ratings"),
                expr("sum(total) / sum(n_ratings) AS mean_rating"),
            )
        )
        order_by = [desc("n_ratings"), "item_id"]
        self.LEADERS.upsert(
            txn, top_per_key(windows_df, ["window_start"], order_by, self.count)
        )

    def read(self) -> DataFrame:
        return self.LEADERS.read(self.warehouse.snapshot())


@job
def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the current model's daily coverage and prediction error on incoming ratings."""
    output = output or new_output_path(spark, "daily-error")
    monitor = DailyErrorMonitor(
        spark, f"{output}/errors", load_current_model(spark, data_dir)
    )
    for stream_df in replay_feed(spark, data_dir, output):
        monitor.drain(stream_df)
    return monitor.read()


@job
def stream_trending_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the ten most-rated items in each seven-day sliding window."""
    output = output or new_output_path(spark, "trending")
    trending = TrendingItems(spark, f"{output}/trending")
    for stream_df in replay_feed(spark, data_dir, output):
        trending.drain(stream_df)
    return trending.read()
