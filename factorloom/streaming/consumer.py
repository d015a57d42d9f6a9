"""Exactly-once consumption of a stream into a warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.sources.scratch import scratch_scope
from factorloom.sources.warehouse import Transaction, Warehouse

# Default trigger interval, in seconds.
POLL_SECONDS = 120

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Unbounded state outgrows the heap, so keep it on disk in RocksDB unless the session overrides it.
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


class MicroBatchConsumer(ABC):
    """Commits each micro-batch and its batch ID in a single transaction.

    Spark replays an interrupted batch. If its transaction was not committed, none of its writes are
    visible and it is reapplied; otherwise the stored batch ID causes it to be skipped. The stream's
    checkpoint is stored inside the warehouse directory so that it always stays with the data.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Process one micro-batch and write its results to the transaction."""

    def after_commit(self) -> None:
        """Run post-commit work. Must be idempotent, as it also runs after a skipped batch."""

    def start(
        self, stream_df: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        """Start the query. If ``poll_seconds`` is None, it stops after the available data."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        writer = writer.option("checkpointLocation", f"{self.warehouse.root}/_stream")
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(poll_seconds * 1000)} milliseconds"
            )
        settings = dict(_ROCKSDB_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each shuffle partition opens a state store; the default 200 is excessive locally.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _query_start_lock, _temporary_defaults(self.spark, settings):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data and wait for the query to terminate."""
        self.start(stream_df, poll_seconds=None).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark), self.warehouse.transaction() as txn:
            if batch_id > txn.state.get("batch_no", -1):
                self.apply(txn, batch_df)
                txn.state["batch_no"] = batch_id
            else:
                # Spark's state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
        self.after_commit()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set unset config keys. A query started in the block keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
