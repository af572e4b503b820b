"""Helpers for running streaming queries and publishing their micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks import storage
from tillworks.session import local_settings, unset_settings

BatchHandler = Callable[[DataFrame, int], None]

# State grows with the number of IDs in the feed, so keep it on disk in RocksDB and use changelog
# checkpointing. Row count tracking is disabled because it adds a read to every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_start_lock = Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``.

    The query stops after processing all available data, unless a trigger ``interval`` such as
    "30 seconds" is given. Queries copy the session configuration at startup, so the required
    defaults are applied to the session only while the query starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    with _start_lock, _temporary_settings(
        spark, unset_settings(spark, _STATE_STORE_SETTINGS | local_settings(spark))
    ):
        return writer.start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` with at-least-once semantics.

    Spark disables adaptive query execution (AQE) for stateful queries. The handler's own jobs are
    stateless and need AQE to split skewed partitions, so they run with the caller's setting.
    """
    aqe_settings = {_AQE_ENABLED_CONF: stream.sparkSession.conf.get(_AQE_ENABLED_CONF)}

    def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with _temporary_settings(batch_df.sparkSession, aqe_settings):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_with_aqe)
    return start(stream.sparkSession, writer, checkpoint, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def publish_once(
    df: DataFrame, output_dir: str, batch_id: int, in_order_of: str | None = None
) -> None:
    """Idempotently write a batch to a directory read by a downstream streaming query.

    That query would treat rewritten files as new input, so the batch is staged and renamed into
    place, or skipped if already published. If ``in_order_of`` names a string column, the output is
    partitioned by it and modification times are set so that the partitions are read in order.
    """
    spark = df.sparkSession
    batch_dir = storage.join(output_dir, f"batch-{batch_id}")
    if not storage.exists(spark, batch_dir):
        staging_dir = storage.join(output_dir, "_staged")
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(staging_dir, mode="overwrite", partitionBy=in_order_of)
        storage.touch_in_order(
            spark, storage.glob(spark, storage.join(staging_dir, "*=*", "*.parquet"))
        )
        storage.move(spark, staging_dir, batch_dir)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
