"""Incrementally ingest files and event feeds into the lake.

Each job is a Structured Streaming query checkpointed in the lake. By default it processes the
available data and stops; with an ``interval`` it keeps running. Every step is idempotent because
Spark retries failed batches. Only one application may write to a lake at a time.
"""

import logging
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from tillworks.lake.merge import merge_sales
from tillworks.lake.rules import with_date_partitions
from tillworks.lake.screening import sales_in, screen_events, screened_files
from tillworks.lake.zones import DELIVERIES, Lake
from tillworks.plans.execution import cached, materialize, run_concurrently
from tillworks.plans.sizing import broadcast_threshold, estimated_bytes
from tillworks.sources.text_lines import with_row_ids
from tillworks.streaming.arrivals import start_marking_repeats
from tillworks.streaming.running import start_foreach_batch, await_all

log = logging.getLogger(__name__)

# Serializes access to the processed zone across an application's streaming queries.
_merge_lock = Lock()


def ingest_deliveries(
    lake: Lake, interval: str | None = None, **options: str | int
) -> StreamingQuery:
    """Merge raw zone CSV files not already processed by a previous run or the last rebuild.

    A file with an invalid header is quarantined in full, so it cannot block later files.
    ``options`` are passed to Spark's file source; use ``maxBytesPerTrigger`` to batch a backlog.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = Lake(batch_df.sparkSession, lake.root)
        with screened_files(_exclude_rebuilt_files(target, with_row_ids(batch_df))) as (
            sales_df,
            rejected_df,
        ):
            _merge_batch(target, sales_df, rejected_df, DELIVERIES, batch_id)

    _register_source(lake)
    lines_df = lake.raw.new_lines(**options)
    return start_foreach_batch(
        lines_df, process_batch, lake.checkpoint(DELIVERIES), interval
    )


def ingest_multi_source_feed(
    lake: Lake, feed_df: DataFrame, source: str = "events", interval: str | None = None
) -> StreamingQuery:
    """Merge a JSON feed into a lake that other sources also write to.

    Duplicates are resolved by column values, so a sale received from several sources is counted
    once and the result is independent of ingestion order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = Lake(batch_df.sparkSession, lake.root)
        with cached(screen_events(batch_df), now=True) as validated_df:
            _merge_batch(target, sales_in(validated_df), validated_df, source, batch_id)

    _register_source(lake)
    return start_foreach_batch(
        feed_df, process_batch, lake.checkpoint(source), interval
    )


def ingest_all(lake: Lake, feed_df: DataFrame, interval: str | None = None) -> None:
    """Ingest the raw zone and the feed concurrently, and wait for both queries to terminate."""
    await_all(
        ingest_deliveries(lake, interval),
        ingest_multi_source_feed(lake, feed_df, interval=interval),
    )


def ingest_single_source_feed(
    lake: Lake, feed_df: DataFrame, source: str = "live", interval: str | None = None
) -> StreamingQuery:
    """Ingest a JSON feed as the lake's only source, keeping the first valid event for each ID.

    Seen IDs are tracked in Spark's state store, so a batch reads the processed zone only for IDs
    added by a quarantine replay, which bypasses that state. Raises ``FileExistsError`` if the lake
    contains sales from another source.
    """

    def process_batch(flagged_df: DataFrame, batch_id: int) -> None:
        target = Lake(flagged_df.sparkSession, lake.root)

        def append_sales() -> None:
            if target.recover().get(source) != batch_id:
                sales_df = with_date_partitions(
                    sales_in(flagged_df.filter("repeat_of IS NULL"))
                )
                partitions = target.journal.commit(
                    _exclude_replayed_sales(target, sales_df), marks={source: batch_id}
                )
                log.info(
                    "Batch %d of %s added to %d days", batch_id, source, len(partitions)
                )

        quarantine_rejects = partial(
            target.quarantine_batch, flagged_df, source, batch_id
        )
        run_concurrently(target.spark, append_sales, quarantine_rejects)

    _register_source(lake, source)
    events_df = screen_events(feed_df).withColumnRenamed("position", "arrival_seq")
    return start_marking_repeats(
        events_df, process_batch, lake.checkpoint(source), interval
    )


def _register_source(lake: Lake, exclusive_source: str | None = None) -> None:
    with _merge_lock:
        lake.admit(exclusive_source)


def _exclude_rebuilt_files(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Filter out lines from files already processed by the last rebuild.

    A file list too large to broadcast is first filtered to this batch's files, which rescans them.
    """
    if not lake.rebuilt_files.exists():
        return lines_df
    rebuilt_df = lake.rebuilt_files.read()
    if estimated_bytes(rebuilt_df) > broadcast_threshold(lake.spark):
        rebuilt_df = rebuilt_df.join(
            lines_df.select("source_file").distinct(), "source_file", "left_semi"
        )
    return lines_df.join(broadcast(rebuilt_df), "source_file", "left_anti")


def _exclude_replayed_sales(lake: Lake, sales_df: DataFrame) -> DataFrame:
    """Filter out sales added by a replay. An interrupted replay may list IDs it never committed."""
    if not lake.replayed_ids.exists():
        return sales_df
    candidates_df = materialize(
        sales_df.join(lake.replayed_ids.read(), "transaction_id", "left_semi")
    )
    return sales_df.join(
        lake.journal.rows_with_keys(candidates_df), "transaction_id", "left_anti"
    )


def _merge_batch(
    lake: Lake, sales_df: DataFrame, validated_df: DataFrame, source: str, batch_id: int
) -> None:
    """Merge ``sales_df`` and concurrently quarantine the rejected records in ``validated_df``."""

    def merge() -> None:
        with _merge_lock:
            partitions = merge_sales(lake, sales_df)
        log.info("Batch %d of %s changed %d days", batch_id, source, len(partitions))

    run_concurrently(
        lake.spark,
        merge,
        partial(lake.quarantine_batch, validated_df, source, batch_id),
    )
