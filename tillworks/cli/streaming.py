"""CLI commands for processing the event feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks import storage
from tillworks.cli.display import show
from tillworks.streaming import jobs
from tillworks.streaming.arrivals import Memory
from tillworks.streaming.feeds import json_lines_feed, table_feed
from tillworks.streaming.leaderboard import Leaderboard
from tillworks.streaming.outputs import KeyedEvents, Output, Progress, RepeatedArrivals
from tillworks.streaming.redrive import redrive
from tillworks.streaming.running import await_all
from tillworks.streaming.totals import FeedHealth, HourlyRegionSales, RegionTotals
from tillworks.warehouse.store import Warehouse

EXTRA_OUTPUTS = {
    "repeats": RepeatedArrivals,
    "hourly-sales": HourlyRegionSales,
    "health": FeedHealth,
    "top-customers": Leaderboard,
}


def process_events(
    spark: SparkSession,
    feed: str,
    output: str,
    feed_format: str = "jsonl",
    also: Sequence[str] = (),
    warehouse: str | None = None,
    remember_hours: int | None = None,
    lateness_hours: int = 0,
    interval: str | None = None,
    batch_files: int | None = None,
) -> None:
    """Validate and deduplicate events; write accepted events, dead letters, totals and progress.

    With a warehouse, also write accepted events with its keys. Reruns resume from the checkpoint.
    """
    outputs = _build_outputs(spark, output, also, warehouse)
    state_retention = None
    if remember_hours is not None:
        state_retention = Memory(
            timedelta(hours=remember_hours), timedelta(hours=lateness_hours)
        )

    events_df = open_feed(spark, feed, feed_format, output, interval, batch_files)
    event_query = jobs.start_event_job(
        events_df, output, outputs, interval, state_retention
    )
    if interval is None:
        event_query.awaitTermination()
    leaderboard_queries = [
        sink.follow(interval) for sink in outputs if isinstance(sink, Leaderboard)
    ]
    await_queries(spark, event_query, *leaderboard_queries)
    show("Events", Progress(spark, output).metrics())
    show("Sales by region", RegionTotals(spark, output).read())


def redrive_events(
    spark: SparkSession,
    output: str,
    also: Sequence[str] = (),
    warehouse: str | None = None,
) -> None:
    """Fill known missing values in a stopped job's dead letters and accept those that become valid.

    Specify the same outputs as for process-events.
    """
    recovered_df = redrive(
        spark, output, outputs=_build_outputs(spark, output, also, warehouse)
    )
    print(f"Recovered {recovered_df.count()} events.")


def stamp_events(
    spark: SparkSession,
    feed: str,
    output: str,
    feed_format: str = "jsonl",
    interval: str | None = None,
    batch_files: int | None = None,
) -> None:
    """Forward events with an ingestion timestamp and count the complete events."""
    events_df = open_feed(spark, feed, feed_format, output, interval, batch_files)
    timestamp_query = jobs.start_stamping(events_df, output, interval=interval)
    await_queries(
        spark, timestamp_query, jobs.start_completeness(events_df, output, interval)
    )
    show("Events", jobs.read_completeness(spark, output))


def open_feed(
    spark: SparkSession,
    path: str,
    feed_format: str,
    root: str,
    interval: str | None,
    batch_files: int | None,
) -> DataFrame:
    """Stream the feed at ``path``. JSON lines are staged under ``root`` with sequence numbers."""
    options = build_batch_options(batch_files)
    if feed_format == "parquet":
        return table_feed(spark, path, **options)
    return json_lines_feed(
        spark, path, storage.join(root, "_intake"), interval, **options
    )


def build_batch_options(batch_files: int | None) -> dict[str, int]:
    """Return file source options that limit the number of files per micro-batch."""
    return {"maxFilesPerTrigger": batch_files} if batch_files else {}


def await_queries(spark: SparkSession, *queries: StreamingQuery) -> None:
    """Wait for ``queries`` and all other active queries, as ``open_feed`` may have started one."""
    await_all(*queries, *spark.streams.active)


def _build_outputs(
    spark: SparkSession, root: str, also: Sequence[str], warehouse: str | None
) -> list[Output]:
    outputs = jobs.standard_outputs(spark, root)
    outputs += [
        output_cls(spark, root)
        for name, output_cls in EXTRA_OUTPUTS.items()
        if name in also
    ]
    if warehouse:
        outputs.append(KeyedEvents(spark, root, Warehouse(spark, warehouse).star))
    return outputs


COMMANDS = (process_events, redrive_events, stamp_events)
