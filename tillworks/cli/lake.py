"""Commands for data lake ingestion and maintenance."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.cli.display import MAX_DISPLAY_ROWS, show
from tillworks.cli.streaming import build_batch_options, open_feed, await_queries
from tillworks.lake.batch import run_batch_job
from tillworks.lake.compaction import ROWS_PER_FILE, compact
from tillworks.lake.extract import IncrementalExtractor
from tillworks.lake.ingest import (
    ingest_deliveries,
    ingest_multi_source_feed,
    ingest_single_source_feed,
)
from tillworks.lake.replay import replay_quarantine
from tillworks.lake.zones import Lake, rebuild_from_raw
from tillworks.sources.csv_files import require_headers
from tillworks.sources.paged_api import PagedApi


def daily_sales(
    spark: SparkSession,
    source: str,
    output: str,
    multi_line: bool = False,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Validate and deduplicate CSV files, and overwrite the output with daily sales per region."""
    run = run_batch_job(spark, source, output, multi_line=multi_line)
    show("Sales by day and region", run.totals, rows)
    show("Records", run.summary)


def check_headers(spark: SparkSession, source: str) -> None:
    """Validate CSV headers, failing with a list of any invalid files and their missing columns."""
    require_headers(spark, source)
    print("All headers are right.")


def lake_extract(
    spark: SparkSession,
    lake: str,
    system: str,
    cursor: str,
    connector: str,
    settings: Sequence[tuple[str, str]],
    until: str | None = None,
    connections: int = 1,
) -> None:
    """Incrementally extract new rows from a source system into the raw zone."""
    extractor = IncrementalExtractor(Lake(spark, lake), system, cursor, connections)
    if connector == "api":
        extractor.pull_api(PagedApi(**dict(settings)), until)
    else:
        extractor.pull(
            spark.read.format(connector).options(**dict(settings)).load(), until
        )
    print(f"Pulled {system} up to {cursor} = {extractor.bookmark()['reached']}.")


def lake_rebuild(spark: SparkSession, lake: str, rows: int = MAX_DISPLAY_ROWS) -> None:
    """Rebuild the quarantine, processed and curated zones from the raw zone."""
    files_df = rebuild_from_raw(Lake(spark, lake))
    show("Files", files_df.orderBy("header_ok", "source_file"), rows)


def lake_ingest(
    spark: SparkSession,
    lake: str,
    feed: str | None = None,
    feed_format: str = "jsonl",
    interval: str | None = None,
    batch_files: int | None = None,
) -> None:
    """Merge new raw zone files into the lake, along with new events from an optional feed."""
    data_lake, queries = Lake(spark, lake), []
    if feed:
        events = open_feed(spark, feed, feed_format, lake, interval, batch_files)
        queries.append(ingest_multi_source_feed(data_lake, events, interval=interval))
    await_queries(
        spark,
        *queries,
        ingest_deliveries(data_lake, interval, **build_batch_options(batch_files)),
    )


def lake_stream(
    spark: SparkSession,
    lake: str,
    feed: str,
    feed_format: str = "jsonl",
    interval: str | None = None,
    batch_files: int | None = None,
) -> None:
    """Stream a feed into a lake as its only source, keeping the first valid event per id."""
    events = open_feed(spark, feed, feed_format, lake, interval, batch_files)
    await_queries(
        spark, ingest_single_source_feed(Lake(spark, lake), events, interval=interval)
    )


def lake_replay(spark: SparkSession, lake: str) -> None:
    """Normalize whitespace and case in quarantined records, and ingest those that become valid."""
    print(f"Recovered {replay_quarantine(Lake(spark, lake)).count()} transactions.")


def lake_compact(
    spark: SparkSession, lake: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files that incremental runs leave in the processed zone."""
    print(f"Compacted {len(compact(Lake(spark, lake), rows_per_file))} days.")


COMMANDS = (
    daily_sales,
    check_headers,
    lake_extract,
    lake_rebuild,
    lake_ingest,
    lake_stream,
    lake_replay,
    lake_compact,
)
