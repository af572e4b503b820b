"""Streaming sources that emit ``arrival_seq``, ``arrived_at`` and ``payload`` for each JSON line.

The jobs accept any streaming DataFrame with these columns, such as a message broker's offset,
timestamp and value. ``arrival_seq`` must be unique among lines that share a transaction ID.

Feed ``options`` are passed to Spark's file source. By default, all pending files form a single
micro-batch. Set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` to split a backlog into several,
which Spark processes in order of file modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, format_string

from tillworks import storage
from tillworks.plans.execution import cached
from tillworks.plans.sizing import is_small, repartition_to_cores
from tillworks.schemas import FEED_LINES
from tillworks.sources.text_lines import (
    ALL_FILES_OPTIONS,
    index_splits,
    number_lines,
    stream_lines,
    with_row_ids,
)
from tillworks.streaming.running import publish_once, start_foreach_batch

# Low bits of arrival_seq reserved for the line number within a batch. High bits hold the batch ID.
_LINE_BITS = 40


def table_feed(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream a feed from a Parquet file, or from Parquet files arriving in a directory."""
    _require_input_exists(spark, path)
    reader = spark.readStream.schema(FEED_LINES).options(**ALL_FILES_OPTIONS, **options)
    feed = reader.parquet(storage.to_stream_path(spark, path))
    snapshot = spark.read.schema(FEED_LINES).options(**ALL_FILES_OPTIONS).parquet(path)
    return repartition_to_cores(feed) if is_small(snapshot, tasks=1) else feed


def json_lines_feed(
    spark: SparkSession,
    source: str,
    work_dir: str,
    interval: str | None = None,
    **options: str | int,
) -> DataFrame:
    """Stream a feed from a JSON Lines file, or from fully written files arriving in a directory.

    Files are ordered by modification time, then by path. Streaming DataFrames do not support row
    numbering, so a separate ingestion query numbers the lines and writes them to ``work_dir``, one
    file per input split. This call blocks until that query catches up, unless ``interval`` keeps
    it running in the background. The numbered files are read in line order for any batch size.
    """
    _require_input_exists(spark, source)
    numbered_dir = storage.join(work_dir, "lines")
    storage.make_folder(spark, numbered_dir)

    def write_numbered_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = with_row_ids(batch_df)
        with cached(index_splits(lines, across_files=True), now=True) as split_index:
            numbered_lines = number_lines(lines, split_index).select(
                (col("line_no") + (batch_id << _LINE_BITS)).alias("arrival_seq"),
                current_timestamp().alias("arrived_at"),
                col("line_text").alias("payload"),
                format_string("%013d", "last_line_no").alias("up_to_line"),
            )
            publish_once(
                numbered_lines, numbered_dir, batch_id, in_order_of="up_to_line"
            )

    raw_lines = stream_lines(spark, source)
    ingest_query = start_foreach_batch(
        raw_lines, write_numbered_batch, storage.join(work_dir, "checkpoint"), interval
    )
    if interval is None:
        ingest_query.awaitTermination()
    return table_feed(spark, numbered_dir, **options)


def _require_input_exists(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There are no events at {path}")
