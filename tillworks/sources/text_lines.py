"""Read text files as numbered lines without forcing each file through a single task.

Spark divides files into splits, and ``with_row_ids`` assigns consecutive IDs within each split.
The row count of each split is then used to convert those IDs to line numbers.

The IDs must be stable across both steps. A streaming micro-batch has the same splits on every read.
The splits of a batch scan depend on the number of executors, so its IDs must be materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    first,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tillworks import storage
from tillworks.operators.joins import lookup
from tillworks.plans.execution import materialize
from tillworks.schemas import FILE_LINES

# By default a file stream ignores files that are a week older than the newest it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the lines of all files under ``path``, with row IDs but no line numbers."""
    return with_row_ids(
        _with_file_metadata(
            spark.read.options(**ALL_FILES_OPTIONS, **options).text(path)
        )
    )


def read_numbered_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read all files under ``path`` as rows of ``source_file``, ``line_no`` and ``line_text``."""
    lines = materialize(read_lines(spark, path, **options))
    return number_lines(lines, materialize(index_splits(lines))).select(
        *FILE_LINES.names
    )


def number_matching_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Number the lines from ``read_lines`` that match ``condition``, in a single scan.

    For non-matching lines, only the first and last row ID in each split are materialized.
    """
    matched_line = when(condition, struct("row_id", "line_text")).alias("chosen")
    bounds_df = materialize(
        lines.groupBy("split", matched_line)
        .agg(array_distinct(array(F.min("row_id"), F.max("row_id"))).alias("ends"))
        .select(
            "split",
            "split.source_file",
            "chosen.line_text",
            explode("ends").alias("row_id"),
        )
    )
    numbered_df = number_lines(
        bounds_df.filter("line_text IS NOT NULL"), index_splits(bounds_df)
    )
    return numbered_df.select(*FILE_LINES.names)


def map_first_lines(spark: SparkSession, path: str, expr: Column) -> DataFrame:
    """Evaluate ``expr`` on each file's first line, returning ``source_file`` and ``value``.

    Only the first split of each file is scanned, and nothing is materialized.
    """
    by_file = read_lines(spark, path).filter("split_start = 0").groupBy("source_file")
    return by_file.agg(min_by(expr, "row_id").alias("value"))


def stream_lines(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream lines from files arriving under ``path``. Apply ``with_row_ids`` per micro-batch."""
    reader = spark.readStream.options(**ALL_FILES_OPTIONS, **options)
    return _with_file_metadata(reader.text(storage.to_stream_path(spark, path)))


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add ``split`` and ``row_id`` to ``lines``, which must come directly from a scan."""
    split = struct("modified_at", "source_file", "split_start")
    return lines.withColumns({"split": split, "row_id": monotonically_increasing_id()})


def index_splits(
    lines: DataFrame, across_files: bool = False, **first_line_exprs: Column
) -> DataFrame:
    """Compute each split's ``offset`` from row IDs to line numbers, and its ``last_line_no``.

    The result has one row per split, no more than Spark already holds to plan the scan. Line
    numbers start at 1 in each file or, with ``across_files``, run through all files ordered by
    modification time, then path. Each of ``first_line_exprs`` is evaluated on a file's first line
    and propagated to all its splits.
    """
    file_window = Window.partitionBy("split.source_file").orderBy("split")
    numbering_window = Window.orderBy("split") if across_files else file_window
    last_line_no = F.sum("lines").over(numbering_window)
    offset = last_line_no - col("last_row_id")
    first_values = (
        min_by(expr, "row_id").alias(name) for name, expr in first_line_exprs.items()
    )
    file_values = (
        first(name).over(file_window).alias(name) for name in first_line_exprs
    )
    line_count = F.max("row_id") - F.min("row_id") + 1
    return (
        lines.groupBy("split")
        .agg(
            line_count.alias("lines"),
            F.max("row_id").alias("last_row_id"),
            *first_values
        )
        .select(
            "split",
            offset.alias("offset"),
            last_line_no.alias("last_line_no"),
            *file_values
        )
    )


def number_lines(lines: DataFrame, split_index: DataFrame) -> DataFrame:
    """Replace row IDs with ``line_no``, keeping only the splits in ``split_index``."""
    return (
        lookup(lines, split_index, "split", "inner")
        .withColumn("line_no", col("row_id") + col("offset"))
        .drop("split", "modified_at", "split_start", "row_id", "offset")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
