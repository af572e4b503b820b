"""Read transaction CSV files with Spark's CSV reader or line by line.

The line-based functions take a DataFrame of ``source_file``, ``line_no`` and ``line_text``. Use
them for input files that may have an invalid header or the wrong number of fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)

from tillworks.functions.csv_text import (
    csv_fields,
    without_byte_order_mark,
    without_carriage_return,
)
from tillworks.functions.numbers import DECIMAL_NUMBER, NOT_FINITE, to_double, to_int
from tillworks.functions.text import (
    filled,
    has_non_space_chars,
    matches,
    join_matching_names,
)
from tillworks.operators.constraints import require_no_violations
from tillworks.plans.execution import (
    materialize,
    run_concurrently,
    with_pushdown_barrier,
)
from tillworks.schemas import FILE_LINES, TRANSACTION_COLUMNS, TRANSACTION_TEXT
from tillworks.sources.text_lines import (
    number_matching_lines,
    map_first_lines,
    read_lines,
    read_numbered_lines,
)

# Standard CSV options that preserve text exactly. By default, Spark escapes with a backslash, trims
# whitespace on write, and treats a NUL character inside quotes as an escape.
DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Split on line feeds only, to preserve carriage returns inside fields.
LINE_ENDS = {"lineSep": "\n"}


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the eight transaction columns as strings from a CSV file or directory tree.

    Empty and missing fields are null. Headers are skipped without validation; see
    ``read_with_header_check``. With ``multi_line``, quoted fields may contain line breaks, but
    Spark can no longer split a large file across tasks.
    """
    reader = spark.read.schema(TRANSACTION_TEXT).options(**DIALECT)
    return reader.csv(path, recursiveFileLookup=True, multiLine=multi_line)


def read_csv_lines(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read numbered lines from a CSV file or directory tree.

    With ``multi_line``, a line that ends inside quotes is merged with the next, and each record
    takes the number of its first line. Each file is then processed by a single task.
    """
    lines = read_numbered_lines(spark, path, **LINE_ENDS)
    return _merge_multiline_records(lines) if multi_line else lines


def find_suspect_csv_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(suspect lines, all lines)`` for files expected to start with the header.

    A line is suspect if it matches the header or has the wrong number of fields. Only suspect lines
    are numbered, to avoid materializing whole files. In the second DataFrame, all non-header lines
    have ``line_no`` 0.
    """
    lines = read_lines(spark, path, **LINE_ENDS)
    line = col("line_text")
    content = without_carriage_return(line)
    has_wrong_field_count = size(csv_fields(content)) != len(TRANSACTION_COLUMNS)
    is_suspect = is_header(line) | has_non_space_chars(content) & has_wrong_field_count
    suspect_df = number_matching_lines(lines, is_suspect)
    records = lines.filter(~is_header(line)).withColumn("line_no", lit(0))
    return suspect_df, suspect_df.filter(is_header(line)).union(
        records.select(*FILE_LINES.names)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, ending each where the file's running quote count is even."""
    window = Window.partitionBy("source_file").orderBy("line_no")
    quote_count = regexp_count("line_text", lit('"'))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    records = (
        lines.withColumn(
            "opens", (F.sum(quote_count).over(window) - quote_count) % 2 == 0
        )
        .withColumn(
            "first_line", F.max(when(col("opens"), col("line_no"))).over(window)
        )
        .groupBy("source_file", "first_line")
        .agg(array_join(sorted_lines["line_text"], "\n"))
    )
    return materialize(records.toDF(*FILE_LINES.names))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer configured so that ``df`` round-trips unchanged."""
    return df.write.format("csv").options(**DIALECT)


def require_headers(spark: SparkSession, path: str) -> None:
    """Raise ``ConstraintError`` unless all CSV files at ``path`` have the expected header."""
    line = col("line_text")
    if map_first_lines(spark, path, is_header(line)).filter("NOT value").count():
        first_lines = map_first_lines(spark, path, line).withColumnRenamed(
            "value", "line_text"
        )
        check_headers(first_lines.withColumn("line_no", lit(1)), strict=True)


def read_with_header_check(
    spark: SparkSession, path: str, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` concurrently with ``require_headers`` and return the resulting DataFrame.

    ``read_fn`` must not publish any output, as the header check may still fail.
    """
    return run_concurrently(spark, lambda: require_headers(spark, path), read_fn)[1]


def is_header(line: Column) -> Column:
    """Check that a line lists the eight column names in order, since fields bind by position."""
    pattern = ",".join(f'(?:{name}|"{name}")' for name in TRANSACTION_COLUMNS)
    return line.contains(TRANSACTION_COLUMNS[0]) & matches(line, f"\ufeff?{pattern}\r?")


def check_headers(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per file with its missing columns, extra column count and ``header_ok``.

    ``data_rows`` counts the non-blank lines after the header. With ``strict``, an invalid header
    raises ``ConstraintError``, which names the file and its missing columns.
    """
    first_line = when(col("line_no") == 1, col("line_text")).alias("first_line")
    header = filled(without_byte_order_mark(without_carriage_return(col("first_line"))))
    missing = array_except(lit(list(TRANSACTION_COLUMNS)), "names")
    extra = F.filter("names", lambda name: ~name.isin(*TRANSACTION_COLUMNS))
    # Group by the first line instead of aggregating it, to avoid sorting all lines.
    report_df = (
        lines.groupBy("source_file", first_line)
        .agg(count_if(_is_data_line()).alias("data_rows"))
        .groupBy("source_file")
        .agg(
            F.max("first_line").alias("first_line"),
            F.sum("data_rows").alias("data_rows"),
        )
        .withColumn("names", coalesce(csv_fields(header), array()))
        .select(
            "source_file",
            array_join(missing, ", ").alias("missing_columns"),
            size(extra).alias("extra_columns"),
            is_header(col("first_line")).eqNullSafe(True).alias("header_ok"),
            "data_rows",
        )
    )
    if strict:
        require_no_violations(
            report_df.filter("NOT header_ok").drop("header_ok", "data_rows"),
            "Wrong CSV header",
        )
    return report_df


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines using ``with_fields``, skipping line 1 and blank lines."""
    return with_fields(lines.filter(_is_data_line()))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the eight string columns to ``lines``. ``line_no`` is not required.

    Missing and empty fields are null; extra fields are dropped.
    """
    fields = col("fields")
    parsed_df = lines.withColumn(
        "fields", csv_fields(without_carriage_return(col("line_text")))
    )
    columns = {
        name: filled(get(fields, index))
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    return (
        with_pushdown_barrier(parsed_df, "field_count", size(fields))
        .withColumns(columns)
        .drop("fields")
    )


def _is_data_line() -> Column:
    content = without_carriage_return(col("line_text"))
    return (col("line_no") != 1) & has_non_space_chars(content)


def typed_fields() -> dict[str, Column]:
    """Return typed expressions for the eight columns, with null for empty or unparsable values.

    Only amount and quantity are parsed, and ranges are not validated.
    """
    fields = {name: filled(col(name)) for name in TRANSACTION_COLUMNS}
    amount = to_double(col("transaction_amount"), f"{DECIMAL_NUMBER}|{NOT_FINITE}")
    return fields | {"transaction_amount": amount, "quantity": to_int(col("quantity"))}


def null_columns() -> Column:
    """Return the names of the null columns in ``typed_fields``, or an empty string if none."""
    return join_matching_names(
        {name: value.isNull() for name, value in typed_fields().items()}
    )
