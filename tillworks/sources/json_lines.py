"""Strict parsing of JSON lines in a ``payload`` column, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    ltrim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillworks.plans.execution import where_parsed

MALFORMED_JSON = "Malformed JSON"

_JSON_WHITESPACE = " \t\r\n"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest into the variant column ``event``.

    ``event`` is null unless the line is exactly one valid JSON object with no duplicate keys.
    Spark's parser stops after the first value and ignores trailing content, such as a second event
    on the same line. To detect this, the line is wrapped in an array with its own hash as a
    sentinel, which must parse as the second element.
    """
    line = col("payload")
    parsed_array = col("event")
    sentinel = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))
    is_object = ltrim(line, lit(_JSON_WHITESPACE)).startswith("{")
    is_single_value = try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
    return (
        lines.filter(line.startswith("{") | line.rlike(r"(?U)\S"))
        .withColumn("event", when(is_object, try_parse_json(wrapped)))
        .withColumn(
            "event",
            when(is_single_value, try_variant_get(parsed_array, "$[0]", "variant")),
        )
    )


def parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and drop malformed lines."""
    return where_parsed(parse_lines(lines), isnotnull("event"))
