"""Stateless event parsing and validation for both batch and streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, current_timestamp, isnull, lit, when

from tillworks.functions.dates import (
    is_iso_timestamp,
    standard_iso_time,
    to_instant,
    utc_iso_time,
)
from tillworks.functions.json_text import (
    field,
    is_string,
    set_json_fields,
    get_field_as_string,
)
from tillworks.functions.numbers import (
    DECIMAL_NUMBER,
    SIGNED_DIGITS,
    exact_amount,
    is_below_limit,
)
from tillworks.functions.text import is_null_or_empty, matches, join_matching_names
from tillworks.plans.execution import with_pushdown_barrier
from tillworks.sources.json_lines import (
    MALFORMED_JSON,
    parse_lines,
    parse_well_formed_lines,
)

ID_FIELDS = ("transaction_id", "customer_id", "region_id")
EVENT_FIELDS = (*ID_FIELDS, "quantity", "amount", "event_time")

# Rejection reasons. Dead-letter queue consumers match on these strings.
MISSING_FIELDS = "Missing required fields: "
UNREADABLE_VALUE = "Invalid quantity, amount or event_time"
QUANTITY_NOT_POSITIVE = "Quantity must be greater than zero"
NEGATIVE_AMOUNT = "Amount cannot be negative"
DUPLICATE = "Duplicate transaction_id"


def scan_events(lines: DataFrame) -> DataFrame:
    """Extract the six event fields from each line and cast where possible, without validation."""
    event_time = col("event_time")
    return _with_numbers(_with_text_fields(lines)).select(
        "arrival_seq",
        isnull("event").alias("malformed"),
        *ID_FIELDS,
        "quantity",
        when(F.abs("amount") < float("inf"), col("amount")).alias("amount"),
        when(is_string(col("event"), "event_time"), event_time).alias("event_time"),
    )


def validate_events(lines: DataFrame) -> DataFrame:
    """Parse each line and set ``rejection_reason`` to its first failed rule, or null if valid."""
    quantity = col("quantity")
    amount = col("amount")
    missing = col("missing_fields")
    reason = (
        when(isnull("event"), MALFORMED_JSON)
        .when(missing != "", concat(lit(MISSING_FIELDS), missing))
        .when(quantity.isNull(), UNREADABLE_VALUE)
        .when(quantity <= 0, QUANTITY_NOT_POSITIVE)
        .when(
            amount.isNull() | ~is_below_limit(col("amount_text"), amount),
            UNREADABLE_VALUE,
        )
        .when(amount < 0, NEGATIVE_AMOUNT)
        .when(~is_iso_timestamp(col("event_time")), UNREADABLE_VALUE)
    )
    validated = with_pushdown_barrier(
        _with_numbers(_with_text_fields(lines)), "rejection_reason", reason
    )
    exact_amount_col = exact_amount(col("amount_text"), amount).alias("exact_amount")
    return validated.select(
        *lines.columns, *EVENT_FIELDS, exact_amount_col, "rejection_reason"
    )


def count_complete(lines: DataFrame) -> DataFrame:
    """Count events with and without all required fields. Field values are not validated."""
    return _with_text_fields(lines).selectExpr(
        "count(*) AS total_events",
        "count_if(missing_fields = '') AS complete_events",
        "count_if(missing_fields != '') AS incomplete_events",
    )


def normalize_times(lines: DataFrame) -> DataFrame:
    """Return each event time as a timestamp and a normalized string, both null if unparseable."""
    times = parse_well_formed_lines(lines).withColumn(
        "time", field(col("event"), "event_time", "string")
    )
    return times.select(
        "arrival_seq",
        to_instant(col("time")).alias("event_instant"),
        standard_iso_time(col("time")).alias("event_time_text"),
    )


def stamp_events(lines: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Set ``ingested_at`` (default: now) on each event and return the JSON line as ``stamped``."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    updates = {"ingested_at": col("ingested_at")}
    updated_payload = set_json_fields(col("payload"), col("event"), updates)
    return (
        parse_well_formed_lines(lines)
        .withColumn("ingested_at", utc_iso_time(timestamp))
        .select("arrival_seq", "ingested_at", updated_payload.alias("stamped"))
    )


def _with_text_fields(lines: DataFrame) -> DataFrame:
    """Parse lines, add the six event fields as strings, and list any ``missing_fields``."""
    payload, event = col("payload"), col("event")
    string_cols = {
        name: (
            get_field_as_string(payload, event, name)
            if name in ID_FIELDS
            else field(event, name, "string")
        )
        for name in EVENT_FIELDS
    }
    missing = join_matching_names(
        {name: is_null_or_empty(col(name)) for name in sorted(EVENT_FIELDS)}
    )
    return (
        parse_lines(lines)
        .withColumns(string_cols)
        .withColumn("missing_fields", missing)
    )


def _with_numbers(df: DataFrame) -> DataFrame:
    """Cast ``quantity`` and ``amount`` to numeric types.

    Common formats are cast from the string value. Others are cast from the variant, which can
    distinguish the number 2.75 and the boolean true (accepted) from their string forms (rejected).
    """

    def cast_numeric(
        name: str, data_type: str, text_pattern: str, variant_pattern: str
    ) -> Column:
        text = col(name)
        coerced = field(col("event"), name, data_type)
        return when(matches(text, text_pattern), text.try_cast(data_type)).when(
            matches(text, variant_pattern), coerced
        )

    return df.withColumns(
        {
            "quantity": cast_numeric(
                "quantity", "bigint", SIGNED_DIGITS, f"{DECIMAL_NUMBER}|true|false"
            ),
            "amount": cast_numeric("amount", "double", DECIMAL_NUMBER, "true|false"),
            "amount_text": col("amount"),
        }
    )
