"""Batch diagnostic queries over event feed history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by

from tillworks.functions.json_text import variant_to_map, json_type
from tillworks.operators.dedup import group_by_text
from tillworks.plans.execution import where_parsed
from tillworks.sources.json_lines import parse_lines
from tillworks.streaming.events import EVENT_FIELDS, validate_events


def unresolved_transactions(lines: DataFrame) -> DataFrame:
    """Return transaction IDs that have no valid event, with their latest rejection reason."""
    events = where_parsed(validate_events(lines), col("transaction_id") != "")
    attempts = group_by_text(events, "transaction_id").agg(
        count("*").alias("attempts"),
        count("rejection_reason").alias("rejected"),
        F.max("arrival_seq").alias("last_arrival_seq"),
        max_by("rejection_reason", "arrival_seq").alias("last_reason"),
    )
    return attempts.filter("rejected = attempts").drop("key_hash", "rejected")


def field_inventory(lines: DataFrame) -> DataFrame:
    """Return the event count and first arrival for each top-level field and JSON type."""
    exploded_fields = explode(variant_to_map(col("event"))).alias("field_name", "value")
    return (
        parse_lines(lines)
        .select("arrival_seq", exploded_fields)
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("event_count"),
            F.min("arrival_seq").alias("first_arrival_seq"),
        )
        .withColumn("is_required", col("field_name").isin(*EVENT_FIELDS))
    )
