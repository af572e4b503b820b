"""Repair and reprocess dead-letter records between runs of the event job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from tillworks import storage
from tillworks.functions.json_text import field, set_json_fields
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.joins import prefilter_by_keys
from tillworks.plans.execution import materialize, store
from tillworks.sources.json_lines import parse_well_formed_lines
from tillworks.streaming import jobs
from tillworks.streaming.events import validate_events
from tillworks.streaming.outputs import (
    AcceptedEvents,
    DeadLetters,
    Output,
    RecoveredEvents,
    accepted,
)

WALK_IN_CUSTOMER = "C-WALKIN"

# Takes an event variant and returns replacement values keyed by top-level field name.
Repair = Callable[[Column], dict[str, Column]]


def fill_known_gaps(event: Column) -> dict[str, Column]:
    """Fill a missing amount or time from the lake feed's fields; default to a walk-in customer."""
    fallbacks = {
        "amount": field(event, "transaction_amount"),
        "event_time": field(event, "transaction_date"),
        "customer_id": lit(WALK_IN_CUSTOMER).cast("variant"),
    }
    return {
        name: when(field(event, name, "string").isNull(), fallback).otherwise(
            field(event, name)
        )
        for name, fallback in fallbacks.items()
    }


def redrive(
    spark: SparkSession,
    root: str,
    repair: Repair = fill_known_gaps,
    outputs: Sequence[Output] | None = None,
) -> DataFrame:
    """Repair a stopped job's dead-letter records, then write and return those that are now valid.

    Recovers the earliest valid record for each transaction ID not yet accepted. It is written to
    the job's ``outputs`` with the current arrival time, and later events with that ID are treated
    as duplicates. Other dead-letter records are left unchanged. If the redrive fails, rerun it.
    """
    outputs = jobs.standard_outputs(spark, root) if outputs is None else outputs
    job_record = jobs.read_job_record(spark, root)
    if job_record is None:
        raise FileNotFoundError(f"No event job has written to {root}")
    if job_record["setup"]["outputs"] != sorted(output.name for output in outputs):
        raise FileExistsError(f"{root} holds a job with {job_record['setup']}")
    batch_id = job_record["open_batch"]
    staging_dir = storage.join(root, "_checkpoints", "redrive")
    if batch_id is None:
        batch_id = job_record.get("last_redrive", 0) - 1
        store(_recoverable_events(spark, root, repair), staging_dir)
    elif batch_id >= 0:
        raise RuntimeError(
            f"The job at {root} stopped within a batch; let it finish first"
        )

    events = spark.read.parquet(staging_dir)
    updated_record = job_record | {"last_redrive": batch_id}
    jobs.write_batch(
        events, batch_id, root, [*outputs, RecoveredEvents(spark, root)], updated_record
    )
    return events


def _recoverable_events(spark: SparkSession, root: str, repair: Repair) -> DataFrame:
    repaired = set_json_fields(col("payload"), col("event"), repair(col("event")))
    lines = parse_well_formed_lines(DeadLetters(spark, root).read()).select(
        "arrival_seq",
        current_timestamp().alias("arrived_at"),
        repaired.alias("payload"),
    )
    valid_events = accepted(validate_events(materialize(lines)))
    deduplicated = materialize(
        deduplicate_by_key(valid_events, "transaction_id", ["arrival_seq"])
    )
    already_accepted = prefilter_by_keys(
        AcceptedEvents(spark, root).read(), deduplicated, "transaction_id"
    )
    null_repeat_of = lit(None).cast("struct<arrival_seq: long, digest: binary>")
    new_events = deduplicated.join(already_accepted, "transaction_id", "left_anti")
    return new_events.withColumns(
        {"repeat_of": null_repeat_of, "unchecked": lit(False)}
    )
