"""Predefined queries over the event feed of a sales dataset.

Stream queries process the whole feed in a working directory and return the job's stored output.
"""

from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import storage
from tillworks.sources.dataset import EVENT_FEED, read_feed, table_path
from tillworks.streaming import diagnostics, events
from tillworks.streaming.feeds import table_feed
from tillworks.streaming.leaderboard import Leaderboard
from tillworks.warehouse.model import read_star_schema

END_OF_REPORTING_DAY = datetime(2026, 10, 4, tzinfo=UTC)


def jsonl_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed fields, flagging malformed lines instead of failing."""
    return events.scan_events(read_feed(spark, data_dir))


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event time as a timestamp and a normalized ISO 8601 string."""
    return events.normalize_times(read_feed(spark, data_dir))


def dlq_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that only reached the dead-letter queue, for producers to resend."""
    return diagnostics.unresolved_transactions(read_feed(spark, data_dir))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed fields and types to detect schema drift (added, renamed or retyped fields)."""
    return diagnostics.field_inventory(read_feed(spark, data_dir))


def _new_root(spark: SparkSession) -> str:
    return storage.create_work_folder(spark, "stream")


def _read_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_feed(spark, table_path(data_dir, EVENT_FEED))
