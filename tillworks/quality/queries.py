"""Predefined data quality reports over the deliveries and feeds of a sales dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.quality import profiles, reconciliation
from tillworks.sources.dataset import read_delivered_lines, read_deliveries, read_feed


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per ingestion date and column."""
    return profiles.column_quality(read_deliveries(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs with conflicting rows, where deduplication loses information."""
    return profiles.conflicting_duplicates(read_deliveries(spark, data_dir))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, showing how far back totals must be restated."""
    return profiles.lateness_distribution(read_deliveries(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were redelivered under another name."""
    return profiles.find_resent_files(read_delivered_lines(spark, data_dir))


def rule_profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered rows that pass either the lake or the warehouse rules, but not both."""
    return reconciliation.rule_disagreements(read_deliveries(spark, data_dir))


def lake_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals per region between the lake and the warehouse."""
    return reconciliation.reconcile_lake_and_warehouse(read_deliveries(spark, data_dir))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch deliveries with the lake's feed, flagging missing or mismatched sales."""
    feed_df = read_feed(spark, data_dir, "wide_event_lines")
    return reconciliation.reconcile_batch_and_stream(
        read_deliveries(spark, data_dir), feed_df
    )
