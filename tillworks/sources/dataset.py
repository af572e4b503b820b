"""Read a sales dataset: a directory with one ``<table>.parquet`` file or subdirectory per input.

The built-in queries in every package read their inputs from this layout.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.plans.sizing import repartition_if_small
from tillworks.schemas import DELIVERED_ROWS, FEED_LINES, FILE_LINES

# Default as-of date for the built-in queries.
REPORTING_DAY = date(2026, 10, 3)

# Feed tables: compact sales events, and full transaction records for the data lake.
EVENT_FEED = "event_lines"
TRANSACTION_FEED = "wide_event_lines"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a dataset table."""
    return storage.join(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a dataset table with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each dataset table as a temporary view for SQL queries."""
    for path in storage.glob(spark, table_path(data_dir, "*")):
        name = path.rpartition("/")[2].removesuffix(".parquet")
        spark.read.parquet(path).createOrReplaceTempView(name)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions as eight string columns plus ``ingestion_date``."""
    return repartition_if_small(
        read_table(spark, data_dir, "raw_transactions", DELIVERED_ROWS)
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV data, one row per unparsed line."""
    return repartition_if_small(read_table(spark, data_dir, "csv_lines", FILE_LINES))


def read_feed(spark: SparkSession, data_dir: str, table: str = EVENT_FEED) -> DataFrame:
    """Read a feed's full history as a batch.

    Small inputs are repartitioned because parsing costs far more than the shuffle.
    """
    return repartition_if_small(read_table(spark, data_dir, table, FEED_LINES), tasks=1)
